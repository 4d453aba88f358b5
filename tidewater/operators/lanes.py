"""Lead times per lane: actual transit against planned transit.

A lane is the origin port and destination plant of a shipment's route;
shipments whose route is unknown form one lane with both ends NULL. Actual
transit runs from ship date to delivery, planned transit from ship date to
the original arrival estimate, and slip is delivery minus that estimate, so
route risk can be read from measured lead times beside the fixed risk
factor of the route table.

All figures are partial aggregates: a lane that carries a large share of
all shipments is combined map-side, and the exact percentiles keep one
count per distinct day value, which stays small for day counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.star import Star

MEDIAN_Q = 0.5
HIGH_Q = 0.9


def lead_time_by_lane(star: Star) -> DataFrame:
    s = star.shipment_columns("route_id", "ship_date", "original_eta", "actual_delivery_date").alias("s")
    r = star.routes.select("route_id", "origin_port", "destination_plant").alias("r")
    planned = F.datediff(F.col("s.original_eta"), F.col("s.ship_date"))
    actual = F.datediff(F.col("s.actual_delivery_date"), F.col("s.ship_date"))
    slip = F.datediff(F.col("s.actual_delivery_date"), F.col("s.original_eta"))
    lanes = s.join(r, F.col("s.route_id") == F.col("r.route_id"), "left").select(
        "r.origin_port", "r.destination_plant",
        planned.alias("planned"), actual.alias("actual"), slip.alias("slip"),
    )
    x = F.col("actual").cast("double")
    return lanes.groupBy("origin_port", "destination_plant").agg(
        F.count("*").alias("shipments"),
        F.count("actual").alias("delivered"),
        F.avg("planned").alias("planned_transit_mean"),
        F.avg("actual").alias("actual_transit_mean"),
        F.percentile(x, F.lit(MEDIAN_Q)).alias("actual_transit_p50"),
        F.percentile(x, F.lit(HIGH_Q)).alias("actual_transit_p90"),
        F.avg("slip").alias("mean_slip_days"),
        F.try_divide(F.count_if(F.col("slip") > 0), F.count("slip")).alias("late_share"),
    )
