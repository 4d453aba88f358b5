"""Training rows in which each shipment sees only delays that were known on the day it shipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.star import Star

GROUPS = {"route": "route_id", "vendor": "vendor_id", "carrier": "carrier_id"}


def known_before(shipments: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and day that occurs: number and sum of the delays delivered before that day.

    Shipments are summed per key and day first. So the running sums go over
    days, not shipments, however many a route or carrier has.
    """
    delivered = F.col("delay_days").isNotNull() & F.col("delivered").isNotNull()
    days = F.array(
        F.struct(F.col("delivered").alias("day"), F.when(delivered, 1).otherwise(0).alias("n"), F.when(delivered, F.col("delay_days")).otherwise(0).alias("days")),
        F.struct(F.col("shipped").alias("day"), F.lit(0).alias("n"), F.lit(0).alias("days")))
    per_day = shipments.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.inline(days)).where("day IS NOT NULL").groupBy("_key", "day").agg(
        F.sum("n").alias("n"), F.sum("days").alias("days"))
    earlier = Window.partitionBy("_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select("_key", F.col("day").alias("_day"), F.sum("n").over(earlier).alias("_n"), F.sum("days").over(earlier).alias("_sum"))


def point_in_time_features(star: Star) -> DataFrame:
    """Per shipment: number and mean delay of the other deliveries of its route, vendor and carrier before it shipped."""
    orders = star.order_columns("vendor_id").withColumnRenamed("po_number", "po")
    rows = star.shipment_columns("po_number", "route_id", "carrier_id", "ship_date", "actual_delivery_date", "delay_days").join(
        orders, F.col("po_number") == F.col("po"), "left").withColumns(
        {"shipped": F.unix_date("ship_date"), "delivered": F.unix_date("actual_delivery_date")})
    # Some shipments were delivered before they shipped, on paper: their own delay must not count either.
    own = F.col("delay_days").isNotNull() & F.coalesce(F.col("delivered") < F.col("shipped"), F.lit(False))
    found = rows
    for name, key in GROUPS.items():
        known = known_before(rows, key)
        joined = found.join(known, (F.col(key) == F.col("_key")) & (F.col("shipped") == F.col("_day")), "left")
        mine = own & F.col("_day").isNotNull()
        count = F.coalesce("_n", F.lit(0)) - F.when(mine, 1).otherwise(0)
        total = F.coalesce("_sum", F.lit(0)) - F.when(mine, F.col("delay_days")).otherwise(0)
        found = joined.withColumns({f"{name}_deliveries": count, f"{name}_mean_delay": F.when(count > 0, total / count)}).drop("_key", "_day", "_n", "_sum")
    return found.select("shipment_id", "ship_date", "delay_days", *(f"{name}_{figure}" for name in GROUPS for figure in ("deliveries", "mean_delay")))
