"""Vendor delay trend: late share and mean delay per vendor and month.

A shipment belongs to its order's vendor (shipments without a known order
form one NULL vendor) and to the calendar month of its ship date, or of its
order date when not yet shipped (neither date: one NULL month). Besides the
month's figures, each dated month carries the change in late share from the
vendor's previous dated month, so vendors that are getting worse stand out.
Shares are of shipments with a recorded delay; those still open are counted
apart, and a month with more open than recorded shipments shows no change.

Counts are keyed aggregates combined map-side; the month-to-month change is
a window over the aggregated rows, one per vendor and month, so a vendor
that ships a large share of all volume adds rows per month, not per
shipment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.star import Star


def vendor_delay_trend(star: Star) -> DataFrame:
    s = star.shipment_columns("po_number", "ship_date", "delay_days").alias("s")
    o = star.order_columns("po_number", "vendor_id", "order_date").alias("o")
    rows = s.join(o, F.col("s.po_number") == F.col("o.po_number"), "left").select(
        F.col("o.vendor_id").alias("vendor_id"),
        F.trunc(F.coalesce(F.col("s.ship_date"), F.col("o.order_date")), "month").alias("month"),
        F.col("s.delay_days").alias("delay_days"),
    )
    monthly = rows.groupBy("vendor_id", "month").agg(
        F.count("*").alias("shipments"),
        F.count_if(F.col("delay_days").isNull()).alias("open_shipments"),
        F.count_if(F.col("delay_days") > 0).alias("late_shipments"),
        F.avg("delay_days").alias("mean_delay_days"),
    ).withColumn("late_share", F.try_divide(F.col("late_shipments"), F.col("shipments") - F.col("open_shipments")))
    previous = Window.partitionBy("vendor_id").orderBy(F.col("month").asc_nulls_last())
    change = F.when(F.col("month").isNotNull() & (2 * F.col("open_shipments") <= F.col("shipments")), F.col("late_share") - F.lag("late_share").over(previous))
    return monthly.select(
        "vendor_id", "month", "shipments", "open_shipments", "late_shipments", "late_share", "mean_delay_days",
        change.alias("late_share_change"),
    )
