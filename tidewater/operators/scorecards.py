"""Vendor scorecard: delivery rate, risk, orders, spend and average delay.

Shipments are pre-aggregated per order before meeting the orders, so the
one-to-many order/shipment relation never fans order values out row by row
and the blanket order's shipments collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.expressions import money_sum
from tidewater.sources.star import Star

SCORECARD_COLUMNS = (
    "vendor_id", "vendor_name", "country", "tier", "on_time_delivery_pct", "risk_score",
    "active_po_count", "total_spend_usd", "avg_delay_days", "po_count_as_written",
    "spend_as_written",
)


def vendor_scorecard(star: Star, name_filter: str | None = None) -> DataFrame:
    per_order = star.shipment_columns("po_number", "delay_days").groupBy("po_number").agg(
        F.count("*").alias("n_ship"),
        F.sum(F.coalesce(F.col("delay_days"), F.lit(0)).cast("long")).alias("sum_delay"),
    )
    o = star.order_columns("po_number", "vendor_id", "total_value").alias("o")
    pairs = F.coalesce(F.col("a.n_ship"), F.lit(0)).cast("long")
    pairs = F.when(pairs == 0, F.lit(1).cast("long")).otherwise(pairs)
    by_vendor = (
        o.join(per_order.alias("a"), F.col("o.po_number") == F.col("a.po_number"), "left")
        .groupBy(F.col("o.vendor_id").alias("vendor_id"))
        .agg(
            F.count("*").alias("active_po_count"),
            money_sum("o.total_value").alias("total_spend_usd"),
            (F.sum(F.coalesce(F.col("a.sum_delay"), F.lit(0))) / F.sum(pairs)).alias("avg_delay_days"),
            F.sum(pairs).alias("po_count_as_written"),
            money_sum(F.col("o.total_value").cast("decimal(38,6)") * pairs).alias("spend_as_written"),
        )
        .alias("b")
    )
    v = star.vendors
    if name_filter is not None and name_filter.strip(" ").upper() != "ALL":
        v = v.filter(F.upper(F.col("vendor_name")).contains(F.lit(name_filter.strip(" ").upper())))
    j = v.alias("v").join(by_vendor, F.col("v.vendor_id") == F.col("b.vendor_id"), "left")
    return j.select(
        F.col("v.vendor_id").alias("vendor_id"),
        "v.vendor_name",
        "v.country",
        "v.tier",
        "v.on_time_delivery_pct",
        "v.risk_score",
        F.coalesce(F.col("b.active_po_count"), F.lit(0)).cast("bigint").alias("active_po_count"),
        F.coalesce(F.col("b.total_spend_usd"), F.lit(0.0)).alias("total_spend_usd"),
        F.coalesce(F.col("b.avg_delay_days"), F.lit(0.0)).cast("double").alias("avg_delay_days"),
        F.coalesce(F.col("b.po_count_as_written"), F.lit(0)).cast("bigint").alias("po_count_as_written"),
        F.coalesce(F.col("b.spend_as_written"), F.lit(0.0)).alias("spend_as_written"),
    )
