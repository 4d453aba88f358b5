"""Goods-receipt reconciliation and carrier performance.

Both pre-aggregate the large fact tables by their join key (order number,
carrier) before meeting the smaller side, so only one row per key crosses
the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.star import Star


def receipt_reconciliation(star: Star) -> DataFrame:
    """Per order: ordered vs received quantity (reversals net out), rejects, and number and dates of receipts without reversals."""
    gr = star.table("fct_goods_receipt", ["po_number", "movement_type", "quantity_received", "quantity_rejected", "receipt_date"])
    received_on = F.when(F.col("movement_type") == "101", F.col("receipt_date"))
    per_order = gr.groupBy("po_number").agg(
        F.count_if(F.col("movement_type") == "101").alias("receipts"),
        F.sum("quantity_received").alias("received_qty"),
        F.sum("quantity_rejected").alias("rejected_qty"),
        F.min(received_on).alias("first_receipt"),
        F.max(received_on).alias("last_receipt"),
    )
    o = star.order_columns("po_number", "vendor_id", "quantity", "delivery_date")
    j = o.join(per_order, "po_number", "left")
    received = F.coalesce(F.col("received_qty"), F.lit(0.0))
    return j.select(
        "po_number",
        "vendor_id",
        F.col("quantity").alias("ordered_qty"),
        F.coalesce(F.col("receipts"), F.lit(0)).cast("bigint").alias("receipts"),
        received.alias("received_qty"),
        F.coalesce(F.col("rejected_qty"), F.lit(0.0)).alias("rejected_qty"),
        F.try_divide(received, F.col("quantity")).alias("fill_rate"),
        F.try_divide(F.col("rejected_qty"), F.col("received_qty")).alias("reject_rate"),
        "first_receipt",
        "last_receipt",
        F.datediff(F.col("last_receipt"), F.col("delivery_date")).alias("days_after_due"),
    )


def carrier_performance(star: Star) -> DataFrame:
    """Per carrier: shipments, late share, mean and 95th percentile delay, feed exceptions and lag."""
    s = star.shipment_columns("carrier_id", "delay_days")
    ship = s.groupBy("carrier_id").agg(
        F.count("*").alias("shipments"),
        F.count("delay_days").alias("with_delay"),
        F.count_if(F.col("delay_days") > 0).alias("late"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.percentile(F.col("delay_days").cast("double"), F.lit(0.95)).alias("p95_delay_days"),
    )
    ev = star.table("fct_shipment_event", ["carrier_id", "event_type", "event_ts", "received_at"])
    lag_hours = (F.col("received_at").cast("double") - F.col("event_ts").cast("double")) / 3600.0
    events = ev.groupBy("carrier_id").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "EXCEPTION").alias("exceptions"),
        F.count_if(F.col("event_type") == "CUSTOMS_HOLD").alias("customs_holds"),
        F.avg(lag_hours).alias("avg_feed_lag_hours"),
        F.count_if(lag_hours > 24.0).alias("late_reports"),
    )
    c = star.carriers
    return (
        c.join(ship, "carrier_id", "left")
        .join(events, "carrier_id", "left")
        .select(
            "carrier_id", "carrier_name", "transit_mode", "reliability_score",
            F.coalesce("shipments", F.lit(0)).cast("bigint").alias("shipments"),
            F.try_divide(F.col("late").cast("double"), F.col("with_delay").cast("double")).alias("late_share"),
            "avg_delay_days", "p95_delay_days",
            F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
            F.coalesce("exceptions", F.lit(0)).cast("bigint").alias("exceptions"),
            F.coalesce("customs_holds", F.lit(0)).cast("bigint").alias("customs_holds"),
            "avg_feed_lag_hours",
            F.coalesce("late_reports", F.lit(0)).cast("bigint").alias("late_reports"),
        )
    )
