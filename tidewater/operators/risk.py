"""At-risk shipments and the morning risk scan.

A shipment is at risk when it is late (delay_days > 0) or its tier is
CRITICAL or HIGH. The scan's one-row summary is assembled from scalar
subqueries over shipment counts per order and delay; the six most delayed rows come from an
ordered limit (a distributed top-k), never from a whole-group collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.expressions import money_sum
from tidewater.operators.decisions import priority_col
from tidewater.operators.features import buffer_stock_col, criticality_score_col, priority_inputs
from tidewater.sources.star import Star


def order_delay_counts(star: Star) -> DataFrame:
    """Per order number and recorded delay: its shipments (n), and the order's vendor, value and priority tier.

    All shipments of an order with the same delay have the same tier. Counting
    them before the join leaves a few rows of a blanket order to shuffle.
    """
    counts = star.shipment_columns("po_number", "delay_days").groupBy("po_number", "delay_days").agg(F.count("*").alias("n"))
    o = star.order_columns("po_number", "vendor_id", "material_id", "total_value").alias("o")
    m = star.materials.select("material_id", "criticality", "safety_stock_days").alias("m")
    days = F.coalesce(F.col("s.delay_days").cast("double"), F.lit(0.0))
    return (
        counts.alias("s").join(o, F.col("s.po_number") == F.col("o.po_number"), "left")
        .join(m, F.col("o.material_id") == F.col("m.material_id"), "left")
        .select(
            "s.po_number", "s.n", "o.vendor_id", F.col("o.total_value").alias("order_value"), days.alias("days"),
            priority_col(days, buffer_stock_col(F.col("m.safety_stock_days")), criticality_score_col(F.col("m.criticality"))).alias("priority"),
            F.col("o.po_number").isNotNull().alias("has_order"),
        )
    )


def at_risk_shipments(star: Star) -> DataFrame:
    tiered = priority_inputs(star).withColumn(
        "priority", priority_col(F.col("days"), F.col("buffer_stock"), F.col("criticality"))
    )
    at_risk = (F.col("delay_days") > 0) | F.col("priority").isin("CRITICAL", "HIGH")
    return tiered.filter(at_risk).select(
        "shipment_id", "po_number", "delay_days", "priority",
        F.col("order_value"), "shipment_status", "delay_reason",
    )


def _top_order():
    return [F.col("delay_days").desc_nulls_last(), F.col("shipment_id").asc()]


def risk_scan_top(star: Star, k: int = 6) -> DataFrame:
    top = at_risk_shipments(star).orderBy(*_top_order()).limit(k)
    # The window runs over at most k rows left by the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*_top_order())).cast("int").alias("rank"),
        "shipment_id",
        "po_number",
        "delay_days",
        F.col("shipment_status").alias("status"),
        "priority",
        F.col("delay_reason").alias("reason"),
    )


def morning_risk_scan(star: Star, k: int = 6) -> DataFrame:
    """One row: at-risk count, value at risk (per order and as written), tier counts, top k."""
    risk = order_delay_counts(star).where((F.col("days") > 0) | F.col("priority").isin("CRITICAL", "HIGH"))
    totals = risk.select(
        F.struct(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
            F.coalesce(money_sum(F.col("order_value").cast("decimal(38,6)") * F.col("n")), F.lit(0.0)).alias("as_written"),
            *[F.coalesce(F.sum(F.when(F.col("priority") == tier, F.col("n"))), F.lit(0)).alias(tier.lower()) for tier in ("CRITICAL", "HIGH")],
        )
    ).scalar()
    per_order = risk.groupBy("po_number").agg(F.first("order_value").alias("order_value"))
    value = per_order.select(F.coalesce(money_sum("order_value"), F.lit(0.0))).scalar()
    top = risk_scan_top(star, k)
    top_list = top.select(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("rank"),
                        F.struct("shipment_id", "po_number", "delay_days", "status", "priority", "reason").alias("row"),
                    )
                )
            ),
            lambda x: x["row"],
        )
    ).scalar()
    # Each scalar subquery is referenced once; the struct is expanded afterwards.
    one = star.spark.range(1).select(
        totals.alias("t"), value.alias("total_value_at_risk_usd"), top_list.alias("top_delayed_shipments")
    )
    return one.select(
        F.col("t.n").alias("total_shipments_at_risk"),
        "total_value_at_risk_usd",
        F.col("t.as_written").alias("value_at_risk_as_written"),
        F.col("t.critical").alias("critical_count"),
        F.col("t.high").alias("high_count"),
        "top_delayed_shipments",
    )
