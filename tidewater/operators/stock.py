"""Safety stock against the delays that a material's shipments really had."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.features import DEFAULT_BUFFER_DAYS
from tidewater.sources.star import Star

# One in so many delays may outlast the stock.
ACCEPTED_STOPS = 20


def safety_stock_review(star: Star) -> DataFrame:
    """Per material: recorded delays, the share that outlasts its stock, and the days of stock needed and missing.

    Needed are the fewest whole days that at most one delay in ACCEPTED_STOPS
    exceeds. Delays are counted per order first and then per material and
    number of days, so a hot order or material is a few rows from then on.
    """
    per_order = star.shipment_columns("po_number", "delay_days").where("delay_days IS NOT NULL").groupBy("po_number", "delay_days").agg(
        F.count("*").alias("n"))
    delays = per_order.join(star.order_columns("material_id"), "po_number").groupBy("material_id", "delay_days").agg(F.sum("n").alias("n"))
    stock = star.materials.select("material_id", F.coalesce("safety_stock_days", F.lit(int(DEFAULT_BUFFER_DAYS))).alias("current_days"))
    of_material = Window.partitionBy("material_id")
    longer = of_material.orderBy(F.col("delay_days").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counted = stock.join(delays, "material_id", "left").withColumns({
        "shipments": F.coalesce(F.sum("n").over(of_material), F.lit(0)), "exceed": F.coalesce(F.sum("n").over(longer), F.lit(0))})
    enough = F.when(F.col("exceed") * ACCEPTED_STOPS <= F.col("shipments"), F.col("delay_days"))
    figures = counted.groupBy("material_id", "current_days", "shipments").agg(
        F.try_divide(F.sum(F.when(F.col("delay_days") > F.col("current_days"), F.col("n")).otherwise(0)), F.max("shipments")).alias("stop_risk"),
        F.min(enough).alias("least"))
    needed = F.when(F.col("least").isNotNull(), F.greatest("least", F.lit(0)))
    return figures.select(
        "material_id", "shipments", "current_days", "stop_risk", needed.alias("needed_days"),
        F.when(needed.isNotNull(), F.greatest(needed - F.col("current_days"), F.lit(0))).alias("missing_days"))
