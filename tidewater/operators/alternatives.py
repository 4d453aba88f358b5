"""The most reliable other vendor for every material and vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.star import Star


def alternative_vendors(star: Star) -> DataFrame:
    """Per material and vendor with orders: the order count and the best other vendor of the material.

    Whoever the vendor is, the best other one is the material's best vendor or,
    for that vendor itself, the second best. So two vendors are kept per
    material, and vendors are never paired. Spark keeps the first two of a
    material in each task before the shuffle.
    """
    orders = star.order_columns("material_id", "vendor_id").where("material_id IS NOT NULL AND vendor_id IS NOT NULL")
    used = orders.groupBy("material_id", "vendor_id").agg(F.count("*").alias("orders"))
    vendors = star.vendors.select("vendor_id", F.lit(1).alias("known"), F.col("on_time_delivery_pct").alias("otd"), "risk_score")
    rated = used.join(vendors, "vendor_id", "left")
    known = rated.where("known = 1")
    best = Window.partitionBy("material_id").orderBy(F.col("otd").desc_nulls_last(), F.col("risk_score").asc_nulls_last(), "vendor_id")
    top = known.withColumn("place", F.row_number().over(best)).where("place <= 2").groupBy("material_id").agg(
        *(F.max(F.when(F.col("place") == i, F.struct("vendor_id", "otd"))).alias(name) for i, name in ((1, "first"), (2, "second"))))
    counts = known.groupBy("material_id").agg(F.count("*").alias("vendors"))
    other = F.when(F.col("first.vendor_id") == F.col("vendor_id"), F.col("second")).otherwise(F.col("first"))
    joined = rated.join(top, "material_id", "left").join(counts, "material_id", "left").withColumn("other", other)
    return joined.select(
        "material_id", "vendor_id", "orders", F.col("otd").alias("vendor_otd_pct"),
        (F.coalesce("vendors", F.lit(0)) - F.coalesce("known", F.lit(0))).cast("bigint").alias("alternatives"),
        F.col("other.vendor_id").alias("best_vendor_id"), F.col("other.otd").alias("best_vendor_otd_pct"))
