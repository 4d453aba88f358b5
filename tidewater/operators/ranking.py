"""Global rank without a single-partition window.

A window with no PARTITION BY moves every row into one task. Here the rows
are range-partitioned on the sort key instead (equal keys always land in the
same partition), ranked inside each partition, and shifted by the number of
rows in all earlier partitions; only the per-partition counts, one row per
partition, are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import materialize


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``rank()`` over ``order`` for the whole DataFrame (ties share a rank)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    # Fix partition membership once, so both branches below see the same split.
    ranged = materialize(ranged)
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.rank().over(Window.partitionBy("_pid").orderBy(*order))
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (local + F.coalesce(F.col("_off"), F.lit(0))).cast("bigint"))
        .drop("_pid", "_off")
    )
