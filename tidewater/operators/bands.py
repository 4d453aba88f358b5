"""Distribution bands: mean and 5th / 95th percentiles per group of keys.

``band`` and ``band_approx`` work over any DataFrame and keys (per carrier,
vendor, lane, ...); the route delay bands are the standard use. The exact
form uses Spark's ``percentile`` (linear interpolation between order
statistics), which keeps a value-to-count map per group and combines it
map-side; for day counts the map stays small however many rows a group has,
the approximate form counts rows per value and picks recorded values, without
a map per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.star import Star

LOW_Q = 0.05
HIGH_Q = 0.95


def band(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Per group of ``keys``: count and mean of ``column`` with its exact 5th and 95th percentiles.

    NULL keys form their own group; NULL values are left out of every figure.
    """
    x = F.col(column).cast("double")
    return df.groupBy(*keys).agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.percentile(x, F.lit(LOW_Q)).alias("p5"),
        F.percentile(x, F.lit(HIGH_Q)).alias("p95"),
    )


def band_approx(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """As :func:`band`, but each percentile is the value of the group that is nearest to it by rank.

    Rows are counted per value first, so only one row per group and value is
    shuffled and ordered.
    """
    per_value = df.groupBy(*keys, F.col(column).cast("double").alias("_x")).agg(F.count(column).alias("_n"))
    group = Window.partitionBy(*keys)
    ranked = per_value.withColumns({
        "_all": F.sum("_n").over(group),
        "_upto": F.sum("_n").over(group.orderBy(F.col("_x").asc_nulls_last())),
    })

    def at(q: float) -> Column:
        return F.min(F.when(F.col("_upto") > F.round(F.lit(q) * (F.col("_all") - 1)), F.col("_x")))

    return ranked.groupBy(*keys).agg(
        F.sum("_n").alias("n"), F.try_divide(F.sum(F.col("_x") * F.col("_n")), F.sum("_n")).alias("mean"),
        at(LOW_Q).alias("p5"), at(HIGH_Q).alias("p95"))


def exact_percentiles(df: DataFrame, keys: list[str], column: str, shares: dict[str, float], width: float = 1.0) -> DataFrame:
    """Percentiles by linear interpolation, per group of ``keys``, for values of any number and fineness.

    ``percentile`` keeps a map of a group's values in one task. Here the rows
    are counted in bins of ``width`` first, which tells the bins that hold the
    wanted ranks; only their values are then counted one by one. NULL values
    are left out, and keys must not be NULL.
    """
    values = df.select(*keys, F.col(column).cast("double").alias("_x")).where("_x IS NOT NULL").withColumn("_bin", F.floor(F.col("_x") / width))
    group, bin_ = Window.partitionBy(*keys), Window.partitionBy(*keys, "_bin")
    binned = values.groupBy(*keys, "_bin").agg(F.count("*").alias("_n")).withColumns({
        "_upto": F.sum("_n").over(group.orderBy("_bin")), "_last": F.sum("_n").over(group) - 1})
    ranks = F.array(*(
        F.struct(F.lit(name).alias("name"), part.cast("long").alias("rank"), (F.col("_last") * F.lit(q)).alias("place"))
        for name, q in shares.items() for part in (F.floor(F.col("_last") * F.lit(q)), F.ceil(F.col("_last") * F.lit(q)))))
    wanted = binned.select("*", F.explode(F.array_distinct(ranks)).alias("_w")).where(
        "_w.rank < _upto AND _w.rank >= _upto - _n").select(*keys, "_bin", (F.col("_upto") - F.col("_n")).alias("_before"), "_w")
    bins = wanted.select(*keys, "_bin").distinct()
    counted = values.join(bins, [*keys, "_bin"], "left_semi").groupBy(*keys, "_bin", "_x").agg(F.count("*").alias("_n"))
    counted = counted.withColumn("_within", F.sum("_n").over(bin_.orderBy("_x")))
    found = counted.join(wanted, [*keys, "_bin"]).where(
        "_w.rank < _before + _within AND _w.rank >= _before + _within - _n").select(*keys, "_x", "_w.*")
    weight = F.when(F.col("rank") == F.col("place"), 1.0).otherwise(1.0 - F.abs(F.col("rank") - F.col("place")))
    return found.groupBy(*keys).agg(*(F.sum(F.when(F.col("name") == name, F.col("_x") * weight)).alias(name) for name in shares))


def delay_band(star: Star, key: str = "route_id", column: str = "delay_days") -> DataFrame:
    return band(star.shipment_columns(key, column), [key], column)


def delay_band_approx(star: Star, key: str = "route_id", column: str = "delay_days") -> DataFrame:
    """Band whose percentiles are recorded delays, not values between them."""
    return band_approx(star.shipment_columns(key, column), [key], column)
