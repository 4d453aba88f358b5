"""Drift of scored shipments against the rows the delay models were trained on.

Per calendar month of ship date (order date when not yet shipped; rows with
neither form one NULL month): the rows,
the mean of every model input and its shift from the training rows (the
difference of means in training standard deviations), the mean delay
probability and the population stability index of the probability over ten
fixed bins against the training rows. Large shifts or a large index say the
saved models see data unlike their training rows and need retraining.

Training statistics are one-row scalar subqueries; the per-month figures are
keyed aggregates that combine map-side, so a month holding a large share of
all shipments is never gathered in one task. The month-by-bin grid has ten
rows per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.operators.features import MODEL_INPUTS

PSI_BINS = 10
# Share used for a bin with no rows, so the index stays finite.
PSI_FLOOR = 1e-4

DRIFT_COLUMNS = (
    "month", "rows", "mean_probability", "probability_psi", "max_abs_shift",
    *(f"{c}_mean" for c in MODEL_INPUTS), *(f"{c}_shift" for c in MODEL_INPUTS),
)


def probability_bin(probability: Column) -> Column:
    """Bin 0..9 of a probability in [0, 1]; 1.0 falls in the last bin."""
    return F.least(F.floor(probability * PSI_BINS), F.lit(PSI_BINS - 1)).cast("int")


def drift_by_month(scored: DataFrame, train_filter: Column | None = None) -> DataFrame:
    """Drift per month of the rows of ``scored``.

    ``scored`` carries the model inputs, ``probability``, ``ship_date``,
    ``order_date`` and ``split``; ``train_filter`` picks the reference rows
    (default: split is train).
    """
    is_train = F.col("split") == "train" if train_filter is None else train_filter
    # Five aggregates follow; the rows are scored once for all of them.
    rows = materialize(scored.select(
        F.trunc(F.coalesce(F.col("ship_date"), F.col("order_date")), "month").alias("month"),
        is_train.alias("_train"),
        probability_bin(F.col("probability")).alias("bin"),
        "probability",
        *MODEL_INPUTS,
    ))
    train = rows.filter("_train")
    ref = train.select(
        F.struct(
            F.count("*").alias("n"),
            *[F.avg(c).alias(f"{c}_mean") for c in MODEL_INPUTS],
            *[F.stddev_samp(c).alias(f"{c}_std") for c in MODEL_INPUTS],
        )
    ).scalar()

    per_month = rows.groupBy("month").agg(
        F.count("*").alias("rows"),
        F.avg("probability").alias("mean_probability"),
        *[F.avg(c).alias(f"{c}_mean") for c in MODEL_INPUTS],
    ).withColumn("_ref", ref)
    shifts = {
        f"{c}_shift": F.try_divide(F.col(f"{c}_mean") - F.col(f"_ref.{c}_mean"), F.col(f"_ref.{c}_std"))
        for c in MODEL_INPUTS
    }
    per_month = per_month.withColumns(shifts).withColumn(
        "max_abs_shift", F.greatest(*[F.abs(F.col(n)) for n in shifts])
    )

    train_bins = train.groupBy("bin").agg(F.count("*").alias("train_n"))
    month_bins = rows.groupBy("month", "bin").agg(F.count("*").alias("month_n"))
    # Every month gets all ten bins, so empty bins count in the index too.
    grid = per_month.select(
        "month", "rows", F.col("_ref.n").alias("train_rows"),
        F.explode(F.sequence(F.lit(0), F.lit(PSI_BINS - 1))).alias("bin"),
    )
    # Rows without any date form one NULL month; month keys match null-safely.
    mb = month_bins.alias("mb")
    # The training side has at most PSI_BINS rows.
    shares = (
        grid.alias("g")
        .join(mb, F.col("g.month").eqNullSafe(F.col("mb.month")) & (F.col("g.bin") == F.col("mb.bin")), "left")
        .join(F.broadcast(train_bins).alias("tb"), F.col("g.bin") == F.col("tb.bin"), "left")
        .select(
            F.col("g.month").alias("month"),
            F.greatest(F.coalesce(F.col("month_n"), F.lit(0)) / F.col("rows"), F.lit(PSI_FLOOR)).alias("a"),
            F.greatest(F.coalesce(F.col("train_n"), F.lit(0)) / F.col("train_rows"), F.lit(PSI_FLOOR)).alias("e"),
        )
    )
    psi = shares.groupBy("month").agg(
        F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("probability_psi")
    ).withColumnRenamed("month", "_m")
    out = per_month.join(psi, per_month["month"].eqNullSafe(psi["_m"]), "left")
    return out.select(*DRIFT_COLUMNS)
