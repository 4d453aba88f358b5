"""Every state that each shipment has had, with the changes between which it was valid.

A history row is opened by the snapshot or by a change and closed by the
shipment's next change. Deletions are rows too, hidden from readers: only so
can a change that arrives late still find its place among all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.changes import SHIPMENT_FIELDS
from tidewater.sources.star import one_row_per_key

HISTORY_COLUMNS = (*SHIPMENT_FIELDS, "version", "valid_from_seq", "valid_to_seq")


def _with_intervals(rows: DataFrame) -> DataFrame:
    """Number each shipment's states and end each one where the next begins."""
    ordered = Window.partitionBy("shipment_id").orderBy(F.col("valid_from_seq").asc_nulls_first())
    return rows.select(
        *SHIPMENT_FIELDS, F.sum(F.when(F.col("is_deleted"), 0).otherwise(1)).over(ordered).cast("int").alias("version"),
        "valid_from_seq", F.lead("valid_from_seq").over(ordered).alias("valid_to_seq"), "is_deleted")


def initial_history(snapshot: DataFrame) -> DataFrame:
    """The history that a snapshot alone gives: one lasting state per shipment."""
    no_change = F.lit(None).cast("bigint")
    return one_row_per_key(snapshot.select(*SHIPMENT_FIELDS), "shipment_id").select(
        "*", F.lit(1).alias("version"), no_change.alias("valid_from_seq"), no_change.alias("valid_to_seq"), F.lit(False).alias("is_deleted"))


def with_changes(history: DataFrame, updates: DataFrame) -> DataFrame:
    """The history after more changes, whatever their order; changes that it holds already alter nothing.

    Only shipments with changes are sorted again. The others pass through, and
    no row is shuffled if the changed ids are few enough to be broadcast.
    """
    changes = updates.dropDuplicates(["change_seq"]).select(
        *SHIPMENT_FIELDS, F.col("change_seq").alias("valid_from_seq"), (F.col("change_type") == "DELETE").alias("is_deleted"))
    changed = changes.select("shipment_id").distinct()
    held = history.join(changed, "shipment_id", "left_semi").select(*changes.columns)
    again = held.where("valid_from_seq IS NOT NULL").select("shipment_id", "valid_from_seq")
    new = changes.join(again, ["shipment_id", "valid_from_seq"], "left_anti").select(*changes.columns)
    return _with_intervals(held.unionByName(new)).unionByName(
        history.join(changed, "shipment_id", "left_anti").select(*HISTORY_COLUMNS, "is_deleted"))


def states(history: DataFrame) -> DataFrame:
    """The history as readers see it, without deletions."""
    return history.where("NOT is_deleted").select(*HISTORY_COLUMNS)


def shipments_as_of(history: DataFrame, change_seq: int) -> DataFrame:
    """The shipments as they were after all changes up to ``change_seq``."""
    begun = F.col("valid_from_seq").isNull() | (F.col("valid_from_seq") <= change_seq)
    return history.where(begun & (F.col("valid_to_seq").isNull() | (F.col("valid_to_seq") > change_seq))).select(*SHIPMENT_FIELDS)
