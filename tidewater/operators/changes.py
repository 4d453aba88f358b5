"""Merge the shipment change feed into the shipment table.

Per shipment only the newest change (largest change_seq) counts; a DELETE
leaves a tombstone so an older change that arrives later can never bring the
shipment back, and each row remembers the last change_seq it applied, which
makes replaying a batch a no-op. Newest-per-key is a ``max_by`` aggregate,
combined map-side, so a shipment with many changes never gathers them in one
place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import read_current, write_version
from tidewater.sources.schemas import SHIPMENT_COLUMNS
from tidewater.sources.star import one_row_per_key

SHIPMENT_FIELDS = [c.strip().split(" ")[0] for c in SHIPMENT_COLUMNS.split(",")]
STATE_FIELDS = SHIPMENT_FIELDS + ["last_change_seq", "is_deleted"]


def initial_state(snapshot: DataFrame) -> DataFrame:
    """Shipment table state from a snapshot: no change applied, nothing deleted."""
    return one_row_per_key(snapshot.select(*SHIPMENT_FIELDS), "shipment_id").select(
        *SHIPMENT_FIELDS,
        F.lit(None).cast("bigint").alias("last_change_seq"),
        F.lit(False).alias("is_deleted"),
    )


def newest_changes(updates: DataFrame) -> DataFrame:
    """The change with the largest change_seq per shipment."""
    row = F.struct(*[F.col(c) for c in SHIPMENT_FIELDS if c != "shipment_id"], "change_type", "change_seq")
    return (
        updates.groupBy("shipment_id")
        .agg(F.max_by(row, F.col("change_seq")).alias("c"))
        .select("shipment_id", "c.*")
    )


def apply_changes(state: DataFrame, updates: DataFrame) -> DataFrame:
    """New state after ``updates``; a change older than the applied one is ignored."""
    return apply_newest(state, newest_changes(updates))


def apply_newest(state: DataFrame, newest: DataFrame) -> DataFrame:
    """New state from the newest change of each shipment."""
    ch = newest.alias("c")
    st = state.alias("t")
    j = st.join(ch, F.col("t.shipment_id") == F.col("c.shipment_id"), "full_outer")
    newer = F.col("c.change_seq").isNotNull() & (
        F.col("t.last_change_seq").isNull() | (F.col("c.change_seq") > F.col("t.last_change_seq"))
    )
    cols = []
    for c in SHIPMENT_FIELDS:
        if c == "shipment_id":
            cols.append(F.coalesce(F.col("t.shipment_id"), F.col("c.shipment_id")).alias(c))
        else:
            cols.append(F.when(newer, F.col(f"c.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    cols.append(F.when(newer, F.col("c.change_seq")).otherwise(F.col("t.last_change_seq")).alias("last_change_seq"))
    cols.append(
        F.when(newer, F.col("c.change_type") == "DELETE")
        .otherwise(F.coalesce(F.col("t.is_deleted"), F.lit(False)))
        .alias("is_deleted")
    )
    return j.select(*cols)


def current_shipments(state: DataFrame) -> DataFrame:
    """Live shipments of a state (tombstones removed), in the shipment columns."""
    return state.filter(~F.col("is_deleted")).select(*SHIPMENT_FIELDS)


def merge_into_table(spark, table_path: str, updates: DataFrame, snapshot: DataFrame | None = None, made_from: str | None = None) -> DataFrame:
    """Merge ``updates`` into the versioned shipment state at ``table_path``.

    The merged state is written as a new version of the table, so the merge
    never reads the files it writes, and a failed merge leaves the current
    version in place. A table without a version (or, with ``made_from``, one
    that was made from another snapshot) starts from ``snapshot``.
    """
    state = read_current(spark, table_path, made_from)
    if state is None and snapshot is None:
        raise ValueError(f"no committed version of the shipment table at {table_path}")
    state = initial_state(snapshot) if state is None else state
    return spark.read.parquet(write_version(apply_changes(state, updates), table_path, made_from))
