"""Shuffle of very many small entries as arrays, one row per task slice and part instead of one per entry."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Parts per shuffle partition.
PARTS = 1


def part_count(spark: SparkSession) -> int:
    return PARTS * int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A row per part that has entries: its number, and the bytes of each column's entries."""
    order = np.argsort(part, kind="stable")
    found, cuts = np.unique(part[order], return_index=True)
    spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(order)], strict=True)) if len(order) else []
    data = {name: values[order] for name, values in columns.items()}
    arrays = [pa.array([values[a:b].tobytes() for a, b in spans], pa.binary()) for values in data.values()]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *arrays], ["part", *columns])


def unpacked(rows: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column(column).to_pylist()), dtype)
