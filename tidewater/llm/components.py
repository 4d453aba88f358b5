"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import materialize


def unite(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union-find over the links a-b: each node that isn't a root, and its root, the smallest node joined to it."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, root = unite(*(c.to_numpy() for c in batch.columns))
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], ["node", "root"])


def components(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Every linked node with the smallest node it can reach (columns node, component).

    A distributed union-find on long ids. Each task first unites its own links,
    which leaves at most one link per node. Rounds of two steps then hang all
    larger neighbours of a node, and after that its smaller ones, under the
    smallest, until nothing moves; the rounds grow with the logarithm of the
    longest chain. Minima are summed up before the shuffle, so a node with many
    links is no single task's work, and each round's links are checkpointed.
    """
    return joined_forests(links.select(F.col(src).cast("long").alias("a"), F.col(dst).cast("long").alias("b"))
                          .mapInArrow(_united, "node long, root long"))


def joined_forests(links: DataFrame) -> DataFrame:
    """:func:`components` of links (columns node, root) that each task has united already."""
    forest = materialize(links.distinct())
    while not _settled(forest):
        both = forest.union(forest.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        hung = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        low = hung.groupBy("node").agg(F.min("root").alias("low"))
        moved = hung.join(low, "node").select(F.explode(F.array(
            F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("link"))
        forest = materialize(moved.select("link.*").where("node != root").distinct())
    return forest.select("node", F.col("root").alias("component"))


def _settled(forest: DataFrame) -> bool:
    """Whether each node hangs under one root, and no root under another."""
    ends = forest.select(F.explode(F.array(
        F.struct(F.col("node").alias("end"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
        F.struct(F.col("root").alias("end"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))).alias("e")).select("e.*")
    uses = ends.groupBy("end").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return uses.where("hangs > 1 OR hangs = 1 AND holds = 1").isEmpty()
