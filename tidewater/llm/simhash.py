"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Every text gets a 64-bit fingerprint: bit b is 1 if it is set in more than half
of the hashes of the text's word shingles. Texts whose fingerprints differ in
at most ``max_bits`` bits are linked, and linked texts form groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.config import materialize
from tidewater.llm import words as W
from tidewater.llm.components import components
from tidewater.llm.quality import free_name

SEED = 42

#: Halves of a fingerprint: name and lowest bit.
HALVES = (0, 32)


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """One unsigned fingerprint per text; a text without words gets 0."""
    joined, counts = [], []
    for text in W.plain_texts(texts):
        found = text.lower().split()
        counts.append(len(found))
        joined += found
    n = np.array(counts, dtype=np.int64)
    data = b" ".join(joined)
    ends = np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(ends)]
    first = np.concatenate(([0], np.cumsum(n)))
    shingles = np.maximum(n - shingle_words + 1, np.minimum(n, 1))
    begin = np.concatenate(([0], np.cumsum(shingles)))
    left = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], shingles)
    right = np.minimum(left + shingle_words, np.repeat(first[1:], shingles)) - 1
    spans = map(slice, starts[left].tolist(), ends[right].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(data.__getitem__, spans), repeat(SEED)), np.uint64, begin[-1])
    out = np.zeros(len(n), dtype=np.uint64)
    for i in np.flatnonzero(shingles):
        out[i] = majority_bits(hashes[begin[i] : begin[i + 1]])
    return out


def majority_bits(hashes: np.ndarray) -> np.uint64:
    """The bits that are set in more than half of the hashes."""
    # Up to 255 rows can be summed in single bytes, which is many times faster than in wide integers.
    some = (np.unpackbits(hashes[i : i + 255].view(np.uint8), bitorder="little").reshape(-1, 64) for i in range(0, len(hashes), 255))
    sums = sum(np.add.reduce(bits, axis=0, dtype=np.uint8).astype(np.int64) for bits in some)
    return np.packbits(2 * sums > len(hashes), bitorder="little").view(np.uint64)[0]


def with_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, size=W.SLICE_BYTES // 4):
                found = fingerprints(part.column("text"), shingle_words).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, fingerprint long")


def ball(bits: int, radius: int) -> list[int]:
    """All masks of the given width with at most radius set bits; none for a negative radius."""
    return [sum(1 << b for b in flips) for k in range(radius + 1) for flips in combinations(range(bits), k)]


def _entries(prints: DataFrame, radii: list[int]) -> DataFrame:
    """A row per point within the half's radius of each half: its key, and the flipped bits."""
    parts = []
    for low, radius in zip(HALVES, radii, strict=True):
        if radius >= 0:
            half = F.shiftrightunsigned("fp", low).bitwiseAND(0xFFFFFFFF)
            flips = F.explode(F.lit(ball(32, radius)).cast("array<bigint>"))
            parts.append(prints.select("fp", half.alias("half"), flips.alias("flip")).select(
                "fp", "flip", (F.col("half").bitwiseXOR(F.col("flip")) * 2 + int(low > 0)).alias("key")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def fingerprint_links(prints: DataFrame, max_bits: int, crowd: int = 2000) -> DataFrame:
    """Links (src, dst) that join all distinct fingerprints ``fp`` within max_bits of each other.

    Of two fingerprints within max_bits, one half differs in at most
    ceil((max_bits - 1) / 2) bits or the other in at most floor((max_bits - 1) / 2):
    otherwise they would differ in more than max_bits together. Each side
    lists the points around its half to part of that distance, so the two meet
    at a common point, and the full distance decides.

    Where more than ``crowd`` fingerprints share a half, comparing them in
    pairs would be quadratic. Those list the 64-bit points within half of
    max_bits instead. Fingerprints at one point are within max_bits of each
    other, so each is linked to the smallest only, and a point has few. (For an
    odd max_bits, pairs at exactly that distance meet at a point one bit
    further from one of them.)
    """
    apart = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    reach = [max_bits // 2, (max_bits + 1) // 2 - 1] if max_bits else [0, -1]
    table = _entries(prints, [r // 2 if r >= 0 else r for r in reach])
    halves = [F.shiftrightunsigned("fp", low).bitwiseAND(0xFFFFFFFF) * 2 + int(low > 0) for low in HALVES]
    crowded = (
        prints.select("fp", F.explode(F.array(*halves)).alias("half"))
        .groupBy("half").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("half")
    )
    dense = materialize(
        prints.select("fp", F.explode(F.array(*halves)).alias("half")).join(crowded, "half").select("fp").distinct()
    )
    sparse = prints if dense.isEmpty() else prints.join(dense, "fp", "left_anti")
    probes = _entries(sparse, [(r + 1) // 2 if r >= 0 else r for r in reach])
    near = (
        probes.withColumnRenamed("fp", "src").withColumnRenamed("flip", "flip_src")
        .join(table.withColumnRenamed("fp", "dst"), "key")
        # The same flip on both sides means equal halves, which also meet unflipped.
        .where((F.col("src") != F.col("dst")) & (F.col("flip_src").bitwiseAND(F.col("flip")) == 0) & (apart <= max_bits))
        .select("src", "dst")
    )
    if dense.isEmpty():
        return near
    masks = F.explode(F.lit([m - (m >> 63 << 64) for m in ball(64, (max_bits + 1) // 2)]).cast("array<bigint>"))
    at_point = dense.select("fp", masks.alias("flip")).withColumn("point", F.col("fp").bitwiseXOR(F.col("flip")))
    here = Window.partitionBy("point")
    if max_bits % 2:
        # Only points within max_bits // 2 of the smallest keep the distance in bounds.
        at_point = at_point.withColumn("close", F.bit_count("flip") <= max_bits // 2)
        first = F.min(F.when(F.col("close"), F.col("fp"))).over(here)
    else:
        first = F.min("fp").over(here)
    stars = at_point.select(F.col("fp").alias("src"), first.alias("dst")).where("src != dst")
    return near.union(stars)


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, max_bits: int = 3, crowd: int = 2000) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its group of near duplicates.

    documents: doc_id (unique) and text; other columns are ignored. Words are
    parted by ASCII white space and compared with A-Z in lower case. A text
    with fewer words than a shingle is one shingle; null and blank texts have
    fingerprint 0 and form groups like any other. Exact copies share a
    fingerprint, so they count once in the search for links.
    Returns doc_id, fingerprint (signed long), component_id.
    """
    prints = materialize(with_fingerprints(documents, shingle_words))
    distinct = materialize(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first")))
    first = distinct.select("fp", "first")
    links = (
        fingerprint_links(distinct.select("fp"), max_bits, crowd)
        .join(first.toDF("src", "a"), "src").join(first.toDF("dst", "b"), "dst").select("a", "b")
    )
    groups = components(links, "a", "b")
    of_print = (
        distinct.join(groups, distinct["first"] == groups["node"], "left")
        .select(F.col("fp").alias("fingerprint"), F.coalesce("component", "first").alias("component_id"))
    )
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: four-word shingles, at most four differing bits."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = near_duplicate_groups(documents, shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def without_near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The documents with the smallest doc_id of each group of near duplicates; all columns stay."""
    name = free_name(documents, "first")
    first = near_duplicate_groups(documents, shingle_words, max_bits).where("doc_id = component_id").select(F.col("doc_id").alias(name))
    return documents.join(first, F.col("doc_id") == F.col(name), "left_semi")
