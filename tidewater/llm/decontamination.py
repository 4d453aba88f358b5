"""Documents that contain benchmark items, found by SimHash windows of the items' lengths.

A multi-index finds every item whose fingerprint is within the radius of a
window's: fingerprints have 16 blocks, and two that differ in at most 63 bits
differ in at most 3 bits of some block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.llm import words as W
from tidewater.llm.quality import free_name
from tidewater.llm.simhash import ball

#: Fingerprints have 256 bits in 16 blocks. At a similarity of 0.8 about 40 bits differ, and next to never more than this.
LANES, BLOCKS, BLOCK_FLIPS = 4, 16, 3
MAX_BITS = BLOCKS * (BLOCK_FLIPS + 1) - 1

#: An item is listed under its blocks with up to one flipped bit; a window looks them up with up to two.
LISTED, SOUGHT = (np.array(ball(16, flips), np.int64) for flips in (1, 2))

#: Windows that are fingerprinted and looked up at once.
WINDOWS_AT_ONCE = 512

#: Items handled in one pass over the documents; each pass sends them to every executor.
ITEMS_PER_PASS = 20_000


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and where each text's begin. Words are runs of letters and digits, in lower case."""
    words = W.split_words(pc.utf8_lower(pc.fill_null(texts, "")), W.ALPHANUMERIC)
    return W.word_hashes(words), words.first


def shingles(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word shingles of all texts, and where each text's begin; a shorter text has none."""
    counts = np.maximum(np.diff(first) - n + 1, 0)
    begin = np.concatenate(([0], np.cumsum(counts)))
    starts = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], counts)
    return W.window_hashes(hashes, starts, n), begin


def window_fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of size shingles, a row of LANES numbers each: a shingle weighs as often as it occurs."""
    lanes = np.stack([W.mixed(hashes + np.uint64(lane * W.BASE % 2**64)) for lane in range(LANES)], axis=1)
    bits = np.unpackbits(lanes.view(np.uint8), axis=1, bitorder="little")
    sums = np.concatenate((np.zeros((1, 64 * LANES), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))
    return np.packbits(2 * (sums[size:] - sums[:-size]) > size, axis=1, bitorder="little").view(np.uint64)


class BlockIndex:
    """Fingerprints by the values of their 16-bit blocks."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        keys = self._keys(prints, LISTED)
        order = np.argsort(keys, axis=None, kind="stable")
        self.keys, self.rows = keys.ravel()[order], (order // keys[0].size).astype(np.int32)
        held = np.zeros(BLOCKS << 16, bool)
        held[self.keys] = True
        self.held = np.packbits(held, bitorder="little")  # a bit per key, as most that are sought aren't there

    @staticmethod
    def _keys(prints: np.ndarray, flips: np.ndarray) -> np.ndarray:
        """Number and value of every block of each fingerprint, with each of the flips."""
        blocks = prints.view(np.uint16).astype(np.int64) | np.arange(BLOCKS) << 16
        return blocks[:, :, None] ^ flips

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of one of the given fingerprints and an indexed one that differ in at most MAX_BITS bits."""
        sought = self._keys(prints, SOUGHT).ravel()
        places = np.flatnonzero(self.held[sought >> 3] >> (sought & 7) & 1)
        low, high = (np.searchsorted(self.keys, sought[places], side=side) for side in ("left", "right"))
        counts = high - low
        at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        asked = np.repeat(places // (BLOCKS * len(SOUGHT)), counts)
        asked, row = np.divmod(np.unique(asked * len(self.prints) + self.rows[at]), len(self.prints))
        close = np.bitwise_count(prints[asked] ^ self.prints[row]).sum(axis=1) <= MAX_BITS
        return asked[close], row[close]


class Items:
    """The benchmark items of one pass: their shingles, the items of each size, and short items by their words."""

    def __init__(self, ids: list[int], texts: list[str | None], n: int):
        self.ids, self.n = ids, n
        words, first = hashed_words(pa.array(texts, pa.string()))
        hashes, begin = shingles(words, first, n)
        self.vocabulary = np.unique(hashes)
        self.hashes = np.split(hashes, begin[1:-1])
        self.sizes, self.indexes = {}, {}
        for size in np.unique(np.diff(begin)).tolist():
            if size:
                self.sizes[size] = np.flatnonzero(np.diff(begin) == size)
        self.short = {}
        for size in range(1, n):
            own = np.flatnonzero(np.diff(first) == size)
            if len(own):
                self.short[size] = own, W.window_hashes(words, first[own], size)

    def index(self, size: int) -> BlockIndex:
        """The index of all items of a size, built when a task first needs it."""
        if size not in self.indexes:
            self.indexes[size] = BlockIndex(np.concatenate([window_fingerprints(self.hashes[i], size) for i in self.sizes[size]]))
        return self.indexes[size]


def _similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: common weight over total weight of the shingles."""
    both = sum(min(weight, b[shingle]) for shingle, weight in a.items() if shingle in b)
    return both / (a.total() + b.total() - both)


def _matches(hashes: np.ndarray, items: Items, similarity: float) -> dict[int, tuple[float, int, int]]:
    """Items found in one text: the best similarity, its first word and the number of words.

    A text shorter than an item is one window. Only windows with enough
    shingles of the benchmark for the similarity are fingerprinted.
    """
    found: dict[int, tuple[float, int, int]] = {}
    hits = np.flatnonzero(np.isin(hashes, items.vocabulary))
    for size, numbers in items.sizes.items():
        length = min(size, len(hashes))
        # So many shingles must be common to reach the similarity, whatever the others are.
        least = similarity * (length + size) / (1 + similarity) - 1e-6
        if min(length, len(hits)) < least:
            continue
        known = np.searchsorted(hits, np.arange(length, len(hashes) + 1)) - np.searchsorted(hits, np.arange(len(hashes) - length + 1))
        starts = np.flatnonzero(known >= least)
        for run in np.split(starts, np.flatnonzero((np.diff(starts) > 1) | (np.arange(1, len(starts)) % WINDOWS_AT_ONCE == 0)) + 1) if len(starts) else ():
            windows, rows = items.index(size).near(window_fingerprints(hashes[run[0] : run[-1] + length], length))
            for start, item in zip(run[windows].tolist(), numbers[rows].tolist(), strict=True):
                score = _similarity(Counter(hashes[start : start + length].tolist()), Counter(items.hashes[item].tolist()))
                if score >= similarity and score > found.get(item, (0, 0, 0))[0]:
                    found[item] = (score, start, length + items.n - 1)
    return found


def _short_matches(words: np.ndarray, first: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """Number of the text, item, first word and number of words of each text's first copy of a short item."""
    for size, (numbers, own) in items.short.items():
        hashes, begin = shingles(words, first, size)
        places = np.flatnonzero(np.isin(hashes, own))
        if not len(places):
            continue
        text = np.searchsorted(begin, places, side="right") - 1
        _, once = np.unique(np.stack((text.astype(np.uint64), hashes[places])), axis=1, return_index=True)
        for at in once.tolist():
            for item in numbers[own == hashes[places[at]]].tolist():
                yield int(text[at]), item, int(places[at] - begin[text[at]]), size


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, whole or nearly so.

    documents: doc_id and text; benchmark: item_id and text; other columns are
    ignored. Windows as long as each item slide over every text; a text shorter
    than an item is one window. An index over blocks of the fingerprints finds
    the items within 63 of 256 bits of a window's SimHash, and they match if
    the weighted Jaccard similarity of their word shingles is ``similarity`` or
    more; of equally similar windows the first counts. An item with fewer words
    than a shingle matches where exactly its words stand. Case and punctuation
    don't count. Null or wordless texts and items match nothing; an item
    repeated under several ids gives a row for each, and a repeated document
    row repeats its matches.
    Returns doc_id, item_id, similarity, first_word and n_words of the best window.

    The benchmark is taken in passes of a fixed number of items, so what the
    driver and the executors hold doesn't grow with it.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, similarity double, first_word int, n_words int"
    out = documents.sparkSession.sql("SELECT 0L AS doc_id, 0L AS item_id, 0D AS similarity, 0 AS first_word, 0 AS n_words WHERE false")
    waiting = []

    def one_pass(rows: list) -> DataFrame:
        items = Items([r.item_id for r in rows], [r.text for r in rows], shingle_words)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in W.slices(batch):
                    ids, rows = part.column("doc_id").to_pylist(), []
                    words, first = hashed_words(part.column("text"))
                    hashes, begin = shingles(words, first, shingle_words)
                    touched = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(np.isin(hashes, items.vocabulary))))[begin]))
                    for i in touched.tolist():
                        for item, found in _matches(hashes[begin[i] : begin[i + 1]], items, similarity).items():
                            rows.append((ids[i], items.ids[item], *found))
                    for i, item, start, length in _short_matches(words, first, items):
                        rows.append((ids[i], items.ids[item], 1.0, start, length))
                    columns = list(zip(*rows, strict=True)) or [[]] * 5
                    types = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                        ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        return materialize(texts.mapInArrow(search, schema))

    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        waiting.append(row)
        if len(waiting) == ITEMS_PER_PASS:
            out, waiting = out.union(one_pass(waiting)), []
    return out.union(one_pass(waiting)) if waiting else out


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item; all columns stay."""
    owner = free_name(documents, "owner")
    leaks = benchmark_matches(documents, benchmark).select(F.col("doc_id").alias(owner)).distinct()
    return documents.join(leaks, F.col("doc_id") == F.col(owner), "left_anti")


def document_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark table, to keep them out of training."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
