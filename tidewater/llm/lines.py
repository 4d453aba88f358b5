"""Removal of lines that repeat or nearly repeat a line seen before, anywhere in the documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.llm import words as W
from tidewater.llm.components import joined_forests, unite
from tidewater.llm.packing import packed, part_count, unpacked
from tidewater.llm.quality import free_name

SHINGLE = 5
SIMILARITY = 0.8

#: A pair at a similarity of 0.8 shares none of 13 bands of 5 minima with a probability of 0.6 %, at 0.9 of 0.001 %.
BANDS, BAND_SIZE = 13, 5

#: Of each bin, the order in which the bins are asked for a minimum: itself first, then all others in an order of its own.
BIN_ORDER = np.argsort(np.random.default_rng(11).random((BANDS * BAND_SIZE,) * 2) - 2 * np.eye(BANDS * BAND_SIZE), axis=1)
BIN_VALUES = np.random.default_rng(12).integers(1, 2**63, BANDS * BAND_SIZE, dtype=np.uint64)

#: Of the 64 bits of two lines' sketches, 6 differ on average at a similarity of 0.8, and next to never more than this.
SKETCH_BITS = 20

#: Lines of a large bucket that are compared with as many others at a time, and columns of their shingle matrix.
BLOCK, SHINGLES_AT_ONCE = 1000, 4096

#: Rows of a group's similarity matrix that are turned into links at a time.
ROWS_AT_ONCE = 128

#: Lines are signed in slices of this many bytes, as signatures can take ten times the room of their lines.
SIGNED_BYTES = 1 << 17

#: Groups of bands or of lines per shuffle partition. A task holds one group at a time, with several copies while it sorts.
GROUPS_PER_PARTITION = 8

#: Largest number of line keys that is sent to every executor.
BROADCAST_KEYS = 2_000_000


def minhashes(lines: pa.Array) -> np.ndarray:
    """MinHash signatures by one permutation: each line's shingle hashes fall into bins, whose minima count.

    An empty bin takes the minimum of the first filled one in an order of its
    own. So one more shingle in a short line changes bins here and there, as
    under independent hash functions, and not a run of neighbours.
    Every line must have at least one shingle of SHINGLE bytes.
    """
    bins = len(BIN_ORDER)
    data, offsets = W.text_bytes(lines)
    values = W.BYTE_VALUES[data]
    rolling = np.zeros(len(values), np.uint64)
    for place in range(SHINGLE):
        rolling *= np.uint64(W.BASE)
        rolling[: len(values) - place] += values[place:]
    whole = np.ones(len(values), bool)
    for place in range(1, SHINGLE):
        whole[offsets[1:] - place] = False
    hashes = W.mixed(rolling[whole])
    counts = np.diff(offsets) - SHINGLE + 1
    line = np.repeat(np.arange(len(counts)), counts)
    bin_of = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    empty = np.uint64(1 << 32)
    least = np.full(len(counts) * bins, empty)
    np.minimum.at(least, line * bins + bin_of, hashes & np.uint64(0xFFFFFFFF))
    filled = least < empty
    open_bins, source = np.flatnonzero(~filled), np.arange(len(least))
    for turn in range(1, bins):
        if not len(open_bins):
            break
        asked = open_bins - open_bins % bins + BIN_ORDER[open_bins % bins, turn]
        source[open_bins] = asked
        open_bins = open_bins[~filled[asked]]
    return W.mixed(least[source].reshape(-1, bins) * np.uint64(W.BASE) + BIN_VALUES)


def bands(signatures: np.ndarray) -> np.ndarray:
    """One key per line and band."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signatures), BANDS))
    for part in range(BAND_SIZE):
        keys = W.mixed(keys * np.uint64(31) + signatures[:, part * BANDS : (part + 1) * BANDS])
    return keys


def sketches(signatures: np.ndarray) -> np.ndarray:
    """64 bits per line, one of each of the first minima: similar lines differ in few."""
    bits = (signatures[:, :64] & np.uint64(1)).astype(np.uint8)
    return np.packbits(bits, axis=1).view(np.uint64)[:, 0]


def _signed(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and sketches of the lines."""
    signatures = minhashes(lines)
    return bands(signatures), sketches(signatures)


def document_lines(documents: DataFrame) -> DataFrame:
    """doc_id, line_no, line in lower case without outer blanks, and its 64-bit key; blank lines are left out."""
    lines = documents.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    plain = lines.withColumn("line", F.lower(F.btrim("line", F.lit(" \t\r\x0b\x0c"))))
    return plain.where("line != ''").withColumn("key", F.xxhash64("line"))


def _near_another(sketch: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which entries have a close sketch in their bucket. ends: of each entry, where its bucket ends."""
    near = np.zeros(len(sketch), bool)
    left, step = np.arange(len(sketch)), 1
    while len(left := left[left + step < ends[left]]):
        close = left[np.bitwise_count(sketch[left] ^ sketch[left + step]) <= SKETCH_BITS]
        near[close] = near[close + step] = True
        step += 1
    return near


def _banded(lines: DataFrame) -> DataFrame:
    """A row per line and band it shares with a line that may be similar.

    bucket names the shared band; block and blocks part a large bucket.
    """
    parts = GROUPS_PER_PARTITION * part_count(lines.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first = np.unique(batch.column("key").to_numpy(), return_index=True)
            for piece in W.slices(batch.take(pa.array(first)), "line"):
                signed = [_signed(part.column("line")) for part in W.slices(piece, "line", SIGNED_BYTES)]
                found = np.concatenate([own for own, _ in signed]).ravel()
                yield packed((found % np.uint64(parts)).astype(np.int32), {
                    "band": (found >> np.uint64(32)).astype(np.uint32),
                    "keys": np.repeat(piece.column("key").to_numpy(), BANDS),
                    "sketch": np.repeat(np.concatenate([own for _, own in signed]), BANDS),
                })

    def shared(rows: pa.Table) -> pa.Table:
        band, keys, sketch = (unpacked(rows, c, dtype) for c, dtype in (("band", np.uint32), ("keys", np.int64), ("sketch", np.uint64)))
        order = np.lexsort((keys, band))
        band, keys, sketch = band[order], keys[order], sketch[order]
        new = np.concatenate(([True], (band[1:] != band[:-1]) | (keys[1:] != keys[:-1])))
        band, keys, sketch = band[new], keys[new], sketch[new]
        near = _near_another(sketch, np.searchsorted(band, band, side="right"))
        band, keys = band[near], keys[near]
        _, head, sizes = np.unique(band, return_index=True, return_counts=True)
        return pa.table({
            "bucket": band.astype(np.int64) + (rows.column("part")[0].as_py() << 32), "key": keys,
            "block": ((np.arange(len(band)) - np.repeat(head, sizes)) // BLOCK).astype(np.int32),
            "blocks": np.repeat((sizes - 1) // BLOCK + 1, sizes).astype(np.int32)})

    # A shorter line is one shingle of its own and similar to no other line.
    packed_rows = lines.where(F.length("line") >= SHINGLE).select("key", "line").mapInArrow(rows, "part int, band binary, keys binary, sketch binary")
    return packed_rows.groupBy("part").applyInArrow(shared, "bucket long, key long, block int, blocks int")


def _shingle_sets(lines: pa.Array) -> list[np.ndarray]:
    """Hashes of the different shingles of each line of SHINGLE characters or more."""
    data, offsets = W.text_bytes(lines)
    place = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(place, offsets)
    counts = np.diff(first) - SHINGLE + 1
    starts = np.repeat(first[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    hashes = W.span_hashes(W.BYTE_VALUES[data], place[starts], np.append(place, len(data))[starts + SHINGLE])
    return [np.unique(own) for own in np.split(hashes, np.cumsum(counts)[:-1])]


def _all_links(rows: pa.Table) -> pa.Table:
    """Links (node, root) that join the similar lines of each group; most have two or three lines, so many groups are read together."""
    group, keys = rows.column("group").to_numpy(), rows.column("key").to_numpy()
    lines = pa.concat_arrays(rows.column("line").cast(pa.large_string()).chunks)
    order = np.argsort(group, kind="stable")
    heads = np.flatnonzero(np.concatenate(([True], np.diff(group[order]) != 0)))
    size = np.cumsum(pc.binary_length(lines).to_numpy()[order])[heads] // W.SLICE_BYTES
    found = []
    for own in np.split(np.arange(len(heads)), np.flatnonzero(np.diff(size)) + 1):
        first, end = heads[own[0]], heads[own[-1] + 1] if own[-1] + 1 < len(heads) else len(order)
        here = order[first:end]
        different, once, number = np.unique(keys[here], return_index=True, return_inverse=True)
        sets = _shingle_sets(lines.take(pa.array(here[once])))
        found += [_links(different[ids], [sets[i] for i in ids.tolist()]) for ids in np.split(number, heads[own[1:]] - first)]
    node, root = unite(*(np.concatenate(ends) for ends in zip(*found, strict=True)))
    return pa.table({"node": node, "root": root})


def _links(keys: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all lines with a Jaccard similarity of SIMILARITY or more."""
    sizes = np.array([len(s) for s in sets])
    _, number, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses > 1
    line, number = np.repeat(np.arange(len(sets)), sizes)[common[number]], (np.cumsum(common) - 1)[number[common[number]]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, common.sum(), SHINGLES_AT_ONCE):
        has = np.zeros((len(sets), min(SHINGLES_AT_ONCE, common.sum() - low)), np.float32)
        here = (number >= low) & (number < low + SHINGLES_AT_ONCE)
        has[line[here], number[here] - low] = 1
        both += has @ has.T
    # United by some rows at a time, as near copies of one line give a link per pair.
    found = []
    for first in range(0, len(sets), ROWS_AT_ONCE):
        shared = both[first : first + ROWS_AT_ONCE]
        # Whole numbers, so that a similarity of exactly 0.8 counts.
        alike = 100 * shared >= round(100 * SIMILARITY) * (sizes[first : first + ROWS_AT_ONCE, None] + sizes - shared)
        a, b = np.nonzero(np.triu(alike, first + 1))
        found.append(unite(keys[a + first], keys[b]))
    return found[0] if len(found) == 1 else unite(*(np.concatenate(ends) for ends in zip(*found, strict=True)))


def similar_lines(lines: DataFrame) -> DataFrame:
    """Every line key that is similar to another, with the component it belongs to (columns node, component).

    Lines that share a band are candidates, unless their sketches tell them
    apart. The lines of a bucket are compared together, as a product of their
    shingle matrix, and give at most one link per line. Buckets with the same
    lines are compared once, and large ones in pairs of blocks.
    """
    shared = materialize(_banded(lines))
    alike = shared.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"), F.bit_xor("key").alias("mix"),
        F.bit_xor(F.xxhash64("key")).alias("mixed"))
    chosen = alike.groupBy("n", "low", "high", "mix", "mixed").agg(F.min("bucket").alias("bucket")).select("bucket")
    shared = materialize(shared.join(chosen, "bucket", "left_semi"))
    keys = materialize(shared.select("key").distinct())
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    texts = lines.select("key", "line").join(keys, "key", "left_semi").dropDuplicates(["key"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    groups = shared.withColumn("other", other).select(
        "key", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("group"))
    part = F.pmod("group", F.lit(GROUPS_PER_PARTITION * part_count(lines.sparkSession))).alias("part")
    return joined_forests(groups.join(texts, "key").groupBy(part).applyInArrow(_all_links, "node long, root long"))


def line_classes(documents: DataFrame) -> DataFrame:
    """Every line that isn't blank, with the first line of its class of similar lines.

    documents: doc_id (unique) and text; other columns are ignored. Lines are
    compared in lower case without outer blanks; two are alike if the sets of
    their five-character shingles have a Jaccard similarity of 0.8 or more (a
    shorter line is one shingle). Classes are the connected components. Blank
    lines and null texts give no rows.
    Returns doc_id, line_no (from 0), first_doc_id, first_line_no: the class's
    smallest document id and line number, which name the class and the one
    line to keep.
    """
    lines = document_lines(documents)
    groups = similar_lines(lines)
    places = materialize(lines.select("doc_id", "line_no", "key"))
    first = places.groupBy("key").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    first = materialize(first.join(groups, first["key"] == groups["node"], "left").select(
        "key", "first", F.coalesce("component", "key").alias("component")))
    of_class = first.groupBy("component").agg(F.min("first").alias("kept"))
    kept = first.join(of_class, "component").select("key", "kept")
    return places.join(kept, "key").select(
        "doc_id", "line_no", F.col("kept.doc_id").alias("first_doc_id"), F.col("kept.line_no").alias("first_line_no"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with one line kept of each class of similar lines; all columns and blank lines stay."""
    repeated = line_classes(documents).where("doc_id != first_doc_id OR line_no != first_line_no")
    gone, owner = free_name(documents, "gone"), free_name(documents, "owner")
    per_document = repeated.groupBy(F.col("doc_id").alias(owner)).agg(F.collect_list("line_no").alias(gone))

    @F.arrow_udf("string")
    def left(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for text, numbers in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
            if text is not None and numbers:
                numbers = set(numbers)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in numbers)
            out.append(text)
        return pa.array(out, pa.string())

    joined = documents.join(per_document, F.col("doc_id") == F.col(owner), "left")
    return joined.select(*(left("text", gone).alias(c) if c == "text" else F.col(c) for c in documents.columns))


def document_line_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every line of the documents table, and whether the line is the one to keep."""
    classes = line_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return classes.withColumn("kept", F.expr("doc_id = first_doc_id AND line_no = first_line_no"))
