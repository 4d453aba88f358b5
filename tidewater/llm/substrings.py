"""Removal of long passages that an earlier document already has, by hashes of all word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.packing import packed, part_count, unpacked
from tidewater.llm.quality import covered

def _windows(words: W.Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all windows of n words."""
    starts = W.window_starts(words, n)
    return starts, W.window_hashes(W.word_hashes(words), starts, n)


def _packed_windows(documents: DataFrame, n: int, parts: int) -> DataFrame:
    """Hashes of all windows of n words and their documents, dealt out by hash and packed."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.slices(batch):
                words = W.split_words(piece.column("text"))
                starts, hashes = _windows(words, n)
                ids = piece.column("doc_id").to_numpy(zero_copy_only=False)[words.text_of()[starts]]
                yield packed((hashes % np.uint64(parts)).astype(np.int32), {"hashes": hashes, "ids": ids.astype(np.int64)})

    return documents.mapInArrow(rows, "part int, hashes binary, ids binary")


def _repeated(windows: DataFrame, parts: int) -> DataFrame:
    """Of every document, the hashes of windows that a document with a smaller id has too (owner, hashes)."""

    def later(rows: pa.Table) -> pa.Table:
        hashes, ids = unpacked(rows, "hashes", np.uint64), unpacked(rows, "ids", np.int64)
        order = np.argsort(hashes)
        head = np.flatnonzero(np.concatenate(([True], np.diff(hashes[order]) != 0)))
        first = np.repeat(np.minimum.reduceat(ids[order], head), np.diff([*head, len(order)]))
        found = order[ids[order] > first]
        found = found[np.argsort(ids[found], kind="stable")]
        return pa.Table.from_batches([packed((ids[found] % parts).astype(np.int32), {"hashes": hashes[found], "ids": ids[found]})])

    def by_document(rows: pa.Table) -> pa.Table:
        hashes, ids = unpacked(rows, "hashes", np.uint64), unpacked(rows, "ids", np.int64)
        order = np.argsort(ids, kind="stable")
        owners, cuts = np.unique(ids[order], return_index=True)
        spans = zip(cuts, [*cuts[1:], len(order)], strict=True)
        return pa.table({"owner": owners, "hashes": pa.array([hashes[order[a:b]].tobytes() for a, b in spans], pa.binary())})

    packed_rows = "part int, hashes binary, ids binary"
    return windows.groupBy("part").applyInArrow(later, packed_rows).groupBy("part").applyInArrow(by_document, "owner long, hashes binary")


def _without(text: Column, repeats: Column, n: int) -> Column:
    """Struct of the words left, joined by a blank, the number of words, the number removed and the removed spans."""

    @F.arrow_udf("text string, n_words long, n_removed long, spans array<struct<first: int, last: int>>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        out = []
        for piece in W.slices(pa.RecordBatch.from_arrays([texts, repeated], ["text", "hashes"])):
            for one, text, found in zip(range(piece.num_rows), W.plain_texts(piece.column(0)), piece.column(1), strict=True):
                kept = text.split()
                size, spans = len(kept), []
                if found.is_valid:
                    starts, hashes = _windows(W.split_words(piece.column(0)[one : one + 1]), n)
                    gone = covered(starts[np.isin(hashes, np.frombuffer(found.as_py(), np.uint64))], n, size)
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
                    spans = [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()]
                    kept = [w for w, g in zip(kept, gone.tolist(), strict=True) if not g]
                out.append({"text": b" ".join(kept).decode(), "n_words": size, "n_removed": size - len(kept), "spans": spans})
        return pa.array(out, pa.struct([
            ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
            ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))]))

    return cut(text, repeats)


def without_repeats(documents: DataFrame, window_words: int = 50) -> DataFrame:
    """Documents without the passages of window_words words or more that a document with a smaller doc_id has too.

    documents: doc_id (unique) and text; other columns are ignored. Every
    window of window_words consecutive words is hashed, and the hashes of all
    documents are grouped in Spark. A word goes if any window over it also
    starts in a document with a smaller doc_id; overlapping windows merge into
    maximal spans. Windows are judged on the texts as given. A null text has no
    words; texts shorter than a window stay whole.
    Returns doc_id, text (the words left, joined by one blank), n_words,
    n_removed and the removed spans by first and last word.

    A task packs its windows into one row per part, so the shuffle carries
    arrays rather than a row per window. A frequent passage takes 16 bytes per
    occurrence in its part, which is sorted and never expanded to pairs. Hashes
    have 64 bits.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    parts = part_count(documents.sparkSession)
    repeats = _repeated(_packed_windows(texts, window_words, parts), parts)
    joined = texts.join(repeats, texts["doc_id"] == repeats["owner"], "left")
    return joined.select("doc_id", _without(F.col("text"), F.col("hashes"), window_words).alias("left")).select("doc_id", "left.*")


def document_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat a passage of 50 words of an earlier document, and a digest of what is left."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeats(documents, 50).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
