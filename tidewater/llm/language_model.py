"""Perplexity scores of texts by a class-based bigram model, learnt from the documents themselves.

Words are put into classes by exchange clustering; a text's probability is the
product of class transitions and of each word's share of its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.llm import words as W
from tidewater.llm.packing import packed, part_count, unpacked

#: Frequent words that are clustered one by one. Others are clustered by their ending.
WORDS, ENDINGS = 1500, 541
EDGE = WORDS + ENDINGS
CLASSES = 64

#: Most frequent words whose counts are sent to every executor; the others' are joined.
SENT_WORDS = 250_000

#: Added to every count.
SMOOTHING = 0.1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Units:
    """Frequent words by hash, in order, with the unit each is clustered as."""

    hashes: np.ndarray
    units: np.ndarray

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at, known = lookup(self.hashes, hashes)
        return np.where(known, self.units[at], WORDS + endings)


def lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys in an ordered table that isn't empty, and whether they are there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every word, with A-Z in lower case, and the first word of each text."""
    words = W.split_words(texts)
    words = words._replace(data=LOWER[words.data])
    last = words.data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0)
    return W.word_hashes(words), (last * 256 + before) % ENDINGS, words.first


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each different key, in order, and the sum of its counts."""
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    every = every[order]
    head = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1])))[: len(every)]
    return every[head], np.add.reduceat(np.concatenate(counts)[order], head) if len(head) else np.zeros(0, np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """part, word (hash), ending and count n of every different word."""
    parts = part_count(texts.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for piece in W.slices(batch):
                hashes, endings, _ = read_words(piece.column("text"))
                words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                found.append((words, counts, endings[first]))
            if found:
                words, counts = summed([f[0] for f in found], [f[1] for f in found])
                _, first = np.unique(np.concatenate([f[0] for f in found]), return_index=True)
                endings = np.concatenate([f[2] for f in found])[first]
                yield packed((words % np.uint64(parts)).astype(np.int32), {
                    "words": words, "counts": counts.astype(np.int64), "endings": endings.astype(np.int16)})

    def total(rows: pa.Table) -> pa.Table:
        words, endings = unpacked(rows, "words", np.uint64), unpacked(rows, "endings", np.int16)
        different, counts = summed([words], [unpacked(rows, "counts", np.int64)])
        _, first = np.unique(words, return_index=True)
        part = np.full(len(different), rows.column("part")[0].as_py(), np.int32)
        return pa.table({"part": part, "word": different.view(np.int64), "ending": endings[first].astype(np.int32), "n": counts})

    packed_rows = texts.mapInArrow(rows, "part int, words binary, counts binary, endings binary")
    return packed_rows.groupBy("part").applyInArrow(total, "part int, word long, ending int, n long")


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The words above the lowest count that leaves at most ``most`` of them."""
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).count().collect()
    taken, least = 0, float("inf")
    for row in sorted(levels, key=lambda r: -r["level"]):
        taken += row["count"]
        if taken > most:
            break
        least = row["level"]
    return counts.where(level >= F.lit(least))


def unit_pairs(texts: DataFrame, units: Units) -> np.ndarray:
    """How often one unit follows another, over all texts; the edge comes before and after each text."""
    side = EDGE + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for piece in W.slices(batch):
                hashes, endings, first = read_words(piece.column("text"))
                before, after, _ = steps(units.of(hashes, endings), first, EDGE)
                found.append(np.unique(before * side + after, return_counts=True))
            if found:
                pairs, counts = summed([f[0] for f in found], [f[1] for f in found])
                yield packed(pairs // side % 64, {"pairs": pairs, "counts": counts})

    def total(rows: pa.Table) -> pa.Table:
        pairs, counts = summed([unpacked(rows, "pairs", np.int64)], [unpacked(rows, "counts", np.int64)])
        return pa.table({"pair": pairs, "n": counts})

    found = texts.mapInArrow(rows, "part int, pairs binary, counts binary").groupBy("part").applyInArrow(total, "pair long, n long").toArrow()
    matrix = np.zeros(side * side)
    matrix[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return matrix.reshape(side, side)


def steps(units: np.ndarray, first: np.ndarray, edge: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all steps from unit to unit: where from, where to, and in which text. A text starts and ends at the edge."""
    ends = first[1:] + np.arange(1, len(first))
    path = np.full(len(units) + len(first), edge, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    path[np.arange(len(units)) + text + 1] = units
    return path[:-1], path[1:], np.searchsorted(ends, np.arange(1, len(path)))


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 6) -> np.ndarray:
    """Class of each unit, by moving one unit at a time to the class that makes the pairs most likely.

    The last unit, the edge, keeps a class of its own, the last one.
    """

    def h(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    n = len(pairs)
    weight = pairs.sum(axis=0)
    of = np.zeros(n, np.int64)
    of[np.argsort(-weight[:-1], kind="stable")] = np.arange(n - 1) % (classes - 1)
    of[-1] = classes - 1
    member = np.eye(classes)[of]
    after, before = pairs @ member, pairs.T @ member
    table, totals = member.T @ after, member.T @ weight
    for _ in range(rounds):
        moved = 0
        for unit in np.flatnonzero(weight[:-1]):
            old, own = of[unit], pairs[unit, unit]
            out, into = after[unit].copy(), before[unit].copy()
            out[old] -= own
            into[old] -= own
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= own
            totals[old] -= weight[unit]
            diagonal = np.diag(table)
            gain = (h(table + out) - h(table)).sum(axis=1) + (h(table + into[:, None]) - h(table)).sum(axis=0)
            gain += h(diagonal + out + into + own) - h(diagonal + out) - h(diagonal + into) + h(diagonal)
            gain -= 2 * (h(totals + weight[unit]) - h(totals))
            new = int(np.argmax(gain[:-1]))
            table[new] += out
            table[:, new] += into
            table[new, new] += own
            totals[new] += weight[unit]
            if new != old:
                moved += 1
                of[unit] = new
                after[:, old] -= pairs[:, unit]
                after[:, new] += pairs[:, unit]
                before[:, old] -= pairs[unit]
                before[:, new] += pairs[unit]
        if moved == 0:
            break
    return of


def scored(documents: DataFrame, training: str) -> DataFrame:
    """Every document's log10 probability under the class model and under single word frequencies.

    documents: doc_id (unique) and text; other columns are ignored. The models
    learn from the documents for which the SQL condition ``training`` holds.
    Words are parted by white space, A-Z in lower case, and each text ends with
    an end token; a null text is empty. 0.1 is added to all counts, and each
    class keeps the share of one more word for those never seen. Words are told
    apart by 64-bit hashes.
    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score and score.

    All counts cover all training documents. Counts of the most frequent words
    go to every executor, the others meet their tokens in a join.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    texts = documents.where(training).select("text")
    counts = materialize(word_counts(texts))
    n_texts = texts.count()
    sent = frequent_words(counts, SENT_WORDS).select("word", "n").toArrow()
    hashes, known_n = sent.column("word").to_numpy().view(np.uint64), sent.column("n").to_numpy()
    order = np.argsort(hashes)
    hashes, known_n = np.append(hashes[order], np.uint64(2**64 - 1)), np.append(known_n[order], 0)
    top = np.sort(np.argsort(-known_n, kind="stable")[:WORDS])
    units = Units(hashes[top], np.arange(len(top)))
    pairs = unit_pairs(texts, units)
    class_of = exchange_classes(pairs, CLASSES)

    different = np.zeros(EDGE + 1)
    different[: len(top)] = known_n[top] > 0
    for row in counts.groupBy("ending").count().collect():
        different[WORDS + row["ending"]] = row["count"]
    ending_of_top = counts.join(F.broadcast(documents.sparkSession.createDataFrame(
        [(int(w),) for w in hashes[top].view(np.int64)], "word long")), "word").groupBy("ending").count().collect()
    for row in ending_of_top:
        different[WORDS + row["ending"]] -= row["count"]
    member = np.eye(CLASSES)[class_of]
    table = member.T @ pairs @ member
    step = np.log10((table + SMOOTHING) / (table.sum(axis=1, keepdims=True) + SMOOTHING * CLASSES))
    spread = np.log10(table.sum(axis=0) + SMOOTHING * (member.T @ different + 1))
    spread[-1] = 0.0  # the end token is the only one of its class
    total = counts.agg(F.sum("n"), F.count("*")).first()
    train_tokens, n_different = (total[0] or 0) + n_texts, total[1] + int(n_texts > 0)
    base = float(np.log10(train_tokens + SMOOTHING * (n_different + 1)))
    parts = part_count(documents.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with what the sent counts tell, and packed rows of the other words."""
        for batch in batches:
            for piece in W.slices(batch):
                found, endings, first = read_words(piece.column("text"))
                size = piece.num_rows
                before, after, text = steps(class_of[units.of(found, endings)], first, CLASSES - 1)
                inside = text < size
                path = np.bincount(text[inside], (step[before, after] - spread[after])[inside], size)
                at, known = lookup(hashes, found)
                known &= known_n[at] > 0
                owner = np.repeat(np.arange(size), np.diff(first))
                ids = piece.column("doc_id").to_numpy(zero_copy_only=False)
                yield _rows(doc_id=ids, n_tokens=np.diff(first) + 1, n_known=np.bincount(owner[known], minlength=size),
                            path=path, seen=np.bincount(owner[known], np.log10(known_n[at[known]] + SMOOTHING), size))
                rare = packed((found[~known] % np.uint64(parts)).astype(np.int32), {"words": found[~known], "ids": ids[owner[~known]]})
                yield _rows(**dict(zip(rare.schema.names, rare.columns, strict=True)))

    both = materialize(documents.mapInArrow(score, SCORE_SCHEMA))

    def look_up(table: pa.Table, rare: pa.Table) -> pa.Table:
        words, ids = unpacked(rare, "words", np.uint64), unpacked(rare, "ids", np.int64)
        own = np.append(table.column("word").to_numpy().view(np.uint64), np.uint64(2**64 - 1))
        n = np.append(table.column("n").to_numpy(), 0)
        order = np.argsort(own)
        at, known = lookup(own[order], words)
        n = np.where(known, n[order][at], 0)
        docs, owner = np.unique(ids, return_inverse=True)
        return pa.table({"doc_id": docs, "n_known": np.bincount(owner, n > 0, len(docs)).astype(np.int64),
                         "seen": np.bincount(owner, np.log10(n + SMOOTHING), len(docs)).astype(np.float64)})

    rare = both.where("part IS NOT NULL").select("part", "words", "ids").groupBy("part")
    looked_up = counts.select("part", "word", "n").groupBy("part").cogroup(rare).applyInArrow(look_up, "doc_id long, n_known long, seen double")
    every = both.where("doc_id IS NOT NULL").select("doc_id", "n_tokens", "n_known", "path", "seen").unionByName(
        looked_up, allowMissingColumns=True)
    end = float(np.log10(n_texts + SMOOTHING))
    return every.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), (F.sum("n_known") + int(n_texts > 0)).alias("n_known"),
        F.sum("path").alias("path"), F.sum("seen").alias("seen"),
    ).select(
        "doc_id", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("seen") + end - F.col("n_tokens") * base).alias("base_score"), (F.col("path") + F.col("seen")).alias("score"))


SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, path double, seen double, part int, words binary, ids binary"


def _rows(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """A batch of SCORE_SCHEMA with the given columns; the others are null."""
    types = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "path": pa.float64(), "seen": pa.float64(),
             "part": pa.int32(), "words": pa.binary(), "ids": pa.binary()}
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c], t) if c in columns else pa.nulls(size, t) for c, t in types.items()], list(types))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by models that learnt from nine tenths of them; the rest is marked as held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = "crc32(cast(doc_id AS string)) % 10 = 0"
    scores = scored(documents, f"NOT ({held_out})")
    return scores.select("doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
