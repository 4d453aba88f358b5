"""Quality rules whose limits follow the data: quantile sketches per language and source."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.llm import words as W

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Bytes that don't start a code point, and the characters counted as symbols.
CONTINUATION = (np.arange(256) & 0xC0) == 0x80
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

REPEAT_WORDS = 5

#: Shares that get a limit per language and source, and the least spread each is given.
#: The spread keeps a limit away from groups in which nearly all documents are equal.
SHARES = {
    "symbol_share": ("n_symbols / word_chars", 0.01),
    "word_length": ("word_chars / n_words", 0.1),
    "dup_line_share": ("n_dup_lines / n_lines", 0.1),
}

#: Largest table of limits that is sent to every executor.
BROADCAST_ROWS = 100_000


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of marked bytes in each text."""
    sums = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated_words(words: W.Words, n: int) -> np.ndarray:
    """Per text, the words covered by windows of n words that occur twice or more in it."""
    starts = W.window_starts(words, n)
    if not len(starts):
        return np.zeros(len(words.first) - 1, np.int64)
    text = words.text_of()
    keys = W.window_hashes(W.word_hashes(words), starts, n) ^ W.mixed(text[starts].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = np.concatenate(([False], keys[order][1:] == keys[order][:-1], [False]))
    again = starts[order[same[1:] | same[:-1]]]
    return np.bincount(text[covered(again, n, len(text))], minlength=len(words.first) - 1)


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Mask of the positions below size that lie in a span of n from one of the starts."""
    change = np.bincount(starts, minlength=size + n + 1) - np.bincount(starts + n, minlength=size + n + 1)
    return np.cumsum(change)[:size] > 0


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text; all 0 for a null text."""
    words = W.split_words(texts)
    data, offsets = W.text_bytes(texts)
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in W.plain_texts(texts)]
    n_lines = np.array([len(x) for x in lines], dtype=np.int64)
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_text(W.NOT_SPACE[data] & ~CONTINUATION[data], offsets),
        "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.array([len(set(x)) for x in lines], dtype=np.int64),
        "n_repeat_words": repeated_words(words, REPEAT_WORDS),
    }


def free_name(documents: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of the documents has it."""
    taken = {c.lower() for c in documents.columns}
    while name in taken:
        name += "_"
    return name


def measured(text: Column) -> Column:
    """A struct of the measures of a text."""

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def measure(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [measures(part.column(0)) for part in W.slices(batch, size=W.SLICE_BYTES // 4)]
        return pa.StructArray.from_arrays([np.concatenate([p[m] for p in parts]) for m in MEASURES], MEASURES)

    # Spark would measure each text once more for a filter on the measures, in a second Python worker.
    return measure.asNondeterministic()(text)


def share_limits(shares: DataFrame, fence: float, least_documents: int) -> DataFrame:
    """Upper limits of each share per language and source, from mergeable quantile sketches.

    A limit lies ``fence`` times the distance of the quartiles above the upper
    one. A source with fewer than least_documents documents in a language uses
    the merged sketch of all sources of that language.
    """
    sketches = shares.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in SHARES))
    sketches = materialize(sketches)
    merged = sketches.groupBy(F.col("lang").alias("of_lang")).agg(
        *(F.kll_merge_agg_double(name).alias(f"all_{name}") for name in SHARES))

    def limit(name: str) -> Column:
        sketch = F.when(F.col("n") < least_documents, F.col(f"all_{name}")).otherwise(F.col(name))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + fence * F.greatest(high - low, F.lit(SHARES[name][1]))).alias(name)

    return sketches.join(merged, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.struct(*map(limit, SHARES)).alias("limits"))


def judged(
    documents: DataFrame, verdict: str, min_words: int = 10, max_repeat_percent: int = 20, fence: float = 6.0, least_documents: int = 100
) -> DataFrame:
    """The documents with a struct column ``verdict``: the measures, base_failed and kept.

    A document fails the base rules with fewer than min_words words or more
    than max_repeat_percent of them in repeated five-word windows. Of the
    others, those are kept whose symbol share, mean word length and share of
    repeated lines are within the limits of their language and source. Limits
    come from all documents that pass the base rules. A null text has no words
    and fails; a null language or source is a group of its own. Repeated rows
    are judged alike, each on its own.
    """
    failed = F.expr(f"m.n_words < {min_words} OR 100 * m.n_repeat_words > {max_repeat_percent} * m.n_words")
    found = documents.select("lang", "source", measured(F.col("text")).alias("m")).where(~failed)
    shares = found.select("lang", "source", "m.*").select(
        "lang", "source", *(F.expr(f"double({rule})").alias(name) for name, (rule, _) in SHARES.items()))
    limits = materialize(share_limits(shares, fence, least_documents))
    if limits.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        limits = F.broadcast(limits)
    rows = documents.select(F.struct("*").alias("d"), measured(F.col("text")).alias("m"))
    within = F.lit(True)
    for name, (rule, _) in SHARES.items():
        for measure in MEASURES:
            rule = rule.replace(measure, f"m.{measure}")
        within &= F.expr(rule) <= F.col(f"limits.{name}")
    joined = rows.join(
        limits, F.col("d.lang").eqNullSafe(F.col("of_lang")) & F.col("d.source").eqNullSafe(F.col("of_source")), "left")
    kept = F.when(failed, False).otherwise(within)
    return joined.select("d.*", F.struct("m.*", failed.alias("base_failed"), kept.alias("kept")).alias(verdict))


def well_formed(documents: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged."""
    verdict = free_name(documents, "verdict")
    return judged(documents, verdict).where(F.col(verdict)["kept"]).drop(verdict)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, to review what the quality rules reject."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judged(documents, "verdict").select(
        F.col("doc_id").cast("long"), "verdict.n_words", "verdict.word_chars", "verdict.n_symbols", "verdict.n_dup_lines",
        "verdict.n_repeat_words", "verdict.base_failed", "verdict.kept")
