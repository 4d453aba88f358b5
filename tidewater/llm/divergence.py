"""Audit how far the word use of a language's sources lies apart, exact to the last digit.

Each source of a language has a price for each term: its smoothed share of the
source's words in parts per billion. How far source a lies from source b is the
sum over all terms of (p - q)^2 / q for their prices p and q. A term's price
only depends on how often the source has it, its count level. So terms are not
compared one by one: an indicator matrix has a row per term and a column per
source and level, and the product with its transpose counts the terms of every
pair of levels. Each cell is priced once. The matrix is cut into blocks of
terms and columns; counts below 2^24 are exact in float32.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.llm import words as W

#: Terms are runs of letters: of ASCII bytes A to Z and a to z, and of all others any.
TERM_BYTES = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

#: Bytes of text that a task counts at once.
COUNT_BYTES = 4 << 20

#: Terms (rows) and levels (columns) of a block of the indicator matrix.
BLOCK_TERMS = 8192
BLOCK_LEVELS = 1024

SCALE = 1_000_000_000

#: Largest table of sources that is sent to every executor.
BROADCAST_ROWS = 100_000


def texts_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of data as an Arrow text column."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at]))


def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each term by language and source; an empty term stands for the group itself."""
    lang, source = (pc.fill_null(batch.column(c), "").dictionary_encode() for c in ("lang", "source"))
    sources = max(len(source.dictionary), 1)
    group = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
    words = W.split_words(batch.column("text"), TERM_BYTES)
    words = words._replace(data=LOWER[words.data])
    text = words.text_of()
    keys = W.word_hashes(words) ^ W.mixed(group[text].astype(np.uint64) + np.uint64(1))
    _, first, count = np.unique(keys, return_index=True, return_counts=True)
    _, once = np.unique(keys ^ W.mixed(text.astype(np.uint64) + np.uint64(1 << 40)), return_index=True)
    _, documents = np.unique(keys[once], return_counts=True)
    groups = np.unique(group)
    of = np.concatenate((group[text[first]], groups))
    none = np.zeros(len(groups), dtype=np.int64)
    terms = texts_at(words.data, np.concatenate((words.starts[first], none)), np.concatenate((words.ends[first], none)))
    return pa.RecordBatch.from_arrays([
        lang.dictionary.take(pa.array(of // sources)), source.dictionary.take(pa.array(of % sources)), terms.cast(pa.string()),
        pa.array(np.concatenate((count, none))), pa.array(np.concatenate((documents, none)))], ["lang", "source", "term", "n", "documents"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, size=COUNT_BYTES):
            yield counted(part)


def price(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (count + 1) / (total + terms)), in decimals as the product can pass 64 bits."""
    whole = F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return 1 + F.call_function("div", whole, F.greatest(total + terms, F.lit(1)).cast("decimal(19,0)"))


def distances(entries: pa.Table) -> pa.Table:
    """Between all sources of one block of terms: the summed distance of each (source) from each other (item).

    Entries hold a source's price of a term. Those without a term hold its
    price of all terms that it lacks.
    """
    source = entries.column("source").combine_chunks().dictionary_encode()
    of, prices = source.indices.to_numpy(), entries.column("p").to_numpy()
    absent = entries.column("term").is_null().to_numpy(zero_copy_only=False)
    _, term = np.unique(entries.column("term").drop_null().to_numpy(), return_inverse=True)
    n_terms, n_sources = (term.max() + 1 if len(term) else 0), len(source.dictionary)
    table = np.zeros((n_sources, n_terms), dtype=np.int64)
    table[of[absent]] = prices[absent][:, None]
    table[of[~absent], term] = prices[~absent]
    levels = [np.unique(row, return_inverse=True) for row in table]
    owner = np.repeat(np.arange(n_sources), [len(values) for values, _ in levels])
    value = np.concatenate([values for values, _ in levels]) if levels else np.zeros(0, np.int64)
    first = np.searchsorted(owner, np.arange(n_sources))
    column = np.stack([at + start for (_, at), start in zip(levels, first, strict=True)])
    spans = [slice(a, min(a + BLOCK_LEVELS, len(owner))) for a in range(0, len(owner), BLOCK_LEVELS)]

    def indicators(span: slice) -> np.ndarray:
        block = np.zeros((n_terms, span.stop - span.start), dtype=np.float32)
        of_source, row = np.nonzero((column >= span.start) & (column < span.stop))
        block[row, column[of_source, row] - span.start] = 1
        return block

    result = np.zeros((n_sources, n_sources), dtype=np.int64)
    for left in spans:
        rows = indicators(left).T
        for right in spans:
            joint = np.rint(rows @ indicators(right)).astype(np.int64)
            a, b = np.nonzero(joint)
            p, q = value[left][a], value[right][b]
            np.add.at(result, (owner[left][a], owner[right][b]), joint[a, b] * ((p - q) ** 2 // q))
    a, b = np.nonzero(~np.eye(n_sources, dtype=bool))
    names = source.dictionary
    return pa.table([names.take(pa.array(a)), names.take(pa.array(b)), pa.array(result[a, b])], ["source", "item", "value"])


def source_divergence(documents: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """How the sources of each language differ, and by which terms.

    Returns lang, source, part, item, value and rank. Part ``pair`` has each
    other source of the language with the distance from it, part ``term`` the
    top_terms terms that the source uses more than its language does. A term
    counts if at least least_documents documents of the language have it. Ranks
    go by value, then by item.

    A null text, language or source is an empty one, and an empty source is a
    source like others. Repeated rows are documents of their own. A language
    without any kept term has distances of 0. An empty table gives no rows.
    Other columns are ignored.
    """
    columns = documents.select(*(F.col(c).cast("string") for c in ("lang", "source", "text")))
    found = columns.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
    by_source = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    kept = materialize(by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("uses"),
    ).where((F.col("documents") >= least_documents) | (F.col("term") == "")))

    langs = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count_if(F.col("term") != "").alias("terms"))
    uses = kept.select("lang", "term", "lang_n", F.inline("uses"))
    groups = materialize(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang").withColumn(
        "blocks", F.ceil(F.greatest("terms", F.lit(1)) / BLOCK_TERMS)))
    if groups.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        groups = F.broadcast(groups)
    priced = uses.where("term != ''").join(groups, ["lang", "source"]).withColumns({
        "p": price(F.col("n"), F.col("total"), F.col("terms")), "q": price(F.col("lang_n"), F.col("lang_total"), F.col("terms"))})

    lacking = groups.select(
        "lang", "source", F.lit(None).cast("long").alias("term"), price(F.lit(0), F.col("total"), F.col("terms")).alias("p"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    term = F.xxhash64("term")
    entries = priced.select("lang", "source", term.alias("term"), "p", F.pmod(term, F.col("blocks")).alias("block")).union(lacking)

    def of_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        result = distances(rows)
        return result.add_column(0, "lang", pa.array([key[0].as_py()] * len(result), pa.string()))

    pairs = entries.groupBy("lang", "block").applyInArrow(of_block, "lang string, source string, item string, value long")
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    terms = priced.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.unionByName(terms)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "source", "text"))
