"""Clean a document collection for language-model training, stage by stage.

Documents that fail the quality rules go first, then lines seen before, near
copies of other documents, and documents with benchmark items; the rest is
encoded to token ids. Each stage gets what the one before it kept.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import checkpoint_dir
from tidewater.llm import bpe, decontamination, lines, quality, simhash


#: Most text that a Python worker gets at once. By default it is 64 MB, which each
#: worker then keeps, and an executor has several of them.
BATCH_BYTES = "4m"


def _in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _in_small_batches(spark)
    return quality.well_formed(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _in_small_batches(spark)
    return lines.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _in_small_batches(spark)
    return simhash.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _in_small_batches(spark)
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, and whether the ids decode to the text."""
    _in_small_batches(spark)
    table = bpe.rank_table(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids, back, both = (quality.free_name(docs, name) for name in ("ids", "round_trip", "both"))
    same = F.col(f"{both}.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return docs.withColumn(both, bpe.round_trip(F.col("text"), table)).select(
        *docs.columns, F.col(f"{both}.ids").alias(ids), same.alias(back))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's rows are written to the shared checkpoint folder."""
    shared = checkpoint_dir(spark)
    if shared is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
