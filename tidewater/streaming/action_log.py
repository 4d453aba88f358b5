"""The action log read as an append-only stream.

Each file the log gains is picked up once by the file source; progress and
the sink's own commit log live in the checkpoint folder, so a restarted
stream resumes where it stopped and the file sink never commits a batch
twice. Nothing is dropped for lateness: there is no watermark, since the
stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.action_log import LOG_SCHEMA


def log_stream(spark: SparkSession, log_path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(log_path).withColumn("ingested_at", F.current_timestamp())


def deliver_log(
    spark: SparkSession, log_path: str, sink_path: str, checkpoint_path: str, files_per_batch: int | None = None
) -> None:
    """Deliver all log rows not yet delivered to ``sink_path``, then stop."""
    q = (
        log_stream(spark, log_path, files_per_batch)
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
