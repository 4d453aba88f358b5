"""Carrier tracking feed ingested as a stream into the event table.

Files of the feed are read as they land, with the declared schema. Each
event_id is kept once, however late it arrives or comes again. The stream
itself keeps no state: each batch looks its events up in the table, which lies
in one folder per event date, and reads only the dates that the batch touches.
Exact repeats of an event have its date, so that is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidewater.sources.schemas import schema_of

EVENT_COLUMNS = schema_of("fct_shipment_event").fieldNames()


def event_stream(spark: SparkSession, landing_path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema_of("fct_shipment_event"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_path).select(*EVENT_COLUMNS)


def append_events(events: DataFrame, table_path: str) -> None:
    """Append the events that the table lacks; the same batch again, or after a failure half way, adds only what is missing."""
    spark = events.sparkSession
    batch = events.dropDuplicates(["event_id"]).withColumn("event_date", F.to_date("event_ts")).persist()
    try:
        dates = [row["event_date"] for row in batch.select("event_date").distinct().collect()]
        try:
            table = spark.read.schema("event_id bigint, event_date date").parquet(table_path)
            held = table.where(F.col("event_date").isin(dates))
            batch_new = batch.join(held, ["event_date", "event_id"], "left_anti")
        except AnalysisException:  # the first batch finds no table yet
            batch_new = batch
        # Rebalancing gives few files per date and still splits a large date.
        batch_new.select(*EVENT_COLUMNS, "event_date").hint("rebalance", "event_date").write.mode("append").partitionBy(
            "event_date").parquet(table_path)
    finally:
        batch.unpersist()


def ingest_events(
    spark: SparkSession, landing_path: str, table_path: str, checkpoint_path: str, files_per_batch: int | None = None
) -> None:
    """Append every not yet seen event of the landing folder to ``table_path``, then stop."""
    q = (
        event_stream(spark, landing_path, files_per_batch)
        .writeStream.foreachBatch(lambda batch, _: append_events(batch, table_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
