"""Predict and recommend requests scored as they arrive.

Scoring is stateless (parse params, assemble inputs, apply the saved models,
apply the tier rule), so each micro-batch is scored on its own and late or
out-of-order requests are scored like the rest. The file sink commits each
batch once and the checkpoint records progress, so a restart neither loses
nor repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.models.training import DelayModels
from tidewater.sources.schemas import schema_of


def request_stream(spark: SparkSession, landing_path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema_of("engine_requests"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_path)


def score_request_stream(
    spark: SparkSession,
    models: DelayModels,
    landing_path: str,
    sink_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
) -> None:
    """Score all requests of the landing folder not yet scored into ``sink_path``, then stop."""
    from tidewater.plans.modeling import score_requests

    q = (
        score_requests(models, request_stream(spark, landing_path, files_per_batch))
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
