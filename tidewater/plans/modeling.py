"""Model jobs: training, scoring, attributions, recommendations and requests.

Scoring jobs use the models saved by ``train_delay_models`` in the data
set's workspace and train them first only when none are saved. Feature rows
come from the written shipment feature table. Stored features, predictions and
recommendations are built first when absent, and again when what they were
made from (source files, as-of date or models) has changed.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.config import current_version, read_current, workspace_for, write_version
from tidewater.functions.expressions import half_even
from tidewater.models import attributions as shap
from tidewater.models import drift
from tidewater.models import training
from tidewater.operators import decisions, scenarios
from tidewater.operators.features import BUCKET_COLUMNS, MODEL_INPUTS
from tidewater.plans.jobs import feature_version
from tidewater.sources.requests import param, parsed_requests
from tidewater.sources.star import load_star

log = logging.getLogger(__name__)

SCORE_COLUMNS = ("predicted_is_delayed_proba", "predicted_delay_days", "top_shap_factors")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written shipment feature table (base columns kept); built when absent or outdated."""
    return spark.read.parquet(feature_version(spark, data_dir)).drop(*BUCKET_COLUMNS)


def _model_dir(spark: SparkSession, data_dir: str) -> str:
    return workspace_for(spark, data_dir).model("delay")


def train_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search, fit and save both models; returns the metric rows."""
    ws = workspace_for(spark, data_dir)
    _, trials, metrics = training.train(
        spark, feature_table(spark, data_dir), _model_dir(spark, data_dir), runs_path=ws.table("model_runs")
    )
    write_version(trials, ws.table("model_search"))
    return metrics


def saved_models(spark: SparkSession, data_dir: str) -> training.DelayModels:
    d = _model_dir(spark, data_dir)
    models = training.saved_models_if_any(spark, d)
    if models is None:
        train_delay_models(spark, data_dir).collect()
        models = training.saved_models_if_any(spark, d)
    return models


def model_param_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seeded settings search and keep its trial table."""
    rows = training.param_search(feature_table(spark, data_dir))
    df = spark.createDataFrame(
        [tuple(r[k] for k in ("trial", "learning_rate", "max_depth", "min_rows", "auc", "best")) for r in rows],
        training.TRIALS_SCHEMA,
    )
    return spark.read.parquet(write_version(df, workspace_for(spark, data_dir).table("model_search")))


def score(models: training.DelayModels, rows: DataFrame) -> DataFrame:
    """Adds ``probability`` (of delay) and ``days_raw`` (regressor output) to rows with the inputs."""
    clf = models.classifier.copy().setPredictionCol("_cls").setRawPredictionCol("_raw").setProbabilityCol("_prob")
    reg = models.regressor.copy().setPredictionCol("days_raw")
    out = reg.transform(clf.transform(training.assembler().transform(rows)))
    return out.withColumn("probability", vector_to_array(F.col("_prob"))[1]).drop(
        "_cls", "_raw", "_prob", training.FEATURES_VECTOR
    )


def predicted_days(raw: Column) -> Column:
    return F.greatest(F.lit(0.0), half_even(raw, 1)) + F.lit(0.0)


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidewater.operators.splits import hash_split

    return hash_split(feature_table(spark, data_dir)).filter(F.col("split") == "test")


def fit_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score(saved_models(spark, data_dir), _test_rows(spark, data_dir))
    return scored.select("shipment_id", "is_delayed", "probability", (F.col("probability") > 0.5).alias("is_predicted"))


def fit_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score(saved_models(spark, data_dir), _test_rows(spark, data_dir))
    return scored.select("shipment_id", "delay_days", predicted_days(F.col("days_raw")).alias("predicted_delay_days"))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score(saved_models(spark, data_dir), _test_rows(spark, data_dir)).withColumn(
        "label", F.col("is_delayed").cast("double")
    )
    m = scored.select(
        F.count("*").alias("n"),
        F.countDistinct("label").alias("classes"),
        F.avg(((F.col("probability") > 0.5) == (F.col("is_delayed") == 1)).cast("double")).alias("accuracy"),
        F.sqrt(F.avg((F.col("days_raw") - F.col("delay_days")) ** 2)).alias("rmse"),
        F.avg(F.abs(F.col("days_raw") - F.col("delay_days"))).alias("mae"),
    ).first()
    auc = None
    if m["classes"] >= 2:
        from pyspark.ml.evaluation import BinaryClassificationEvaluator

        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability").evaluate(scored)
    rows = [
        ("classifier", "auc", auc), ("classifier", "accuracy", m["accuracy"]),
        ("classifier", "test_rows", float(m["n"])), ("regressor", "rmse", m["rmse"]),
        ("regressor", "mae", m["mae"]), ("regressor", "test_rows", float(m["n"])),
    ]
    return spark.createDataFrame(rows, "model string, metric string, value double")


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    models = saved_models(spark, data_dir)
    return shap.attributions(spark, feature_table(spark, data_dir), models.classifier_path)


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    models = saved_models(spark, data_dir)
    wide = shap.attributions(spark, feature_table(spark, data_dir), models.classifier_path, wide=True)
    return shap.top_drivers(wide)


def scored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with probability, predicted days and top drivers, in one pass.

    Scoring, attributions and the driver ranking run over the same rows in one
    plan: no join back to the feature rows is needed.
    """
    models = saved_models(spark, data_dir)
    scored = score(models, feature_table(spark, data_dir))
    carry = tuple(c for c in scored.columns if c != "shipment_id")
    wide = shap.attributions(spark, scored, models.classifier_path, wide=True, carry=carry)
    names, _ = shap.driver_columns(3)
    keep = [c for c in scored.columns if c not in ("probability", "days_raw")]
    return wide.select(
        *keep,
        F.col("probability").alias("predicted_is_delayed_proba"),
        predicted_days(F.col("days_raw")).alias("predicted_delay_days"),
        names.alias("top_shap_factors"),
    )


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of ship date: input means and score distribution against the training rows."""
    from tidewater.operators.splits import hash_split

    scored = score(saved_models(spark, data_dir), hash_split(feature_table(spark, data_dir)))
    return drift.drift_by_month(scored)


def _write_predictions(spark: SparkSession, data_dir: str) -> str:
    made_from = f"{feature_version(spark, data_dir)} {saved_models(spark, data_dir).classifier_path}"
    return write_version(
        scored_features(spark, data_dir), workspace_for(spark, data_dir).table("delay_predictions"), made_from)


def score_delay_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delay_predictions table (feature and base columns kept) and return the scores."""
    return spark.read.parquet(_write_predictions(spark, data_dir)).select("shipment_id", *SCORE_COLUMNS)


def prediction_version(spark: SparkSession, data_dir: str) -> str:
    """Folder of the delay_predictions table made from the present features and models."""
    made_from = f"{feature_version(spark, data_dir)} {saved_models(spark, data_dir).classifier_path}"
    path = workspace_for(spark, data_dir).table("delay_predictions")
    return current_version(spark, path, made_from) or _write_predictions(spark, data_dir)


def delay_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(prediction_version(spark, data_dir))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommendations table made from the present predictions."""
    path = workspace_for(spark, data_dir).table("recommendations")
    held = read_current(spark, path, prediction_version(spark, data_dir))
    return build_recommendations(spark, data_dir) if held is None else held.select(*decisions.RECOMMENDATION_COLUMNS)


def build_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recommendations table and log the rows per tier."""
    path = workspace_for(spark, data_dir).table("recommendations")
    made_from = prediction_version(spark, data_dir)
    recs = decisions.recommend(spark.read.parquet(made_from))
    tiers = Observation("recommendation_tiers")
    recs = recs.observe(
        tiers,
        F.count_if(F.col("priority") == "CRITICAL").alias("critical"),
        F.count_if(F.col("priority") == "HIGH").alias("high"),
        F.count_if(~F.col("priority").isin("CRITICAL", "HIGH")).alias("rest"),
    )
    version = write_version(recs, path, made_from)
    log.info("recommendations per tier: %s", tiers.get)
    return spark.read.parquet(version).select(*decisions.RECOMMENDATION_COLUMNS)


# ------------------------------------------------------------------ requests

def request_features(requests: DataFrame) -> DataFrame:
    """Predict/recommend requests with parsed params and their model inputs (absent 0.0)."""
    p = parsed_requests(requests.filter(F.col("action").isin("predict", "recommend")))
    p = p.filter(F.col("valid"))
    return p.withColumns({n: param(n, 0.0) for n in MODEL_INPUTS})


def score_requests(models: training.DelayModels, requests: DataFrame) -> DataFrame:
    """Scores of predict and recommend requests; recommend adds tier and buffer left."""
    scored = score(models, request_features(requests))
    d = predicted_days(F.col("days_raw"))
    b = param("buffer_stock", 10.0)
    c = param("material_criticality_score", 2.0)
    tier = decisions.priority_col(d, b, c, param("critical_threshold", 8.0), param("high_threshold", 5.0))
    rec = F.col("action") == "recommend"
    return scored.select(
        "request_id",
        "action",
        half_even(F.col("probability"), 3).alias("delay_probability"),
        d.alias("predicted_delay_days"),
        (F.col("probability") > 0.5).alias("is_delayed"),
        F.when(rec, tier).alias("priority"),
        F.when(rec, b - d).alias("buffer_remaining"),
    )


def score_feature_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    return score_requests(saved_models(spark, data_dir), star.raw("engine_requests"))


def run_whatif_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every simulate request and append one record per request to the run log."""
    requests = load_star(spark, data_dir).raw("engine_requests")
    return logged_whatif(requests, workspace_for(spark, data_dir).table("simulation_results"))


def logged_whatif(requests: DataFrame, log_path: str) -> DataFrame:
    """Project the simulate requests and append one record of each to the log at ``log_path``."""
    rows = scenarios.run_whatif(requests)
    run_tag = f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    per_request = rows.groupBy("request_id", "scenario").agg(
        F.to_json(
            F.map_from_entries(
                F.collect_list(F.struct("metric", F.struct("mean", "p5", "p95", "error")))
            )
        ).alias("simulation_results")
    )
    params = requests.select("request_id", F.coalesce("params", F.lit("{}")).alias("input_parameters"))
    record = per_request.join(params, "request_id").select(
        F.concat(F.lit(f"SIM-{run_tag}-"), F.col("request_id").cast("string")).alias("simulation_id"),
        F.coalesce(F.col("scenario"), F.lit("invalid")).alias("scenario_name"),
        "input_parameters",
        "simulation_results",
        F.current_timestamp().alias("executed_at"),
    )
    record.write.mode("append").parquet(log_path)
    return rows


def dispatch(spark: SparkSession, requests: DataFrame, models: training.DelayModels, kpis: DataFrame) -> DataFrame:
    """One JSON result per request by action; unknown actions give an error."""
    sim = scenarios.run_whatif(requests)
    sim_json = sim.groupBy("request_id").agg(
        F.first("scenario").alias("scenario"),
        F.first("error", ignorenulls=True).alias("error"),
        F.map_from_entries(F.collect_list(F.struct("metric", F.struct("mean", "p5", "p95")))).alias("m"),
    ).select(
        "request_id",
        F.when(F.col("error").isNotNull(), F.to_json(F.struct("error")))
        .otherwise(F.to_json(F.struct("scenario", F.col("m").alias("results"))))
        .alias("result"),
    )
    scored = score_requests(models, requests).select(
        "request_id", F.to_json(F.struct(*[c for c in ("delay_probability", "predicted_delay_days", "is_delayed", "priority", "buffer_remaining")])).alias("result")
    )
    kpi_json = kpis.select(F.to_json(F.struct(*kpis.columns))).scalar()
    base = parsed_requests(requests)
    is_sim = F.col("action").isNull() | (F.col("action") == "simulate")
    is_model = F.col("action").isin("predict", "recommend")
    other = base.filter(~is_sim & ~(is_model & F.col("valid"))).select(
        "request_id",
        F.when(F.col("action") == "kpis", kpi_json)
        .when(is_model, F.to_json(F.struct(F.lit("invalid params").alias("error"))))
        .otherwise(F.to_json(F.struct(F.concat(F.lit("Unknown action: "), F.col("action")).alias("error"))))
        .alias("result"),
    )
    results = sim_json.unionByName(scored).unionByName(other)
    return requests.select("request_id", "action").join(results, "request_id", "left")


def dispatch_engine_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    return dispatch(spark, star.raw("engine_requests"), saved_models(spark, data_dir), scenarios.baseline_kpis(star))
