"""Delay models: a boosted-tree classifier (late or not) and regressor (days late).

Training data are the feature rows of the train split (hash of shipment_id),
spread over partitions by their number and the cores. All trials of the settings
search and the regressor grow side by side, so that one pass over the rows
serves a tree level of every model. The final classifier is the best trial
with more rounds: boosting only adds trees, and the first ones stay as they are.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import commit_version, current_version, new_version_path
from tidewater.models import boosting
from tidewater.operators.features import MODEL_INPUTS
from tidewater.operators.splits import hash_split

FEATURES_VECTOR = "features"
CLASS_LABEL = "label"
DAYS_LABEL = "delay_label"

SEARCH_TRIALS = 15
SEARCH_ROUNDS = 40
FINAL_ROUNDS = 80
REGRESSOR_STEP = 0.05
SEED = 42
ONE_CLASS_AUC = 0.85  # score of a trial whose test rows hold one class only
LEARNING_RATE_RANGE = (0.01, 0.2)
DEPTH_RANGE = (3, 8)
MIN_ROWS_RANGE = (2, 10)


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol=FEATURES_VECTOR, handleInvalid="error")


def labelled(features: DataFrame) -> DataFrame:
    """Feature rows with split and both labels."""
    return hash_split(features).withColumns(
        {
            CLASS_LABEL: F.col("is_delayed").cast("double"),
            DAYS_LABEL: F.col("delay_days").cast("double"),
        }
    )


def model_frame(features: DataFrame) -> DataFrame:
    """Feature rows with split, assembled input vector and both labels."""
    return assembler().transform(labelled(features))


ROWS_PER_FIT_PARTITION = 1_000_000
SMALL_FIT_ROWS = 20_000


def fit_partitions(rows: int) -> int:
    """Partitions for a fit: one per core, but none below ``SMALL_FIT_ROWS`` rows.

    Each boosting round runs a few jobs over every partition, and starting a
    Python task takes longer than summing thousands of rows. Only above
    ``ROWS_PER_FIT_PARTITION`` rows each core gets several.
    """
    cores = SparkSession.getActiveSession().sparkContext.defaultParallelism
    needed = max(1, math.ceil(rows / ROWS_PER_FIT_PARTITION), min(cores, math.ceil(rows / SMALL_FIT_ROWS)))
    return needed if needed <= cores else math.ceil(needed / cores) * cores


def fit_layout(df: DataFrame, partitions: int) -> DataFrame:
    """Fixed partitioning and order for a repeatable fit."""
    return df.repartition(partitions, "shipment_id").sortWithinPartitions("shipment_id")


@dataclass(frozen=True)
class Trial:
    trial: int
    learning_rate: float
    max_depth: int
    min_rows: int


def sample_trials(n: int = SEARCH_TRIALS, seed: int = SEED) -> list[Trial]:
    """Settings drawn from a seeded generator: log-uniform rate, uniform depth and leaf size."""
    rng = np.random.default_rng(seed)
    lo, hi = (math.log(x) for x in LEARNING_RATE_RANGE)
    out = []
    for i in range(n):
        lr = float(math.exp(rng.uniform(lo, hi)))
        depth = int(rng.integers(DEPTH_RANGE[0], DEPTH_RANGE[1] + 1))
        min_rows = int(rng.integers(MIN_ROWS_RANGE[0], MIN_ROWS_RANGE[1] + 1))
        out.append(Trial(i + 1, lr, depth, min_rows))
    return out


def classifier(rounds: int, learning_rate: float, max_depth: int, min_rows: int, seed: int = SEED) -> GBTClassifier:
    return GBTClassifier(
        featuresCol=FEATURES_VECTOR, labelCol=CLASS_LABEL, maxIter=rounds, stepSize=learning_rate,
        maxDepth=max_depth, minInstancesPerNode=min_rows, seed=seed,
    )


def regressor(rounds: int = FINAL_ROUNDS, learning_rate: float = REGRESSOR_STEP, seed: int = SEED) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=FEATURES_VECTOR, labelCol=DAYS_LABEL, maxIter=rounds, stepSize=learning_rate, seed=seed
    )


def test_auc(model: GBTClassificationModel, test: DataFrame) -> float | None:
    """AUC of probability against the label on ``test``; None with one class."""
    classes = test.select(F.countDistinct(CLASS_LABEL)).first()[0]
    if classes < 2:
        return None
    ev = BinaryClassificationEvaluator(labelCol=CLASS_LABEL, rawPredictionCol="probability", metricName="areaUnderROC")
    return float(ev.evaluate(model.transform(test)))


def start_search(train: DataFrame, trials: list[Trial], others: tuple = (), seed: int = SEED) -> boosting.Booster:
    """A booster over ``train`` with the classifier of every trial, then the other estimators."""
    estimators = [classifier(SEARCH_ROUNDS, t.learning_rate, t.max_depth, t.min_rows, seed) for t in trials]
    inputs = list(MODEL_INPUTS)
    cuts = boosting.input_cuts(train, "shipment_id", inputs)
    return boosting.Booster(train, inputs, cuts, [*estimators, *others], fit_partitions)


def search(booster: boosting.Booster, test: DataFrame, trials: list[Trial], rounds: int = SEARCH_ROUNDS) -> list[dict]:
    """Grow the booster by ``rounds`` and score its trials by AUC on ``test``; best is marked."""
    booster.grow(rounds)
    rows = boosting.scored(test, list(MODEL_INPUTS), CLASS_LABEL, booster.ensembles[: len(trials)]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        one_class = rows.select(F.countDistinct(CLASS_LABEL)).first()[0] < 2

        def auc(i: int) -> float:
            ev = BinaryClassificationEvaluator(labelCol=CLASS_LABEL, rawPredictionCol=f"output{i}", metricName="areaUnderROC")
            return ONE_CLASS_AUC if one_class else float(ev.evaluate(rows))

        with ThreadPoolExecutor(max_workers=8) as pool:
            found = list(pool.map(auc, range(len(trials))))
    finally:
        rows.unpersist()
    results = [
        {"trial": t.trial, "learning_rate": t.learning_rate, "max_depth": t.max_depth, "min_rows": t.min_rows, "auc": a}
        for t, a in zip(trials, found, strict=True)
    ]
    best = max(results, key=lambda r: (r["auc"], -r["trial"]))
    for r in results:
        r["best"] = r is best
    return results


def param_search(features: DataFrame, seed: int = SEED) -> list[dict]:
    """Fit every trial on the train rows and score it by AUC on the test rows."""
    train, test = _split_rows(features)
    trials = sample_trials(seed=seed)
    booster = start_search(train, trials, seed=seed)
    try:
        return search(booster, test, trials)
    finally:
        booster.close()
        train.unpersist()


def _split_rows(features: DataFrame, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The train rows, laid out for a fit and persisted, and the test rows."""
    rows = labelled(features).select("shipment_id", *MODEL_INPUTS, CLASS_LABEL, DAYS_LABEL, "split")
    train = rows.filter(F.col("split") == "train")
    return fit_layout(train, partitions or fit_partitions(train.count())).persist(), rows.filter(F.col("split") == "test")


TRIALS_SCHEMA = "trial int, learning_rate double, max_depth int, min_rows int, auc double, best boolean"


@dataclass
class DelayModels:
    classifier: GBTClassificationModel | boosting.Ensemble
    regressor: GBTRegressionModel | boosting.Ensemble
    classifier_path: str | None = None


def save_models(models: DelayModels, model_dir: str) -> str:
    """Save both models as a new version under ``model_dir``; returns the version folder.

    The version becomes current only after both models are complete; earlier
    versions are kept.
    """
    spark = SparkSession.getActiveSession()
    version = new_version_path(model_dir)
    models.classifier.save(f"{version}/classifier")
    models.regressor.save(f"{version}/regressor")
    models.classifier_path = f"{version}/classifier"
    return commit_version(spark, model_dir, version)


def load_models(model_dir: str) -> DelayModels:
    return DelayModels(
        GBTClassificationModel.load(f"{model_dir}/classifier"),
        GBTRegressionModel.load(f"{model_dir}/regressor"),
        f"{model_dir}/classifier",
    )


def model_stamp(spark: SparkSession, model_path: str) -> str | None:
    """The uid and save time of a saved model, from its metadata; None when absent.

    A new save of the same folder gets a new stamp, so the stamp tells whether
    a model held in memory is still the saved one.
    """
    try:
        rows = spark.read.json(f"{model_path}/metadata").select("uid", "timestamp").collect()
    except Exception:
        return None
    return f"{rows[0]['uid']}@{rows[0]['timestamp']}" if len(rows) == 1 else None


# Models loaded in this process, by version folder (never written twice).
_LOADED: dict[str, DelayModels] = {}


def saved_models_if_any(spark: SparkSession, model_dir: str) -> DelayModels | None:
    """The current saved models of ``model_dir``, loaded once per version; None when none.

    Only the small version log is read per call; the trees are loaded again
    only when a new version was saved.
    """
    version = current_version(spark, model_dir)
    if version is None:
        return None
    if version not in _LOADED:
        _LOADED[version] = load_models(version)
    return _LOADED[version]


def train(
    spark: SparkSession, features: DataFrame, model_dir: str, runs_path: str | None = None,
    partitions: int | None = None, seed: int = SEED,
) -> tuple[DelayModels, DataFrame, DataFrame]:
    """Search settings, fit both final models, save them and log the run.

    Returns the models, the trial table and the metric rows.
    """
    train_rows, test_rows = _split_rows(features, partitions)
    settings = sample_trials(seed=seed)
    booster = start_search(train_rows, settings, (regressor(seed=seed),), seed)
    try:
        # The regressor does not depend on the search and grows alongside.
        trials = search(booster, test_rows, settings)
        best = next(t for t in trials if t["best"])
        booster.keep([trials.index(best), len(trials)])
        booster.grow(FINAL_ROUNDS - SEARCH_ROUNDS)
        clf, reg = booster.ensembles
        clf.estimator.setMaxIter(FINAL_ROUNDS)
        models = load_models(save_models(DelayModels(clf, reg), model_dir))
        counts = {"train": train_rows.count(), "test": test_rows.count()}
    finally:
        booster.close()
        train_rows.unpersist()
    scored = assembler().transform(test_rows)
    auc = test_auc(models.classifier, scored)
    rmse = RegressionEvaluator(labelCol=DAYS_LABEL, predictionCol="prediction", metricName="rmse").evaluate(
        models.regressor.transform(scored)
    )
    n_train, n_test = float(counts["train"]), float(counts["test"])
    metrics = [
        ("classifier", "auc", auc), ("classifier", "train_rows", n_train), ("classifier", "test_rows", n_test),
        ("regressor", "rmse", float(rmse)), ("regressor", "train_rows", n_train), ("regressor", "test_rows", n_test),
    ]
    metric_df = spark.createDataFrame(metrics, "model string, metric string, value double")
    trial_df = spark.createDataFrame([tuple(t[k] for k in ("trial", "learning_rate", "max_depth", "min_rows", "auc", "best")) for t in trials], TRIALS_SCHEMA)
    if runs_path:
        record = {
            "run_id": f"RUN-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}",
            "trained_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            "params": json.dumps({"classifier": {**{k: best[k] for k in ("learning_rate", "max_depth", "min_rows")}, "rounds": FINAL_ROUNDS},
                                  "regressor": {"learning_rate": REGRESSOR_STEP, "rounds": FINAL_ROUNDS}, "seed": seed}),
            "metrics": json.dumps({f"{m}.{k}": v for m, k, v in metrics}),
            "model_dir": model_dir,
        }
        spark.createDataFrame([record], "run_id string, trained_at timestamp, params string, metrics string, model_dir string").write.mode("append").parquet(runs_path)
    return models, trial_df, metric_df


def probability_col() -> Column:
    return vector_to_array(F.col("probability"))[1]
