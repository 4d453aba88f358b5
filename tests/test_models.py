"""Delay models trained on the sf0.01 feature table meet their quality checks."""

import pytest
from pyspark.sql import functions as F

from tidewater.models.training import sample_trials
from tidewater.plans import modeling


@pytest.fixture(scope="module")
def trained(spark, sf001):
    metrics = {(r["model"], r["metric"]): r["value"] for r in modeling.train_delay_models(spark, sf001).collect()}
    return metrics


def test_trials_repeat_with_seed():
    a, b = sample_trials(seed=42), sample_trials(seed=42)
    assert a == b and len(a) == 15
    assert all(0.01 <= t.learning_rate <= 0.2 and 3 <= t.max_depth <= 8 and 2 <= t.min_rows <= 10 for t in a)


def test_training_metrics(spark, sf001, trained):
    n = modeling.feature_table(spark, sf001).count()
    assert trained[("classifier", "auc")] > 0.65
    assert trained[("classifier", "train_rows")] + trained[("classifier", "test_rows")] == n


def test_model_metrics(spark, sf001, trained):
    m = {(r["model"], r["metric"]): r["value"] for r in modeling.model_metrics(spark, sf001).collect()}
    test = modeling.fit_delay_regressor(spark, sf001)
    sd = test.select(F.stddev_pop("delay_days")).first()[0]
    assert m[("classifier", "auc")] > 0.65
    assert m[("regressor", "rmse")] < sd
    assert m[("regressor", "mae")] <= m[("regressor", "rmse")]
    share = modeling.fit_delay_classifier(spark, sf001).select(F.avg("is_delayed")).first()[0]
    assert m[("classifier", "accuracy")] > max(share, 1 - share) - 0.01


def test_scores_and_recommendations(spark, sf001, trained):
    preds = modeling.score_delay_predictions(spark, sf001)
    n = modeling.feature_table(spark, sf001).count()
    assert preds.count() == n
    assert preds.filter((F.col("predicted_is_delayed_proba") < 0) | (F.col("predicted_is_delayed_proba") > 1)).count() == 0
    assert preds.filter(F.col("predicted_delay_days") < 0).count() == 0
    recs = modeling.build_recommendations(spark, sf001)
    assert recs.count() == n
    assert recs.select("recommendation_id").distinct().count() == n


def test_request_scoring(spark, sf001, trained):
    out = modeling.score_feature_requests(spark, sf001)
    assert out.filter(F.col("action") == "predict").filter(F.col("priority").isNotNull()).count() == 0
    rec = out.filter(F.col("action") == "recommend")
    assert rec.filter(F.col("priority").isNull()).count() == 0
    assert rec.filter("buffer_remaining IS NULL OR predicted_delay_days IS NULL OR predicted_delay_days < 0").count() == 0


def test_scores_do_not_depend_on_partitioning(spark, sf001, trained):
    models = modeling.saved_models(spark, sf001)
    feats = modeling.feature_table(spark, sf001)
    one = modeling.score(models, feats.coalesce(1)).select("shipment_id", "probability", "days_raw")
    many = modeling.score(models, feats.repartition(7)).select("shipment_id", "probability", "days_raw")
    diff = one.alias("a").join(many.alias("b"), "shipment_id").filter(
        (F.col("a.probability") != F.col("b.probability")) | (F.col("a.days_raw") != F.col("b.days_raw"))
    )
    assert diff.count() == 0


def test_fits_do_not_depend_on_session_settings(spark, sf001, monkeypatch):
    from tidewater.models import training

    monkeypatch.setattr(training, "ROWS_PER_FIT_PARTITION", 2000)
    frame = training.model_frame(modeling.feature_table(spark, sf001))
    parts = training.fit_partitions(frame.count())
    assert parts > 2
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for setting in ("2", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", setting)
            model = training.classifier(3, 0.1, 3, 2).fit(training.fit_layout(frame, parts))
            found.append(model.toDebugString.split("\n", 1)[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_loaded_models_follow_each_save(spark):
    import tempfile

    from pyspark.ml.linalg import Vectors

    from tidewater.models import training

    folder = tempfile.mkdtemp(prefix="run-models-", dir="/tmp")
    # Made-up training rows: one input that separates the classes.
    rows = [(Vectors.dense([float(i)]), float(i > 5), float(i)) for i in range(12)]
    df = spark.createDataFrame(rows, ["features", "label", "delay_label"])
    assert training.saved_models_if_any(spark, folder) is None

    def save(rounds):
        clf = training.classifier(rounds, 0.1, 2, 1).fit(df)
        reg = training.regressor(rounds=rounds).fit(df)
        training.save_models(training.DelayModels(clf, reg), folder)

    save(2)
    first = training.saved_models_if_any(spark, folder)
    assert training.saved_models_if_any(spark, folder) is first
    save(3)
    second = training.saved_models_if_any(spark, folder)
    assert second is not first and second.classifier.getNumTrees == 3
