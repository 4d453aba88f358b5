"""Feature defaults, tier edges and report rules on small made-up tables."""

import pytest
from pyspark.sql import functions as F
from tidewater.operators import decisions
from tidewater.operators.features import build_features


def by_id(df, key="shipment_id"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize(
    "days,buffer,crit,tier",
    [
        (8, 5, 3, "CRITICAL"), (8, 5.1, 3, "HIGH"), (5, 10, 1, "HIGH"), (3, 3, 1, "HIGH"),
        (3, 3.1, 1, "MEDIUM"), (2, 9, 3, "MEDIUM"), (1.9, 0, 3, "LOW"), (None, 0, 3, "LOW"),
    ],
)
def test_tier_edges(spark, days, buffer, crit, tier):
    row = (None if days is None else float(days), float(buffer), float(crit))
    df = spark.createDataFrame([row], "days double, buffer_stock double, criticality double")
    assert decisions.with_priority(df).first().priority == tier


def test_custom_thresholds_and_monotone(spark):
    rows = [(float(d), float(b), float(c)) for d in range(0, 12) for b in (0, 3, 5, 10) for c in (1, 2, 3)]
    df = spark.createDataFrame(rows, "days double, buffer_stock double, criticality double")
    rank = {"LOW": 0, "MEDIUM": 1, "HIGH": 2, "CRITICAL": 3}
    std = {(r.days, r.buffer_stock, r.criticality): rank[r.priority] for r in decisions.with_priority(df).collect()}
    tight = decisions.with_priority(df, critical_threshold=6.0, high_threshold=4.0).collect()
    for r in tight:
        assert rank[r.priority] >= std[(r.days, r.buffer_stock, r.criticality)]
    for (d, b, c), t in std.items():
        if d > 0:
            assert t >= std[(d - 1, b, c)]
    one = spark.createDataFrame([(6.0, 4.0, 3.0)], "days double, buffer_stock double, criticality double")
    assert decisions.with_priority(one, critical_threshold=6.0).first().priority == "CRITICAL"
