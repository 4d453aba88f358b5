"""Tables that jobs keep over time: histories, queues, catalogues, look-ups and event ingest."""

import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.fixtures import T, shipment
from tidewater import config
from tidewater.config import append_by_name, current_version, read_by_name, read_current, source_stamp, write_version
from tidewater.operators import features, history
from tidewater.operators.bands import exact_percentiles
from tidewater.operators.changes import apply_changes, current_shipments, initial_state
from tidewater.plans import jobs, modeling
from tidewater.sources.schemas import schema_of
from tidewater.sources.star import load_star
from tidewater.streaming.events import EVENT_COLUMNS, append_events


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-kept-", dir="/tmp")


def changes(seed):
    """Made-up changes of five shipments: updates, deletions of present and absent shipments, and exact repeats."""
    rnd, rows = random.Random(seed), []
    for seq in range(1, 31):
        sid = f"S{rnd.randint(1, 5)}"
        gone = rnd.random() < 0.35
        row = (sid, *[None] * 11) if gone else shipment(sid, "PO-1", delay=rnd.randint(0, 3))[:-1]
        rows += [(seq, "DELETE" if gone else "UPSERT", *row, T(2027, 1, 2))] * rnd.choice((1, 1, 2))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_history_equals_a_replay_up_to_any_change(spark, seed):
    snapshot = spark.createDataFrame([shipment(f"S{i}", "PO-1", delay=9) for i in (1, 1, 2, 6)], schema_of("fct_shipment"))
    rows = changes(seed)
    feed = spark.createDataFrame(rows, schema_of("shipment_updates"))
    whole = history.with_changes(history.initial_history(snapshot), feed).cache()
    for seq in (0, 3, 11, 17, 30):
        want = current_shipments(apply_changes(initial_state(snapshot), feed.where(F.col("change_seq") <= seq)))
        assert sorted(map(repr, history.shipments_as_of(history.states(whole), seq).collect())) == sorted(map(repr, want.collect())), seq
    parts = history.initial_history(snapshot)
    for batch in (rows[20:], rows[:12], rows[5:25]):  # late, split and partly repeated
        parts = history.with_changes(parts, spark.createDataFrame(batch, schema_of("shipment_updates"))).checkpoint()
    assert sorted(map(repr, parts.collect())) == sorted(map(repr, whole.collect()))


def test_history_job_takes_in_a_replayed_feed(spark, sf001):
    first = jobs.shipment_history(spark, sf001)
    again = jobs.shipment_history(spark, sf001)
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    lasting = again.where("valid_to_seq IS NULL").drop("version", "valid_from_seq", "valid_to_seq")
    assert lasting.exceptAll(jobs.upsert_shipment_changes(spark, sf001)).isEmpty()


def test_versions_know_what_they_were_made_from(spark, scratch):
    df = spark.range(3)
    df.write.parquet(f"{scratch}/source/a.parquet")
    stamp = source_stamp(spark, [f"{scratch}/source/a.parquet"])
    version = write_version(df, f"{scratch}/t", stamp)
    assert current_version(spark, f"{scratch}/t", stamp) == version == current_version(spark, f"{scratch}/t")
    df.write.mode("append").parquet(f"{scratch}/source/a.parquet")
    assert source_stamp(spark, [f"{scratch}/source/a.parquet"]) != stamp
    assert read_current(spark, f"{scratch}/t", "something else") is None and read_current(spark, f"{scratch}/t").count() == 3


def test_columns_are_added_by_name(spark, scratch):
    append_by_name(spark.createDataFrame([(1, "x")], "id int, a string"), f"{scratch}/t")
    append_by_name(spark.createDataFrame([(2.5, 2), (None, 3)], "b double, id int"), f"{scratch}/t")
    append_by_name(spark.createDataFrame([("y", 4)], "a string, id int"), f"{scratch}/t")
    rows = read_by_name(spark, f"{scratch}/t").select("id", "a", "b").collect()
    assert sorted(map(tuple, rows)) == [(1, "x", None), (2, None, 2.5), (3, None, None), (4, "y", None)]
    with pytest.raises(ValueError, match="column a"):
        append_by_name(spark.createDataFrame([(1,)], "a int"), f"{scratch}/t")
    assert read_by_name(spark, f"{scratch}/t").count() == 4


def test_exact_percentiles(spark):
    rnd = random.Random(8)
    rows = [(g, rnd.choice((rnd.random() * 50 - 20, 7.25, None))) for g in "aaaabbbbbbbbc" for _ in range(rnd.randint(1, 90))] + [("one", 3.5)]
    df = spark.createDataFrame(rows, "g string, x double")
    found = exact_percentiles(df, ["g"], "x", {"p0": 0.0, "p33": 1 / 3, "p50": 0.5, "p90": 0.9, "p100": 1.0}, width=4)
    want = df.groupBy("g").agg(*(F.percentile("x", F.lit(q)) for q in (0.0, 1 / 3, 0.5, 0.9, 1.0)))
    assert_same(found.collect(), want.collect(), ["g"], ["g"])


def event(i, at, received, remarks=None):
    return (i, f"S{i}", "DELIVERED", at, received, None, None, remarks)


def test_events_are_kept_once_over_batches(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame(rows, schema_of("fct_shipment_event"))

    one, two, late = event(1, T(2026, 1, 1), T(2026, 1, 1)), event(2, T(2026, 1, 2), T(2026, 1, 2), "x"), event(3, T(2026, 1, 1, 5), T(2026, 1, 9))
    for rows in ((one, one), (two, one), (late, two), (late, two)):
        append_events(batch(*rows), f"{scratch}/events")
    assert sorted(r.event_id for r in spark.read.parquet(f"{scratch}/events").select(*EVENT_COLUMNS).collect()) == [1, 2, 3]


def test_feature_lookup_skips_other_buckets(spark, sf001):
    ids = [r.shipment_id for r in load_star(spark, sf001).raw("fct_shipment").select("shipment_id").distinct().orderBy("shipment_id").limit(2).collect()]
    found = jobs.shipment_feature_lookup(spark, sf001, spark.createDataFrame([(i,) for i in [*ids, ids[0], "SHP-none", None]], "id string"))
    all_features = jobs.shipment_features(spark, sf001).where(F.col("shipment_id").isin(ids)).select("shipment_id", *features.MODEL_INPUTS)
    assert_same(found.collect(), all_features.collect(), found.columns, ["shipment_id"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan and "fct_shipment" not in plan


def test_each_whatif_run_is_logged(spark, scratch):
    # Made-up requests: a default scenario, an unknown one, cut-off parameters, and another action.
    rows = [(1, None, None), (2, "simulate", '{"scenario": "teleport"}'), (3, "simulate", '{"scen'), (4, "kpis", None)]
    requests = spark.createDataFrame([(*r, T(2026, 1, 1)) for r in rows], schema_of("engine_requests"))
    for _ in range(2):
        modeling.logged_whatif(requests, f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log").collect()
    assert len({r.simulation_id for r in log}) == len(log) == 6
    assert sorted(r.scenario_name for r in log) == ["carrier_switch"] * 2 + ["invalid"] * 2 + ["teleport"] * 2
    assert {r.input_parameters for r in log} == {"{}", rows[1][2], rows[2][2]} and all(r.executed_at for r in log)
    assert all("otd_pct" in json.loads(r.simulation_results) for r in log if r.scenario_name == "carrier_switch")


@pytest.mark.parametrize("job", ["shipment_history", "reference_check"])
def test_partitions_follow_the_rows(spark, sf001, monkeypatch, job):
    """With a fixed number of partitions, a task's memory would grow with the tables."""
    before, during = spark.conf.get("spark.sql.shuffle.partitions"), []

    def write(*given):
        during.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return write_version(*given)

    monkeypatch.setattr(config, "ROWS_PER_PARTITION", 1000)
    monkeypatch.setattr(jobs, "write_version", write)
    getattr(jobs, job)(spark, sf001)
    assert during[0] >= load_star(spark, sf001).raw("fct_shipment").count() / 1000 > int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
