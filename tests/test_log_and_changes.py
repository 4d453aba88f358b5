"""Action log appends, audit trail, ingest statuses and the change-feed merge."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.fixtures import D, T, shipment
from tidewater.operators.changes import apply_changes, current_shipments, initial_state
from tidewater.sources.schemas import schema_of


def entry(aid, at=None, status=None, note="n"):
    return (aid, "R", "S", "P", "EXPEDITE", "label", "ops", at, note, 1.0, "HIGH", status, None)


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-log-", dir="/tmp")


def change(seq, kind, sid, delay=1):
    row = shipment(sid, "PO-1", delay=delay) if kind == "UPSERT" else (sid,) + (None,) * 12
    return (seq, kind, *row[:-1], T(2027, 1, 2))


def test_change_feed_order_does_not_matter(spark):
    snap = spark.createDataFrame(
        [shipment("S1", "PO-1", delay=0), shipment("S2", "PO-1", delay=0), shipment("S2", "PO-1", delay=0)],
        schema_of("fct_shipment"),
    )
    feed = [change(5, "UPSERT", "S1", 7), change(3, "UPSERT", "S1", 2), change(9, "DELETE", "S2"),
            change(4, "UPSERT", "S2", 8), change(1, "UPSERT", "S3", 5), change(1, "UPSERT", "S3", 5)]
    up = spark.createDataFrame(feed, schema_of("shipment_updates"))
    whole = current_shipments(apply_changes(initial_state(snap), up))
    state = initial_state(snap)
    for batch in ([feed[4], feed[1]], [feed[2], feed[0]], [feed[3]], feed):  # late, split and replayed
        state = apply_changes(state, spark.createDataFrame(batch, schema_of("shipment_updates")))
    split = current_shipments(state)
    want = {"S1": 7, "S3": 5}
    assert {r.shipment_id: r.delay_days for r in whole.collect()} == want
    assert {r.shipment_id: r.delay_days for r in split.collect()} == want


def test_cluster_conf_sizes_partitions():
    from tidewater.config import cluster_conf

    big = cluster_conf(100 * 1024**4, executor_cores=8, executors=1000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = cluster_conf(10 * 1024**2, executor_cores=4, executors=2)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
