"""Versioned tables: writes never replace files, and a failed write changes nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tidewater.config import current_version, read_current, write_version


def test_versions_are_kept_and_failures_leave_the_table(spark):
    folder = tempfile.mkdtemp(prefix="run-versions-", dir="/tmp") + "/table"
    assert current_version(spark, folder) is None and read_current(spark, folder) is None
    first = write_version(spark.range(3), folder)
    second = write_version(spark.range(5), folder)
    assert current_version(spark, folder) == second != first
    assert read_current(spark, folder).count() == 5
    assert spark.read.parquet(first).count() == 3
    # A write whose rows fail part-way (made-up failure) does not become current.
    with pytest.raises(Exception):
        write_version(spark.range(4).select(F.raise_error(F.lit("made-up failure")).alias("id")), folder)
    assert current_version(spark, folder) == second


def test_merge_writes_versions_and_replays_are_no_ops(spark):
    import datetime as dt

    from tests.fixtures import shipment
    from tidewater.operators.changes import initial_state, merge_into_table
    from tidewater.sources.schemas import schema_of

    folder = tempfile.mkdtemp(prefix="run-merge-", dir="/tmp") + "/shipments"
    feed = [(2, "UPSERT", *shipment("S1", "PO-1", delay=9)[:-1], dt.datetime(2027, 1, 2)),
            (3, "DELETE", "S2", *(None,) * 11, dt.datetime(2027, 1, 2))]
    updates = spark.createDataFrame(feed, schema_of("shipment_updates"))
    with pytest.raises(ValueError):
        merge_into_table(spark, folder, updates)
    snap = spark.createDataFrame([shipment("S1", "PO-1", delay=1), shipment("S2", "PO-2", delay=4)], schema_of("fct_shipment"))
    first = write_version(initial_state(snap), folder)
    once = {r.shipment_id: (r.delay_days, r.is_deleted) for r in merge_into_table(spark, folder, updates).collect()}
    twice = {r.shipment_id: (r.delay_days, r.is_deleted) for r in merge_into_table(spark, folder, updates).collect()}
    assert once == twice == {"S1": (9, False), "S2": (None, True)}
    assert {r.shipment_id: r.delay_days for r in spark.read.parquet(first).collect()} == {"S1": 1, "S2": 4}
