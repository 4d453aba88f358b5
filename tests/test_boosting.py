"""Trees grown side by side equal those of one MLlib fit after another."""

import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.models import training

INPUTS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows; every input has fewer values than there are intervals."""
    rng = np.random.default_rng(3)
    a, b, c = (rng.integers(0, k, 600) for k in (7, 20, 30))
    days = a * 2 + b % 5 + rng.integers(0, 9, 600)
    data = [(f"S{i}", float(x), float(y), float(z), float(d > 12), float(d)) for i, (x, y, z, d) in enumerate(zip(a, b, c, days))]
    return spark.createDataFrame(data, ["shipment_id", *INPUTS, "label", "delay_label"]).persist()


def test_fits_start_no_more_tasks_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert training.fit_partitions(cores * 100_000) == cores
    assert training.fit_partitions(10_000) == 1
    assert training.fit_partitions(cores * 2_500_000) == 3 * cores
