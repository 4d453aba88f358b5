"""Approximate delay bands stay within 1% rank error of the exact order statistics."""

from pyspark.sql import functions as F

from tidewater.plans import jobs


def test_approx_band_values_and_ranks(spark, sf001):
    approx = {r.route_id: r for r in jobs.delay_band_approx(spark, sf001).collect()}
    exact = {r.route_id: r for r in jobs.delay_band(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    values = {}
    for r in (
        jobs.hash_split(spark, sf001).select("shipment_id")
        .join(spark.read.parquet(f"{sf001}/fct_shipment.parquet").dropDuplicates(["shipment_id"]), "shipment_id")
        .filter(F.col("delay_days").isNotNull())
        .groupBy("route_id").agg(F.sort_array(F.collect_list("delay_days")).alias("v")).collect()
    ):
        values[r.route_id] = r.v
    for key, a in approx.items():
        assert a.n == exact[key].n and a.mean == exact[key].mean
        v = values.get(key, [])
        if not v:
            assert a.p5 is None and a.p95 is None
            continue
        for q, got in ((0.05, a.p5), (0.95, a.p95)):
            assert got in v
            lo = sum(1 for x in v if x < got)
            hi = sum(1 for x in v if x <= got) - 1
            target = q * (len(v) - 1)
            assert lo - 1 - 0.01 * len(v) <= target <= hi + 1 + 0.01 * len(v)


def test_band_over_two_keys_matches_numpy(spark):
    import numpy as np

    from tidewater.operators.bands import band

    rng = np.random.default_rng(3)
    # Made-up delays per carrier and mode, with NULL keys, NULL values and an all-NULL group.
    rows = [
        (c, m, None if rng.random() < 0.1 else int(rng.integers(-3, 30)))
        for c in ("C1", "C2", None) for m in ("AIR", "SEA") for _ in range(int(rng.integers(1, 40)))
    ]
    rows += [("C3", "RAIL", None), ("C3", "RAIL", None)]
    df = spark.createDataFrame(rows, "carrier string, mode string, delay int")
    got = {(r.carrier, r.mode): r for r in band(df, ["carrier", "mode"], "delay").collect()}
    groups = {}
    for c, m, d in rows:
        groups.setdefault((c, m), []).append(d)
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        v = np.array([x for x in values if x is not None], dtype=float)
        r = got[key]
        assert r.n == len(v)
        if len(v) == 0:
            assert r.mean is None and r.p5 is None and r.p95 is None
            continue
        assert np.isclose(r.mean, v.mean())
        assert np.isclose(r.p5, np.percentile(v, 5)) and np.isclose(r.p95, np.percentile(v, 95))
