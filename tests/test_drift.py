"""Model drift per month agrees with a brute-force computation in pandas."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from tidewater.models.drift import DRIFT_COLUMNS, PSI_BINS, PSI_FLOOR, drift_by_month
from tidewater.operators.features import MODEL_INPUTS


def made_up_rows(n=300, seed=7):
    """Made-up scored rows: five months, unshipped rows, edge probabilities, a constant input."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        month = int(rng.integers(1, 6))
        day = dt.date(2026, month, int(rng.integers(1, 28)))
        shipped = i % 9 != 0
        split = "train" if i % 5 else "test"
        p = float(rng.choice([0.0, 1.0, 0.1, 0.95, float(rng.random())]))
        inputs = [float(rng.normal(month, 1.0)) for _ in MODEL_INPUTS]
        inputs[2] = 2.0  # the same value on every row: no spread in training
        rows.append((day if shipped else None, dt.date(2026, month, 1) if not shipped else day, split, p, *inputs))
    # A month seen once, and only outside the training rows.
    rows.append((dt.date(2026, 9, 3), dt.date(2026, 9, 1), "test", 0.5, *([1.0] * len(MODEL_INPUTS))))
    # Rows with no date at all.
    undated = [0.25] * len(MODEL_INPUTS)
    undated[2] = 2.0
    rows.append((None, None, "test", 0.3, *undated))
    rows.append((None, None, "train", 0.7, *undated))
    return rows


def brute_force(rows):
    cols = ["ship_date", "order_date", "split", "probability", *MODEL_INPUTS]
    df = pd.DataFrame(rows, columns=cols)
    df["month"] = [
        (s or o).replace(day=1) if (s or o) else "none" for s, o in zip(df.ship_date, df.order_date)
    ]
    df["bin"] = [min(math.floor(p * PSI_BINS), PSI_BINS - 1) for p in df.probability]
    train = df[df.split == "train"]
    out = {}
    for month, g in df.groupby("month"):
        r = {"rows": len(g), "mean_probability": g.probability.mean()}
        shifts = []
        for c in MODEL_INPUTS:
            r[f"{c}_mean"] = g[c].mean()
            sd = train[c].std(ddof=1)
            sh = None if sd == 0 or pd.isna(sd) else (g[c].mean() - train[c].mean()) / sd
            r[f"{c}_shift"] = sh
            shifts.append(sh)
        known = [abs(s) for s in shifts if s is not None]
        r["max_abs_shift"] = max(known) if known else None
        psi = 0.0
        for b in range(PSI_BINS):
            a = max((g.bin == b).sum() / len(g), PSI_FLOOR)
            e = max((train.bin == b).sum() / len(train), PSI_FLOOR)
            psi += (a - e) * math.log(a / e)
        r["probability_psi"] = psi
        out[month] = r
    return out


def test_drift_matches_brute_force(spark):
    rows = made_up_rows()
    schema = "ship_date date, order_date date, split string, probability double, " + ", ".join(
        f"{c} double" for c in MODEL_INPUTS
    )
    got = {r.month or "none": r.asDict() for r in drift_by_month(spark.createDataFrame(rows, schema)).collect()}
    want = brute_force(rows)
    assert set(got) == set(want)
    for month, w in want.items():
        g = got[month]
        assert list(g) == list(DRIFT_COLUMNS)
        for k, v in w.items():
            if v is None:
                assert g[k] is None, (month, k)
            else:
                assert math.isclose(g[k], v, rel_tol=1e-9, abs_tol=1e-9), (month, k, g[k], v)
    assert got[dt.date(2026, 9, 1)]["rows"] == 1
    assert got["none"]["rows"] == 2 and got["none"]["probability_psi"] is not None
    assert got[dt.date(2026, 1, 1)][f"{MODEL_INPUTS[2]}_shift"] is None
