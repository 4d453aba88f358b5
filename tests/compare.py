"""Compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Row


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_rows, duck_rows, columns, key):
    """Rows equal by ``key`` (column names), all other values equal within tolerance."""
    idx = [columns.index(k) for k in key]
    s = {tuple(norm(r[i]) for i in idx): norm(r) for r in spark_rows}
    d = {tuple(norm(r[i]) for i in idx): norm(r) for r in duck_rows}
    assert len(s) == len(spark_rows), "Spark result repeats a key"
    assert len(d) == len(duck_rows), "reference result repeats a key"
    missing = set(d) - set(s)
    extra = set(s) - set(d)
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
    bad = [(k, s[k], d[k]) for k in d if not close(s[k], d[k])]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:2]}"


def assert_same_multiset(spark_rows, duck_rows):
    """Rows equal as multisets (no key), compared after sorting by their text form."""
    s = sorted((norm(r) for r in spark_rows), key=repr)
    d = sorted((norm(r) for r in duck_rows), key=repr)
    assert len(s) == len(d), f"{len(s)} rows vs {len(d)}"
    bad = [(a, b) for a, b in zip(s, d) if not close(a, b)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:2]}"
