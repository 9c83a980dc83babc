"""The test tables' folder, and comparison of Spark results with expected values, with a float tolerance."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

DATA = os.environ["TEST_DATA_DIR"]


def _naive_utc(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (datetime, date)) or isinstance(b, (datetime, date)):
        return _naive_utc(a) == _naive_utc(b)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k], rel, abs_) for k in a)
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def same_row(a, b, **kw):
    return len(a) == len(b) and all(close(x, y, **kw) for x, y in zip(a, b))


def assert_keyed(actual: dict, expected: dict, label="", **kw):
    missing = expected.keys() - actual.keys()
    extra = actual.keys() - expected.keys()
    assert not missing and not extra, f"{label}: missing {sorted(missing, key=str)[:5]} extra {sorted(extra, key=str)[:5]}"
    bad = []
    for k, v in expected.items():
        a = actual[k]
        a = a if isinstance(a, tuple) else (a,)
        v = v if isinstance(v, tuple) else (v,)
        if not same_row(a, v, **kw):
            bad.append((k, a, v))
    assert not bad, f"{label}: {len(bad)} differ, e.g. {bad[:3]}"
