"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) + 0.0
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def normalized_rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df):
    return normalized_rows([tuple(r) for r in df.collect()])


def assert_same_rows(actual, expected, columns=None):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for i, (x, y) in enumerate(zip(a, e)):
            name = columns[i] if columns else i
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), f"{name}: {x} != {y} in {a} vs {e}"
            else:
                assert x == y, f"{name}: {x!r} != {y!r} in {a} vs {e}"
