"""Comparing query results as multisets of rows, floats within tolerance."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v)))
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got, expected, rel=1e-9, abs_tol=1e-9):
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for i, (g, e) in enumerate(zip(got, expected)):
        assert len(g) == len(e), f"row {i}: {len(g)} columns, expected {len(e)}"
        for j, (a, b) in enumerate(zip(g, e)):
            assert _close(a, b, rel, abs_tol), f"row {i} column {j}: {a!r} != {b!r}\n{g}\n{e}"
