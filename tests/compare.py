"""Order-insensitive comparison of Spark rows with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def normalised(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(got, expected, digits: int = 9, rel: float = 1e-7):
    """Same multiset of rows; floats equal to ``digits`` places or within relative ``rel``."""
    a, b = normalised(got, digits), normalised(expected, digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = []
    for x, y in zip(a, b):
        if x == y:
            continue
        ok = len(x) == len(y) and all(
            (u == v) or (isinstance(u, float) and isinstance(v, float) and math.isclose(u, v, rel_tol=rel, abs_tol=1e-12))
            for u, v in zip(x, y))
        if not ok:
            bad.append((x, y))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
