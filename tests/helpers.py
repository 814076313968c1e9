"""Comparison helpers: order-insensitive equality of result rows with rounded doubles."""

from __future__ import annotations

import datetime
import math


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(records, digits: int = 6) -> list:
    return sorted((tuple(norm(x, digits) for x in r) for r in records), key=repr)


def assert_same_rows(left, right, digits: int = 6) -> None:
    a, b = rows_of(left, digits), rows_of(right, digits)
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} rows"
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"rows differ; only left: {list(sa - sb)[:3]}; only right: {list(sb - sa)[:3]}")
