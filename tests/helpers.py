"""Bag comparison of Spark rows with expected rows (order-insensitive, floats rounded)."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal


def norm(x):
    if isinstance(x, float):
        return None if math.isnan(x) else x
    if isinstance(x, Decimal):
        return float(x)
    if isinstance(x, (list, tuple)):
        return tuple(norm(v) for v in x)
    if isinstance(x, datetime.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return x
    if hasattr(x, "asDict"):
        return tuple(norm(v) for v in x)
    return x


def _coarse(x):
    if isinstance(x, float):
        return round(x, 2)
    if isinstance(x, tuple):
        return tuple(_coarse(v) for v in x)
    return x


def bag(rows) -> list:
    return sorted((norm(tuple(r)) for r in rows), key=lambda r: repr(_coarse(r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_bag(actual, expected):
    """Equal as bags; floats equal within a relative 1e-9 (sums of doubles depend on their order)."""
    a, b = bag(actual), bag(expected)
    if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only actual: {sorted(sa - sb, key=repr)[:3]}; "
                             f"only expected: {sorted(sb - sa, key=repr)[:3]}")
