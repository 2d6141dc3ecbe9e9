"""Comparison helpers: order-insensitive multiset equality with tolerant floats."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, expected_rows, label: str = "") -> None:
    a, b = bag(spark_rows), bag(expected_rows)
    if a != b:
        extra = list((a - b).items())[:3]
        missing = list((b - a).items())[:3]
        raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(b.values())}; "
                             f"unexpected {extra}; missing {missing}")
