"""Batch macro: run one transform per row of a parameter table and stack the results.

The transform is any function from a DataFrame to a DataFrame. Each run gets only the data rows in its
own date window. The data is computed and stored once, however many windows hold a row, and each run
reads its own window from there: only the columns it uses, and no file parts of other dates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from vigia.functions.cols import as_col
from vigia.session import cut_lineage

_PER_PLAN = 50  # runs stacked in one plan before their rows are stored


def batch_macro(data: DataFrame, control: DataFrame, transform: Callable[[DataFrame, Row], DataFrame], date_col: str,
                key: str = "param_id", start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Applies ``transform(rows of the window, parameter row)`` per row of ``control``, stacked under ``key``.

    A window that is empty or holds no row still has its run, on no rows. Parameter rows with equal
    keys have a run each. Each row from the first window's start to the last one's end is stored once,
    as it comes: sorting rows by window would spill a large log to disk. ``control`` is a table that
    people keep: its rows are read on the driver, as each gives a plan of its own.
    """
    params = control.orderBy(key).collect()
    if not params:
        raise ValueError("no parameter row, so no run to take the result's columns from")
    day = lambda p, side: F.lit(p[side]).cast(control.schema[side].dataType)
    held = lambda p: as_col(date_col).between(day(p, start), day(p, end))
    real = [p for p in params if p[start] is not None and p[end] is not None and p[start] <= p[end]]
    span = (as_col(date_col).between(day(min(real, key=lambda p: p[start]), start), day(max(real, key=lambda p: p[end]), end))
            if real else F.lit(False))
    stored = cut_lineage(data.where(span), "windows")

    done, part = [], None
    for number, row in enumerate(params, 1):
        out = transform(stored.where(held(row)), row)
        out = out.select(F.lit(row[key]).cast(control.schema[key].dataType).alias(key), *out.columns)
        part = out if part is None else part.unionByName(out)
        if number % _PER_PLAN == 0 and number < len(params):
            done.append(cut_lineage(part, "runs"))
            part = None
    for earlier in done:
        part = part.unionByName(earlier)
    return part
