"""Join operators: equi-joins on columns or normalized expressions, unmatched sides,
N-way joins, appending a small table, a placeholder for empty results and
find/replace from a lookup table.

Small lookup sides are broadcast only behind a row-count check
(``bounded_broadcast``); larger ones fall back to a shuffle join that adaptive
execution can re-plan and split on skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.cols import as_col
from vigia.operators.rules import apply_rules
from vigia.session import bounded_broadcast


class JoinOutputs(NamedTuple):
    """The three outputs of a join: matched pairs, left-only rows and right-only rows."""

    joined: DataFrame
    left_only: DataFrame
    right_only: DataFrame


def _cond(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left_on, right_on):
        cond = cond & (left[a] == right[b])
    return cond


def join(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str] | None = None,
         how: str = "inner", broadcast_right: bool = False) -> DataFrame:
    """Equi-join; duplicate keys multiply rows. Same-named keys are merged into one column."""
    right_on = right_on or left_on
    r = bounded_broadcast(right) if broadcast_right else right
    if list(left_on) == list(right_on):
        return left.join(r, list(left_on), how)
    return left.join(r, _cond(left, r, left_on, right_on), how)


def join_unmatched(left: DataFrame, right: DataFrame, left_on: Sequence[str],
                   right_on: Sequence[str] | None = None) -> JoinOutputs:
    """(inner join, left rows without a match, right rows without a match)."""
    right_on = right_on or left_on
    return JoinOutputs(
        join(left, right, left_on, right_on),
        left.join(right, _cond(left, right, left_on, right_on), "left_anti"),
        right.join(left, _cond(right, left, right_on, left_on), "left_anti"),
    )


def join_normalized(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                    normalizer: Callable[[Column], Column] = F.upper, how: str = "inner",
                    broadcast_right: bool = True) -> DataFrame:
    """Equi-join on ``normalizer(left_on) == normalizer(right_on)`` (NULL keys never match)."""
    lk = left.withColumn("_nk", normalizer(as_col(left_on)))
    rk = right.withColumn("_nk", normalizer(as_col(right_on)))
    rk = bounded_broadcast(rk) if broadcast_right else rk
    return lk.join(rk, "_nk", how).drop("_nk")


def join_multiple(frames: Sequence[DataFrame], on: Sequence[str], how: str = "inner") -> DataFrame:
    """N-way join of frames sharing key columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, list(on), how)
    return out


def append_fields(target: DataFrame, source: DataFrame, max_rows: int = 1000) -> DataFrame:
    """Adds every source row to every target row; the source must be a small fixed table.

    The source is checked to hold at most ``max_rows`` rows and broadcast; its
    rows become an array column that every target row explodes, so no
    cartesian join operator is planned.
    """
    n = source.limit(max_rows + 1).count()
    if n > max_rows:
        raise ValueError(f"append source has more than {max_rows} rows")
    packed = source.agg(F.collect_list(F.struct(*source.columns)).alias("_src"))
    return target.withColumn("_src", packed.select("_src").scalar()).select(
        *target.columns, F.inline("_src")
    )


def or_placeholder(df: DataFrame, placeholder: dict) -> DataFrame:
    """The rows of ``df``, or one placeholder row when ``df`` is empty.

    Built as a union with a one-row frame kept only when ``df`` has no row
    (an ``exists`` subquery), so no action is needed to decide.
    """
    spark = df.sparkSession
    row = spark.range(1).select(
        *[F.lit(placeholder.get(f.name)).cast(f.dataType).alias(f.name) for f in df.schema.fields]
    )
    return df.unionByName(row.where(~df.exists()))


def find_replace(df: DataFrame, col: str, lookup: DataFrame, find: str = "find", replace: str = "replace",
                 whole: bool = True, out: str | None = None) -> DataFrame:
    """Replaces values of ``col`` from a lookup table.

    ``whole=True``: a value equal to a ``find`` becomes its ``replace``
    (broadcast left join behind a size check, then ``coalesce``). Otherwise
    every occurrence of every ``find`` is replaced, in order of ``find``; the lookup may
    have any number of rows (see ``apply_rules``).
    """
    target = out or col
    if whole:
        lk = bounded_broadcast(
            lookup.groupBy(find).agg(F.min(replace).alias("_rep")).withColumnRenamed(find, "_find")
        )
        joined = df.join(lk, as_col(col) == F.col("_find"), "left")
        return joined.withColumn(target, F.coalesce(F.col("_rep"), as_col(col))).drop("_find", "_rep")
    rules = lookup.select(F.col(find).alias("find"), F.col(replace).alias("replace"), F.lit(False).alias("whole_word"))
    return apply_rules(df, col, rules, target)
