"""Set operators: unions by name or by position, distinct unions, sorts and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.plans.roster import union_by_position

__all__ = ["union_by_name", "union_by_position", "union_distinct", "sort", "first_n", "top_groups"]


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Aligns by column name; columns missing from a frame are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by name without duplicate rows."""
    return union_by_name(frames).distinct()


def sort(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Multi-key sort; pass ``col.asc_nulls_first()`` etc. for explicit NULL placement."""
    return df.orderBy(*keys)


def first_n(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """The first n rows in a total order (planned as a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def top_groups(df: DataFrame, by: str, distinct_col: str, k: int, count_name: str = "rows",
               distinct_name: str = "distinct_values") -> DataFrame:
    """The k groups with most rows (ties by key ascending, NULL last), with a distinct count and rank."""
    per = df.groupBy(by).agg(
        F.count(F.lit(1)).alias(count_name), F.count_distinct(distinct_col).alias(distinct_name)
    )
    order = [F.col(count_name).desc(), F.col(by).asc_nulls_last()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")
