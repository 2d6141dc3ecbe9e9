"""Aggregations and reshaping: summaries, distinct and conditional counts, statistics,
frequencies, cross-tabs, unpivots and price indices.

All measures of one call are computed in one aggregate (one pass, partial
aggregation on the map side). Ratios use ``try_divide`` so a zero denominator
gives NULL instead of an ANSI error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions.cols import as_col
from vigia.functions.dates import lit_date
from vigia.operators.windows import global_cumsum

_AGGS = {
    "count": lambda c: F.count(as_col(c)),
    "sum": lambda c: F.sum(as_col(c)),
    "avg": lambda c: F.avg(as_col(c)),
    "min": lambda c: F.min(as_col(c)),
    "max": lambda c: F.max(as_col(c)),
    "count_distinct": lambda c: F.count_distinct(as_col(c)),
    "approx_distinct": lambda c: F.approx_count_distinct(as_col(c), 0.02),
    "first": lambda c: F.first(as_col(c), ignorenulls=True),
    "approx_median": lambda c: F.percentile_approx(as_col(c), 0.5, 10000),
}


def summarize(df: DataFrame, by: Sequence[str], aggs: Mapping[str, tuple[str, str] | Column]) -> DataFrame:
    """Grouped (or global, with ``by=[]``) aggregates in one pass.

    ``aggs`` maps an output name to ``(function, column)`` — function one of
    count, sum, avg, min, max, count_distinct, approx_distinct, first,
    approx_median (a bounded sketch per group) — or to a ready ``Column``.
    ``count`` of ``'*'`` counts rows. Exact medians come from ``exact_median``.
    """
    exprs = []
    for name, spec in aggs.items():
        if isinstance(spec, Column):
            exprs.append(spec.alias(name))
            continue
        fn, col = spec
        if fn == "count" and col == "*":
            exprs.append(F.count(F.lit(1)).alias(name))
        else:
            exprs.append(_AGGS[fn](col).alias(name))
    grouped = df.groupBy(*[as_col(c) for c in by]) if by else df.groupBy()
    return grouped.agg(*exprs)


def count_where(conds: Mapping[str, Column]) -> list[Column]:
    """Conditional counts (0, never NULL, on empty input)."""
    return [F.coalesce(F.count_if(c), F.lit(0)).cast("bigint").alias(n) for n, c in conds.items()]


def weighted_average(value: str | Column, weight: str | Column) -> Column:
    """sum(v*w)/sum(w) over rows where both are non-NULL; NULL when the weight sum is 0."""
    v, w = as_col(value), as_col(weight)
    both = v.isNotNull() & w.isNotNull()
    return F.try_divide(F.sum(F.when(both, v * w)), F.sum(F.when(both, w)))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Sample Pearson correlation over rows where both are non-NULL.

    NULL when fewer than two rows or a standard deviation is 0; never an error.
    """
    xc, yc = as_col(x).cast("double"), as_col(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    xs, ys = F.when(both, xc), F.when(both, yc)
    denom = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(F.count_if(both) >= 2, F.try_divide(F.covar_samp(xs, ys), F.when(denom != 0, denom)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All unordered pairs (alphabetical), long form: col_a, col_b, n, pearson — one aggregate."""
    names = sorted(cols)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    exprs = []
    for i, (a, b) in enumerate(pairs):
        both = as_col(a).isNotNull() & as_col(b).isNotNull()
        exprs += [F.count_if(both).alias(f"n{i}"), pearson(a, b).alias(f"r{i}")]
    wide = df.agg(*exprs)
    rows = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(f"n{i}").cast("bigint").alias("n"), F.col(f"r{i}").alias("pearson"))
        for i, (a, b) in enumerate(pairs)
    ]
    return wide.select(F.inline(F.array(*rows)))


def frequency(df: DataFrame, cols: Sequence[str], count_name: str = "count", share_name: str = "share") -> DataFrame:
    """Count and share of all rows per distinct value of ``cols``.

    The total is a scalar subquery over the counts, so no window or cross join
    gathers the data in one place.
    """
    counts = df.groupBy(*[as_col(c) for c in cols]).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.select(F.sum(count_name)).scalar()
    return counts.withColumn(share_name, F.col(count_name) / total)


def cross_tab(df: DataFrame, rows: Sequence[str], col: str, values: Sequence, names: Sequence[str],
              agg: Column | None = None, fill=0) -> DataFrame:
    """Pivot with explicit values and clean column names; empty cells filled."""
    pivoted = df.groupBy(*[as_col(r) for r in rows]).pivot(col, list(values)).agg(
        agg if agg is not None else F.count(F.lit(1))
    )
    renamed = pivoted.select(
        *[as_col(r) for r in rows],
        *[F.coalesce(as_col(str(v)), F.lit(fill)).alias(n) for v, n in zip(values, names)],
    )
    return renamed


def transpose(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "name",
              value: str = "value") -> DataFrame:
    """Unpivot ``cols`` to name/value rows after casting them to text."""
    cast = df.select(*[as_col(k) for k in keys], *[as_col(c).cast("string").alias(c) for c in cols])
    return cast.unpivot(list(keys), list(cols), name, value)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows without exact duplicates (NULLs equal), over all or the given columns."""
    return (df.select(*[as_col(c) for c in cols]) if cols else df).distinct()


def exact_median(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) of non-NULL values.

    Works from counts per distinct value: copies collapse map-side, and the
    ordered pass runs over distinct values per group only. Without groups the
    cumulative counts come from range partitions and their offsets, so no
    single task orders all values.
    """
    keys = [as_col(b) for b in by]
    hist = df.where(as_col(col).isNotNull()).groupBy(*keys, as_col(col).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    if by:
        w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn(
            "_tot", F.sum("_c").over(Window.partitionBy(*keys))
        )
    else:
        cum = global_cumsum(hist, [F.col("_v")], "_c", "_cum").withColumn(
            "_tot", hist.select(F.sum("_c")).scalar()
        )
    lo = F.floor((F.col("_tot") - 1) / 2) + 1
    hi = F.floor(F.col("_tot") / 2) + 1

    def covers(k: Column) -> Column:
        return (F.col("_cum") - F.col("_c") < k) & (F.col("_cum") >= k)

    picked = cum.select(
        *by,
        F.when(covers(lo), F.col("_v")).alias("_lo"),
        F.when(covers(hi), F.col("_v")).alias("_hi"),
    )
    grouped = picked.groupBy(*by) if by else picked.groupBy()
    return grouped.agg(((F.max("_lo") + F.max("_hi")) / 2).cast("double").alias("median"))


def price_index(prices: DataFrame, by: str, item: str, period: str, price: str, quantity: str,
                base, current) -> DataFrame:
    """Laspeyres, Paasche and Fisher indices per ``by`` between two periods.

    Per item and period: p = mean of non-NULL prices, q = sum of non-NULL
    quantities. Items take part when p and q are known in both periods. The
    four sums come from one aggregate.
    """
    per_item = (
        prices.where(as_col(period).isin(lit_date(base), lit_date(current)))
        .groupBy(as_col(by), as_col(item))
        .agg(
            F.avg(F.when(as_col(period) == lit_date(base), as_col(price).cast("double"))).alias("p0"),
            F.sum(F.when(as_col(period) == lit_date(base), as_col(quantity).cast("double"))).alias("q0"),
            F.avg(F.when(as_col(period) == lit_date(current), as_col(price).cast("double"))).alias("p1"),
            F.sum(F.when(as_col(period) == lit_date(current), as_col(quantity).cast("double"))).alias("q1"),
        )
        .where(F.col("p0").isNotNull() & F.col("q0").isNotNull() & F.col("p1").isNotNull() & F.col("q1").isNotNull())
    )
    sums = per_item.groupBy(by).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("p1") * F.col("q0")).alias("s10"),
        F.sum(F.col("p0") * F.col("q0")).alias("s00"),
        F.sum(F.col("p1") * F.col("q1")).alias("s11"),
        F.sum(F.col("p0") * F.col("q1")).alias("s01"),
    )
    lasp = F.try_divide(F.col("s10"), F.when(F.col("s00") != 0, F.col("s00")))
    paas = F.try_divide(F.col("s11"), F.when(F.col("s01") != 0, F.col("s01")))
    return sums.select(
        by,
        F.col("items").cast("bigint").alias("items"),
        lasp.alias("laspeyres"),
        paas.alias("paasche"),
        F.sqrt(F.when(lasp * paas >= 0, lasp * paas)).alias("fisher"),
    )
