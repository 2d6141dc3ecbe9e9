"""Data-quality checks: profiles, rule sets, uniqueness, references, derived columns.

Each check is one aggregate over the data (one pass); its result is a small
long-form DataFrame. Offending rows are available separately where useful.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.functions.cols import as_col


def one_row(*frames: DataFrame) -> DataFrame:
    """Puts single-row aggregates side by side (no join): union, then first non-NULL."""
    combined = frames[0]
    for f in frames[1:]:
        combined = combined.unionByName(f, allowMissingColumns=True)
    return combined.agg(*[F.first(c, ignorenulls=True).alias(c) for c in combined.columns])


def _render(field: T.StructField, agg: Column, session_tz: str) -> Column:
    dt = field.dataType
    if isinstance(dt, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(agg, session_tz), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dt, T.TimestampNTZType):
        return F.date_format(agg, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dt, T.DateType):
        return F.date_format(agg, "yyyy-MM-dd")
    return agg.cast("string")


_LONG_OFFSET = 9223372036854775808  # 2**63: shifts signed 64-bit integers to non-negative


def _sortable(field: T.StructField, c: Column, session_tz: str):
    """(encoding, decoding) of a column as text whose order matches the type's order.

    Integers are shifted to non-negative and zero-padded, timestamps and dates use
    their ISO text (UTC), strings are themselves. Other types return None.
    """
    dt = field.dataType
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        enc = F.lpad((c.cast("decimal(20,0)") + F.lit(str(_LONG_OFFSET)).cast("decimal(20,0)")).cast("string"), 20, "0")
        return enc, lambda e: (e.cast("decimal(20,0)") - F.lit(str(_LONG_OFFSET)).cast("decimal(20,0)")).cast(
            "decimal(20,0)").cast("string")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return _render(field, c, session_tz), lambda e: e
    if isinstance(dt, T.StringType):
        return c, lambda e: e
    return None


def profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, distinct non-NULL values, NULLs, min and max rendered as text.

    Min and max are taken in the column's own type (strings by code point);
    timestamps render as ``yyyy-MM-dd HH:mm:ss.ffffff`` in UTC. One scan: every
    row becomes (column, value) pairs encoded so text order is type order,
    pairs are counted with map-side combining, then reduced per column.
    Columns of other types (floating, decimal, nested) use a plain aggregate.
    """
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    codable = [(f, _sortable(f, as_col(f.name), tz)) for f in fields]
    encoded = [(f, cd) for f, cd in codable if cd is not None]
    others = [f for f, cd in codable if cd is None]
    parts = []
    if encoded:
        pairs = df.select(
            F.explode(F.array(*[
                F.struct(F.lit(i).alias("c"), cd[0].alias("v")) for i, (f, cd) in enumerate(encoded)
            ])).alias("p")
        ).select("p.c", "p.v")
        counted = pairs.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
        per_col = counted.groupBy("c").agg(
            F.sum("n").alias("rows"),
            F.count("v").alias("distinct_values"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.min("v").alias("lo"),
            F.max("v").alias("hi"),
        )
        decode_lo = F.lit(None).cast("string")
        decode_hi = F.lit(None).cast("string")
        name = F.lit(None).cast("string")
        for i, (f, cd) in enumerate(encoded):
            hit = F.col("c") == i
            name = F.when(hit, F.lit(f.name)).otherwise(name)
            decode_lo = F.when(hit, cd[1](F.col("lo"))).otherwise(decode_lo)
            decode_hi = F.when(hit, cd[1](F.col("hi"))).otherwise(decode_hi)
        parts.append(per_col.select(
            name.alias("column_name"), F.col("rows").cast("bigint"), F.col("distinct_values").cast("bigint"),
            F.col("nulls").cast("bigint"), decode_lo.alias("min_value"), decode_hi.alias("max_value"),
        ))
    if others:
        exprs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(others):
            c = as_col(f.name)
            exprs += [
                F.count_distinct(c).alias(f"d{i}"), F.count_if(c.isNull()).alias(f"n{i}"),
                _render(f, F.min(c), tz).alias(f"lo{i}"), _render(f, F.max(c), tz).alias(f"hi{i}"),
            ]
        rows = [
            F.struct(
                F.lit(f.name).alias("column_name"), F.col("_rows").cast("bigint").alias("rows"),
                F.col(f"d{i}").cast("bigint").alias("distinct_values"), F.col(f"n{i}").cast("bigint").alias("nulls"),
                F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"),
            )
            for i, f in enumerate(others)
        ]
        parts.append(df.agg(*exprs).select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expect(df: DataFrame, rules: Sequence[tuple[str, str, str, Column | None]]) -> DataFrame:
    """Evaluates rules in one aggregate; one row per rule: rule, level, offending, passed.

    Each rule is ``(name, level, kind, condition)`` with level ``fail`` or
    ``warn`` and kind ``row`` (offending = rows where the condition holds),
    ``table_empty`` (1 when the table has no rows) or ``table_none`` (1 when
    no row satisfies the condition).
    """
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, (_, _, kind, cond) in enumerate(rules):
        if kind == "row":
            exprs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}"))
        elif kind == "table_none":
            exprs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}"))
    wide = df.agg(*exprs)
    rows = []
    for i, (name, level, kind, _) in enumerate(rules):
        if kind == "row":
            off = F.col(f"r{i}")
        elif kind == "table_empty":
            off = F.when(F.col("_rows") == 0, 1).otherwise(0)
        else:
            off = F.when(F.col(f"r{i}") == 0, 1).otherwise(0)
        rows.append(
            F.struct(
                F.lit(name).alias("rule"), F.lit(level).alias("level"),
                off.cast("bigint").alias("offending"), (off == 0).alias("passed"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct keys (non-NULL), passed = they are equal and no key is NULL."""
    k = F.struct(*[as_col(c) for c in keys])
    any_null = F.lit(False)
    for c in keys:
        any_null = any_null | as_col(c).isNull()
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*[as_col(c) for c in keys]).alias("distinct_keys"),
        F.count_if(any_null).alias("_nulls"),
    ).select("rows", "distinct_keys", ((F.col("rows") == F.col("distinct_keys")) & (F.col("_nulls") == 0)).alias("passed"))


def orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct child keys with no parent row (NULL keys ignored)."""
    notnull = F.lit(True)
    for c in keys:
        notnull = notnull & as_col(c).isNotNull()
    return (
        child.select(*keys).where(notnull).distinct()
        .join(parent.select(*keys).where(notnull).distinct(), list(keys), "left_anti")
    )


def check_derived(df: DataFrame, stored: str, expr: Column) -> tuple[DataFrame, DataFrame]:
    """Compares a stored column with its recomputation (NULL stored counts as a mismatch).

    Returns ``(summary, offending_rows)``; the summary has rows, mismatches, passed.
    """
    bad = ~F.coalesce(as_col(stored) == expr, F.lit(False))
    summary = df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("mismatches")
    ).select(
        F.col("rows").cast("bigint"), F.col("mismatches").cast("bigint"), (F.col("mismatches") == 0).alias("passed")
    )
    return summary, df.where(bad)


def quarantine(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Splits rows into (good, bad); bad rows carry ``failed_rules`` in rule order."""
    checks = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()])
    tagged = df.withColumn("failed_rules", F.filter(checks, lambda x: x.isNotNull()))
    return tagged.where(F.size("failed_rules") == 0).drop("failed_rules"), tagged.where(F.size("failed_rules") > 0)


# Rule builders for ``expect``: (name, level, kind, condition that marks an offending row).
def rule_not_null(col: str, level: str = "fail", name: str | None = None):
    """Offending: NULL values."""
    return (name or f"{col}_not_null", level, "row", as_col(col).isNull())


def rule_in_range(col: str, lo=None, hi=None, level: str = "warn", name: str | None = None):
    """Offending: values outside lo..hi (NULL offends)."""
    c = as_col(col)
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (c >= F.lit(lo))
    if hi is not None:
        ok = ok & (c <= F.lit(hi))
    return (name or f"{col}_range", level, "row", ~F.coalesce(ok, F.lit(False)))


def rule_max_length(col: str, n: int, level: str = "warn", name: str | None = None):
    """Offending: text longer than n characters."""
    return (name or f"{col}_length", level, "row", F.coalesce(F.length(as_col(col)) > n, F.lit(False)))


def rule_matches(col: str, pattern: str, level: str = "warn", name: str | None = None):
    """Offending: values not matching the regular expression (NULL offends)."""
    return (name or f"{col}_format", level, "row", ~F.coalesce(as_col(col).rlike(pattern), F.lit(False)))


def rule_non_empty(level: str = "fail", name: str = "non_empty"):
    """Table rule: offending = 1 when the table has no rows."""
    return (name, level, "table_empty", None)


def rule_some(cond: Column, level: str = "fail", name: str = "some_row"):
    """Table rule: offending = 1 when no row satisfies ``cond``."""
    return (name, level, "table_none", cond)


def join_cardinality(df: DataFrame, dim: DataFrame, on: Column, dim_key: Column) -> DataFrame:
    """Distribution of dimension matches per row: (matches, rows). Passing means only 1 occurs.

    The dimension side is counted per key first (map-side combined), then joined.
    """
    counts = dim.select(dim_key.alias("_k")).where(F.col("_k").isNotNull()).groupBy("_k").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_row = df.select(on.alias("_k")).join(counts, "_k", "left")
    return per_row.groupBy(F.coalesce("_n", F.lit(0)).cast("bigint").alias("matches")).agg(
        F.count(F.lit(1)).alias("rows")
    )
