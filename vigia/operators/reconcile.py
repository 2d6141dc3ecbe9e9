"""Reconciliation of an expected table with an actual one (for example, a migration).

Six comparisons, each a small long-form DataFrame with a ``passed`` flag:
row counts, column names, column types, NULL counts, numeric aggregates and
keys, plus a whole-row multiset difference. Each side is scanned by one
aggregate per comparison; only schemas (bounded metadata) are read on the
driver. Keys and whole rows are first compared by checksums, so equal parts
of two tables are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.functions.cols import as_col
from vigia.operators.quality import one_row
from vigia.operators.windows import repeat_rows


def compare_row_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """expected_rows, actual_rows, difference = actual - expected, passed."""
    e = expected.agg(F.count(F.lit(1)).alias("expected_rows"))
    a = actual.agg(F.count(F.lit(1)).alias("actual_rows"))
    return one_row(e, a).select(
        F.col("expected_rows").cast("bigint"),
        F.col("actual_rows").cast("bigint"),
        (F.col("actual_rows") - F.col("expected_rows")).cast("bigint").alias("difference"),
        (F.col("actual_rows") == F.col("expected_rows")).alias("passed"),
    )


def compare_columns(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row per column name on either side (case-sensitive); order is ignored."""
    e, a = expected.columns, actual.columns
    names = list(dict.fromkeys(e + a))
    rows = [(n, n in e, n in a, n in e and n in a) for n in names]
    schema = "column_name string, in_expected boolean, in_actual boolean, passed boolean"
    return expected.sparkSession.createDataFrame(rows, schema)


def compare_types(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Spark SQL type name of each shared column on both sides; passed when exactly equal."""
    et = {f.name: f.dataType.simpleString() for f in expected.schema.fields}
    at = {f.name: f.dataType.simpleString() for f in actual.schema.fields}
    rows = [(n, et[n], at[n], et[n] == at[n]) for n in et if n in at]
    schema = "column_name string, expected_type string, actual_type string, passed boolean"
    return expected.sparkSession.createDataFrame(rows, schema)


def _shared(expected: DataFrame, actual: DataFrame) -> list[str]:
    return [c for c in expected.columns if c in actual.columns]


def _long(wide: DataFrame, names: Sequence[str], prefix: str, value: str) -> DataFrame:
    rows = [F.struct(F.lit(n).alias("column_name"), F.col(f"{prefix}{i}").alias(value)) for i, n in enumerate(names)]
    return wide.select(F.inline(F.array(*rows)))


def compare_null_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """NULL count per shared column on each side ('' is not NULL); one aggregate per side."""
    names = _shared(expected, actual)

    def nulls(df: DataFrame, value: str) -> DataFrame:
        wide = df.agg(*[F.count_if(as_col(n).isNull()).cast("bigint").alias(f"c{i}") for i, n in enumerate(names)])
        return _long(wide, names, "c", value)

    e, a = nulls(expected, "expected_nulls"), nulls(actual, "actual_nulls")
    return e.join(a, "column_name").withColumn("passed", F.col("expected_nulls") == F.col("actual_nulls"))


def _numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.NumericType)


def compare_numeric(expected: DataFrame, actual: DataFrame, tol: float = 1e-6) -> DataFrame:
    """Sum, avg, min, max (as double) of columns numeric on both sides, within ``tol``.

    NULL equals only NULL. Any ``NumericType`` counts (integer, decimal, float).
    """
    names = [n for n in _shared(expected, actual) if _numeric(expected, n) and _numeric(actual, n)]
    stats = ("sum", "avg", "min", "max")
    fns = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}
    schema = "column_name string, stat string, expected_value double, actual_value double, passed boolean"
    if not names:
        return expected.sparkSession.createDataFrame([], schema)

    def agg(df: DataFrame, value: str) -> DataFrame:
        # Integer sums may pass 64 bits.
        value_of = lambda n, s: as_col(n).cast("decimal(38,0)") if s == "sum" and isinstance(
            df.schema[n].dataType, T.IntegralType) else as_col(n)
        exprs = [fns[s](value_of(n, s)).cast("double").alias(f"v{i}_{s}") for i, n in enumerate(names) for s in stats]
        wide = df.agg(*exprs)
        rows = [
            F.struct(F.lit(n).alias("column_name"), F.lit(s).alias("stat"), F.col(f"v{i}_{s}").alias(value))
            for i, n in enumerate(names) for s in stats
        ]
        return wide.select(F.inline(F.array(*rows)))

    e, a = agg(expected, "expected_value"), agg(actual, "actual_value")
    ev, av = F.col("expected_value"), F.col("actual_value")
    ok = (ev.isNull() & av.isNull()) | (ev.isNotNull() & av.isNotNull() & (F.abs(ev - av) <= tol))
    return e.join(a, ["column_name", "stat"]).withColumn("passed", ok)


def compare_keys(expected: DataFrame, actual: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys present on one side only (NULL keys ignored); a missing key column is an error."""
    for side, df in (("expected", expected), ("actual", actual)):
        missing = [k for k in keys if k not in df.columns]
        if missing:
            raise ValueError(f"key column(s) {missing} missing from the {side} side")
    notnull = F.lit(True)
    for k in keys:
        notnull = notnull & as_col(k).isNotNull()
    rows = unequal_parts(expected.where(notnull), actual.where(notnull), keys)
    sides = rows.groupBy(*map(as_col, keys)).agg(F.max("_l").alias("_l"), F.max("_r").alias("_r")).where("_l + _r = 1")
    return sides.select(F.when(F.col("_l") == 1, "expected_only").otherwise("actual_only").alias("side"), *map(as_col, keys))


def _tagged(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of both sides, with 1 in ``_l`` or ``_r`` for the side they are from."""
    return left.select(*[as_col(c) for c in cols], F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*[as_col(c) for c in cols], F.lit(0).alias("_l"), F.lit(1).alias("_r")))


def unequal_parts(left: DataFrame, right: DataFrame, cols: Sequence[str], parts: int = 4096) -> DataFrame:
    """Tagged rows of both sides, without the parts in which the two sides are equal.

    A part is a range of hash values. Each task sums row hashes per part and side, so a comparison
    moves at most ``parts`` sums per task. Where they agree, the part is left out; the chance that
    they agree by accident is that of a 64-bit collision. Both sides are read twice, so store them
    first if they are costly.
    """
    rows = _tagged(left, right, cols)
    hashed = rows.withColumn("_h", F.xxhash64(*[as_col(c) for c in cols]))
    part = F.pmod("_h", F.lit(parts))
    sign = F.col("_l") - F.col("_r")
    low, high = F.col("_h").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("_h", 32)
    sums = hashed.groupBy(part.alias("_part")).agg(F.sum(sign).alias("_n"), F.sum(sign * low).alias("_s"), F.sum(sign * high).alias("_t"))
    unequal = F.broadcast(sums.where("_n != 0 OR _s != 0 OR _t != 0").select("_part"))  # at most ``parts`` rows
    return hashed.withColumn("_part", part).join(unequal, "_part", "left_semi").select(*rows.columns)


def multiset_diff(left: DataFrame, right: DataFrame, cols: Sequence[str], left_tag: str = "expected_only",
                  right_tag: str = "actual_only", side: str = "side") -> DataFrame:
    """Rows of either side not matched on the other, counting multiplicity (NULLs equal).

    Both sides are tagged and counted per distinct row in one aggregation
    (map-side combined); each row is then repeated by its surplus on one side.
    """
    return _surplus(_tagged(left, right, cols), cols, left_tag, right_tag, side)


def _surplus(tagged: DataFrame, cols: Sequence[str], left_tag: str, right_tag: str, side: str) -> DataFrame:
    counts = tagged.groupBy(*[as_col(c) for c in cols]).agg(F.sum("_l").alias("_nl"), F.sum("_r").alias("_nr"))
    surplus = counts.where(F.col("_nl") != F.col("_nr")).select(
        *[as_col(c) for c in cols],
        F.when(F.col("_nl") > F.col("_nr"), F.lit(left_tag)).otherwise(F.lit(right_tag)).alias(side),
        F.abs(F.col("_nl") - F.col("_nr")).alias("_m"),
    )
    return repeat_rows(surplus, "_m").select(side, *[as_col(c) for c in cols])


def whole_row_diff(expected: DataFrame, actual: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of either side not matched on the other, counting multiplicity (NULLs equal)."""
    return _surplus(unequal_parts(expected, actual, cols), cols, "expected_only", "actual_only", "side")


def reconcile(expected: DataFrame, actual: DataFrame, keys: Sequence[str], tol: float = 1e-6) -> DataFrame:
    """All six comparisons as check rows (check, failures, passed) plus ``overall``."""
    counts = compare_row_counts(expected, actual).select(
        F.lit("row_count").alias("check"), F.when(F.col("passed"), 0).otherwise(1).cast("bigint").alias("failures")
    )

    def failing(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count_if(~F.col("passed")).cast("bigint").alias("failures")).select(
            F.lit(name).alias("check"), "failures"
        )

    meta = failing(compare_columns(expected, actual), "schema").unionByName(
        failing(compare_types(expected, actual), "data_types")
    )
    keys_df = compare_keys(expected, actual, keys).agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit("row_diff").alias("check"), "failures"
    )
    checks = (
        counts.unionByName(meta)
        .unionByName(failing(compare_null_counts(expected, actual), "null_counts"))
        .unionByName(failing(compare_numeric(expected, actual, tol), "numeric_aggregations"))
        .unionByName(keys_df)
    ).withColumn("passed", F.col("failures") == 0)
    overall = checks.agg(F.count_if(~F.col("passed")).cast("bigint").alias("failures")).select(
        F.lit("overall").alias("check"), "failures", (F.col("failures") == 0).alias("passed")
    )
    return checks.unionByName(overall)
