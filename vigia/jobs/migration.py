"""Migration reconciliation: the legacy tool's December export against the migrated log.

Expected (E) is the legacy export as delivered. Actual (A) is the December
part of the access log in the export's layout: rows whose date text is a
real ``dd/MM/yyyy`` date in December 2026, date text with dashes, the 12 log
columns, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.text import composite_key
from vigia.jobs.params import MIGRATION_MONTH
from vigia.jobs.sql_common import LOG_COLS_SQL, PARSED_LOG_CTE
from vigia.operators import reconcile as rc
from vigia.operators.quality import check_derived
from vigia.plans import log as logplan
from vigia.session import read_table


def legacy_sides(spark: SparkSession, data_dir: str, month=MIGRATION_MONTH) -> tuple[DataFrame, DataFrame]:
    """(expected, actual) for the migration month."""
    expected = read_table(spark, data_dir, "legacy_export")
    actual = logplan.conform_log(read_table(spark, data_dir, "lookup_log"), *month).select(*logplan.LOG_COLUMNS)
    return expected, actual


def compare_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the legacy export and the migrated month."""
    return rc.compare_row_counts(*legacy_sides(spark, data_dir))


def compare_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns missing from or extra in the migrated data, order ignored."""
    return rc.compare_columns(*legacy_sides(spark, data_dir))


def compare_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark SQL type of every shared column on both sides."""
    return rc.compare_types(*legacy_sides(spark, data_dir))


def compare_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per shared column on both sides."""
    return rc.compare_null_counts(*legacy_sides(spark, data_dir))


def compare_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean, min and max of shared numeric columns within 1e-6."""
    return rc.compare_numeric(*legacy_sides(spark, data_dir))


def compare_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence numbers present on one side only."""
    return rc.compare_keys(*legacy_sides(spark, data_dir), keys=["seq"])


def whole_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row multiset difference on the 12 log columns, active as text on both sides."""
    e, a = legacy_sides(spark, data_dir)
    e = e.withColumn("active", F.col("active").cast("string"))
    a = a.withColumn("active", F.col("active").cast("string"))
    return rc.whole_row_diff(e, a, logplan.LOG_COLUMNS)


def reconcile_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six comparisons and the overall verdict."""
    return rc.reconcile(*legacy_sides(spark, data_dir), keys=["seq"])


def check_derived_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the export's stored composite key equals its recomputation from the row."""
    return derived_key_check(spark, data_dir)[0]


def derived_key_check(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(summary, offending rows) of the stored-key check on the legacy export."""
    e = read_table(spark, data_dir, "legacy_export")
    key = composite_key("actor", "actor_name", "subject_name", "subject_id", F.translate("date_text", "-", "/"))
    return check_derived(e, "chave_cons", key)


_ACTUAL_CTE = f"""{PARSED_LOG_CTE},
a AS (SELECT seq, actor, actor_name, subject_name, subject_id, replace(date_text, '/', '-') AS date_text, time_text,
        note, file, loaded_at, loaded_by, active FROM parsed
      WHERE event_date BETWEEN DATE '{MIGRATION_MONTH[0]}' AND DATE '{MIGRATION_MONTH[1]}')"""

COMPARE_ROW_COUNTS_SQL = f"""WITH {_ACTUAL_CTE}
SELECT CAST(e AS BIGINT) AS expected_rows, CAST(x AS BIGINT) AS actual_rows, CAST(x - e AS BIGINT) AS difference,
  x = e AS passed FROM (SELECT (SELECT count(*) FROM legacy_export) AS e, (SELECT count(*) FROM a) AS x)"""

_SPARK_TYPE = """CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
  WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double'
  WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END"""

COMPARE_COLUMNS_SQL = f"""WITH {_ACTUAL_CTE},
e AS (SELECT column_name FROM (DESCRIBE legacy_export)),
x AS (SELECT column_name FROM (DESCRIBE a))
SELECT coalesce(e.column_name, x.column_name) AS column_name, e.column_name IS NOT NULL AS in_expected,
  x.column_name IS NOT NULL AS in_actual, e.column_name IS NOT NULL AND x.column_name IS NOT NULL AS passed
FROM e FULL JOIN x ON e.column_name = x.column_name"""

COMPARE_TYPES_SQL = f"""WITH {_ACTUAL_CTE},
e AS (SELECT column_name, {_SPARK_TYPE.replace('data_type', 'column_type')} AS t FROM (DESCRIBE legacy_export)),
x AS (SELECT column_name, {_SPARK_TYPE.replace('data_type', 'column_type')} AS t FROM (DESCRIBE a))
SELECT e.column_name, e.t AS expected_type, x.t AS actual_type, e.t = x.t AS passed
FROM e JOIN x ON e.column_name = x.column_name"""


def _nulls_sql() -> str:
    parts = [
        f"SELECT '{n}' AS column_name, (SELECT count(*) - count({n}) FROM legacy_export) AS e, "
        f"(SELECT count(*) - count({n}) FROM a) AS x" for n in logplan.LOG_COLUMNS
    ]
    body = "\nUNION ALL\n".join(parts)
    return (f"WITH {_ACTUAL_CTE}\nSELECT column_name, CAST(e AS BIGINT) AS expected_nulls, "
            f"CAST(x AS BIGINT) AS actual_nulls, e = x AS passed FROM (\n{body})")


COMPARE_NULL_COUNTS_SQL = _nulls_sql()

COMPARE_NUMERIC_SQL = f"""WITH {_ACTUAL_CTE},
s AS (SELECT * FROM (VALUES ('sum'), ('avg'), ('min'), ('max')) v(stat)),
ev AS (SELECT CAST(sum(seq) AS DOUBLE) AS sum, avg(seq) AS avg, CAST(min(seq) AS DOUBLE) AS min,
         CAST(max(seq) AS DOUBLE) AS max FROM legacy_export),
xv AS (SELECT CAST(sum(seq) AS DOUBLE) AS sum, avg(seq) AS avg, CAST(min(seq) AS DOUBLE) AS min,
         CAST(max(seq) AS DOUBLE) AS max FROM a),
j AS (SELECT stat,
  CASE stat WHEN 'sum' THEN ev.sum WHEN 'avg' THEN ev.avg WHEN 'min' THEN ev.min ELSE ev.max END AS e,
  CASE stat WHEN 'sum' THEN xv.sum WHEN 'avg' THEN xv.avg WHEN 'min' THEN xv.min ELSE xv.max END AS x
  FROM s, ev, xv)
SELECT 'seq' AS column_name, stat, e AS expected_value, x AS actual_value,
  (e IS NULL AND x IS NULL) OR coalesce(abs(e - x) <= 1e-6, false) AS passed FROM j"""

COMPARE_KEYS_SQL = f"""WITH {_ACTUAL_CTE}
SELECT 'expected_only' AS side, seq FROM (SELECT seq FROM legacy_export WHERE seq IS NOT NULL EXCEPT SELECT seq FROM a)
UNION ALL
SELECT 'actual_only' AS side, seq FROM (SELECT seq FROM a WHERE seq IS NOT NULL EXCEPT SELECT seq FROM legacy_export)"""

_DIFF_COLS = LOG_COLS_SQL.replace("active", "CAST(active AS VARCHAR) AS active")

WHOLE_ROW_DIFF_SQL = f"""WITH {_ACTUAL_CTE},
e AS (SELECT {_DIFF_COLS} FROM legacy_export), x AS (SELECT {_DIFF_COLS} FROM a)
SELECT 'expected_only' AS side, * FROM (SELECT * FROM e EXCEPT ALL SELECT * FROM x)
UNION ALL
SELECT 'actual_only' AS side, * FROM (SELECT * FROM x EXCEPT ALL SELECT * FROM e)"""

CHECK_DERIVED_KEY_SQL = """SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE chave_cons IS NULL OR chave_cons <> coalesce(actor, '') || coalesce(actor_name, '')
    || coalesce(subject_name, '') || coalesce(subject_id, '') || coalesce(replace(date_text, '-', '/'), ''))
    AS BIGINT) AS mismatches,
  count(*) FILTER (WHERE chave_cons IS NULL OR chave_cons <> coalesce(actor, '') || coalesce(actor_name, '')
    || coalesce(subject_name, '') || coalesce(subject_id, '') || coalesce(replace(date_text, '-', '/'), '')) = 0
    AS passed
FROM legacy_export"""

RECONCILE_LEGACY_SQL = f"""WITH rc AS ({COMPARE_ROW_COUNTS_SQL}), cc AS ({COMPARE_COLUMNS_SQL}),
ct AS ({COMPARE_TYPES_SQL}), cn AS ({COMPARE_NULL_COUNTS_SQL}), cm AS ({COMPARE_NUMERIC_SQL}), ck AS ({COMPARE_KEYS_SQL}),
checks AS (
  SELECT 'row_count' AS "check", CASE WHEN (SELECT passed FROM rc) THEN 0 ELSE 1 END AS failures UNION ALL
  SELECT 'schema', (SELECT count(*) FILTER (WHERE NOT passed) FROM cc) UNION ALL
  SELECT 'data_types', (SELECT count(*) FILTER (WHERE NOT passed) FROM ct) UNION ALL
  SELECT 'null_counts', (SELECT count(*) FILTER (WHERE NOT passed) FROM cn) UNION ALL
  SELECT 'numeric_aggregations', (SELECT count(*) FILTER (WHERE NOT passed) FROM cm) UNION ALL
  SELECT 'row_diff', (SELECT count(*) FROM ck))
SELECT "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
UNION ALL
SELECT 'overall', CAST(count(*) FILTER (WHERE failures > 0) AS BIGINT), count(*) FILTER (WHERE failures > 0) = 0
FROM checks"""


def legacy_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of a look-up that differ between the legacy export and the migrated month, field by field.

    Distinct rows of both sides are gathered per sequence number, in one exchange. Columns are
    compared as sets of text, so repeated rows change nothing.
    """
    fields = [c for c in logplan.LOG_COLUMNS if c != "seq"]
    as_text = {c: F.col(c).cast("string") for c in fields} | {
        "loaded_at": F.date_format(F.to_utc_timestamp("loaded_at", F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")}
    expected, actual = (side.select(F.col("seq").cast("bigint").alias("seq"), F.lit(i).alias("_side"),
                                    F.struct(*(as_text[c].alias(c) for c in fields)).alias("_row"))
                        for i, side in enumerate(legacy_sides(spark, data_dir)))
    rows = expected.unionByName(actual).where(F.col("seq").isNotNull()).groupBy("seq").agg(
        *(F.collect_set(F.when(F.col("_side") == i, F.col("_row"))).alias(name) for i, name in enumerate(("_e", "_a"))))
    values = lambda side, c: F.sort_array(F.array_distinct(F.col(f"{side}.{c}")))
    changes = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), values("_e", c).alias("expected_values"),
                                           values("_a", c).alias("actual_values")) for c in fields)))
    return (rows.where((F.size("_e") > 0) & (F.size("_a") > 0) & (F.sort_array("_e") != F.sort_array("_a")))
            .select("seq", changes.alias("_c")).select("seq", "_c.*")
            .where(F.col("expected_values") != F.col("actual_values")))


def _long_sql(table: str, side: int) -> str:
    """(seq, column, side, text) of every value of a table in the log's layout."""
    text = lambda c: f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')" if c == "loaded_at" else f"CAST({c} AS VARCHAR)"
    return " UNION ALL ".join(f"SELECT seq, '{c}' AS c, {side} AS side, {text(c)} AS v FROM {table}"
                              for c in logplan.LOG_COLUMNS if c != "seq")


LEGACY_VALUE_CHANGES_SQL = f"""WITH {_ACTUAL_CTE},
v AS (SELECT DISTINCT * FROM ({_long_sql('legacy_export', 0)} UNION ALL {_long_sql('a', 1)})),
s AS (SELECT seq, c, list(v ORDER BY v NULLS FIRST) FILTER (WHERE side = 0) AS e,
        list(v ORDER BY v NULLS FIRST) FILTER (WHERE side = 1) AS a FROM v GROUP BY seq, c)
SELECT CAST(seq AS BIGINT) AS seq, c AS column_name, e AS expected_values, a AS actual_values
FROM s WHERE e IS NOT NULL AND a IS NOT NULL AND e IS DISTINCT FROM a"""
