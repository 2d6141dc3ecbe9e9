"""Gold-layer jobs: history with window replacement, the daily run, exports,
alert summary and rule, HTML report tables, spot checks and invariants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.functions.dates import report_file, report_path_text
from vigia.jobs.audit import AUDIT_PARAM_RUNS_SQL, audit_param_runs, conformed, watchlist, watchlist_hits
from vigia.jobs.params import ALERT_DAYS, AS_OF, AUDIT_END, AUDIT_START, REPORT_ROOT
from vigia.jobs.sql_common import GOLD_COLS_SQL, PARSED_LOG_CTE, QUALIFYING_SQL, WATCHLIST_CTE, conformed_cte
from vigia.operators.sinks import read_csv_typed, replace_window, write_by_group, write_clustered, write_csv
from vigia.plans import alerts
from vigia.plans.daily import run_daily
from vigia.plans.log import GOLD_COLUMNS
from vigia.session import bounded_broadcast, cut_lineage, read_table, work_path
from vigia.sources.workbook import read_workbooks, write_workbook, write_workbooks

# Runs used to build the history: an early window, an overlapping later one, and a rerun.
HISTORY_RUNS = (("2026-12-01", "2026-12-15"), ("2026-12-10", "2026-12-31"), ("2026-12-01", "2026-12-15"))
SHEET_NAME = "Consultas"
KEY_HEADER = "Chave cons."  # of the look-up key in workbooks
NO_HITS = "Sem registro"  # under the header LOG, the only line of a report without hits
GOLD_SCHEMA = (
    "event_date date, seq bigint, actor string, actor_name string, subject_name string, subject_id string, "
    "date_text string, time_text string, note string, file string, loaded_at timestamp, loaded_by string, "
    "active int, lookup_key string"
)


def build_history(spark: SparkSession, data_dir: str, path: str, runs=HISTORY_RUNS) -> DataFrame:
    """Runs the hit audit for each window in turn into one history (window replaced each time)."""
    out = None
    for start, end in runs:
        out = replace_window(watchlist_hits(spark, data_dir, start, end), path, "event_date", start, end)
    return out


def gold_window_replace(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The hit history after three overlapping runs on an empty target (no duplicates)."""
    return build_history(spark, data_dir, path or work_path(spark, "gold_history"))


GOLD_WINDOW_REPLACE_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte('2026-12-01', '2026-12-31')}, {WATCHLIST_CTE}
SELECT {GOLD_COLS_SQL} FROM conformed c JOIN watchlist w ON upper(c.subject_name) = upper(w.employee_name)
WHERE {QUALIFYING_SQL}"""


def daily_audit_run(spark: SparkSession, data_dir: str, end_date=AUDIT_END, start_date=AUDIT_START,
                    batch_id: str = "daily-2026-12-31", ingested_at=None, root: str | None = None) -> DataFrame:
    """Bronze to gold for the window; returns the gold rows of the window."""
    gold, _ = run_daily(
        spark, read_table(spark, data_dir, "lookup_log"), read_table(spark, data_dir, "staff_roster"),
        root or work_path(spark, "daily"), end_date, start_date, batch_id,
        ingested_at or dt.datetime(2026, 12, 31, 6, 0, tzinfo=dt.timezone.utc),
    )
    return gold


def gold_clustered_write(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The hit history rewritten range-partitioned and sorted by event date, then actor."""
    history = gold_window_replace(spark, data_dir)
    return write_clustered(history, path or work_path(spark, "gold_clustered"), ["event_date"],
                           ["event_date", "actor"]).select(*GOLD_COLUMNS)


def write_hits_by_date(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END,
                       path: str | None = None) -> DataFrame:
    """Window hits written to one folder per event date (overwriting), read back."""
    hits = watchlist_hits(spark, data_dir, start, end)
    return write_by_group(hits, path or work_path(spark, "hits_by_date"), ["event_date"]).select(*GOLD_COLUMNS)


def hits_csv_export(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END,
                    path: str | None = None) -> DataFrame:
    """Window hits exported as CSV with a header (overwriting), read back with gold types."""
    target = path or work_path(spark, "hits_csv")
    write_csv(watchlist_hits(spark, data_dir, start, end), target)
    return read_csv_typed(spark, target, GOLD_SCHEMA)


def write_hit_workbooks(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END,
                        root: str | None = None, sheet: str = SHEET_NAME) -> DataFrame:
    """One workbook per event date under root/<year>/<month name>/<dd-MM-yyyy>.xlsx; returns the manifest."""
    base = root or work_path(spark, "workbooks")
    hits = watchlist_hits(spark, data_dir, start, end).withColumn("_path", report_file(base, "event_date"))
    return write_workbooks(
        hits, "_path", ["event_date"], sheet, headers={"lookup_key": KEY_HEADER},
        order_by=["seq", "loaded_at", "file"],
    ).select("path", "event_date", "row_count")


def _gold(spark, data_dir, as_of=AS_OF, days: int = ALERT_DAYS):
    """Gold rows from ``as_of - days`` on, without an upper bound."""
    return watchlist_hits(spark, data_dir, dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=days), None)


def export_recent_hits(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = ALERT_DAYS, root: str | None = None,
                       sheet: str = SHEET_NAME, max_rows: int = 500_000) -> DataFrame:
    """Writes the workbook that the alert of ``as_of`` points to, and returns its lines with the hits' types.

    It holds the hits from ``days`` days before on, or one line that says there are none. An earlier
    workbook is replaced. With more than ``max_rows`` hits nothing is written.
    """
    path = report_path_text(root or work_path(spark, "reports"), as_of)
    hits = cut_lineage(_gold(spark, data_dir, as_of, days).select(*GOLD_COLUMNS), "hits")
    if hits.isEmpty():
        write_workbook(spark.createDataFrame([(NO_HITS,)], "LOG string"), path, sheet)
    else:
        write_workbook(hits, path, sheet, {"lookup_key": KEY_HEADER}, max_rows)
    back = read_workbooks(spark, path, sheet).withColumnRenamed(KEY_HEADER, "lookup_key")
    return back.select(*[(F.col(f"`{f.name}`") if f.name.lower() in map(str.lower, back.columns) else F.lit(None)).cast(f.dataType)
                         .alias(f.name) for f in [*hits.schema.fields, T.StructField("log", T.StringType())]])


def alert_summary(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = ALERT_DAYS,
                  root: str = REPORT_ROOT) -> DataFrame:
    """One-row summary of recent hits for the alert."""
    return alerts.alert_summary(_gold(spark, data_dir, as_of, days), as_of, days, root)


ALERT_SUMMARY_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}, {WATCHLIST_CTE},
g AS (SELECT {GOLD_COLS_SQL} FROM conformed c JOIN watchlist w ON upper(c.subject_name) = upper(w.employee_name)
      WHERE {QUALIFYING_SQL})
SELECT CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT actor) AS BIGINT) AS distinct_users,
  CAST(count(DISTINCT subject_id) AS BIGINT) AS distinct_ids, min(event_date) AS first_date, max(event_date) AS last_date,
  '{REPORT_ROOT}/2026/Dezembro/31-12-2026.xlsx' AS report_path
FROM g WHERE event_date >= DATE '{AS_OF}' - INTERVAL {ALERT_DAYS} DAY"""


def threshold_alert(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = ALERT_DAYS,
                    threshold: float = 0.0, template: str = alerts.DEFAULT_TEMPLATE) -> DataFrame:
    """Alert state (TRIGGERED / OK), metric and message from the summary."""
    return alerts.threshold_alert(alert_summary(spark, data_dir, as_of, days), threshold, template)


def report_tables(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = ALERT_DAYS) -> DataFrame:
    """The recent hits as one HTML table per acting user."""
    return alerts.report_tables(_gold(spark, data_dir, as_of, days), as_of, days)


def gold_spot_check(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END, n: int = 10) -> DataFrame:
    """The first n hits of the window by sequence number."""
    return alerts.spot_check(watchlist_hits(spark, data_dir, start, end), n)


def gold_invariants(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """The five gold invariants for the window."""
    return alerts.gold_invariants(
        watchlist_hits(spark, data_dir, start, end), conformed(spark, data_dir, start, end), watchlist(spark, data_dir)
    )


GOLD_INVARIANTS_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}, {WATCHLIST_CTE},
g AS (SELECT {GOLD_COLS_SQL} FROM conformed c JOIN watchlist w ON upper(c.subject_name) = upper(w.employee_name)
      WHERE {QUALIFYING_SQL}),
m AS (SELECT count(*) AS n FROM g JOIN watchlist w ON upper(g.subject_name) = upper(w.employee_name)),
s AS (SELECT count(*) AS rows, count(*) FILTER (WHERE contains(date_text, '/')) AS dn,
        count(*) FILTER (WHERE lookup_key IS NULL OR lookup_key <> coalesce(actor, '') || coalesce(actor_name, '')
          || coalesce(subject_name, '') || coalesce(subject_id, '') || coalesce(replace(date_text, '-', '/'), '')) AS kc,
        count(DISTINCT seq) AS ds FROM g),
o AS (SELECT count(*) AS n FROM (SELECT DISTINCT lookup_key FROM g WHERE lookup_key IS NOT NULL
        EXCEPT SELECT lookup_key FROM conformed))
SELECT "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 'date_normalized' AS "check", dn AS failures FROM s UNION ALL
  SELECT 'keys_in_silver', o.n FROM o UNION ALL
  SELECT 'join_consistent', abs(m.n - s.rows) FROM m, s UNION ALL
  SELECT 'key_consistent', kc FROM s UNION ALL
  SELECT 'seq_unique', rows - ds FROM s)"""


THRESHOLD_ALERT_SQL = f"""WITH s AS ({ALERT_SUMMARY_SQL})
SELECT CASE WHEN CAST(hits AS DOUBLE) > 0 THEN 'TRIGGERED' ELSE 'OK' END AS state, CAST(hits AS DOUBLE) AS metric_value,
  CASE WHEN CAST(hits AS DOUBLE) > 0 THEN CAST(hits AS VARCHAR) || ' consulta(s) de CPF de executivos por '
    || CAST(distinct_users AS VARCHAR) || ' usuario(s), ' || CAST(distinct_ids AS VARCHAR)
    || ' CPF(s) distintos. Relatorio: ' || report_path END AS message
FROM s"""


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert of every audit setup on each day of its span: hits, users and state.

    Hits are counted per setup, date and user first, so only these counts meet the days whose
    alert covers them.
    """
    params = read_table(spark, data_dir, "audit_params").where("start_date <= end_date").select(
        F.col("param_id").cast("int").alias("param_id"), "start_date", "end_date", "export_days")
    daily = audit_param_runs(spark, data_dir).groupBy("param_id", "event_date", "actor").agg(F.count(F.lit(1)).alias("_n"))
    last = F.least(F.date_add("event_date", F.col("export_days").cast("int")), "end_date")
    counts = (daily.join(bounded_broadcast(params), "param_id").where("export_days >= 0")
              .select("param_id", "actor", "_n", F.explode(F.sequence("event_date", last)).alias("as_of"))
              .groupBy("param_id", "as_of", "actor").agg(F.sum("_n").alias("_n"))
              .groupBy("param_id", "as_of").agg(F.sum("_n").alias("hits"), F.count("actor").alias("distinct_users")))
    days = params.select("param_id", F.explode(F.sequence("start_date", "end_date")).alias("as_of"))
    return days.join(counts, ["param_id", "as_of"], "left").select(
        "param_id", "as_of", F.coalesce("hits", F.lit(0)).alias("hits"),
        F.coalesce("distinct_users", F.lit(0)).alias("distinct_users"),
        F.when(F.col("hits") > 0, "TRIGGERED").otherwise("OK").alias("state"))


ALERT_BACKTEST_SQL = f"""WITH runs AS ({AUDIT_PARAM_RUNS_SQL}),
days AS (SELECT param_id, export_days, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS as_of
         FROM audit_params WHERE start_date <= end_date)
SELECT CAST(d.param_id AS INTEGER) AS param_id, d.as_of, CAST(count(r.param_id) AS BIGINT) AS hits,
  CAST(count(DISTINCT r.actor) AS BIGINT) AS distinct_users, CASE WHEN count(r.param_id) > 0 THEN 'TRIGGERED' ELSE 'OK' END AS state
FROM days d LEFT JOIN runs r ON r.param_id = d.param_id AND r.event_date BETWEEN d.as_of - d.export_days AND d.as_of
GROUP BY d.param_id, d.as_of"""
