"""The daily audit run: bronze roster, silver log and watch-list, gates, gold window.

Layout under one root folder (shared storage)::

    <root>/bronze/staff_roster      roster sheet as text with lineage (overwritten)
    <root>/silver/lookup_log        conformed log of the run window (replaced)
    <root>/silver/watchlist         executive watch-list (replaced)
    <root>/silver/quarantine        log rows with unparseable dates (replaced)
    <root>/gold/watchlist_hits      hit history partitioned by event_date (window replaced)
    <root>/reports/run_<batch_id>   one-row run report (replaced)

Running twice with the same parameters leaves every table as after the first run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.dates import as_date
from vigia.operators.quality import one_row
from vigia.operators.sinks import overwrite_parquet, replace_window
from vigia.plans import log as logplan
from vigia.plans import roster as rp
from vigia.plans import watchlist as wl


class GateFailed(RuntimeError):
    """A quality gate stopped the run before gold was touched."""


@dataclass
class RunReport:
    """Row counts and warnings of one run."""

    batch_id: str
    start: dt.date
    end: dt.date
    counts: dict[str, int] = field(default_factory=dict)
    warnings: list[str] = field(default_factory=list)


def run_daily(spark: SparkSession, log: DataFrame, roster_sheet: DataFrame, root: str, end_date,
              start_date=None, batch_id: str = "manual", ingested_at=None,
              source_path: str = "roster.xlsx#INDEX") -> tuple[DataFrame, RunReport]:
    """Runs bronze to gold for ``start_date..end_date`` and returns (gold window rows, report).

    ``end_date`` is supplied, never read from the clock; ``start_date`` defaults
    to the day before. Gates that fail the run: empty log, empty roster, no
    active employee. Reported only: quarantined dates, NULL watch-list names,
    an empty watch-list.
    """
    end = as_date(end_date)
    start = as_date(start_date) if start_date is not None else end - dt.timedelta(days=1)
    ingested_at = ingested_at or dt.datetime.combine(end, dt.time(0), tzinfo=dt.timezone.utc)
    report = RunReport(batch_id, start, end)
    root = root.rstrip("/")

    # Bronze gates (one small aggregate each), before anything is written.
    text_roster = rp.sheet_as_text(roster_sheet)
    checks = rp.roster_source_checks(text_roster)
    log_rows = log.limit(1).count()
    if log_rows == 0:
        raise GateFailed("access log is empty")
    if checks["rows"] == 0:
        raise GateFailed("roster is empty")
    if checks["active"] == 0:
        raise GateFailed("roster has no active employee")
    bronze = overwrite_parquet(
        rp.add_ingest_metadata(text_roster, batch_id, ingested_at, source_path), f"{root}/bronze/staff_roster"
    )
    report.counts["roster_rows"] = checks["rows"]

    # Silver: quarantine first (before the window drops bad dates), then the window.
    quarantine = overwrite_parquet(logplan.quarantine_bad_dates(log), f"{root}/silver/quarantine")
    silver_log = overwrite_parquet(logplan.conform_log(log, start, end), f"{root}/silver/lookup_log")
    watch = overwrite_parquet(wl.build_watchlist(bronze), f"{root}/silver/watchlist")
    stats = one_row(
        silver_log.agg(F.count(F.lit(1)).alias("silver_log_rows")),
        quarantine.agg(F.count(F.lit(1)).alias("quarantined")),
        watch.agg(F.count(F.lit(1)).alias("watchlist_rows"),
                  F.count_if(F.col("employee_name").isNull()).alias("null_names")),
    ).first()
    q_rows, w_rows, null_names = stats["quarantined"], stats["watchlist_rows"], stats["null_names"]
    report.counts.update(silver_log_rows=stats["silver_log_rows"], quarantined=q_rows, watchlist_rows=w_rows)
    if q_rows:
        report.warnings.append(f"{q_rows} log rows quarantined for unparseable dates")
    if null_names:
        report.warnings.append(f"{null_names} watch-list rows without a name")
    if w_rows == 0:
        report.warnings.append("watch-list is empty")

    # Gold: replace exactly the requested window, keep every other date.
    hits = wl.watchlist_hits(silver_log, watch)
    gold = replace_window(hits, f"{root}/gold/watchlist_hits", "event_date", start, end)
    window_rows = gold.where(F.col("event_date").between(F.lit(start), F.lit(end)))
    report.counts["gold_rows"] = window_rows.count()

    rows = [(report.batch_id, report.start, report.end, k, int(v)) for k, v in report.counts.items()]
    rows += [(report.batch_id, report.start, report.end, "warning: " + w, None) for w in report.warnings]
    spark.createDataFrame(
        rows, "batch_id string, start_date date, end_date date, item string, value bigint"
    ).coalesce(1).write.mode("overwrite").parquet(f"{root}/reports/run_{batch_id}")
    return window_rows.select(*logplan.GOLD_COLUMNS), report
