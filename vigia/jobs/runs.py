"""End-to-end runs: the validation report and the original visual workflow.

Both return a long-form report so one action materializes everything; the
workflow run also writes its workbook and e-mail outputs as side files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.dates import report_file, report_subject
from vigia.functions.text import normalize_id, prefix_flag
from vigia.jobs.audit import conformed, watchlist, watchlist_hits
from vigia.jobs.migration import legacy_sides
from vigia.jobs.params import AS_OF, AUDIT_END, AUDIT_START, REPORT_TITLE
from vigia.operators.joins import or_placeholder
from vigia.operators.prepare import cleanse, filter_current_month, filter_recent
from vigia.operators.quality import profile
from vigia.operators.reconcile import reconcile
from vigia.operators.sets import top_groups
from vigia.plans import alerts
from vigia.plans import log as logplan
from vigia.plans import watchlist as wl
from vigia.session import read_table, work_path
from vigia.sources.workbook import write_workbooks

def _section(df: DataFrame, section: str, item, value, passed=None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"), item.cast("string").alias("item"), value.cast("string").alias("value"),
        (passed if passed is not None else F.lit(None)).cast("boolean").alias("passed"),
    )


def validation_run(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END,
                   baseline: DataFrame | None = None) -> DataFrame:
    """Window gold checked end to end, as (section, item, value, passed) rows.

    Sections: ``reconcile`` (the legacy export against the migrated month, or
    gold against ``baseline`` when given, on seq), ``profile`` of gold,
    ``invariants``, ``spot_check`` (first ten rows) and ``top_users`` (20).
    """
    gold = watchlist_hits(spark, data_dir, start, end)
    if baseline is not None:
        rec = reconcile(baseline, gold.drop("event_date"), ["seq"])
    else:
        rec = reconcile(*legacy_sides(spark, data_dir), keys=["seq"])
    prof = profile(gold)
    inv = alerts.gold_invariants(gold, conformed(spark, data_dir, start, end), watchlist(spark, data_dir))
    spot = alerts.spot_check(gold, 10)
    top = top_groups(gold, "actor", "subject_id", 20, "lookups", "distinct_ids")
    parts = [
        _section(rec, "reconcile", F.col("check"), F.col("failures"), F.col("passed")),
        _section(prof, "profile", F.col("column_name"),
                 F.to_json(F.struct("rows", "distinct_values", "nulls", "min_value", "max_value"))),
        _section(inv, "invariants", F.col("check"), F.col("failures"), F.col("passed")),
        _section(spot, "spot_check", F.col("seq"), F.to_json(F.struct(*logplan.GOLD_COLUMNS))),
        _section(top, "top_users", F.col("rank"), F.to_json(F.struct("actor", "lookups", "distinct_ids"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def visual_workflow_run(spark: SparkSession, data_dir: str, as_of=AS_OF, root: str | None = None) -> DataFrame:
    """The original workflow: current-month extract from yesterday on, cleansing, name join,
    status filter, per-date workbooks and per-user e-mail tables (or the no-records row).

    Returns the e-mail rows: one per acting user with the HTML table, subject
    and workbook path, or the single placeholder row when there is no hit.
    """
    base = root or work_path(spark, "workflow")
    raw = read_table(spark, data_dir, "lookup_log")
    log = logplan.typed_log(raw).withColumn("event_date", logplan.event_date("date_text"))
    log = filter_recent(filter_current_month(log, "event_date", as_of), "event_date", as_of, 1)
    log = cleanse(log, ["subject_name"], trim=False, case="upper")
    log = log.withColumns(
        {"lookup_key": logplan.lookup_key(), "date_text": F.translate("date_text", "/", "-")}
    )
    roster = read_table(spark, data_dir, "staff_roster")
    roster = roster.withColumns(
        {"cpf_ret": normalize_id("cpf"), "flag": F.when(prefix_flag("cargo", wl.EXECUTIVE_PREFIXES), "1").otherwise("0")}
    )
    roster = cleanse(roster, ["nome"], trim=False, case="upper").where(F.col("flag") == "1")
    hits = (
        log.join(roster.select(F.col("nome").alias("subject_name"), "status_igi"), "subject_name")
        .where(wl.not_terminated("status_igi"))
        .select(*logplan.GOLD_COLUMNS)
    )
    write_workbooks(
        hits.withColumn("_path", report_file(base, "event_date")), "_path", ["event_date"], "Consultas",
        headers={"lookup_key": "Chave cons."}, order_by=["seq", "loaded_at", "file"],
    ).count()
    tables = alerts.report_tables(hits, as_of, 1)
    mails = tables.select(
        "actor", "row_count", "html",
        report_subject(REPORT_TITLE, F.lit(str(as_of)).cast("date")).alias("subject"),
        F.lit(f"{base}").alias("folder"),
    )
    return or_placeholder(mails, {"actor": "Sem registro", "row_count": 0})
