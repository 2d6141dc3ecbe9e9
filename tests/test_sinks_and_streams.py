"""Sinks and streams: round trips, idempotent reruns, history kept, restarts
without duplicates. Every test writes into its own new scratch folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import bag
from vigia.jobs import audit, gold, roster
from vigia.operators.sinks import read_csv_typed, replace_window, write_csv
from vigia.plans.daily import GateFailed, run_daily
from vigia.session import read_table
from vigia.sources.workbook import read_workbooks, sheet_rows
from vigia.streaming.hits import stream_daily_counts, stream_watchlist_hits


def test_window_replace_keeps_history_and_is_idempotent(spark, mid_dir, scratch):
    path = os.path.join(scratch, "gold")

    def hits(s, e):
        return audit.watchlist_hits(spark, mid_dir, s, e)

    replace_window(hits("2026-12-01", "2026-12-15"), path, "event_date", "2026-12-01", "2026-12-15")
    replace_window(hits("2026-12-10", "2026-12-31"), path, "event_date", "2026-12-10", "2026-12-31")
    first = bag(replace_window(hits("2026-12-01", "2026-12-15"), path, "event_date", "2026-12-01",
                               "2026-12-15").collect())
    assert first == bag(hits("2026-12-01", "2026-12-31").collect())
    again = bag(replace_window(hits("2026-12-01", "2026-12-15"), path, "event_date", "2026-12-01",
                               "2026-12-15").collect())
    assert again == first
    # An emptied window removes that window's dates and keeps all others.
    empty = hits("2026-12-01", "2026-12-15").where(F.lit(False))
    after = replace_window(empty, path, "event_date", "2026-12-01", "2026-12-15")
    assert bag(after.collect()) == bag(hits("2026-12-16", "2026-12-31").collect())


def test_window_replace_rejects_rows_outside(spark, mid_dir, scratch):
    rows = audit.watchlist_hits(spark, mid_dir, "2026-12-01", "2026-12-31")
    with pytest.raises(ValueError):
        replace_window(rows, os.path.join(scratch, "g"), "event_date", "2026-12-01", "2026-12-15")


def test_daily_run_twice_changes_nothing(spark, small_dir, scratch):
    log = read_table(spark, small_dir, "lookup_log")
    sheet = read_table(spark, small_dir, "staff_roster")
    g1, report = run_daily(spark, log, sheet, scratch, "2026-12-31", "2026-12-01", "b1")
    rows1 = bag(g1.collect())
    assert rows1 == bag(audit.watchlist_hits(spark, small_dir, "2026-12-01", "2026-12-31").collect())
    assert report.counts["quarantined"] >= 0
    tables = ["bronze/staff_roster", "silver/lookup_log", "silver/watchlist", "gold/watchlist_hits"]
    before = {t: bag(spark.read.parquet(os.path.join(scratch, t)).collect()) for t in tables}
    g2, _ = run_daily(spark, log, sheet, scratch, "2026-12-31", "2026-12-01", "b1")
    assert bag(g2.collect()) == rows1
    for t in tables:
        assert bag(spark.read.parquet(os.path.join(scratch, t)).collect()) == before[t], t


def test_daily_run_gates_stop_before_gold(spark, small_dir, scratch):
    log = read_table(spark, small_dir, "lookup_log")
    sheet = read_table(spark, small_dir, "staff_roster").withColumn("status_fa", F.lit("DESLIGADO"))
    with pytest.raises(GateFailed):
        run_daily(spark, log, sheet, scratch, "2026-12-31")
    assert not os.path.exists(os.path.join(scratch, "gold"))
    with pytest.raises(GateFailed):
        run_daily(spark, log.where(F.lit(False)), read_table(spark, small_dir, "staff_roster"), scratch, "2026-12-31")


def test_csv_round_trip_keeps_null_and_empty_apart(spark, scratch):
    # Made-up rows with NULL, empty text, spaces, quotes, separators and line breaks.
    rows = [(1, None, "", " x ", 'a "q"', "l1\nl2", "a,b"), (2, "y", None, "", "", None, "")]
    df = spark.createDataFrame(rows, "id int, a string, b string, c string, d string, e string, f string")
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    back = read_csv_typed(spark, path, "id int, a string, b string, c string, d string, e string, f string")
    assert bag(back.collect()) == bag(rows)


def test_hits_csv_export_round_trip(spark, small_dir, scratch):
    back = gold.hits_csv_export(spark, small_dir, path=os.path.join(scratch, "hits"))
    assert bag(back.collect()) == bag(audit.watchlist_hits(spark, small_dir).collect())


def test_workbooks_written_on_executors_read_back(spark, small_dir, scratch):
    manifest = gold.write_hit_workbooks(spark, small_dir, root=scratch).collect()
    hits = audit.watchlist_hits(spark, small_dir).collect()
    assert sum(m["row_count"] for m in manifest) == len(hits)
    one = manifest[0]
    with open(one["path"], "rb") as fh:
        rows = sheet_rows(fh.read(), "Consultas")
    assert rows[0][-1] == "Chave cons." and len(rows) - 1 == one["row_count"]
    back = read_workbooks(spark, os.path.join(scratch, "*", "*", "*.xlsx"), "Consultas")
    assert back.count() == len(hits)
    seqs = sorted(int(r["seq"]) for r in back.select("seq").collect())
    assert seqs == sorted(h["seq"] for h in hits)


def test_workbook_limit_fails_before_writing(spark, small_dir, scratch):
    from vigia.functions.dates import report_file
    from vigia.sources.workbook import write_workbooks

    hits = audit.watchlist_hits(spark, small_dir).withColumn("_path", report_file(scratch, "event_date"))
    with pytest.raises(ValueError):
        write_workbooks(hits, "_path", ["event_date"], "S", max_rows=1)
    assert os.listdir(scratch) == []


def test_upsert_replaces_matching_keys(spark, mid_dir, scratch):
    out = roster.upsert_roster(spark, mid_dir, os.path.join(scratch, "merged"))
    target = read_table(spark, mid_dir, "staff_roster")
    leavers = read_table(spark, mid_dir, "roster_leavers")
    from vigia.functions.text import normalize_id

    keys = {r[0] for r in leavers.select(normalize_id("cpf")).collect() if r[0]}
    kept = [r for r in target.collect() if not r["cpf"] or normalize_id_py(r["cpf"]) not in keys]
    assert out.count() == len(kept) + leavers.where(
        normalize_id("cpf").isNull() | (normalize_id("cpf") == "")).count() + len(keys)


def normalize_id_py(cpf: str) -> str:
    return cpf.replace(".", "").replace("-", "").lstrip("0")


def test_clustered_write_keeps_rows_and_narrows_files(spark, small_dir, scratch):
    out = gold.gold_clustered_write(spark, small_dir, os.path.join(scratch, "clustered"))
    assert bag(out.collect()) == bag(gold.gold_window_replace(spark, small_dir, os.path.join(scratch, "h")).collect())
    spans = out.groupBy(F.input_file_name()).agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    ranges = sorted((r["lo"], r["hi"]) for r in spans.collect())
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def _split_table(spark, src, dest, col, parts):
    """Writes a table as several files ordered by ``col`` (later files hold later rows)."""
    df = spark.read.parquet(src)
    df = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(col)))
    for b in range(1, parts + 1):
        df.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("overwrite").parquet(os.path.join(dest, f"part{b}"))
    return [os.path.join(dest, f"part{b}") for b in range(1, parts + 1)]


def _stage(spark, parts, folder, upto):
    import glob
    import shutil

    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            target = os.path.join(folder, f"file{i}.parquet")
            if not os.path.exists(target):
                shutil.copy(f, target)


def test_hit_stream_and_daily_counts_survive_restart(spark, small_dir, scratch):
    parts = _split_table(spark, os.path.join(small_dir, "lookup_log.parquet"), os.path.join(scratch, "src"),
                         "loaded_at", 3)
    source = os.path.join(scratch, "log")
    roster_df = read_table(spark, small_dir, "staff_roster")
    _stage(spark, parts, source, 2)
    stream_watchlist_hits(spark, source, roster_df, os.path.join(scratch, "hits"))
    stream_daily_counts(spark, source, roster_df, os.path.join(scratch, "daily"))
    _stage(spark, parts, source, 3)
    hits = stream_watchlist_hits(spark, source, roster_df, os.path.join(scratch, "hits"), max_files_per_trigger=1)
    want = audit.watchlist_hits(spark, small_dir, "1900-01-01", "2999-12-31")
    assert bag(hits.collect()) == bag(want.collect())
    daily = stream_daily_counts(spark, source, roster_df, os.path.join(scratch, "daily"))
    c = audit.conformed(spark, small_dir, None, None)
    looks = {r[0]: r[1] for r in c.groupBy("event_date").count().collect()}
    h = {r[0]: r[1] for r in want.groupBy("event_date").count().collect()}
    assert {r["event_date"]: (r["lookups"], r["hits"]) for r in daily.collect()} == {
        d: (n, h.get(d, 0)) for d, n in looks.items()
    }
