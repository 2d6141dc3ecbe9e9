"""A hand-built log and roster with known answers for the audit building blocks.

All names, ids and logins below are made up for this test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigia.operators.joins import or_placeholder
from vigia.operators.quality import check_unique
from vigia.operators.windows import later_rows
from vigia.plans import alerts
from vigia.plans import log as logplan
from vigia.plans import watchlist as wl

ROSTER_COLS = ["nome", "cpf", "cargo", "status_fa", "status_igi", "empresa", "login_ad", "matricula", "email",
               "departamento", "data_admissao", "data_desligamento", "gestor", "gestor_email", "gestor_status"]

# Made-up staff: name, taxpayer id, title, access status.
STAFF = [
    ("Ana Lima", "012.345.678-00", "DIRETOR EXECUTIVO", "ATIVO"),
    ("Bruno Reis", "111.111.111-11", "MEMBRO DO COMITE", "DESLIGADO COMPLETAMENTE"),
    ("João Melo", "222.222.222-22", "presidente", "ATIVO"),
    ("Carla Dias", "333.333.333-33", "ANALISTA", "ATIVO"),
    ("Davi Rosa", None, "DIRETOR", None),
    ("Eva Luz", "444.444.444-44", "DIRETOR", "ATIVO"),
    ("Eva Luz", "555.555.555-55", "MEMBRO", "ATIVO"),
]

# Made-up look-ups: seq, actor, subject name, subject id, date text.
LOOKUPS = [
    (1, "op1", "ana lima", "01234567800", "31/01/2024"),
    (2, "op1", "ana lima", "01234567800", "31/01/2024"),
    (3, "op1", "Bruno Reis", "11111111111", "01/02/2024"),
    (4, "op2", "JOAO MELO", "22222222222", "01/02/2024"),
    (5, "op2", "Carla Dias", "33333333333", "01/02/2024"),
    (6, "op2", "Davi Rosa", None, "01/02/2024"),
    (7, None, "Eva Luz", "44444444444", "01/02/2024"),
    (8, "op1", "Ana Lima", "01234567800", "30/01/2024"),
    (9, "op1", "Ana Lima", "01234567800", "31/02/2024"),
    (10, "Ana Lima", "Carla Dias", "33333333333", "01/02/2024"),
    (11, "Ana Lima", "Carla Dias", "33333333333", "01/02/2024"),
]
START, END = "2024-01-31", "2024-02-01"


@pytest.fixture(scope="module")
def tables(spark):
    roster = spark.createDataFrame(
        [(n, c, t, None, s) + (None,) * 10 for n, c, t, s in STAFF],
        ", ".join(f"{c} string" for c in ROSTER_COLS),
    )
    schema = ", ".join(f"{n} {t}" for n, t in logplan.LOG_SCHEMA)
    log = spark.createDataFrame(
        [(s, a, a, n, i, d, None, None, "f.txt", None, None, None) for s, a, n, i, d in LOOKUPS], schema
    ).withColumn("loaded_at", F.lit("2024-02-02 00:00:00").cast("timestamp"))
    return log, roster


def seqs(df):
    return sorted(r["seq"] for r in df.select("seq").collect())


def test_quarantine_holds_the_impossible_date(tables):
    log, _ = tables
    q = logplan.quarantine_bad_dates(log).collect()
    assert [(r["seq"], r["failed_rules"]) for r in q] == [(9, ["date_invalid"])]


def test_watchlist_has_six_rows(tables):
    _, roster = tables
    w = wl.build_watchlist(roster)
    assert w.count() == 6
    ana = w.where(F.col("employee_name") == "Ana Lima").first()
    assert ana["tax_id_norm"] == "1234567800"


def test_name_hits_inner_semi_folded_and_by_id(tables):
    log, roster = tables
    c = logplan.conform_log(log, START, END)
    w = wl.build_watchlist(roster)
    assert seqs(wl.watchlist_hits(c, w)) == [1, 2, 7, 7]
    assert seqs(wl.watchlist_hit_rows(c, w)) == [1, 2, 7]
    assert seqs(wl.watchlist_hits(c, w, "folded")) == [1, 2, 4, 7, 7]
    assert seqs(wl.watchlist_hits(c, w, "id")) == [1, 2, 4, 7]


def test_namesakes_break_uniqueness_and_cardinality(tables):
    log, roster = tables
    c = logplan.conform_log(log, START, END)
    w = wl.build_watchlist(roster)
    hits = wl.watchlist_hits(c, w)
    assert not check_unique(hits, ["seq"]).first()["passed"]
    dist = {r["matches"]: r["log_rows"] for r in wl.join_cardinality(c, w).collect()}
    assert dist.get(2) == 1


def test_repeats_of_the_five_part_key(tables):
    log, roster = tables
    parsed = logplan.typed_log(log).withColumns(
        {"event_date": logplan.event_date("date_text"), "lookup_key": logplan.lookup_key()}
    )
    repeats = later_rows(parsed, ["lookup_key"], ["seq", "loaded_at", "file"])
    assert seqs(repeats) == [2, 11]
    ranked = repeats.withColumn("_rank", F.lit(2))
    assert seqs(wl.repeated_lookups(ranked, wl.build_watchlist(roster), START, END)) == [2]


def test_alert_summary_and_rule(tables):
    log, roster = tables
    gold = wl.watchlist_hits(logplan.conform_log(log, START, END), wl.build_watchlist(roster))
    s = alerts.alert_summary(gold, "2024-02-01", 1, "/r").first()
    assert (s["hits"], s["distinct_users"], s["distinct_ids"]) == (4, 1, 2)
    assert (str(s["first_date"]), str(s["last_date"])) == ("2024-01-31", "2024-02-01")
    assert s["report_path"] == "/r/2024/Fevereiro/01-02-2024.xlsx"
    fired = alerts.threshold_alert(alerts.alert_summary(gold, "2024-02-01", 1, "/r")).first()
    assert fired["state"] == "TRIGGERED" and "4" in fired["message"]


def test_empty_window_gives_placeholder_and_quiet_alert(tables):
    log, roster = tables
    gold = wl.watchlist_hits(logplan.conform_log(log, START, END), wl.build_watchlist(roster))
    recent = alerts.recent(gold, "2024-03-01", 1)
    out = or_placeholder(recent.select(F.col("actor").alias("LOG")), {"LOG": "Sem registro"}).collect()
    assert [r["LOG"] for r in out] == ["Sem registro"]
    quiet = alerts.threshold_alert(alerts.alert_summary(gold, "2024-03-01", 1, "/r")).first()
    assert quiet["state"] == "OK" and quiet["message"] is None and quiet["metric_value"] == 0.0
