"""Alert dates, landing parsing, name rules and first contacts on small made-up tables with the
expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigia.functions.dates import parse_clock
from vigia.jobs import audit, contacts, gold
from vigia.operators.reconcile import compare_numeric
from vigia.plans.log import LOG_SCHEMA, conform_log
from vigia.plans.roster import typed_roster

LOG = ("seq bigint, actor string, actor_name string, subject_name string, subject_id string, date_text string, "
       "time_text string, note string, file string, loaded_at timestamp, loaded_by string, active int")
ROSTER = "nome string, cpf string, cargo string, status_fa string, status_igi string, empresa string"


def _row(seq, actor, name, tax_id, day, time="08:00", loaded=dt.datetime(2026, 8, 2, 5)):
    return (seq, actor, None, name, tax_id, day, time, None, "f", loaded, None, 1)


@pytest.fixture
def folder(spark, scratch):
    # Made-up staff and look-ups.
    spark.createDataFrame([("Ana Lima", "012.3-4", "DIRETOR", "ATIVO", "OK", "A"), ("", "9", "PRES", "ATIVO", "OK", "A")],
                          ROSTER).write.parquet(f"{scratch}/staff_roster.parquet")
    spark.createDataFrame([
        _row(1, "u1", "ANA LIMA", "12.34", "01/08/2026"), _row(2, None, "x", "0001234", "01/08/2026", "7:59"),
        _row(3, "u2", "ana lima", "1234", "30/01/2027", "09:00", dt.datetime(2027, 1, 31, 9)),
        _row(4, "u3", "Ana Lima", "5", "31/01/2027", "25:00", dt.datetime(2027, 2, 1, 8, 59)),
        _row(5, "u4", "", "6", "31/01/2027"), _row(6, "u5", "y", "5", "30/01/2027", None),
        _row(7, None, "y", "8", "30/01/2027"), _row(8, "u6", "y", "8", "31/01/2027"), _row(9, "u6", "y", "00", "31/01/2027"),
    ], LOG).write.parquet(f"{scratch}/lookup_log.parquet")
    return scratch


@pytest.mark.parametrize("as_of, days, hits", [("2027-01-31", 1, 3), ("2027-01-31", 0, 2), ("2026-08-02", 1, 4), ("2027-03-01", 5, 0)])
def test_alert_covers_any_date(spark, folder, as_of, days, hits):
    assert gold.alert_summary(spark, folder, as_of, days).first()["hits"] == hits
    assert gold.threshold_alert(spark, folder, as_of, days).first()["state"] == ("TRIGGERED" if hits else "OK")


def test_empty_names_match_each_other_exactly_but_not_when_folded(spark, folder):
    assert [r.seq for r in audit.watchlist_hits(spark, folder, "2027-01-31", "2027-01-31").orderBy("seq").collect()] == [4, 5]
    assert [r.seq for r in audit.watchlist_hits_folded(spark, folder, "2027-01-31", "2027-01-31").collect()] == [4]


def test_long_windows_filter_at_the_scan(spark, folder):
    df = audit.conformed(spark, folder, "2026-01-01", "2027-12-31")
    assert df.count() == 9
    assert "StringEndsWith(date_text,/2026)" in df._jdf.queryExecution().executedPlan().toString()


def test_first_contacts(spark, folder):
    found = {tuple(r) for r in contacts.subject_first_seen(spark, folder).collect()}
    august, january = dt.date(2026, 8, 1), dt.date(2027, 1, 30)
    assert found == {("1234", august, "u1", True), ("5", january, "u5", False),
                     ("6", dt.date(2027, 1, 31), "u4", False), ("8", january, None, False)}


def test_hits_loaded_after_their_last_run(spark, folder):
    # The run of 31 January starts at 09:00 UTC, that of 1 February comes a minute after the load.
    assert [r.seq for r in contacts.unreported_hits(spark, folder).collect()] == [3]


def test_staff_number_must_be_digits_to_the_end(spark):
    columns = "nome, cpf, cargo, matricula, data_admissao, data_desligamento, status_fa".split(", ")
    rows = [(None, None, None, m, None, None, None) for m in ("12", "12\n", "x")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    assert [r.staff_no for r in typed_roster(df).collect()] == [12, None, None]


def test_integer_sums_may_pass_64_bits(spark):
    df = spark.createDataFrame([(2**62,)] * 4, "v bigint")
    stats = {r["stat"]: r for r in compare_numeric(df, df).collect()}
    assert stats["sum"]["expected_value"] == float(2**64) and stats["sum"]["passed"]


def test_clock_text_ends_with_its_minutes(spark):
    rows = spark.createDataFrame([("9:00",), ("9:00\n",), ("23:59",), ("24:00",), ("1:5",)], "t string")
    assert [r[0] for r in rows.select(parse_clock("t")).collect()] == [540, None, 1439, None, None]


def test_windows_of_many_centuries(spark):
    # Made-up dates around the ends of the window, in the log's layout and in others.
    texts = ["31/12/1899", "01/01/1900", "29/02/2000", "31/12/2999", "01/01/3000", "2500-01-01", "1/1/2500", None]
    log = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, date_text string")
    for name, kind in LOG_SCHEMA:
        if name not in log.columns:
            log = log.withColumn(name, F.lit(None).cast(kind))
    assert sorted(r["seq"] for r in conform_log(log, "1900-01-01", "2999-12-31").collect()) == [1, 2, 3]
