"""Report-style jobs checked against plain-Python versions of the same rows."""

from __future__ import annotations

import html
import json
import re
import xml.etree.ElementTree as ET

from tests.helpers import bag
from vigia.jobs import audit, gold, migration, roster, runs
from vigia.plans import alerts
from vigia.session import read_table


def test_report_tables_hold_every_recent_row(spark, mid_dir):
    tables = {r["actor"]: r for r in gold.report_tables(spark, mid_dir).collect()}
    recent = alerts.recent(audit.watchlist_hits(spark, mid_dir), "2026-12-31", 1).collect()
    per_actor = {}
    for r in recent:
        per_actor.setdefault(r["actor"], []).append(r)
    assert set(tables) == set(per_actor)
    for actor, rows in per_actor.items():
        t = tables[actor]
        assert t["row_count"] == len(rows)
        body = re.findall(r"<tr>(.*?)</tr>", t["html"])[1:]
        assert len(body) == len(rows)
        ordered = sorted(rows, key=lambda r: (r["seq"], r["loaded_at"]))
        for tr, r in zip(body, ordered):
            cells = [html.unescape(c) for c in re.findall(r"<td>(.*?)</td>", tr, re.S)]
            assert cells[1] == str(r["seq"]) and cells[-1] == (r["lookup_key"] or "")


def test_spot_check_is_the_first_rows(spark, mid_dir):
    got = gold.gold_spot_check(spark, mid_dir).collect()
    rows = audit.watchlist_hits(spark, mid_dir).collect()

    def key(r):
        return (r["seq"], r["loaded_at"], r["file"], r["lookup_key"])

    want = sorted(rows, key=key)[:10]
    assert [key(r) for r in got] == [key(r) for r in want]


def test_validation_report_sections(spark, small_dir):
    report = runs.validation_run(spark, small_dir).collect()
    sections = {r["section"] for r in report}
    assert sections == {"reconcile", "profile", "invariants", "spot_check", "top_users"}
    rec = {(r["item"], int(r["value"]), r["passed"]) for r in report if r["section"] == "reconcile"}
    assert rec == {(r["check"], r["failures"], r["passed"]) for r in migration.reconcile_legacy(spark, small_dir).collect()}


def test_workflow_run_mails_or_placeholder(spark, small_dir, scratch):
    out = runs.visual_workflow_run(spark, small_dir, root=scratch).collect()
    assert out
    if len(out) == 1 and out[0]["actor"] == "Sem registro":
        assert out[0]["html"] is None
    else:
        assert all(r["html"].startswith("<table>") and r["row_count"] > 0 for r in out)


def test_upsert_keeps_one_row_per_update_key(spark, mid_dir, scratch):
    import os

    from vigia.functions.text import normalize_id

    out = bag(roster.upsert_roster(spark, mid_dir, os.path.join(scratch, "m")).collect())
    target = read_table(spark, mid_dir, "staff_roster")
    leavers = read_table(spark, mid_dir, "roster_leavers").toDF(*target.columns)
    key = normalize_id("cpf")
    update_keys = {r[0] for r in leavers.select(key).collect() if r[0]}
    kept = bag(target.where(key.isNull() | (key == "") | ~key.isin(list(update_keys))).collect())
    blanks = bag(leavers.where(key.isNull() | (key == "")).collect())
    rest = out - kept - blanks
    assert kept <= out and blanks <= out
    keys_of_rest = [normalize_id_py(r[1]) for r in rest.elements()]
    assert sorted(keys_of_rest) == sorted(update_keys)
    leaver_rows = bag(leavers.collect())
    assert all(leaver_rows[r] > 0 for r in rest)


def normalize_id_py(cpf):
    return cpf.replace(".", "").replace("-", "").lstrip("0")

