"""Workbooks: the report of recent hits, and sheets whose columns differ in order. All contents are made up."""

from __future__ import annotations

import os
import zipfile
from xml.etree import ElementTree

import pytest

from tests.helpers import bag
from vigia.jobs import gold, roster
from vigia.plans.log import GOLD_COLUMNS
from vigia.sources.workbook import WorkbookFile, read_workbooks, sheet_rows, write_workbook


def _report(folder):
    return os.path.join(folder, "2026", "Dezembro", "31-12-2026.xlsx")


def test_report_holds_the_recent_hits(spark, mid_dir, scratch):
    hits = gold.watchlist_hits(spark, mid_dir, "2026-12-30", None).collect()
    rows = gold.export_recent_hits(spark, mid_dir, root=scratch).collect()
    blank_as_null = lambda r: tuple(None if v == "" else v for v in r)
    assert len(hits) > 1 and bag(r[:-1] for r in rows) == bag(map(blank_as_null, hits)) and {r["log"] for r in rows} == {None}
    with open(_report(scratch), "rb") as f:
        assert sheet_rows(f.read(), "Consultas")[0] == [*GOLD_COLUMNS[:-1], "Chave cons."]
    assert [n for _, _, names in os.walk(scratch) for n in names if not n.endswith(".crc")] == ["31-12-2026.xlsx"]


def test_report_without_hits_replaces_an_earlier_one(spark, small_dir, mid_dir, scratch):
    path = gold.report_path_text(scratch, "2027-06-01")
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as f:
        f.write("earlier report")
    rows = gold.export_recent_hits(spark, small_dir, as_of="2027-06-01", root=scratch).collect()
    assert [tuple(r) for r in rows] == [(None,) * len(GOLD_COLUMNS) + ("Sem registro",)]
    with open(path, "rb") as f:
        assert sheet_rows(f.read()) == [["LOG"], ["Sem registro"]]


def test_report_above_the_limit_writes_nothing(spark, mid_dir, scratch):
    with pytest.raises(ValueError, match="more than 1 rows"):
        gold.export_recent_hits(spark, mid_dir, root=scratch, max_rows=1)
    assert os.listdir(scratch) == []
    with pytest.raises(ValueError, match="at most"):
        write_workbook(spark.range(1), os.path.join(scratch, "a.xlsx"), "S", max_rows=2_000_000)


def test_an_empty_table_gives_a_sheet_with_headers(spark, scratch):
    path = os.path.join(scratch, "a.xlsx")
    assert write_workbook(spark.range(0), path, "S & \"T\"") == 0
    with open(path, "rb") as f:
        assert sheet_rows(f.read(), "S & \"T\"") == [["id"]]
    assert read_workbooks(spark, path).collect() == []


def _book(path, headers, rows):
    with open(path, "wb") as f, WorkbookFile(f) as book:
        book.add_sheet("OTHER", ["login"], [["no"]])
        book.add_sheet("INDEX", headers, rows)


def test_columns_are_matched_by_header(spark, scratch):
    _book(os.path.join(scratch, "a.xlsx"), ["name", None, " id ", "name"], [["ana\r\n", "x", " 007", "2nd"], [None, "x"], []])
    _book(os.path.join(scratch, "b.xlsx"), ["ID", "extra", "name"], [["8", "_x0041_", "Zoë \U0001f600"]])
    _book(os.path.join(scratch, "c.xlsx"), [None], [["no header, no rows"]])
    _book(os.path.join(scratch, "ignored.bin"), ["id"], [["9"]])
    back = read_workbooks(spark, scratch, "INDEX")
    assert set(back.columns) == {"name", "name (2)", "ID", "extra", "_source_file"}
    found = [(os.path.basename(r["_source_file"]), r["ID"], r["name"], r["name (2)"], r["extra"]) for r in back.collect()]
    nothing = (None,) * 4
    assert sorted(found, key=str) == sorted([("a.xlsx", " 007", "ana\r\n", "2nd", None), ("a.xlsx", *nothing), ("a.xlsx", *nothing),
                                             ("b.xlsx", "8", "Zoë \U0001f600", None, "_x0041_"), ("c.xlsx", *nothing)], key=str)
    with pytest.raises(ValueError, match="no workbook"):
        read_workbooks(spark, os.path.join(scratch, "ignored.bin"))


def test_roster_workbooks_with_columns_in_any_order(spark, scratch):
    columns = list(roster.rp.ROSTER_COLUMNS)
    for i, order in enumerate((columns, columns[::-1])):
        _book(os.path.join(scratch, f"{i}.xlsx"), [f" {c}" for c in order], [[f"{c}{i}" for c in order]])
    rows = roster.read_roster_workbooks(spark, scratch).drop("source_file").collect()
    assert sorted(map(tuple, rows)) == [tuple(f"{c}{i}" for c in columns) for i in (0, 1)]


def test_every_part_of_a_workbook_is_well_formed(scratch):
    path = os.path.join(scratch, "a.xlsx")
    _book(path, ["a<b", "c"], [['"&', "\x00"], ["  ", None]])
    with zipfile.ZipFile(path) as z:
        assert z.testzip() is None and len(z.namelist()) == 6
        for name in z.namelist():
            ElementTree.fromstring(z.read(name))
