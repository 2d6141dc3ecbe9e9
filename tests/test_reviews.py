"""Reviewers of hits and the unified trail on small made-up tables, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from vigia.jobs import reviews

LOG = ("seq bigint, actor string, actor_name string, subject_name string, subject_id string, date_text string, "
       "time_text string, note string, file string, loaded_at timestamp, loaded_by string, active int")
ROSTER = ("nome string, cpf string, cargo string, status_fa string, status_igi string, empresa string, login_ad string, "
          "email string, gestor_email string")


def _person(login, email, above, status="ATIVO", name="x", title="ANALISTA"):
    return (name, "1", title, status, "OK", "A", login, email, above)


def _lookup(seq, actor):
    return (seq, actor, None, "ANA LIMA", "1", "10/12/2026", "08:00", None, "f", dt.datetime(2026, 12, 11), None, 1)


@pytest.fixture
def folder(spark, scratch):
    # Made-up staff: a reporting line with an inactive manager, a circle, and people without managers.
    spark.createDataFrame([
        _person("boss", "boss@x", None, name="Ana Lima", title="DIRETORA"),
        _person("near", "near@x", " BOSS@x "), _person("a", "a@x", "NEAR@x"),
        _person("gone", "gone@x", "boss@x", "DESLIGADO"), _person("b", "b@x", "gone@x"),
        _person("c", "c@x", "d@x"), _person("d", "d@x", "c@x", None),
        _person("e", "e@x", " "), _person("two", "two@x", "near@x"), _person("TWO ", "two@x", "boss@x"),
    ], ROSTER).write.parquet(f"{scratch}/staff_roster.parquet")
    actors = ["a", " A", "b", "c", "e", "two", "stranger", None, " "]
    spark.createDataFrame([_lookup(i, a) for i, a in enumerate(actors)], LOG).write.parquet(f"{scratch}/lookup_log.parquet")
    return scratch


def test_reviewers_are_the_nearest_active_managers(spark, folder):
    found = sorted(map(tuple, reviews.hit_reviewers(spark, folder).collect()), key=str)
    assert found == sorted([
        ("a", "near@x", 1, 2), ("b", "boss@x", 2, 1), ("c", None, None, 1), ("e", None, None, 1),
        ("two", "near@x", 1, 1), ("two", "boss@x", 1, 1), ("stranger", None, None, 1), (None, None, None, 2)], key=str)


def test_a_window_without_hits_has_no_reviewers(spark, folder):
    assert reviews.hit_reviewers(spark, folder, "2026-09-01", "2026-09-02").collect() == []
