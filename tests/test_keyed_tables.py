"""Tables in key buckets: merges against a plain version, untouched files, reruns and interruptions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from vigia.operators import keyed

SCHEMA = "id string, value int"


def _files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def _merged(rows, updates):
    """What a merge returns: one (here the smallest) update of each key, and all rows without a key."""
    new = {}
    for k, v in updates:
        if k:
            new[k] = min(new.get(k, v), v)
    return [r for r in rows if r[0] not in new] + list(new.items()) + [u for u in updates if not u[0]]


@pytest.fixture
def table(spark, scratch):
    rows = [(f"k{i % 90}", i) for i in range(120)] + [("k7", 7)] * 60 + [(None, 1), ("", 2), (None, 1)]
    path = os.path.join(scratch, "table")
    stored = keyed.create_keyed(spark.createDataFrame(rows, SCHEMA), F.col("id"), path, buckets=16)
    assert bag(stored.collect()) == bag(rows)
    return path, rows


def test_small_merge_leaves_other_files_alone(spark, table):
    path, rows = table
    before = _files(path)
    updates = [("k7", 501), ("k7", 500), ("new", 1), (None, 9), (None, 9)]
    merge = lambda: keyed.merge_keyed(spark.createDataFrame(updates, SCHEMA), F.col("id"), path, "monday").collect()
    wanted = bag(_merged(rows, updates))
    assert bag(merge()) == wanted
    after = _files(path)
    assert len(before - after) <= 2 and len(before & after) >= 10
    assert bag(merge()) == wanted and _files(path) == after  # an applied batch does nothing

    later = [("k7", 3), ("", 4)]
    found = keyed.merge_keyed(spark.createDataFrame(later, SCHEMA), F.col("id"), path, "tuesday")
    assert bag(found.collect()) == bag(_merged(_merged(rows, updates), later))


def test_interrupted_merge_is_finished_by_the_next_run(spark, table, monkeypatch):
    path, rows = table
    updates = [(f"k{i}", -i) for i in range(0, 90, 3)] + [(None, 5)]
    merge = lambda: keyed.merge_keyed(spark.createDataFrame(updates, SCHEMA), F.col("id"), path, "monday")
    replace = keyed._replace_buckets

    def half(new, where):
        """Loses the rows of the touched buckets, as a stop between removal and renaming would."""
        replace(new.withColumn("value", F.lit(0)).dropDuplicates(["_bucket"]), where)
        raise RuntimeError("stopped")

    monkeypatch.setattr(keyed, "_replace_buckets", half)
    with pytest.raises(RuntimeError):
        merge()
    monkeypatch.setattr(keyed, "_replace_buckets", replace)
    assert bag(merge().collect()) == bag(_merged(rows, updates))


def test_empty_updates_and_empty_tables(spark, table, scratch):
    path, rows = table
    nothing = spark.createDataFrame([], SCHEMA)
    assert bag(keyed.merge_keyed(nothing, F.col("id"), path, "none").collect()) == bag(rows)
    other = os.path.join(scratch, "empty")
    assert keyed.create_keyed(nothing, F.col("id"), other).count() == 0
    found = keyed.merge_keyed(spark.createDataFrame([("a", 1), (None, 2)], SCHEMA), F.col("id"), other, "first")
    assert bag(found.collect()) == bag([("a", 1), (None, 2)])
    with pytest.raises(FileExistsError):
        keyed.create_keyed(nothing, F.col("id"), other)
