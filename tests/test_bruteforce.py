"""Jobs and operators without a SQL statement, checked against brute-force Python
versions on small inputs (some built here, including odd rows)."""

from __future__ import annotations

import collections
import math
import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, bag
from vigia.jobs import  monitoring, roster
from vigia.operators.aggregate import exact_median
from vigia.operators.matching import fuzzy_match
from vigia.operators.windows import first_per_key, later_rows, record_id
from vigia.plans import log as logplan
from vigia.session import read_table


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_match_finds_every_pair_within_distance(spark):
    # Made-up names with typos, very short strings and accents.
    left = ["ANA LIMA", "ANA LIMMA", "ANALIMA", "AN LIMA", "BRUNO", "BRUNA", "B", "AB", "", "JOÃO MELO",
            "JOAO MELO", "EVA LUZ", "EVA LUIZ", "XYZ", "ANA  LIMA", "ÁNA LIMA"]
    right = ["ANA LIMA", "BRUNO", "A", "JOAO MELO", "EVA LUZ", "LONGER NAME HERE"]
    ldf = spark.createDataFrame([(x,) for x in left], "l string")
    rdf = spark.createDataFrame([(x,) for x in right], "r string")
    for k in (1, 2, 3):
        got = fuzzy_match(ldf, rdf, "l", "r", k).collect()
        want = [(a, b, lev(a, b)) for a in set(left) for b in set(right)
                if a and b and 1 <= lev(a, b) <= k]
        assert_same_rows(got, want, f"k={k}")


def inside(px, py, ring):
    c = False
    for a, b in zip(ring, ring[1:]):
        xi, yi, xj, yj = a["lon"], a["lat"], b["lon"], b["lat"]
        if (yi > py) != (yj > py) and px < (xj - xi) * (py - yi) / (yj - yi) + xi:
            c = not c
    return c


def hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


def test_record_ids_are_gap_free_in_event_order(spark, small_dir):
    out = monitoring.log_record_ids(spark, small_dir).collect()
    ids = [r["record_id"] for r in out]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    ordered = sorted(out, key=lambda r: r["record_id"])
    keys = [(r["event_date"], r["time_text"] or "", r["seq"], r["loaded_at"], r["file"]) for r in ordered]
    assert keys == sorted(keys)


def test_record_id_offsets_across_many_partitions(spark):
    df = spark.range(0, 5000, 1, 13).withColumn("k", (F.col("id") * 7919) % 5000)
    out = record_id(df, [F.col("k")], start=10).collect()
    assert sorted((r["record_id"], r["k"]) for r in out) == [(10 + i, i) for i in range(5000)]


def python_title(cargo, rules):
    if cargo is None:
        return None
    import re

    for find, rep, whole in rules:
        if whole:
            cargo = re.sub(r"(?<![^\W_])" + re.escape(find) + r"(?![^\W_])", lambda m: rep, cargo)
        else:
            cargo = cargo.replace(find, rep)
    return cargo


def test_title_standardize_equals_sequential_python(spark, mid_dir):
    aliases = read_table(spark, mid_dir, "title_aliases").collect()
    best = {}
    for a in aliases:
        if a["find"] not in best or a["replace"] < best[a["find"]][0]:
            best[a["find"]] = (a["replace"], a["whole_word"])
    rules = [(f, r, w) for f, (r, w) in sorted(best.items())]
    got = roster.title_standardize(spark, mid_dir).collect()
    want = [(r["nome"], r["cargo"], python_title(r["cargo"], rules))
            for r in read_table(spark, mid_dir, "staff_roster").collect()]
    assert_same_rows(got, want, "titles")


def test_approx_distinct_within_bound(spark, mid_dir):
    approx = {r["actor"]: (r["lookups"], r["approx_subjects"])
              for r in monitoring.approx_distinct_subjects(spark, mid_dir).collect()}
    exact = {r["actor"]: (r["n"], r["d"]) for r in read_table(spark, mid_dir, "lookup_log").groupBy("actor").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("subject_id").alias("d")).collect()}
    assert approx.keys() == exact.keys()
    for a, (n, d) in exact.items():
        assert approx[a][0] == n
        assert abs(approx[a][1] - d) <= max(2, 0.15 * d), a


def test_approx_quantiles_within_rank_tolerance(spark, mid_dir):
    got = {r["actor"]: r for r in monitoring.approx_daily_volume_quantiles(spark, mid_dir).collect()}
    c = logplan.conform_log(read_table(spark, mid_dir, "lookup_log")).where(F.col("actor").isNotNull())
    daily = collections.defaultdict(list)
    for r in c.groupBy("actor", "event_date").count().collect():
        daily[r["actor"]].append(r["count"])
    for actor, counts in daily.items():
        counts.sort()
        n = len(counts)
        assert got[actor]["days"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[actor][name]
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(counts) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= tol + 1, (actor, name)


def test_sample_is_repeatable_and_keeps_copies_together(spark, mid_dir):
    a = bag(monitoring.sample_lookups(spark, mid_dir).collect())
    b = bag(monitoring.sample_lookups(spark, mid_dir).collect())
    assert a == b
    log = read_table(spark, mid_dir, "lookup_log")
    chosen = {r[0] for r in a}
    per_seq = collections.Counter(r["seq"] for r in log.select("seq").collect())
    assert sum(per_seq[s] for s in chosen) == sum(a.values())
    n = len(per_seq)
    assert abs(len(chosen) - 0.01 * n) <= 4 * math.sqrt(0.01 * n)


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 1.0), ("b", 2.0), ("a", None), ("c", None)],
                               "g string, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, "v", ["g"]).collect()}
    assert got == {"a": 2.0, "b": 2.0}


def test_first_and_later_rows_partition_the_log(spark, small_dir):
    typed = logplan.typed_log(read_table(spark, small_dir, "lookup_log")).withColumn("lookup_key", logplan.lookup_key())
    first = first_per_key(typed, ["lookup_key"], ["seq", "loaded_at", "file"])
    later = later_rows(typed, ["lookup_key"], ["seq", "loaded_at", "file"])
    assert bag(first.unionByName(later).collect()) == bag(typed.collect())
    assert first.count() == typed.select("lookup_key").distinct().count()


def test_gap_minutes_equal_sorted_differences(spark, small_dir):
    got = monitoring.lookup_gap_minutes(spark, small_dir).collect()
    rows = sorted(got, key=lambda r: (r["actor"], r["event_ts"], r["seq"], r["loaded_at"], r["file"]))
    prev = {}
    want = []
    for r in rows:
        p = prev.get(r["actor"])
        gap = None if p is None else int((r["event_ts"] - p).total_seconds() // 60)
        want.append((r["actor"], r["seq"], r["loaded_at"], r["file"], r["event_ts"], gap))
        prev[r["actor"]] = r["event_ts"]
    assert_same_rows(got, want, "gaps")


def python_landing(files):
    """Plain-Python parse of the landing table in plain Python (latest version per path)."""
    import json
    import re

    latest = {}
    for f in files:
        cur = latest.get(f["file_path"])
        if cur is None or f["modified_at"] > cur["modified_at"]:
            latest[f["file_path"]] = f
    out = []
    for path, f in latest.items():
        ext = path.rsplit(".", 1)[-1].lower()
        text = f["content"] or ""
        if ext == "csv":
            lines = text.split("\n")
            header = lines[0].split(";")
            for line in lines[1:]:
                fields = line.split(";")
                if line == "" or len(fields) != 6 or not re.fullmatch(r"-?[0-9]{1,18}", fields[header.index("event_id")]):
                    continue
                v = dict(zip(header, fields))
                out.append((path, int(v["event_id"]), v["login"] or None, v["subject_name"] or None))
        elif ext == "json":
            for line in text.split("\n"):
                try:
                    obj = json.loads(line)
                except ValueError:
                    continue
                if isinstance(obj, dict) and isinstance(obj.get("event_id"), int):
                    out.append((path, obj["event_id"], (obj.get("user") or {}).get("login"),
                                (obj.get("subject") or {}).get("name")))
        elif ext == "xml":
            import xml.etree.ElementTree as ET

            for m in re.finditer(r"<consulta\b.*?</consulta>", text, re.S):
                e = ET.fromstring(m.group(0))
                out.append((path, int(e.get("id")), e.findtext("usuario"), e.findtext("nome")))
    return out


@pytest.mark.skipif(not os.environ.get("TEST_DATA_DIR"), reason="needs TEST_DATA_DIR")
def test_roster_union_rejects_other_layouts(spark):
    from vigia.plans.roster import union_by_position

    a = spark.createDataFrame([("x", "y")], "a string, b string")
    b = spark.createDataFrame([("x",)], "a string")
    c = spark.createDataFrame([(1, "y")], "a int, b string")
    with pytest.raises(ValueError):
        union_by_position([a, b])
    with pytest.raises(ValueError):
        union_by_position([a, c])
