"""Generic operators on small tables built here (made-up values, NULLs and ties included)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from vigia.functions import parsing
from vigia.functions.dates import parse_clock, parse_date_either, parse_day_first, report_file, utc_date
from vigia.functions.text import composite_key, fold_name, normalize_id, prefix_flag
from vigia.operators import aggregate as agg
from vigia.operators import joins, sets
from vigia.operators.reconcile import compare_keys, reconcile, whole_row_diff
from vigia.operators.windows import first_per_key, global_tile, later_rows, multi_row_formula, numbered_copies, running_total, shared_keys


@pytest.fixture(scope="module")
def people(spark):
    # Made-up people with NULLs, blanks, duplicates and accents.
    return spark.createDataFrame(
        [(1, "Ana", "SP", 10.0), (2, "ana ", "RJ", None), (3, None, "SP", 5.0), (4, "", None, 5.0),
         (4, "", None, 5.0), (5, "Érica", "MG", 1.0)],
        "id int, name string, uf string, score double",
    )


def test_text_functions(spark):
    df = spark.createDataFrame([("012.345.678-00",), ("000",), (None,), ("  José\tda  Silva ",)], "s string")
    out = df.select(normalize_id("s").alias("n"), fold_name("s").alias("f")).collect()
    assert [r["n"] for r in out] == ["1234567800", "", None, "  José\tda  Silva "]
    assert out[3]["f"] == "JOSE DA SILVA"
    flags = spark.createDataFrame([("Diretora",), (" DIRETOR",), ("vice-presidente",), (None,)], "t string")
    assert [r[0] for r in flags.select(prefix_flag("t", ["DIR", "PRES"])).collect()] == [True, False, False, False]
    keys = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    assert keys.select(composite_key("x", "y", "z")).first()[0] == "ab"


def test_date_functions(spark):
    df = spark.createDataFrame([("01/02/2026",), ("1/2/2026",), ("2026-02-01",), ("31/02/2026",), (" 01/02/2026",),
                                (None,)], "d string")
    got = [r[0] for r in df.select(parse_day_first("d")).collect()]
    assert got == [dt.date(2026, 2, 1), None, None, None, None, None]
    either = [r[0] for r in df.select(parse_date_either("d")).collect()]
    assert either[:3] == [dt.date(2026, 2, 1), None, dt.date(2026, 2, 1)]
    clocks = spark.createDataFrame([("7:05",), ("23:59",), ("24:00",), ("12:5",), (None,)], "t string")
    assert [r[0] for r in clocks.select(parse_clock("t")).collect()] == [425, 1439, None, None, None]
    ts = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert ts.select(utc_date("t")).first()[0] == dt.date(2026, 3, 1)
    d = spark.createDataFrame([(dt.date(2026, 3, 9),)], "d date")
    assert d.select(report_file("/r", "d")).first()[0] == "/r/2026/Março/09-03-2026.xlsx"


def test_join_operators(spark):
    left = spark.createDataFrame([(1, "Ana"), (2, "Bia"), (3, None)], "k int, n string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (4, "z")], "k int, v string")
    out = joins.join_unmatched(left, right, ["k"])
    assert out.joined.count() == 2 and [r.k for r in out.left_only.collect()] == [2, 3]
    assert [r.k for r in out.right_only.collect()] == [4]
    names = spark.createDataFrame([("ANA",), ("bia",)], "m string")
    assert joins.join_normalized(left, names, "n", "m").count() == 2
    src = spark.createDataFrame([("a",), ("b",)], "tag string")
    assert joins.append_fields(left, src).count() == 6
    empty = left.where("k > 10")
    assert joins.or_placeholder(empty, {"n": "Sem registro"}).collect()[0]["n"] == "Sem registro"
    assert joins.or_placeholder(left, {"n": "Sem registro"}).count() == 3
    lookup = spark.createDataFrame([("Ana", "ANA L"), ("Bi", "B")], "find string, replace string")
    whole = {r.k: r.n for r in joins.find_replace(left, "n", lookup).collect()}
    assert whole == {1: "ANA L", 2: "Bia", 3: None}
    part = {r.k: r.n for r in joins.find_replace(left, "n", lookup, whole=False).collect()}
    assert part[2] == "Ba"
    assert joins.join_multiple([left, right, left.select("k")], ["k"]).count() == 2


def test_set_and_sort_operators(spark, people):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(2,)], "id int")
    u = sets.union_by_name([a, b])
    assert u.count() == 2 and u.where("s IS NULL").count() == 1
    assert sets.union_distinct([people, people]).count() == 5
    top = sets.top_groups(people, "uf", "name", 2, "rows", "names").collect()
    assert [(r["rank"], r["uf"], r["rows"]) for r in top] == [(1, "SP", 2), (2, None, 2)]
    assert [r.id for r in sets.first_n(people, 2, [F.col("score").desc_nulls_last(), F.col("id")]).collect()] == [1, 3]


def test_aggregates(spark, people):
    s = agg.summarize(people, ["uf"], {"n": ("count", "*"), "avg": ("avg", "score"), "d": ("count_distinct", "name")})
    assert {r["uf"]: r["n"] for r in s.collect()} == {"SP": 2, "RJ": 1, None: 2, "MG": 1}
    w = people.agg(agg.weighted_average("score", "id").alias("w")).first()["w"]
    assert w == pytest.approx((10 * 1 + 5 * 3 + 5 * 4 + 5 * 4 + 1 * 5) / (1 + 3 + 4 + 4 + 5))
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert const.agg(agg.pearson("x", "y")).first()[0] is None
    freq = {r["uf"]: r["share"] for r in agg.frequency(people, ["uf"]).collect()}
    assert sum(freq.values()) == pytest.approx(1.0)
    tab = agg.cross_tab(people, ["uf"], "name", ["Ana", "ana "], ["ana1", "ana2"])
    assert {r["uf"]: (r["ana1"], r["ana2"]) for r in tab.collect()}["SP"] == (1, 0)
    long = agg.transpose(people.where("id = 1"), ["id"], ["name", "score"])
    assert bag(long.collect()) == bag([(1, "name", "Ana"), (1, "score", "10.0")])


def test_rows_alone_with_their_key_drop_out(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 4), ("", 5)], "k string, i int")
    assert sorted(r.i for r in shared_keys(rows, ["k"]).collect()) == [1, 1, 3, 4]
    assert shared_keys(rows, ["k", "i"]).collect() == [("a", 1), ("a", 1)]


def test_repeats_within_days_goes_on_with_repeated_lookups_only(spark, small_dir, monkeypatch):
    from vigia.jobs import audit

    stored, store = [], audit.cut_lineage
    monkeypatch.setattr(audit, "cut_lineage", lambda df, name: stored.append(store(df, name)) or stored[-1])
    audit.repeats_within_days(spark, small_dir)
    key = [F.coalesce(c, F.lit("")) for c in ("actor", "actor_name", "subject_name", "subject_id")]
    per_key = stored[0].groupBy(*key).count()
    assert per_key.count() > 0 and per_key.where("count = 1").count() == 0


def test_window_operators(spark, people):
    firsts = first_per_key(people, ["uf"], ["id"])
    rest = later_rows(people, ["uf"], ["id"])
    assert bag(firsts.unionByName(rest).collect()) == bag(people.collect())
    numbered = numbered_copies(people, ["id"], ["name"]).where("id = 4").collect()
    assert sorted((r["copy_no"], r["first_equal"]) for r in numbered) == [(1, True), (2, True)]
    rt = running_total(people.where("score IS NOT NULL"), "score", [], ["id"])
    assert [r["cumulative"] for r in rt.orderBy("id").collect()][-1] == pytest.approx(26.0)
    prev = multi_row_formula(people, "prev_id", lambda row: row("id", -1), [], ["id", "name"])
    assert prev.where("id = 3").first()["prev_id"] == 2
    tiles = global_tile(spark.range(10), 4, [F.col("id")], "q").orderBy("id").collect()
    assert [r["q"] for r in tiles] == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]


def test_reconcile_self_and_after_a_change(spark, people):
    ok = {r["check"]: r["passed"] for r in reconcile(people, people, ["id"]).collect()}
    assert all(ok.values()) and ok["overall"]
    changed = people.withColumn("score", F.when(F.col("id") == 1, 11.0).otherwise(F.col("score")))
    res = {r["check"]: r["passed"] for r in reconcile(people, changed, ["id"]).collect()}
    assert not res["numeric_aggregations"] and not res["overall"]
    assert whole_row_diff(people, changed, people.columns).count() == 2
    with pytest.raises(ValueError):
        compare_keys(people, people.drop("id"), ["id"])


def test_parsing_functions(spark):
    df = spark.createDataFrame([('{"a": {"b": 1}}', "x;y;z", "<r><v>1</v></r>")], "j string, t string, x string")
    assert df.select(parsing.json_parse("j", "a struct<b int>")["a"]["b"]).first()[0] == 1
    assert df.select(parsing.json_path("j", "$.a.b")).first()[0] == "1"
    cols = parsing.text_to_columns(df, "t", ";", ["p1", "p2", "p3", "p4"]).first()
    assert (cols["p1"], cols["p3"], cols["p4"]) == ("x", "z", None)
    assert parsing.text_to_rows(df, "t", ";").count() == 3
    assert df.select(parsing.xml_path("x", "/r/v")).first()[0] == "1"
    money = spark.createDataFrame([("10.005",)], "m string").select(parsing.round_half_up(parsing.money("m", 18, 3), 2))
    assert str(money.first()[0]) == "10.01"
    case = df.select(parsing.case_when([(F.lit(False), "a"), (F.lit(True), "b")], "c")).first()[0]
    assert case == "b"


def test_fold_name_equals_unicode_decomposition(spark):
    """Random text over Latin letters, combining marks and Unicode spaces folds like NFD in Python.

    Excluded: the separator controls U+001C..U+001F (Python splits on them, Unicode does
    not count them as white space) and U+019B (case tables differ between Unicode versions).
    """
    import random
    import unicodedata

    def python_fold(s):
        s = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.category(ch).startswith("M"))
        return " ".join(s.upper().split())

    rng = random.Random(7)
    pools = [[c for c in range(0x20, 0x250) if c != 0x19B], range(0x300, 0x370), range(0x1E00, 0x1F00),
             [0x09, 0x0A, 0x0D, 0xA0, 0x2003, 0x3000, 0x85, 0x200B]]
    texts = ["".join(chr(rng.choice(rng.choice(pools))) for _ in range(rng.randint(0, 10))) for _ in range(2000)]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(fold_name("t")).collect()]
    bad = [(t, g) for t, g in zip(texts, got) if g != python_fold(t)]
    assert not bad, bad[:3]


def test_broadcast_only_within_bounds(spark):
    import contextlib
    import io

    from vigia.session import bounded_broadcast

    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.createDataFrame([(i, "x" * 10) for i in range(10)], "k long, v string")

    def plan(df):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
        return buf.getvalue()

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(big.join(bounded_broadcast(small), "k"))
        assert "BroadcastHashJoin" not in plan(big.join(bounded_broadcast(small, max_rows=5), "k"))
        assert "BroadcastHashJoin" not in plan(big.join(bounded_broadcast(small, max_bytes=100), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rule_builders_and_cardinality(spark, people):
    from vigia.operators.quality import (expect, join_cardinality, rule_in_range, rule_matches, rule_max_length,
                                         rule_non_empty, rule_not_null, rule_some)

    rules = [rule_not_null("name"), rule_in_range("score", 2, 9), rule_max_length("name", 3),
             rule_matches("uf", "^[A-Z]{2}$"), rule_non_empty(), rule_some(F.col("uf") == "SP")]
    got = {r["rule"]: r["offending"] for r in expect(people, rules).collect()}
    assert got == {"name_not_null": 1, "score_range": 3, "name_length": 2, "uf_format": 2, "non_empty": 0,
                   "some_row": 0}
    dim = spark.createDataFrame([("SP",), ("SP",), ("RJ",)], "uf string")
    dist = {r["matches"]: r["rows"] for r in join_cardinality(people, dim, F.col("uf"), F.col("uf")).collect()}
    assert dist == {2: 2, 1: 1, 0: 3}


def test_many_copies_are_dealt_in_blocks(spark):
    from vigia.operators.windows import COPIES_PER_BLOCK, repeat_rows

    n = 2 * COPIES_PER_BLOCK + 3
    rows = spark.createDataFrame([("a", n), (None, 1), ("b", COPIES_PER_BLOCK)], "k string, n long")
    found = repeat_rows(rows, "n").groupBy("k").agg({"_nth": "max", "*": "count"}).collect()
    assert {r["k"]: (r["max(_nth)"], r["count(1)"]) for r in found} == {
        "a": (n - 1, n), None: (0, 1), "b": (COPIES_PER_BLOCK - 1, COPIES_PER_BLOCK)}


def test_cells_keep_control_characters():
    import pytest

    from vigia.sources.workbook import sheet_rows, workbook_bytes

    # Made-up cells with characters that XML cannot hold, and text that looks like their code.
    cells = ["a\x00b\x1f", "line\r\nbreak\t", "_x0041_ stays", " <&> ", None]
    assert sheet_rows(workbook_bytes("S", list("abcde"), [[*cells, "end"]]))[1] == [*cells, "end"]
    with pytest.raises(ValueError):
        workbook_bytes("s" * 32, ["a"], [])


def test_clusters_follow_long_chains(spark):
    from vigia.operators.graph import bipartite_components

    chain = [(f"l{i:03d}", f"r{j:03d}") for i in range(60) for j in (i, i + 1)]
    edges = spark.createDataFrame([*chain, ("x", "y")], "l string, r string")
    left, right = bipartite_components(edges, "l", "r", spark.createDataFrame([("alone",)], "l string"))
    labels = {r.l: r.label for r in left.collect()}
    assert labels == {f"l{i:03d}": "l000" for i in range(60)} | {"x": "x", "alone": "alone"}
    assert {r.label for r in right.where("r <> 'y'").collect()} == {"l000"} and right.count() == 62


def test_long_rule_lists_equal_rules_applied_one_by_one(spark):
    import random
    import re

    from vigia.operators.rules import apply_rules

    rng = random.Random(12)
    word = lambda n: "".join(rng.choice("abcd") for _ in range(n))
    # Made-up rules whose results other rules find again, with signs that patterns treat apart.
    rules = {word(rng.randint(4, 9)): (rng.choice(("x", "", "$1", "a\\b", word(5))), rng.random() < 0.5) for _ in range(100_000)}
    rules |= {"D.": ("DIR", False), "DIR": ("diretor", True), "  ": (" ", False), "é\\E(": ("[", True), "diretor": ("chefe", True)}
    texts = ["D. x  y", "DIRX DIR-DIR", "é\\E( é\\E(a", None, "", "none", *(" ".join(word(rng.randint(1, 8)) for _ in range(4)) for _ in range(60))]
    texts += ["D. x  y"] * 3

    def one_by_one(text):
        for find in sorted(rules, key=str.encode):
            new, whole = rules[find]
            if text and find in text:
                text = re.sub(r"(?<![^\W_])" + re.escape(find) + r"(?![^\W_])", lambda _: new, text) if whole else text.replace(find, new)
        return text

    table = spark.createDataFrame([(f, *r) for f, r in rules.items()] + [(None, "x", True), ("", "x", False)],
                                  "find string, replace string, whole_word boolean")
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "i int, t string, _text string")
    expected = {i: (t, "kept", one_by_one(t)) for i, t in enumerate(texts)}
    assert sum(a != c for a, _, c in expected.values()) > 30
    assert {r[0]: tuple(r)[1:] for r in apply_rules(rows, "t", table, "new").collect()} == expected
    few = table.where("length(find) < 4 OR find LIKE 'D%' OR find LIKE 'd%r'")
    by_index = apply_rules(rows, "t", few, "new", compiled=1).collect()
    assert sorted(map(str, by_index)) == sorted(map(str, apply_rules(rows, "t", few, "new").collect()))


def test_batch_macro_runs_any_transform_per_parameter_row(spark):
    import datetime as dt

    from vigia.operators.macros import batch_macro

    day = lambda n: dt.date(1970, 1, 1) + dt.timedelta(days=n) if n is not None else None
    # Made-up rows before and after 1970, on the edges of windows and without a date.
    rows = spark.createDataFrame([(i, day(n)) for i, n in enumerate([-40, -1, 0, 31, 32, 95, 96, 400, None, 32])], "i int, d date")
    windows = {"a": (-40, -1), "b": (0, 95), "c": (50, 40), "d": (1000, 1001), "e": (32, 5000), "f": (None, 3)}
    control = spark.createDataFrame([(k, day(a), day(b), 2) for k, (a, b) in windows.items()],
                                    "param_id string, start_date date, end_date date, top int")
    # A sorted limit that each parameter row sets: nothing that a join condition or one grouping could state.
    found = batch_macro(rows, control, lambda part, p: part.orderBy(F.desc("i")).limit(p["top"]).agg(F.sum("i").alias("s")), "d")
    assert sorted(map(tuple, found.collect())) == [("a", 1), ("b", 14), ("c", None), ("d", None), ("e", 16), ("f", None)]


def test_batch_macro_stores_a_row_of_many_windows_once(spark, monkeypatch):
    import datetime as dt

    from vigia.operators import macros

    stored, store = [], macros.cut_lineage
    monkeypatch.setattr(macros, "cut_lineage", lambda df, name: stored.append(store(df, name)) or stored[-1])
    rows = spark.createDataFrame([(i, dt.date(2024, 1, i)) for i in range(1, 11)], "i int, d date")
    control = spark.createDataFrame([(k, dt.date(2024, 1, 2), dt.date(2024, 1, 9 - k)) for k in range(5)],
                                    "param_id int, start_date date, end_date date")
    found = macros.batch_macro(rows, control, lambda part, p: part.agg(F.count("i").alias("n")), "d")
    assert sorted(map(tuple, found.collect())) == [(k, 8 - k) for k in range(5)]
    assert [sorted(r.i for r in s.collect()) for s in stored] == [list(range(2, 10))]


def test_only_unequal_parts_are_compared_row_by_row(spark):
    from collections import Counter

    from vigia.operators.reconcile import unequal_parts

    rows = [(i % 5000 if i % 7 else None, f"v{i % 900}") for i in range(20_000)]
    # Made-up drift: one row lost, one doubled, one changed; the rest only changes its order.
    changed = rows[:50][::-1] + rows[51:] + [rows[70], (-3, "new")]
    a, b = (spark.createDataFrame(r, "k long, v string") for r in (rows, changed))
    assert unequal_parts(a, a.orderBy("v"), ["k", "v"]).count() == 0
    assert 3 <= unequal_parts(a, b, ["k", "v"]).count() < 100
    differ = Counter(map(tuple, whole_row_diff(a, b, ["k", "v"]).collect()))
    lost, extra = Counter(rows) - Counter(changed), Counter(changed) - Counter(rows)
    assert differ == {("expected_only", *r): n for r, n in lost.items()} | {("actual_only", *r): n for r, n in extra.items()}
    assert [tuple(r) for r in compare_keys(a, b, ["k"]).collect()] == [("actual_only", -3)]
