"""Each corpus operator against a plain Python version, on small made-up rows with odd ones among them."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from vigia.llm import compression_quality, ngram_model
from vigia.llm import repeated_passages as passages_module
from vigia.llm import vector_copies as vector_copies_module
from vigia.llm.mixing import mix_sources, repetitions
from vigia.llm.near_copies import near_copies
from vigia.llm.packing import pack_documents, plan_slots
from vigia.llm.quality_rules import quality_verdicts
from vigia.llm.repeated_passages import remove_repeats
from vigia.llm.surrogates import replace_personal_data
from vigia.llm.url_rules import judge_urls
from vigia.llm.vector_copies import vector_copies

WORD = re.compile("[^ \t-\r]+")
SCHEMA = "doc_id long, text string, source string, n_words string, _id string"


def _texts():
    """Random prose, near and exact copies, shared passages, repeats, blanks and NULLs."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    base, passage = prose(120), prose(70)
    texts = [None, "", " \t\n", "one", "one", "ONE two three", "a b c d e a b c d e", "x\x00y z \U0001f600", " ".join(base)]
    for i in range(12):
        copy = list(base)
        for _ in range(1 + i % 4):
            copy[rng.randrange(len(copy))] = "new"
        texts.append(" ".join(copy))
    texts += ["\n".join(prose(20) + passage + prose(30)) for _ in range(4)] + [" ".join(prose(3000))] * 2
    texts += ["same line here\n" * 30, *(" ".join(prose(60)) for _ in range(20))]
    texts.append("a <|endoftext|> b<|endoftext|>c <|ENDOFTEXT|> <|startoftext|")
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, "w", "i") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups(links):
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return top


def test_near_copies(spark, docs, texts, nothing):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k: k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    top = _groups((a, b) for a in sets for b in sets if a < b and sets[a]
                  and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    odd = docs.unionByName(spark.createDataFrame([(None, "one", None, None, None)], SCHEMA))
    rows = {r.doc_id: r for r in near_copies(odd, shingle=4).collect()}
    assert tuple(rows.pop(None)) == (None, 1, None, True)
    assert {i: (r.n_shingles, r.component_id) for i, r in rows.items()} == {i: (len(s), top(i)) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())
    assert near_copies(nothing).count() == 0


def test_short_texts_of_different_length_are_no_copies(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b b c"), (3, "A b c")], "doc_id long, text string")
    for shingle in (4, 5):
        assert {r.doc_id: r.component_id for r in near_copies(docs, shingle=shingle).collect()} == {1: 1, 2: 2, 3: 1}


def test_crowded_buckets_are_compared_in_full(spark):
    # Made-up copies that differ so much that a bucket's centre is similar to some of them only.
    rng = random.Random(3)
    base = [f"w{i}" for i in range(300)]
    made = []
    for i in range(60):
        copy = list(base)
        for at in rng.sample(range(300), 4 + i % 3):
            copy[at] = f"n{i}-{at}"
        made.append((i, " ".join(copy)))
    shingles = {i: {tuple(t.split()[k: k + 4]) for k in range(297)} for i, t in made}
    links = [(a, b) for a in shingles for b in shingles if a < b and 100 * len(shingles[a] & shingles[b])
             >= 80 * len(shingles[a] | shingles[b])]
    top = _groups(links)
    assert len(links) > 30 and len({top(i) for i in shingles}) > 5
    rows = near_copies(spark.createDataFrame(made, "doc_id long, text string"), shingle=4).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: top(i) for i in shingles}


@pytest.mark.parametrize("share", [50_000, 1])
def test_repeated_passages(docs, texts, nothing, monkeypatch, share):
    monkeypatch.setattr(passages_module, "SHARE", share)  # 1: common windows are dealt over several tasks
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k: k + 50]), i)
    rows = {r.doc_id: r for r in remove_repeats(docs).collect()}
    removed = 0
    for i, w in words.items():
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k: k + 50])] < i for j in range(k, k + 50)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_text) == (len(w), len(gone), kept)
        removed += len(gone)
    assert removed > 3000 and remove_repeats(nothing).count() == 0


def test_quality_statistics(spark, docs, texts, nothing):
    rows = {r.doc_id: r for r in quality_verdicts(docs, docs.where("doc_id > 30")).collect()}
    for i, t in texts.items():
        t = t or ""
        w = WORD.findall(t)
        windows = [tuple(w[k: k + 5]) for k in range(len(w) - 4)]
        often = collections.Counter(windows)
        repeated = len({j for k, x in enumerate(windows) if often[x] > 1 for j in range(k, k + 5)})
        lines = [x for x in t.split("\n") if WORD.search(x)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(w) < 10 or 100 * repeated > 20 * len(w)) and r.kept <= (not r.base_failed)
    assert quality_verdicts(nothing, nothing).count() == 0


def test_packing_keeps_every_token_once(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, length=256).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, t in texts.items():
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        want = [(k, k * 256, len(ids[k * 256:][:256]), zlib.crc32(ids[k * 256:][:256].tobytes())) for k in range(-(-len(ids) // 256))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[i]) == want
    for places in by_sequence.values():
        ends = 0
        for r in sorted(places, key=lambda r: r.offset):
            assert r.offset == ends
            ends += r.length
        assert ends <= 256
    room = []  # best-fit decreasing, one piece at a time
    for size in sorted((r.length for r in rows), reverse=True):
        best = min((x for x in room if x >= size), default=None)
        if best is not None:
            room.remove(best)
        room.append((256 if best is None else best) - size)
    assert len(by_sequence) == len(room)
    assert pack_documents(nothing, path).count() == 0


def test_slots_cover_all_ranks():
    rng = random.Random(1)
    for _ in range(50):
        counts = {rng.randint(1, 64): rng.randint(1, 40) for _ in range(12)}
        held = collections.Counter()
        for size in counts:
            ranks = sorted((s[1], s[2]) for s in plan_slots(counts, 64) if s[0] == size)
            assert ranks[0][0] == 0 and ranks[-1][1] == counts[size] and all(a[1] == b[0] for a, b in zip(ranks, ranks[1:]))
        for size, start, end, fill, first, _ in plan_slots(counts, 64):
            for k in range(end - start):
                held[first + k // fill] += size
        assert max(held.values()) <= 64


def test_source_mix(docs, texts, nothing):
    rows = repetitions(docs).collect()
    sizes, targets = collections.Counter(), {}
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id] or "")) and 0 <= r.copies <= 3
        sizes[r.source] += r.size
        targets[r.source] = r.target
    assert math.isclose(sum(targets.values()), sum(sizes.values()), rel_tol=1e-9)
    weights = dict(zip([*sorted(s for s in sizes if s), None], (5, 2, 1, 5)))
    levels = [targets[s] / weights[s] for s in sizes if targets[s] < 3 * sizes[s] - 1e-6]
    assert math.isclose(min(levels), max(levels), rel_tol=1e-9) and all(targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    assert mix_sources(docs).count() == sum(r.copies for r in rows) and mix_sources(docs).columns == docs.columns
    assert repetitions(nothing).count() == 0


def test_source_mix_keeps_columns_and_draws_by_id(spark, docs):
    clashing = docs.selectExpr("doc_id", "text", "source", "'own' AS size", "7 AS copies", "'c' AS _copy", "'s' AS _source", "true AS _named")
    mixed = mix_sources(clashing)
    assert mixed.columns == clashing.columns
    assert {tuple(r)[3:] for r in mixed.collect()} == {("own", 7, "c", "s", True)}
    # Without ids, texts are drawn one by one. A third of each text is wanted, so neither all nor none stay.
    rows = [(None, f"word{i} " * 10, "a") for i in range(300)] + [(1, "w " * 100, "b")]
    anonymous = repetitions(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1.0, 2.0))
    taken = anonymous.where("doc_id IS NULL").groupBy("copies").count().collect()
    assert len(taken) == 2 and min(r["count"] for r in taken) > 3


def test_texts_under_one_id_keep_their_own_words(spark):
    rng = random.Random(6)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = prose(60)
    texts = [(1, shared + prose(5)), (2, prose(40) + shared), (2, prose(200)), (2, prose(3) + shared + prose(9)), (2, prose(20))]
    rows = remove_repeats(spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")).collect()
    expected = [(i, " ".join(t if i == 1 else [w for w in t if w not in shared])) for i, t in texts]
    assert sorted((r.doc_id, r.kept_text) for r in rows) == sorted(expected)


def test_language_model_is_a_distribution(docs, texts, nothing):
    model = ngram_model.train(docs)
    rows = {r.doc_id: r for r in ngram_model.score(docs, model).collect()}
    tokens = {i: WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})) + [""] for i, t in texts.items()}
    counts = collections.Counter(w for ws in tokens.values() for w in ws)
    total = sum(counts.values())
    assert (model.tokens, model.vocabulary) == (total, len(counts))
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert rows[i].n_tokens == rows[i].n_known == len(ws) and math.isclose(rows[i].base_score, base, rel_tol=1e-6)
    # The chances of all one-word texts, of an empty and of an unknown one: first word times end.
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())
    assert ngram_model.score(docs, ngram_model.train(nothing)).where("score < 0").count() == 0


def test_compression_score_separates_held_out_texts(spark, nothing):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    good = [(i, " ".join(rng.choices(words, k=150)), 1) for i in range(0, 400, 2)]
    bad = [(i, " ".join(w.upper() + "!!" for w in rng.choices(words, k=150)), 0) for i in range(1, 400, 2)]
    table = spark.createDataFrame([*good, *bad, (400, None, None), (401, "", 1)], "doc_id long, text string, quality int")
    model = compression_quality.train(table.select("doc_id", "text"), table.where("doc_id < 200").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in compression_quality.score(table, model).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 2 == 0) for i in range(200, 400)) >= 190
    empty = compression_quality.train(nothing, table)
    assert {r.score for r in compression_quality.score(table, empty).collect()} == {0.5}


def test_personal_data_is_replaced_consistently(spark, nothing):
    # Made-up people and numbers.
    texts = ["Mail ana@mail.com or call +1 (521) 555-2373.", "Call 521-555-2373, card 4111 1111 1111 1111", "Version 2.0 of 1999, 12 pages",
             None, "", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', "Herr Thomas Berg met Frau BERG at 10.1.2.3", "ANA@mail.com 10.1.2.4"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _id string")
    out = {r.doc_id: r for r in replace_personal_data(table, b"k", count_col="n").collect()}
    assert [out[i].n for i in range(8)] == [2, 2, 0, 0, 0, 1, 4, 2]
    assert all(out[i].text == texts[i] for i in (2, 3, 4))
    found = "|".join(("ana@mail.com", "ANA@", "521.*555.*2373", "4111 1111", "04dbebab", "Berg", "BERG", r"10\.1\.2\.[34]"))
    assert not any(re.search(found, out[i].text or "") for i in out)
    digits = lambda s: re.sub(r"\D", "", s)
    phone = re.search(r"\+1 (\(\d{3}\) \d{3}-\d{4})\.", out[0].text)[1]
    assert digits(phone) == digits(re.search(r"Call ([\d-]+),", out[1].text)[1])
    assert re.search(r"Mail (\S+)", out[0].text)[1] == out[7].text.split()[0]
    names = re.fullmatch(r"Herr \w+ (\w+) met Frau (\w+) at [\d.]+", out[6].text)
    assert names[1].upper() == names[2]
    assert replace_personal_data(nothing, b"k").count() == 0


def test_secrets_of_few_forms_get_surrogates(spark):
    # The passwords are made up for this test.
    secrets = [*(f"-------{d}" for d in range(10)), "!@#$%^&*", "?!?!?!?!", "abcd-1234-efgh"]
    texts = ['password = "********"', *(f'password = "{s}"' for s in secrets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = dict(replace_personal_data(docs, b"k", count_col="n").select("doc_id", "text").collect())
    assert out[0] == texts[0]
    made = [re.fullmatch('password = "([^"]*)"', out[i + 1])[1] for i in range(len(secrets))]
    assert len(set(made)) == len(secrets) and not set(made) & set(secrets)
    assert [len(m) for m in made] == [len(s) for s in secrets]
    assert re.fullmatch("[a-z]{4}-[0-9]{4}-[a-z]{4}", made[-1])


def test_secrets_in_files_and_machine_addresses(spark):
    # All credentials, accounts and addresses are made up for this test.
    texts = ['password: "hunter2secret"', '{"api_key": "sk-12ab34cd56ef"}', "url?token=abc123def456&page=2", "DB_PASSWORD='correct-horse'",
             "from 2001:0db8:0:0:0:0:0:1 to 2001:db8::1", "Pay DE89 3704 0044 0532 0130 00 or DE89370400440532013000",
             'the secret: "everything"', "std::sort 12:30:45 dead::beef a1::b2::c3 00:1b:44:11:3a:b7", "token = lexer.next(2)"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in replace_personal_data(table, b"k", count_col="n").collect()}
    assert [out[i].n for i in range(9)] == [1, 1, 1, 1, 2, 2, 0, 0, 0]
    assert all(out[i].text == texts[i] for i in (6, 7, 8))
    assert re.fullmatch(r'password: "[a-z]{6}\d[a-z]{6}"', out[0].text) and "hunter" not in out[0].text
    assert re.fullmatch(r'\{"api_key": "[a-z]{2}-(\d\d[a-z]{2}){3}"\}', out[1].text)
    assert re.fullmatch(r"url\?token=([a-z]{3}\d{3}){2}&page=2", out[2].text) and "abc123" not in out[2].text
    assert re.fullmatch(r"DB_PASSWORD='[a-z]{7}-[a-z]{5}'", out[3].text) and "horse" not in out[3].text
    one, other = re.fullmatch("from (.*) to (.*)", out[4].text).groups()
    assert one == other and one.startswith("2001:db8:") and one != "2001:db8::1"
    spaced, plain = re.fullmatch("Pay (.*) or (.*)", out[5].text).groups()
    assert spaced.replace(" ", "") == plain != "DE89370400440532013000"
    assert int(plain[4:] + "1314" + plain[2:4]) % 97 == 1


def test_given_names_stay_apart(spark):
    # Made-up people. With this many names, some of the first draws are the same.
    names = ["".join(p).capitalize() for p in itertools.product("bdfgk", "aeiou", "lmnrs", "aeiou", "lmnrst")]
    people = [f"{form} {n} Weber" for form in ("Mr", "Mrs") for n in ["Adam", "Anna", "Paul", "Tom", *names]]
    docs = spark.createDataFrame(list(enumerate(people)), "doc_id long, text string")
    made = [r.text.split() for r in replace_personal_data(docs, b"k").collect()]
    given = {(form, name) for form, name, _ in made}
    assert len(given) == len(people) and len({surname for *_, surname in made}) == 1
    assert not given & {tuple(p.split()[:2]) for p in people}


def test_names_of_all_spellings_are_replaced_throughout_a_text(spark):
    # Made-up mentions of people.
    texts = ["Kennedy won. Mr John F. Kennedy spoke; John and KENNEDY's aides left, Kennedyville did not.",
             "Mr McDonald met Mrs O'Brien. McDonald's friend O’Brien waved.", "Frau Dr. Meyer-Berg kam, dann ging Meyer-Berg.",
             "Mr J. R. Smith and Mr K. R. Smith", "Herr von Adelmann, Mme Le Gallec", "Mr President, the President is here.",
             "Smith stays where nobody is addressed.", "Señor Gabriel García Márquez", "Господин Иванов пришёл. Иванов сел."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r.text for r in replace_personal_data(docs, b"k").orderBy("doc_id").collect()]
    assert [out[i] for i in (5, 6)] == [texts[i] for i in (5, 6)]
    m = re.fullmatch(r"(\w+) won\. Mr (\w+) (\w)\. (\w+) spoke; (\w+) and (\w+)'s aides left, Kennedyville did not\.", out[0])
    assert m[1] == m[4] == m[6].capitalize() != "Kennedy" and m[2] == m[5] != "John" and m[3] != "F" and m[6].isupper()
    m = re.fullmatch(r"Mr (\w+) met Mrs (\w+)\. (\w+)'s friend (\w+) waved\.", out[1])
    assert m[1] == m[3] != "McDonald" and m[2] == m[4] != "Brien"
    m = re.fullmatch(r"Frau Dr\. (\w+-\w+) kam, dann ging (\w+-\w+)\.", out[2])
    assert m[1] == m[2] and not re.search("Meyer|Berg", m[1])
    m = re.fullmatch(r"Mr (\w)\. (\w)\. (\w+) and Mr (\w)\. (\w)\. (\w+)", out[3])
    assert m[3] == m[6] != "Smith" and m[2] == m[5] != "R" and len({m[1], m[4], "J"}) == 3
    assert re.fullmatch(r"Herr von (?!Adelmann)\w+, Mme Le (?!Gallec)\w+", out[4])
    assert not re.search("Gabriel|García|Márquez", out[7])
    assert re.fullmatch(r"Господин (?!Иванов)(\w+) пришёл\. \1 сел\.", out[8])


def test_documents_stay_without_a_fitted_classifier(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(40)], "doc_id long, text string")
    for classes in ((), (0,), (1,)):
        labels = spark.createDataFrame([(i, c) for i in range(40) for c in classes], "doc_id long, quality int")
        monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: labels)
        with pytest.warns(UserWarning, match="classes"):
            assert corpus_pipeline.keep_good_texts(spark, docs, "").count() == 40


def test_repeated_ids_lose_copies_only(spark):
    # Made-up texts: 1 is loaded twice, and 2 stands for a copy of 1 and for a text of its own.
    prose = lambda c: " ".join(f"{c}{i}" for i in range(50))
    rows = [(1, prose("a")), (1, prose("a")), (2, prose("a")), (2, prose("b")), (3, prose("c")), (4, prose("b")), (None, "x"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(r.text for r in left) == sorted([prose("a"), prose("b"), prose("c"), "x", "x"])
    assert (1, prose("a")) in map(tuple, left)
    plain = spark.createDataFrame([rows[0], rows[2], rows[4]], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, plain, "").collect()} == {1, 3}


def test_url_rules(spark):
    urls = ["http://a.example.net/en/1?x", "http://EXAMPLE.net/de", "https://example.com/de/", "https://notexample.com/de/", None, "no scheme",
            "ftp://x.org/fr/a#b", "http://x.org/Casino/", "http://net/", "http://net", "http://x.org/casinos", "http://a.example.net/en/1?x"]
    sites = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), sites).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"),
        ("example.com", "/de/", "example.com/de/", "block"), ("notexample.com", "/de/", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("x.org", "/fr/a", "org/fr/", "allow"), ("x.org", "/Casino/", None, "block"),
        ("net", "/", "net/", "block"), ("net", "", None, "allow"), ("x.org", "/casinos", None, "allow"),
        ("a.example.net", "/en/1", "example.net/en/", "allow")]


@pytest.mark.parametrize("per_cell, block", [(2000, 1500), (9, 4)])
def test_vector_copies(spark, monkeypatch, per_cell, block):
    monkeypatch.setattr(vector_copies_module, "PER_CELL", per_cell)  # few: several cells, each of several blocks
    monkeypatch.setattr(vector_copies_module, "BLOCK", block)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 8))
    vectors = [v + rng.normal(size=8) * s for v in base for s in (0, 0, 0.1, 0.25)]
    rows = [(i, [float(x) for x in v], i % 2 if i % 9 else None) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 8, 1), (902, [1.0, float("nan")] * 4, 1), (903, [None] * 8, 1), (904, [1.0] * 3, 1), (905, [], 1)]
    usable = [(i, np.array(v), l) for i, v, l in rows[: len(vectors)] if l is not None]
    pairs = [(a[0], b[0]) for a in usable for b in usable if a[0] < b[0] and a[2] == b[2]
             and a[1] @ b[1] / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= 0.93]
    top, links = _groups(pairs), collections.Counter(x for p in pairs for x in p)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_copies(table).collect()}
    assert found == {i: (links[i], top(i)) for i, _, _ in rows} and len(pairs) > 20
    assert vector_copies(table.limit(0)).count() == 0


def test_each_vector_of_a_common_label_is_sent_once(spark, monkeypatch):
    def times_sent(threshold):  # counts each vector's comparisons in place of its links
        def run(table):
            import pyarrow as pa
            return pa.table({"_id": table["_id"], "_links": pa.array([1] * len(table), pa.int64()), "_to": table["_id"]})
        return run

    monkeypatch.setattr(vector_copies_module, "_join_blocks", times_sent)
    spread = np.random.default_rng(5).normal(size=(6000, 16)).tolist()
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(spread)], "vec_id long, embedding array<float>, label int")
    assert {r.n_links for r in vector_copies(table).select("n_links").distinct().collect()} == {1}


def test_kept_text_digest_is_of_utf8(docs):
    from pyspark.sql import functions as F

    row = remove_repeats(docs).where("doc_id = 7").select("kept_text", F.sha2("kept_text", 256).alias("h")).first()
    assert row["h"] == hashlib.sha256(row["kept_text"].encode()).hexdigest()
