"""Lexical search, token counts and source comparison against plain Python versions, on made-up texts."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from vigia.llm.lexical_search import lexical_search
from vigia.llm.source_divergence import source_divergence
from vigia.llm.token_counts import PrefixCounter, characters_within, prefix_tokens, tokens_before

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, score string, _text string"


def _rows():
    """Prose with frequent words, equal texts, NULLs in every column, a long text and clashing columns."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcDé0") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words[: rng.choice((5, 300))]) for _ in range(n))
    texts = [None, "", " ,. ", "ÀB ab AB", "x" * 5000, prose(20_000), *["same text 7 here"] * 4, *(prose(40) for _ in range(60))]
    return [(None if i == 9 else i % 65, t, rng.choice(("en", "de", None, "")), rng.choice(("a", "b", "c", "é", None)),
             "t", 1, "s", "x") for i, t in enumerate(texts)] + [(90, "alone", "fr", "a", None, None, None, None),
                                                              (91, None, "it", "a", None, None, None, None), (92, "ß", "it", "b", None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _order(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v) for v in r))


def _best(rows, items, k):
    """Scores every document for every item with whole numbers of any size."""
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    docs = [(r[0], collections.Counter(split(r[1]))) for r in rows]
    n = sum(1 for _, c in docs if c)
    total = sum(sum(c.values()) for _, c in docs)
    holding = collections.Counter(t for _, c in docs for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c in docs:
            m = 100 - 75 + (75 * sum(c.values()) * n // total if total else 0)
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                                * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in split(text) if c[t]), i is None, i))
        found = [s for s in sorted(scores) if s[0] < 0][:k]
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(found, 1)]
    return out


def test_search_ranks_like_a_plain_version(spark, docs, rows, nothing):
    items = [(1, "same text, HERE"), (1, "same text, HERE"), (2, None), (3, ""), (None, "7 é"), (4, "unheard"), (5, "alone " * 3000),
             *((i, rows[i][1]) for i in range(11, 30))]
    asked = spark.createDataFrame([(*i, "t") for i in items], "item_id long, text string, rank string")
    expected = _order(_best(rows, items, 10))
    assert len(expected) > 150
    assert _order(map(tuple, lexical_search(docs, asked).collect())) == expected
    in_groups = lexical_search(docs, asked, group_items=4)
    assert _order(map(tuple, in_groups.collect())) == expected
    assert lexical_search(nothing, asked).collect() == [] and lexical_search(docs, asked.limit(0)).collect() == []


def test_search_over_several_tiles_of_terms(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{rng.randrange(6000)}" for _ in range(400))) for i in range(700)]
    items = [(i, " ".join(f"w{rng.randrange(6000)}" for _ in range(3000))) for i in range(3)]
    found = lexical_search(spark.createDataFrame(rows, "doc_id long, text string"),
                           spark.createDataFrame(items, "item_id long, text string"), k=25)
    assert _order(map(tuple, found.collect())) == _order(_best(rows, items, 25))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_prefix_has_the_tokenizers_count(tokenizer):
    from tokenizers import Tokenizer

    plain, rng = Tokenizer.from_file(tokenizer), random.Random(2)
    # Pieces whose split depends on what follows: contractions, white space, special tokens, rare scripts.
    pieces = ["a", "word", " the", "'re", "'ll", "'v", "'", " ", "  ", "\n\n", "\t", "\r\n", "\x1c", "\x85", "23", "!", "...", "é",
              "<|endoftext|>", "<|endo", "日本", "да", "՘", "x₏", "\U0001f600"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(1500)] + ["", "a" * 400, " " * 90 + "x", "b'" * 50]
    with open(tokenizer, encoding="utf-8") as f:
        counts, bounds = PrefixCounter(f.read()).count(texts)
    for text, a, b in zip(texts, bounds, bounds[1:]):
        prefixes = [text[: i + 1] for i in range(len(text))]
        assert counts[a:b].tolist() == [len(e.ids) for e in plain.encode_batch(prefixes, add_special_tokens=False)], text


def test_budgets_are_answered_from_stored_counts(docs, rows, nothing, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    size = lambda text: len(plain.encode(text, add_special_tokens=False).ids)
    counted = prefix_tokens(docs.where("length(text) < 300 OR text IS NULL"), tokenizer)
    found = counted.select("doc_id", "n_bytes", tokens_before("prefix_tokens", 30), characters_within("prefix_tokens", 9),
                           tokens_before("prefix_tokens", F.size("prefix_tokens"))).collect()
    expected = []
    for i, text, *_ in rows:
        if text is None or len(text) < 300:
            text = text or ""
            longest = max(n for n in range(len(text) + 1) if size(text[:n]) <= 9)
            expected.append((i, len(text.encode()), size(text[:30]), longest, size(text)))
    assert _order(map(tuple, found)) == _order(expected)
    assert prefix_tokens(nothing, tokenizer).collect() == []


def _compared(rows, least, top):
    split = lambda t: re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    counts, held = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, *_ in rows:
        counts[lang or "", source or ""].update(split(text))
        held[lang or ""].update(set(split(text)))
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        groups = {s: shares(c) for (of, s), c in counts.items() if of == lang}
        base = shares(sum((c for (of, _), c in counts.items() if of == lang), collections.Counter()))
        for s, p in groups.items():
            far = lambda q: sum((p[t] - q[t]) ** 2 // q[t] for t in kept)
            pairs = [(-far(q), o) for o, q in groups.items() if o != s]
            terms = [(-((p[t] - base[t]) ** 2 // base[t]), t) for t in kept if counts[lang, s][t] and p[t] > base[t]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(sorted(found), 1)]
    return out


def test_sources_compare_like_a_plain_version(docs, rows, nothing):
    expected = _order(_compared(rows, 3, 20))
    assert {r[2] for r in expected} == {"pair", "term"} and ("it", "a", "pair", "b", 0, 1) in expected
    assert _order(map(tuple, source_divergence(docs, top=20).collect())) == expected
    # Small tasks: several chunks of terms and blocks of sources.
    assert _order(map(tuple, source_divergence(docs, top=20, chunk=50, block=2).collect())) == expected
    assert source_divergence(nothing).collect() == []
