"""Exact token counts at every prefix of a text, for byte-level BPE tokenizers.

The last token of a prefix is the one token that ends there and may follow the last token of the
prefix before it. So one pass over a word gives the count at each of its characters from counts
already known. Words are counted once while they stay in memory, and a text adds up its words.

With the counts stored beside a text, ``tokens_before`` and ``characters_within`` tell how many
tokens a truncated text has and how much of it fits a budget, without encoding it again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm import words

_KEPT = 20_000_000  # characters of counted words that a task holds
_ROWS = 500
# Latin, Greek, Cyrillic, punctuation, kana and ideographs: letters, digits and spaces among them are
# the same to all versions of Unicode in use. Texts with others are split by the tokenizer itself.
_COMMON = re.compile("[\x00-ͷЀ-՗ -⁤₠-₿℀-⅏　-鿿]*")
# How the tokenizer splits text into words: letters, contractions, digits, other signs, white space.
_WORDS = r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class PrefixCounter:
    """Counts the tokens of all prefixes of texts with the tokenizer of a JSON file's content."""

    def __init__(self, tokenizer_json: str):
        import ahocorasick
        import regex
        from tokenizers import Tokenizer

        rules = json.loads(tokenizer_json)
        split = rules["pre_tokenizer"] or {}
        marks = rules["added_tokens"]
        if (rules["model"]["type"] != "BPE" or rules["normalizer"] or split.get("type") != "ByteLevel"
                or split["add_prefix_space"] or not split["use_regex"]
                or any(m["single_word"] or m["lstrip"] or m["rstrip"] for m in marks)):
            raise ValueError("prefix counts need a byte-level BPE tokenizer without a normalizer")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model, self.splitter = tokenizer.model, tokenizer.pre_tokenizer
        self.find_words, self.space = regex.compile(_WORDS).findall, regex.compile(r"\s+")
        self.marks = re.compile("|".join(sorted((re.escape(m["content"]) for m in marks), key=len, reverse=True)) or "(?!)")
        self.letters = {b: c for c, b in words.byte_letters().items()}  # how the vocabulary writes a byte
        self.tokens = list(rules["model"]["vocab"])
        self.sizes = np.array([len(t) for t in self.tokens])
        self.single = np.zeros(256 + 256, np.int64)  # token of each letter that stands for a byte
        self.ending = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, token in enumerate(self.tokens):
            if len(token) == 1:
                self.single[ord(token)] = i
            else:
                self.ending.add_word(token, i)
        self.ending.make_automaton()
        self.pairs, self.valid = np.array([-1]), np.array([False])  # sorted, with their verdicts
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.counts = np.zeros(0, np.int32)  # at each character of each word, one word after the other
        self.start = self.length = self.total = np.zeros(0, np.int64)
        self.blank = self.spaced = np.zeros(0, bool)  # white space alone, or at the start

    def _may_follow(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether the tokenizer keeps these two tokens apart in their joint text (-1: no token before)."""
        pairs = (before + 1) * len(self.tokens) + token
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        if len(new := np.unique(pairs[self.pairs[at] != pairs])):
            verdicts = []
            for b, t in zip(*(x.tolist() for x in np.divmod(new, len(self.tokens)))):
                apart = [self.tokens[b - 1]] * (b > 0) + [self.tokens[t]]
                verdicts.append([x.value for x in self.model.tokenize("".join(apart))] == apart)
            at = np.searchsorted(self.pairs, new)
            self.pairs, self.valid = np.insert(self.pairs, at, new), np.insert(self.valid, at, verdicts)
            at = np.searchsorted(self.pairs, pairs)
        return self.valid[at]

    def _byte_counts(self, coded: list[str]) -> np.ndarray:
        """Tokens of each word's first 0, 1, 2 and more bytes, one word after the other."""
        text = "\n".join(["", *coded])  # no byte is written as a line break, so no token spans two words
        sizes = np.array([len(w) + 1 for w in coded])
        first = np.cumsum(sizes) - sizes
        depth = np.arange(len(text)) - np.repeat(first, sizes)
        ends, tokens = np.fromiter(chain.from_iterable(self.ending.iter(text)), np.int64).reshape(-1, 2).T
        starts = ends - self.sizes[tokens]
        # Where no longer token fits, the byte is a token of its own.
        last = self.single[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        last[first] = -1
        count = np.zeros(len(text), np.int32)
        places, found = np.argsort(depth, kind="stable"), np.argsort(depth[ends], kind="stable")
        steps = np.arange(1, sizes.max() + 1)
        for a, b, c, d in zip(*(np.searchsorted(of[order], steps + more).tolist() for of, order in (
                (depth, places), (depth[ends], found)) for more in (0, 1))):  # all words at once, byte by byte
            count[places[a:b]] = count[places[a:b] - 1] + 1
            here = found[c:d]
            here = here[self._may_follow(last[starts[here]], tokens[here])]
            last[ends[here]], count[ends[here]] = tokens[here], count[starts[here]] + 1
        return count

    def _learn(self, new: list[str]) -> None:
        data = [w.encode() for w in new]
        counts = self._byte_counts([d.decode("latin-1").translate(self.letters) for d in data])
        # A character's count is that of its last byte.
        joined = np.frombuffer(b"".join(b"\0" + d for d in data) + b"\0", np.uint8)
        closes = (joined[1:] & 0xC0) != 0x80
        closes[np.cumsum([0, *(len(d) + 1 for d in data[:-1])])] = False
        counts, length = counts[closes], np.array([len(w) for w in new])
        start = np.cumsum(length) - length
        for i, w in enumerate(new):
            self.place[w] = len(self.place)
            if w in ("'re", "'ve", "'ll"):  # cut in the middle, sign and letter are words of their own
                counts[start[i] + 1] = 2
        self.start = np.append(self.start, len(self.counts) + start)
        self.counts = np.append(self.counts, counts)
        self.length = np.append(self.length, length)
        self.total = np.append(self.total, counts[start + length - 1])
        self.blank = np.append(self.blank, np.array([self.space.fullmatch(w) is not None for w in new]))
        self.spaced = np.append(self.spaced, np.array([self.space.match(w) is not None for w in new]))

    def _split(self, text: str) -> list[str]:
        if _COMMON.fullmatch(text):
            return self.find_words(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def _unmarked(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``count`` for texts in which special tokens are ordinary text."""
        if len(self.counts) > _KEPT:
            self._forget()
        split = [self._split(t) for t in texts]
        listed = [w for s in split for w in s]
        if new := set(listed) - self.place.keys():
            self._learn(sorted(new))
        at = np.fromiter(map(self.place.__getitem__, listed), np.int64, len(listed))
        first = np.cumsum([0, *map(len, split)])  # word with which each text starts
        length, tokens = self.length[at], np.append(0, np.cumsum(self.total[at]))
        ends = np.append(0, np.cumsum(length))
        before = tokens[:-1] - np.repeat(tokens[first[:-1]], np.diff(first))
        counts = (self.counts[np.arange(ends[-1]) + np.repeat(self.start[at] - ends[:-1], length)]
                  + np.repeat(before, length)).astype(np.int32)
        # White space before a word gives its last character to that word. A prefix that ends
        # there holds the white space in one piece.
        joined = self.blank[at[:-1]] & self.spaced[at[1:]]
        joined[first[(first > 0) & (first < len(at))] - 1] = False
        for i in np.flatnonzero(joined).tolist():
            run = listed[i] + listed[i + 1][0]
            if run not in self.place:
                self._learn([run])
            counts[ends[i + 1]] = before[i] + self.total[self.place[run]]
        return counts, ends[first]

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(tokens of every prefix of all texts, start of each text plus the end)."""
        parts, ends = [], [0]  # (text up to the last character but one of a special token, start of that token)
        for text in texts:
            done = 0
            for mark in self.marks.finditer(text):
                parts.append((text[done: mark.end() - 1], mark.start() - done))
                done = mark.end()
            parts.append((text[done:], None))
            ends.append(len(parts))
        counts, bounds = self._unmarked([p for p, _ in parts])
        if len(parts) == len(texts):
            return counts, bounds
        out = []
        for a, b in zip(ends, ends[1:]):
            before, pieces = 0, [counts[:0]]
            for i in range(a, b):
                here = counts[bounds[i]: bounds[i + 1]]
                pieces.append(here + before)
                if (plain := parts[i][1]) is not None:  # the special token counts as one
                    before += (here[plain - 1] if plain else 0) + 1
                    pieces.append([before])
            out.append(np.concatenate(pieces).astype(np.int32))
        return np.concatenate(out), np.cumsum([0, *map(len, out)])


def _count_task(tokenizer_json: str):
    @words.frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(tokenizer_json)
        for whole in batches:
            for batch in (whole.slice(i, _ROWS) for i in range(0, len(whole), _ROWS)):
                texts = pc.fill_null(batch.column(1), "")
                counts, bounds = counter.count(texts.to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pc.binary_length(texts).cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(counts))],
                    ["_id", "n_bytes", "prefix_tokens"])
    return run


def prefix_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8) and ``prefix_tokens``.

    Element i of ``prefix_tokens`` is the number of tokens that the text's first i + 1 characters
    have when encoded alone; the last element is that of the whole text. Strings of special tokens
    count as one token. NULL and empty texts give an empty array. Repeated rows all stay.
    ``tokenizer_path`` names a byte-level BPE file that the driver can open.
    """
    kind = dict(docs.dtypes)[id_col]
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
            .mapInArrow(_count_task(tokenizer_json), f"_id {kind}, n_bytes long, prefix_tokens array<int>")
            .withColumnRenamed("_id", id_col))


def tokens_before(counts: str | Column, characters: int | Column) -> Column:
    """Tokens of a text cut after so many characters (all of it, if it is shorter)."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    characters = characters if isinstance(characters, Column) else F.lit(characters)
    return F.coalesce(F.get(counts, F.least(characters, F.size(counts)) - 1), F.lit(0))


def characters_within(counts: str | Column, budget: int | Column) -> Column:
    """Length of the longest prefix that has at most ``budget`` tokens.

    A longer prefix can have fewer tokens, so the last fitting place counts, not the first excess.
    """
    budget = budget if isinstance(budget, Column) else F.lit(budget)
    places = F.transform(counts, lambda n, i: F.when(n <= budget, i + 1))
    return F.coalesce(F.array_max(places), F.lit(0))
