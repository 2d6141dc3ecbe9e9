"""Ranked search of all documents for each of a set of items, by dense matrix multiplication.

Only terms that occur in the items matter. Their vocabulary is cut into tiles, and so are the
documents. A tile of item weights times a tile of term impacts gives the scores of all items in
all documents of the tile. Weights and impacts are whole numbers; a factor is split into digits
where a partial sum could reach 2**53, so the float64 products are exact. Each task keeps the
best documents of every item, equal scores included, and only those are shuffled.

Items go in groups of bounded text size. A group costs two passes over the documents: one counts
the documents that hold each term, one scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm import words
from vigia.session import cut_lineage

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")  # of lower-cased UTF-8: ASCII letters and digits, all beyond ASCII
_TERMS = 2048  # in a tile of the vocabulary
_DOCS = 512
_DIGIT = 1 << 22  # _TERMS * _DIGIT * 10**6 < 2**53, and no impact reaches 10**6
_NO_ID = np.iinfo(np.int64).max


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, A to Z lower-cased, in order."""
    return _TERM.findall(text.lower())


def _batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.Array, list[list[bytes]]]]:
    """(first column, terms of each text) of a few hundred rows at a time."""
    for whole in batches:
        for batch in (whole.slice(i, _DOCS) for i in range(0, len(whole), _DOCS)):
            texts = batch.column(column).cast(pa.large_binary())
            yield batch.column(0), [terms(t.as_py() or b"") for t in texts]


def _count_task(vocabulary: dict[bytes, int]):
    """(term number, documents) of a task; -1 counts documents with terms, -2 all terms of the texts."""
    @words.frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, total = Counter(), 0, 0
        for _, found in _batches(batches, 0):
            for listed in found:
                held.update(vocabulary.keys() & set(listed))
                docs += bool(listed)
                total += len(listed)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, -2, *map(vocabulary.__getitem__, held)], pa.int64()),
             pa.array([docs, total, *held.values()], pa.int64())], ["term", "n"])
    return run


class _Best:
    """The ``k`` best documents of each item seen so far, in order: high score, then low id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.score, self.id = np.zeros((items, k), np.int64), np.full((items, k), _NO_ID)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes in the scores (items by documents) of further documents; 0 is no find."""
        last = self.score[:, -1:]
        item, doc = np.nonzero((scores > 0) & (scores >= last))
        touched = np.unique(item)
        item = np.append(item, np.repeat(touched, self.k))
        score = np.append(scores[item[: len(doc)], doc], self.score[touched].ravel())
        found = np.append(ids[doc], self.id[touched].ravel())
        order = np.lexsort([found, -score, item])
        first = np.searchsorted(item[order], touched)
        best = order[first[:, None] + np.arange(self.k)]
        self.score[touched], self.id[touched] = score[best], found[best]


def _score_task(vocabulary: dict[bytes, int], item_of: np.ndarray, term_of: np.ndarray, weight: np.ndarray,
                items: int, documents: int, total: int, k: int):
    """The task's best documents of each item; the items are (item, term, weight) entries sorted by term."""
    edges = range(0, len(vocabulary), _TERMS)
    tiles = [slice(*np.searchsorted(term_of, [t, t + _TERMS])) for t in edges]

    @words.frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(items, k)
        for ids, found in _batches(batches, 1):
            counts = [Counter(listed) for listed in found]
            shared = [vocabulary.keys() & c.keys() for c in counts]
            doc = np.repeat(np.arange(len(found)), list(map(len, shared)))
            term = np.fromiter((vocabulary[t] for s in shared for t in s), np.int64, len(doc))
            tf = np.fromiter((c[t] for c, s in zip(counts, shared) for t in s), np.int64, len(doc))
            length = np.array([25 + 75 * len(listed) * documents // max(total, 1) for listed in found], np.int64)
            impact = 10**9 * tf // (1000 * tf + 8 * length[doc])
            scores = np.zeros((items, len(found)), np.int64)
            for start, tile in zip(edges, tiles):
                here = (term >= start) & (term < start + _TERMS)
                right = np.zeros((min(_TERMS, len(vocabulary) - start), len(found)))
                right[term[here] - start, doc[here]] = impact[here]
                rest, unit = weight[tile], 1
                while rest.any():
                    left = np.zeros((items, len(right)))
                    left[item_of[tile], term_of[tile] - start] = rest % _DIGIT
                    scores += (left @ right).astype(np.int64) * unit
                    rest, unit = rest // _DIGIT, unit * _DIGIT
            best.add(scores, ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False))
        item, place = np.nonzero(best.score)
        found = best.id[item, place]
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(found, mask=found == _NO_ID), pa.array(best.score[item, place])], ["_item", "doc_id", "score"])
    return run


def _ranked(texts: DataFrame, items: list, k: int) -> DataFrame:
    """The ``k`` best documents (``_item``, doc_id, score, rank) for the items' texts."""
    wanted = [Counter(terms((text or "").encode())) for text in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
    counted = {r["term"]: r["n"] for r in texts.select("_text").mapInArrow(_count_task(vocabulary), "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents, total = counted.get(-1, 0), counted.get(-2, 0)
    weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * counted.get(i, 0) + 1))) for t, i in vocabulary.items()}
    entries = np.array(sorted((vocabulary[t], item, times * weights[t]) for item, found in enumerate(wanted)
                              for t, times in found.items()), np.int64).reshape(-1, 3)
    task = _score_task(vocabulary, entries[:, 1], entries[:, 0], entries[:, 2], len(items), documents, total, k)
    order = Window.partitionBy("_item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (texts.mapInArrow(task, "_item long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def lexical_search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", group_bytes: int = 4_000_000,
                   group_items: int = 2000) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item, as (item, rank, id, score).

    A document scores, for each term of the item and each time the item repeats it, the term's
    weight (rarer is higher) times its impact (more frequent in a shorter text is higher). Equal
    scores rank by id, a NULL id last.

    NULL texts have no terms: such an item finds nothing, such a document is never found. Equal
    rows of ``items`` are one item; rows that share an id but not the text have a ranking each.
    Document rows that repeat an id rank each for itself. Ids are whole numbers. ``group_bytes``
    and ``group_items`` bound the items that are looked up in one go, not their number.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text"))
    asked = cut_lineage(items.select(F.col(item_col).alias("_name"), F.col(item_text_col).cast("string").alias("_text"))
                        .distinct(), "items")
    size = asked.agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.octet_length("_text"), F.lit(0))).alias("b")).first()
    groups = max(1, -(-size["n"] // group_items), -(-(size["b"] or 0) // group_bytes))
    schema = f"_item long, `{item_col}` {dict(asked.dtypes)['_name']}"
    found = []
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("_name", "_text"), F.lit(groups)) == group).collect()
        names = docs.sparkSession.createDataFrame([(i, r["_name"]) for i, r in enumerate(rows)], schema)
        ranked = _ranked(texts, [r["_text"] for r in rows], k)
        part = ranked.join(F.broadcast(names), "_item").select(item_col, "rank", F.col("doc_id").alias(id_col), "score")
        found.append(part if groups == 1 else cut_lineage(part, "found"))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
