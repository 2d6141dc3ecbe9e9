"""How the words of each source differ from those of the other sources and of the whole language.

A term's share in a group is a smoothed whole number of billionths, and the divergence of share p
from share q is (p - q)**2 / q, rounded down. Comparing each pair of sources over all terms is a
sparse matrix product, done row by row: a source visits its own terms, looks each up in an index
from terms to sources, and adds what it finds there to one total per peer. So no pair of postings
leaves a task. Terms that one or both sources lack still have a share above zero; their part is
the same for all of them, and is added by count.

The index is cut into chunks of terms, and a language with many sources into blocks of sources.
A task holds one chunk and one block, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm import words
from vigia.session import bounded_broadcast, cut_lineage

UNIT = 10**9
_TERM = re.compile(rb"[a-z\x80-\xff]+")  # of lower-cased UTF-8: letters A to Z and all beyond ASCII
_HELD = 1_000_000  # different terms that a task gathers before it passes them on


@words.frugal
def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(group, term, occurrences, documents) of the task's texts, summed while they fit in memory."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            terms = pa.array(found.keys(), pa.binary()).cast(pa.string())
            same = lambda value: pa.repeat(pa.scalar(value, pa.string()), len(terms))
            yield pa.RecordBatch.from_arrays(
                [same(lang), same(source), terms, pa.array(found.values(), pa.int64()),
                 pa.array(map(docs[lang, source].__getitem__, found), pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        counts.clear()
        docs.clear()

    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            found = _TERM.findall(text.as_py().lower())  # bytes: only A to Z change
            counts[lang, source].update(found)
            docs[lang, source].update(set(found))
        if sum(map(len, counts.values())) > _HELD:
            yield from flush()
    yield from flush()


def term_index(docs: DataFrame, least_docs: int = 3) -> DataFrame:
    """One row per language and term that at least ``least_docs`` of its documents hold: the
    term's occurrences ``n`` and, in ``postings``, those of each source that has it."""
    per_source = docs.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    summed = per_source.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (summed.groupBy("lang", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("postings"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def _share(count: str, total: str, terms: str) -> Column:
    return F.expr(f"1 + (CAST({UNIT} AS DECIMAL(10)) * ({count} + 1)) div ({total} + {terms})")


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + UNIT * (count + 1) // total by long division, so that large counts do not overflow."""
    left, out = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        left = left * 1000
        out = out * 1000 + left // totals
        left = left % totals
    return out + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _peer_totals(groups: pa.Table, index: pa.Table) -> pa.Table:
    """Divergence of each source of a block (``_mine``) from every peer, summed over a chunk of terms.

    Sums may pass the range of 64-bit numbers on the way and come back: only the last one counts.
    """
    names = groups["source"].combine_chunks()
    totals = groups["_total"].to_numpy() + groups["_terms"].to_numpy()
    postings = index["postings"].combine_chunks()
    ends = np.append(0, np.cumsum(pc.list_value_length(postings).to_numpy(zero_copy_only=False))).astype(np.int64)
    entries = postings.flatten()
    peer = pc.index_in(entries.field("source"), names).to_numpy(zero_copy_only=False).astype(np.int64)
    share = _shares(entries.field("n").to_numpy(zero_copy_only=False), totals[peer])
    absent = _shares(np.zeros(len(names), np.int64), totals)
    term = np.repeat(np.arange(len(index)), np.diff(ends))

    # Equal shares of one peer need one division.
    order = np.lexsort([share, peer])
    new = np.flatnonzero(np.diff(peer[order], prepend=-1) | np.diff(share[order], prepend=0))
    times = np.diff(np.append(new, len(order)))
    of, value = peer[order][new], share[order][new]

    rows = []
    by_source = np.argsort(peer, kind="stable")
    bounds = np.searchsorted(peer[by_source], np.arange(len(names) + 1))
    for i in np.flatnonzero(groups["_mine"].to_numpy(zero_copy_only=False)):
        neither = _divergence(absent[i], absent)
        sums = len(index) * neither
        np.add.at(sums, of, times * (_divergence(absent[i], value) - neither[of]))  # terms that the peer has
        own = by_source[bounds[i]: bounds[i + 1]]
        held, many = np.unique(share[own], return_counts=True)
        for start in range(0, len(held), 1024):  # terms that this source has
            part = slice(start, start + 1024)
            sums += (many[part, None] * (_divergence(held[part, None], absent) - neither)).sum(axis=0)
        # Terms that both have were counted as if the other lacked them.
        size = np.diff(ends)[term[own]]
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - ends[term[own]], size)
        mine, theirs, other = np.repeat(share[own], size), share[at], peer[at]
        np.add.at(sums, other, _divergence(mine, theirs) - _divergence(mine, absent[other])
                  - _divergence(absent[i], theirs) + neither[other])
        others = np.flatnonzero(np.arange(len(names)) != i)
        rows.append(pa.table({"lang": groups["lang"].take(pa.array(others)), "source": pa.repeat(names[int(i)], len(others)),
                              "item": names.take(pa.array(others)), "value": sums[others]}))
    empty = pa.table({"lang": names[:0], "source": names[:0], "item": names[:0], "value": pa.array([], pa.int64())})
    return pa.concat_tables([empty, *rows])


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, chunk: int = 50_000, block: int = 500,
                      text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compares the sources of each language with each other and with the whole language.

    Returns lang, source, part, item, value and rank (by falling value, then item):

    * part ``pair``: every other source of the language, with the divergence over all kept terms;
    * part ``term``: the ``top`` terms whose share in the source is farthest above that in the language.

    A term is a run of letters or characters beyond ASCII, with A to Z lower-cased, and is kept if at
    least ``least_docs`` documents of the language hold it. NULL texts, languages and sources count as
    ''. Sources without a kept term are compared as well; a source that is alone in its language has
    no pair. Repeated rows count as documents of their own. ``chunk`` bounds the postings and
    ``block`` the sources that a task compares at once.
    """
    plain = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    index = cut_lineage(term_index(plain, least_docs), "terms")
    flat = index.select("lang", "term", F.col("n").alias("_all"), F.inline("postings"))
    langs = index.groupBy("lang").agg(F.count(F.lit(1)).alias("_terms"), F.sum("n").alias("_lang_total"),
                                      F.sum(F.size("postings")).alias("_postings"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = cut_lineage(
        plain.select("lang", "source").distinct()
        .join(flat.groupBy("lang", "source").agg(F.sum("n").alias("_total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").withColumn("_block", F.floor(number / block)).na.fill(0)
        .withColumn("_chunks", F.greatest(F.lit(1), F.ceil(F.col("_postings") / chunk))), "groups")

    shapes = groups.groupBy("lang").agg(F.max("_chunks").alias("_chunks"), F.max("_block").alias("_blocks"))
    every = lambda last: F.explode(F.sequence(F.lit(0).cast("long"), last))
    tasks = (groups.join(shapes.select("lang", "_blocks"), "lang").withColumn("_chunk", every(F.col("_chunks") - 1))
             .withColumn("_for", every(F.col("_blocks"))).withColumn("_mine", F.col("_for") == F.col("_block")))
    dealt = (index.join(bounded_broadcast(shapes), "lang")
             .withColumn("_chunk", F.pmod(F.xxhash64("term"), F.col("_chunks"))).withColumn("_for", every(F.col("_blocks"))))
    key = ["lang", "_chunk", "_for"]
    pairs = (tasks.select(*key, "source", "_total", "_terms", "_mine").groupBy(*key)
             .cogroup(dealt.select(*key, "postings").groupBy(*key))
             .applyInArrow(_peer_totals, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    shares = (flat.join(bounded_broadcast(groups.select("lang", "source", "_total", "_terms", "_lang_total")), ["lang", "source"])
              .withColumns({"_p": _share("n", "_total", "_terms"), "_q": _share("_all", "_lang_total", "_terms")}))
    above = shares.where("_p > _q").select("lang", "source", F.col("term").alias("item"),
                                           F.expr("(_p - _q) * (_p - _q) div _q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    part = lambda rows, name: rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", rank.alias("rank"))
    return part(pairs, "pair").unionByName(part(above, "term").where(F.col("rank") <= top))
