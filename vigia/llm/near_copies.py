"""Near-copies of documents: one-permutation MinHash, banded buckets and star-shaped candidates.

1. A document is the set of its distinct word shingles, as 64-bit hashes. Equal sets collapse
   to one representative, so thousands of exact copies cost one row from here on.
2. One permutation fills every bin of a sketch at once: the hash range is cut into 128 bins
   and each keeps its smallest hash. An empty bin borrows from a bin drawn by its own fixed
   random order, which keeps the estimate unbiased (optimal densification).
3. Bands of bins become bucket keys. In each bucket one member is the centre and all others
   are compared with it, so a bucket of n documents gives n - 1 pairs.
4. Pairs are confirmed on the full sets. A bucket whose members are still in different
   components afterwards gets a second pass that compares those left apart with its other
   members, so a link is not lost because the centre was the wrong partner. In large buckets
   this happens block by block inside tasks, which return links and not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm import words
from vigia.operators.graph import components
from vigia.session import bounded_broadcast, cut_lineage

BINS = 128
ROWS = 5
FEW = 16  # members of a bucket that the second pass still pairs up row by row
BLOCK = 256
BANDS = BINS // ROWS  # 25: misses a pair of similarity 0.8 about once in 20,000


def _donors() -> np.ndarray:
    """For each bin, the order in which it tries the others when it is empty."""
    order = words.mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS)
    return np.argsort(order, axis=1)


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes (A to Z lower-cased); a text with fewer
    words than a shingle has its whole sequence as the only one."""
    hashes, bounds = words.word_hashes(texts, fold_case=True)
    grams = words.window_hashes(hashes, shingle)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= shingle:
            yield np.unique(grams[a: b - shingle + 1])
        elif b > a:
            # With its length: 'a b c' and 'a b b c' both join 'a b' and 'b c'.
            yield words.pair_up(words.window_hashes(hashes[a:b], b - a), np.uint64(b - a))
        else:
            yield hashes[:0]


def sketch(grams: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin for a non-empty sorted set, empty bins filled from their donors."""
    limits = np.arange(BINS + 1, dtype=np.uint64)
    at = np.searchsorted(grams, limits[:BINS] << np.uint64(57))
    filled = np.append(at[1:], len(grams)) > at
    values = grams[np.minimum(at, len(grams) - 1)]
    if not filled.all():
        empty = np.flatnonzero(~filled)
        tries = donors[empty]
        values[empty] = values[tries[np.arange(len(empty)), np.argmax(filled[tries], axis=1)]]
    return values


def _band_keys(sketches: np.ndarray) -> np.ndarray:
    rows = sketches[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(ROWS):
        keys = words.pair_up(keys, rows[:, :, i])
    return keys


def _sketch_task(shingle: int):
    @words.frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        donors = _donors()
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, len(whole), 1000)):
                sizes, prints, sketches = [], [], []
                for grams in shingle_sets(batch.column(1), shingle):
                    sizes.append(len(grams))
                    prints.append((grams.sum(dtype=np.uint64), words.mix(grams * np.uint64(3)).sum(dtype=np.uint64)))
                    if len(grams):
                        sketches.append(sketch(grams, donors))
                keys = _band_keys(np.array(sketches, dtype=np.uint64).reshape(-1, BINS)).astype(np.int64).ravel()
                offsets = np.concatenate([[0], np.cumsum((np.array(sizes) > 0) * BANDS)]).astype(np.int32)
                marks = np.array(prints, dtype=np.uint64).reshape(-1, 2).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys))],
                    ["_id", "_n", "_mark1", "_mark2", "_keys"])
    return run


def _set_task(shingle: int):
    @words.frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, len(whole), 1000)):
                sets = list(shingle_sets(batch.column(1), shingle))
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                values = pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], ["_id", "_set"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (_x, _y) whose full sets have at least ``percent`` % similarity."""
    both = (pairs.join(sets.select(F.col("_id").alias("_y"), F.col("_set").alias("_ys")), "_y")
            .join(sets.select(F.col("_id").alias("_x"), F.col("_set").alias("_xs")), "_x"))
    shared = F.size(F.array_intersect("_xs", "_ys")).cast("long")
    return (both.select("_x", "_y", shared.alias("_shared"), (F.size("_xs") + F.size("_ys")).alias("_both"))
            .where(100 * F.col("_shared") >= percent * (F.col("_both") - F.col("_shared"))).select("_x", "_y"))


def _block_links(percent: int):
    """Links the documents left apart (of one block) with others of the bucket (of another block).

    Returns each document with the component it links into, once per component.
    """
    def run(table: pa.Table) -> pa.Table:
        apart = table["_apart"].to_numpy()
        ids, of = table["_id"].to_numpy(), table["_of"].to_numpy()
        sets = table["_set"].combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        hashes, owner = sets.flatten().to_numpy(), np.repeat(np.arange(len(ids)), sizes)
        x, y = np.flatnonzero(apart), np.flatnonzero(~apart)
        place = np.zeros(len(ids), np.int64)
        place[x], place[y] = np.arange(len(x)), np.arange(len(y))
        _, column = np.unique(hashes, return_inverse=True)
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        shared = np.zeros((len(x), len(y)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
            a, b = np.searchsorted(column, [start, start + 8192])
            who, what = owner[a:b], column[a:b] - start
            sides = [np.zeros((n, 8192), np.float32) for n in (len(x), len(y))]
            for side, here in zip(sides, (apart[who], ~apart[who])):
                side[place[who[here]], what[here]] = 1
            shared += sides[0] @ sides[1].T
        union = sizes[x][:, None] + sizes[y] - shared
        a, b = np.nonzero((100 * shared >= percent * union) & (of[x][:, None] != of[y]))
        links = np.unique(np.stack([ids[x[a]], of[y[b]]], axis=1), axis=0)
        return pa.table({"_x": links[:, 0], "_y": links[:, 1]})
    return run


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Groups documents whose shingle sets share at least ``percent`` % of their union.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, itself included) and ``kept`` (true for that smallest id). Texts that
    are NULL or hold no word link with nothing. A NULL id links with nothing either: its
    component is NULL and it is kept. Rows that repeat an id are one document to the links.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    sketches = cut_lineage(texts.mapInArrow(
        _sketch_task(shingle), "_id long, _n long, _mark1 long, _mark2 long, _keys array<long>"), "sketches")
    content = ["_n", "_mark1", "_mark2"]
    classes = (sketches.where("_n > 0 AND _id IS NOT NULL").groupBy(content).agg(F.min("_id").alias("_rep")))
    members = cut_lineage(sketches.select("_id", *content).join(classes, content, "left")
                          .select("_id", "_n", F.when(F.col("_id").isNotNull(), F.coalesce("_rep", "_id")).alias("_rep")), "members")

    reps = members.where("_id = _rep AND _n > 0").select("_id").distinct()
    rows = (sketches.select("_id", "_n", F.explode("_keys").alias("_key")).join(reps, "_id", "left_semi"))
    centres = (rows.groupBy("_key").agg(F.count(F.lit(1)).alias("_rows"),
                                        F.min(F.struct(F.xxhash64("_id", "_key").alias("h"), "_id", "_n")).alias("_c"))
               .where("_rows > 1").select("_key", "_rows", F.col("_c._id").alias("_c"), F.col("_c._n").alias("_cn")))
    shared = cut_lineage(rows.join(centres, "_key"), "buckets")

    fits = lambda n, m: 100 * F.least(n, m) >= percent * F.greatest(n, m)  # no similar sets differ more in size
    star = (shared.where((F.col("_id") != F.col("_c")) & fits("_n", "_cn"))
            .select(F.least("_id", "_c").alias("_x"), F.greatest("_id", "_c").alias("_y")).distinct())
    involved = shared.select("_id").distinct()
    sets = cut_lineage(texts.join(bounded_broadcast(involved), "_id", "left_semi")
                       .mapInArrow(_set_task(shingle), "_id long, _set array<long>").dropDuplicates(["_id"]), "sets")
    links = cut_lineage(_confirmed(star, sets, percent), "links")
    linked = components(links, "_x", "_y")

    # Second pass: buckets that still hold members of different components.
    named = (shared.join(linked.withColumnRenamed("node", "_id"), "_id", "left")
             .select("_key", "_rows", "_id", "_n", "_c", F.coalesce("component", "_id").alias("_of")))
    centre_of = named.where("_id = _c").select("_key", F.col("_of").alias("_cof"))
    named = cut_lineage(named.join(centre_of, "_key"), "buckets")
    apart = named.where("_of != _cof")
    few = apart.where(F.col("_rows") <= FEW).select(
        "_key", F.col("_id").alias("_x"), F.col("_n").alias("_xn"), F.col("_of").alias("_xof"))
    rest = (few.join(named.where(F.col("_rows") <= FEW), "_key")
            .where((F.col("_xof") != F.col("_of")) & (F.col("_id") != F.col("_c")) & fits("_xn", "_n"))
            .select(F.least("_x", "_id").alias("_x"), F.greatest("_x", "_id").alias("_y")).distinct())
    blocks = F.ceil(F.col("_rows") / BLOCK).cast("int")
    dealt = lambda side, own, other: side.where(F.col("_rows") > FEW).withColumns({
        own: F.pmod(F.xxhash64("_id"), blocks).cast("int"), other: F.explode(F.sequence(F.lit(0), blocks - 1)),
        "_apart": F.lit(own == "_i")}).select("_key", "_i", "_j", "_apart", "_id", "_of")
    crowded = (dealt(apart, "_i", "_j").unionByName(dealt(named.join(
        apart.select("_key").distinct(), "_key", "left_semi"), "_j", "_i")).join(sets, "_id"))
    more = cut_lineage(_confirmed(rest, sets, percent).unionByName(
        crowded.groupBy("_key", "_i", "_j").applyInArrow(_block_links(percent), "_x long, _y long")), "links")
    if not more.isEmpty():
        linked = components(links.unionByName(more), "_x", "_y")

    return (members.join(linked.withColumnRenamed("node", "_rep"), "_rep", "left")
            .select(F.col("_id").alias(id_col), F.col("_n").alias("n_shingles"),
                    F.coalesce("component", "_rep").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
