"""Removes passages that already stand in an earlier document, found by level-wise doubling.

A repeated window of words holds repeated windows of half its length. So short windows are
counted first, only those that occur in several documents are extended to twice the length,
and so on up to the full length. The first level does not need every window: each document
keeps the short windows whose hash is the smallest around them, chosen so that every full
window holds at least one. Equal passages choose equal windows, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm import words
from vigia.session import bounded_broadcast, cut_lineage

SHARE = 50_000  # windows of one hash that a task always takes


def _over(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``length`` values, by doubling."""
    out, covered = values, 1
    while covered < length:
        step = min(covered, length - covered)
        out = pick(out[: len(out) - step], out[step:])
        covered += step
    return out


def _chosen(hashes: np.ndarray, bounds: np.ndarray, window: int, short: int) -> np.ndarray:
    """Places of the short windows that are the smallest in some full window of their text."""
    full, _ = words.window_starts(bounds, window)
    span = window - short + 1
    if not len(full):
        return full
    lowest = np.zeros(len(hashes), np.uint64)  # of each full window; 0 where it would leave its text
    lowest[full] = _over(hashes, span, np.minimum)[full]
    padded = np.concatenate([np.zeros(span - 1, np.uint64), lowest])
    return np.flatnonzero(_over(padded, span, np.maximum)[: len(hashes)] == hashes)


def _first_level(window: int):
    """Chosen short windows of each text with the two windows of double length that they start or end."""
    half = (window + 1) // 2
    short = (half + 1) // 2

    @words.frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, len(whole), 500)):
                tokens, bounds = words.word_hashes(batch.column(1), fold_case=False)
                text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                hashes = words.window_hashes(tokens, short)
                doubled = words.window_hashes(tokens, half)
                at = _chosen(hashes, bounds, window, short)
                begin, end = bounds[text_of[at]], bounds[text_of[at] + 1]
                # The double window that ends with this one, and the one that starts with it.
                sides = [at - (half - short), at]
                inside = [(s >= begin) & (s + half <= end) for s in sides]
                side = [pa.array(doubled[np.clip(s, 0, len(doubled) - 1)].astype(np.int64) if len(doubled) else s, mask=~ok)
                        for s, ok in zip(sides, inside)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text_of[at])), pa.array((at - begin).astype(np.int32)),
                     pa.array(hashes[at].astype(np.int64)), *side], ["_id", "_at", "_hash", "_ending", "_starting"])
    return run


def _full_windows(window: int, half: int):
    """All full windows that hold one of the text's repeated half-length windows.

    ``_at`` is the place in the text and, 32 bits higher, the text's checksum: an id can stand for
    several texts, whose places must not be mixed up.
    """
    @words.frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, len(whole), 500)):
                tokens, bounds = words.word_hashes(batch.column(1), fold_case=False)
                places = batch.column(2)
                text = np.repeat(np.arange(len(places)), np.diff(places.offsets.to_numpy()))
                at = places.flatten().to_numpy() + bounds[text]
                inside = at + half <= bounds[text + 1]  # others belong to another text of the same id
                at, text = at[inside], text[inside]
                # Marks the starts from at - (window - half) to at; only those inside the text count.
                marks = np.zeros(len(tokens) + 1, np.int64)
                np.add.at(marks, np.maximum(at - (window - half), bounds[text]), 1)
                np.add.at(marks, at + 1, -1)
                starts, of = words.window_starts(bounds, window)
                use = np.cumsum(marks)[starts] > 0
                starts, of = starts[use], of[use]
                sums = batch.column(3).to_numpy() >> 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of)), pa.array((sums[of] << 32) + starts - bounds[of]),
                     pa.array(words.window_hashes(tokens, window)[starts].astype(np.int64))], ["_id", "_at", "_hash"])
    return run


def _runs(window: int):
    """Merges the starts of removed windows into runs of words: (from, to) pairs, flat."""
    @words.frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for starts in batch.column(2):
                s = np.sort(starts.values.to_numpy()) & 0xFFFFFFFF
                cut = np.flatnonzero(np.diff(s) > window) + 1
                out.append(np.stack([s[np.r_[0, cut]], s[np.r_[cut - 1, len(s) - 1]] + window], axis=1).ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.list_(pa.int32()))],
                                             ["_id", "_sum", "_runs"])
    return run


def _in_several(windows: DataFrame) -> DataFrame:
    """The windows whose hash occurs in more than one document, with the smallest id as ``_first``.

    A passage that very many documents hold would bring all its windows to one task. A hash with
    more than a task's share of the windows is therefore dealt over several tasks.
    """
    spark = windows.sparkSession
    several = cut_lineage(windows.groupBy("_hash").agg(
        F.min("_id").alias("_first"), F.max("_id").alias("_last"), F.count(F.lit(1)).alias("_rows"))
        .where("_first < _last").drop("_last"), "repeated")
    total = several.agg(F.sum("_rows")).first()[0] or 0
    share = max(SHARE, total // int(spark.conf.get("spark.sql.shuffle.partitions")))
    several = several.withColumn("_parts", F.ceil(F.col("_rows") / share).cast("int")).drop("_rows")
    common = several.where("_parts > 1").select("_hash", "_parts")  # fewer than there are shuffle partitions
    if common.isEmpty():
        return windows.join(several.drop("_parts"), "_hash")
    dealt = windows.join(F.broadcast(common), "_hash", "left").withColumn(
        "_part", F.coalesce(F.pmod(F.xxhash64("_id", "_at"), "_parts"),
                            F.lit(0)).cast("int")).drop("_parts")
    return dealt.join(several.select("_hash", "_first", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part")),
                      ["_hash", "_part"]).drop("_part")


def repeated_runs(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``_sum``, ``_runs``): the word ranges of each document that an earlier document also holds.

    A word is in a range if a window of ``window`` words around it also starts in a document
    with a smaller id. ``_runs`` lists from, to, from, to and so on, counted in words. ``_sum`` is
    half the CRC-32 of the text, which tells texts under one id apart.
    """
    half = (window + 1) // 2
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    level = cut_lineage(texts.mapInArrow(
        _first_level(window), "_id long, _at int, _hash long, _ending long, _starting long"), "windows")
    short = (half + 1) // 2
    doubled = _in_several(level).select("_id", F.explode(F.array(
        F.struct((F.col("_at") - (half - short)).alias("_at"), F.col("_ending").alias("h")),
        F.struct(F.col("_at"), F.col("_starting").alias("h")))).alias("w")).select(
            "_id", "w._at", F.col("w.h").alias("_hash")).where("_hash IS NOT NULL")
    places = cut_lineage(_in_several(doubled).groupBy("_id").agg(F.array_distinct(F.collect_list("_at")).alias("_places")), "places")
    full = cut_lineage(texts.join(bounded_broadcast(places), "_id").select("_id", "_text", "_places", F.crc32("_text").alias("_sum"))
                       .mapInArrow(_full_windows(window, half), "_id long, _at long, _hash long"), "windows")
    later = (_in_several(full).where("_first < _id").groupBy("_id", F.shiftright("_at", 32).alias("_sum"))
             .agg(F.collect_set("_at").alias("_starts")))
    return cut_lineage(later.mapInArrow(_runs(window), "_id long, _sum long, _runs array<int>"), "runs")


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept_text``.

    ``kept_text`` joins the words that stay by one space. Windows are judged on the input, not
    on what is left. NULL texts have no words and an empty kept text; a document with a NULL id
    is never changed beyond its spacing. Different texts under one id take nothing from each other.
    """
    runs = repeated_runs(docs, window, id_col, text_col)
    listed = words.word_array(F.col("_text"))
    joined = (docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
              .join(bounded_broadcast(runs), (F.col("_doc") == F.col("_id")) & (F.shiftright(F.crc32("_text"), 1) == F.col("_sum")), "left"))
    pieces = lambda w: F.flatten(F.transform(
        F.sequence(F.lit(0), F.size("_runs"), F.lit(2)),
        lambda i: F.slice(w, F.coalesce(F.get("_runs", i - 1), F.lit(0)) + 1,
                          F.coalesce(F.get("_runs", i), F.size(w)) - F.coalesce(F.get("_runs", i - 1), F.lit(0)))))
    kept = F.element_at(F.transform(F.array("_words"), pieces), 1)
    return (joined.withColumn("_words", listed)
            .withColumn("_kept", F.when(F.col("_runs").isNull(), F.col("_words")).otherwise(kept))
            .select(F.col("_doc").alias(id_col), F.size("_words").cast("long").alias("n_words"),
                    (F.size("_words") - F.size("_kept")).cast("long").alias("n_removed"),
                    F.array_join("_kept", " ").alias("kept_text")))
