"""Quality rules for texts: repetition and length limits, then a likelihood ratio of n-grams.

A document's features are its words and its pairs of adjoining words, each hashed into a fixed
number of buckets. Two multinomials over the buckets are
counted, one over trusted documents and one over all documents. A document is kept when the
log-likelihood ratio of its features, divided by their number, reaches a fixed threshold.
Everything runs on built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.words import word_array
from vigia.session import bounded_broadcast

BUCKETS = 10_000


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _from(array: Column, place: int) -> Column:
    """The array from its ``place``-th element on."""
    return F.slice(array, place, F.greatest(F.size(array), F.lit(1)))


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of every word of a text; NULL and blank texts give an empty array."""
    return F.transform(word_array(text), lambda w: F.xxhash64(w))


def window_hashes(hashes: Column, n: int) -> Column:
    """Hashes of all windows of ``n`` words: a window is two windows of half the length.

    The last ``n - 1`` entries are of windows that run over the end of the text.
    """
    if n == 1:
        return hashes
    half = (n + 1) // 2
    return _bound(window_hashes(hashes, half),
                  lambda h: F.zip_with(h, _from(h, n - half + 1), lambda a, b: F.xxhash64(a, b)))


def _repeat_words(hashes: Column, n: int) -> Column:
    """Words inside windows of ``n`` words that occur twice or more in the text."""
    windows = F.slice(window_hashes(hashes, n), 1, F.greatest(F.size(hashes) - (n - 1), F.lit(0)))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Equal neighbours in hash order give the starts of all repeated windows.
        twins = _bound(ordered, lambda o: F.zip_with(
            o, _from(o, 2), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))))
        starts = F.array_sort(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull()))))
        steps = _bound(starts, lambda s: F.zip_with(
            s, _from(s, 2), lambda a, b: F.least(F.coalesce(b - a, F.lit(n)), F.lit(n))))
        return F.aggregate(steps, F.lit(0), lambda total, s: total + s)

    return _bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_statistics(docs: DataFrame, text_col: str = "text", window: int = 5) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and ``_hashes`` of the words.

    NULL texts count as empty.
    """
    text = F.coalesce(text_col, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike("[^\\x20\\x09-\\x0D]"))
    count = lambda c: c.cast("long")
    return docs.withColumn("_words", word_array(text)).withColumns({
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        "n_words": count(F.size("_words")),
        "word_chars": count(F.length(F.array_join("_words", ""))),
        "n_symbols": count(F.regexp_count(text, F.lit("[#*$%&|<>]"))),
        "n_dup_lines": count(F.size(lines) - F.size(F.array_distinct(lines))),
    }).drop("_words").withColumn("n_repeat_words", count(_repeat_words(F.col("_hashes"), window)))


def hashed_features(hashes: Column, buckets: int = BUCKETS) -> Column:
    """Bucket numbers (from 0) of a text's words and pairs of words; the last word pairs with the end."""
    return F.transform(F.concat(hashes, window_hashes(hashes, 2)), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def bucket_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   buckets: int = BUCKETS) -> list[float]:
    """log(p_trusted / p_all) of every bucket, counted over all documents with add-one smoothing.

    ``trusted`` lists the ids of trusted documents. Only one row per bucket reaches the driver.
    """
    marked = docs.select(F.col(id_col).alias("_id"), text_col).join(
        bounded_broadcast(trusted.select(F.col(id_col).alias("_id")).distinct().withColumn("_trusted", F.lit(1))),
        "_id", "left")
    counts = (marked.select("_trusted", F.explode(hashed_features(word_hashes(F.col(text_col)), buckets)).alias("_bucket"))
              .groupBy("_bucket").agg(F.count(F.lit(1)).alias("n"), F.count("_trusted").alias("t")).collect())
    n, t = [1] * buckets, [1] * buckets
    for row in counts:
        n[row["_bucket"]] += row["n"]
        t[row["_bucket"]] += row["t"]
    shift = math.log(sum(n) / sum(t))
    return [math.log(a / b) + shift for a, b in zip(t, n)]


def quality_verdicts(docs: DataFrame, trusted: DataFrame, threshold: float = -0.05, min_words: int = 10,
                     max_repeat_percent: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judges every document: id, its statistics, ``base_failed``, ``ratio`` and ``kept``.

    ``base_failed`` marks texts under ``min_words`` words, or with more than
    ``max_repeat_percent`` % of words in repeated windows. ``ratio`` is the mean log-likelihood
    ratio of a text's features, 0 for a text without any. ``kept`` is true where the base rules
    pass and the ratio is at least ``threshold``. NULL texts are empty and fail the base rules.
    """
    weights = bucket_weights(docs, trusted, id_col, text_col)
    # One folded constant, so the lookup stays inside the expression and nothing is joined.
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    scored = (text_statistics(docs.select(id_col, text_col), text_col)
              .withColumn("_features", hashed_features(F.col("_hashes")))
              .withColumn("ratio", F.aggregate("_features", F.lit(0.0), lambda s, b: s + F.get(table, b))
                          / F.greatest(F.size("_features"), F.lit(1))))
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= threshold)).drop("_features", "_hashes", text_col)
