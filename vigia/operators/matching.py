"""Approximate name matching: edit distance (fuzzy) and phonetic codes.

Fuzzy matching never compares all pairs. It uses the partition principle of
pass-join: split each right-hand string into ``k + 1`` segments; any string
within edit distance ``k`` contains one of those segments unchanged, starting
at most ``k`` positions away. Each left string emits its candidate substrings
(a fixed number per string) and equi-joins the segment table, which is built
from the small side and broadcast behind a size check. Only candidate pairs
get an exact ``levenshtein``, so no pair within the distance is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.session import bounded_broadcast


def _segment_exprs(m: str, i: str, k: int) -> tuple[str, str]:
    """SQL for (start, length) of segment ``i`` when a string of length ``m`` is cut in k+1 parts.

    The first parts are ``m div (k+1)`` long, the last ``m mod (k+1)`` parts one longer.
    """
    parts = k + 1
    base = f"({m} div {parts})"
    short = f"({parts} - ({m} % {parts}))"
    length = f"({base} + CASE WHEN {i} >= {short} THEN 1 ELSE 0 END)"
    start = f"({i} * {base} + greatest(0, {i} - {short}))"
    return start, length


def segment_table(right: DataFrame, col: str, k: int) -> DataFrame:
    """(right string, m, i, segment) for every distinct non-empty right string."""
    start, length = _segment_exprs("_m", "_i", k)
    base = right.select(F.col(col).alias("_r")).where(F.col("_r").isNotNull() & (F.col("_r") != "")).distinct()
    return (
        base.withColumn("_m", F.length("_r"))
        .withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(k))))
        .withColumn("_seg", F.expr(f"substring(_r, {start} + 1, {length})"))
    )


def candidate_keys(left: DataFrame, col: str, k: int) -> DataFrame:
    """(left string, m, i, substring) for every right length m within k of the left length,
    every segment i and every start within k of the segment's own start."""
    start, length = _segment_exprs("_m", "_i", k)
    base = left.select(F.col(col).alias("_l")).where(F.col("_l").isNotNull() & (F.col("_l") != "")).distinct()
    with_m = base.withColumn("_n", F.length("_l")).withColumn(
        "_m", F.explode(F.sequence(F.greatest(F.col("_n") - k, F.lit(1)), F.col("_n") + k))
    )
    with_i = with_m.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(k)))).withColumns(
        {"_p": F.expr(start), "_len": F.expr(length)}
    )
    lo = F.greatest(F.col("_p") - k, F.lit(0))
    hi = F.least(F.col("_p") + k, F.col("_n") - F.col("_len"))
    with_q = with_i.where(lo <= hi).withColumn("_q", F.explode(F.sequence(lo, hi)))
    return with_q.select("_l", "_m", "_i", F.expr("substring(_l, _q + 1, _len)").alias("_seg"))


def fuzzy_match(left: DataFrame, right: DataFrame, left_col: str, right_col: str, max_distance: int = 2,
                min_distance: int = 1) -> DataFrame:
    """Distinct (left, right, distance) pairs with min_distance <= distance <= max_distance,
    counted in code points (insert, delete, substitute cost 1)."""
    k = max_distance
    segments = bounded_broadcast(segment_table(right, right_col, k))
    cands = candidate_keys(left, left_col, k).join(segments, ["_m", "_i", "_seg"]).select("_l", "_r").distinct()
    dist = F.levenshtein("_l", "_r", k)
    return (
        cands.withColumn("distance", dist)
        .where((F.col("distance") >= min_distance) & (F.col("distance") <= k))
        .select(F.col("_l").alias(left_col), F.col("_r").alias(right_col), F.col("distance").cast("int"))
    )


def word_codes(name: str) -> tuple:
    """Soundex of the first and last word of a (folded, single-spaced) name column."""
    words = F.split(F.col(name), " ")
    return F.soundex(F.element_at(words, 1)), F.soundex(F.element_at(words, -1))


def phonetic_match(left: DataFrame, right: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Distinct pairs of different names whose first and last words have equal Soundex codes."""
    lf, ll = word_codes(left_col)
    rf, rl = word_codes(right_col)
    lk = left.select(left_col).where(F.col(left_col).isNotNull() & (F.col(left_col) != "")).distinct()
    rk = right.select(right_col).where(F.col(right_col).isNotNull() & (F.col(right_col) != "")).distinct()
    lk = lk.select(left_col, lf.alias("first_code"), ll.alias("last_code"))
    rk = bounded_broadcast(rk.select(right_col, rf.alias("first_code"), rl.alias("last_code")))
    return lk.join(rk, ["first_code", "last_code"]).where(F.col(left_col) != F.col(right_col)).select(
        left_col, right_col, "first_code", "last_code"
    )
