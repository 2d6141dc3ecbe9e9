"""Executive watch-list and the look-ups that hit it.

The watch-list comes from the staff roster (a snapshot whose size does not grow
with the log). Every hit query joins the conformed log against it; the
watch-list side is broadcast behind a row-count check, so the log is never
shuffled for the join, and a roster too large for that falls back to a
shuffle join that adaptive execution can split on skewed names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.dates import in_window
from vigia.functions.text import fold_name, normalize_id, prefix_flag
from vigia.plans.log import CONFORMED_COLUMNS, GOLD_COLUMNS
from vigia.session import bounded_broadcast

# Title prefixes that put a roster member on the watch-list.
EXECUTIVE_PREFIXES = ("DIR", "MEMBRO", "PRES")
# Access status excluded from hits (fully terminated staff).
FULLY_TERMINATED = "DESLIGADO COMPLETAMENTE"

WATCHLIST_COLUMNS = [
    "employee_name", "title", "tax_id", "status", "access_status", "company", "tax_id_norm",
]


def build_watchlist(roster: DataFrame, prefixes: Sequence[str] = EXECUTIVE_PREFIXES) -> DataFrame:
    """Roster rows whose title starts with an executive prefix (case-insensitive, untrimmed).

    Employment and access status are not filtered; namesakes and repeated rows
    each give a row. ``tax_id_norm`` is the id without '.', '-' and leading zeros.
    """
    return roster.where(prefix_flag("cargo", prefixes)).select(
        F.col("nome").alias("employee_name"),
        F.col("cargo").alias("title"),
        F.col("cpf").alias("tax_id"),
        F.col("status_fa").alias("status"),
        F.col("status_igi").alias("access_status"),
        F.col("empresa").alias("company"),
        normalize_id("cpf").alias("tax_id_norm"),
    )


def not_terminated(c: str = "access_status") -> Column:
    """Access status known and not fully terminated (NULL status does not qualify)."""
    col = F.col(c)
    return col.isNotNull() & (col != FULLY_TERMINATED)


# How a log row is matched with a watch-list row.
MATCHERS = {
    "name": (lambda: F.upper("subject_name"), lambda: F.upper("employee_name")),
    "folded": (lambda: fold_name("subject_name"), lambda: fold_name("employee_name")),
    "id": (lambda: normalize_id("subject_id"), lambda: F.col("tax_id_norm")),
}


def _match_keys(watchlist: DataFrame, match: str, qualifying_only: bool) -> DataFrame:
    _, right_key = MATCHERS[match]
    wl = watchlist.where(not_terminated()) if qualifying_only else watchlist
    keys = wl.select(right_key().alias("_match_key"))
    # An empty name equals another exactly; an empty folded name or id says nothing.
    return keys.where(F.col("_match_key").isNotNull() & ((F.col("_match_key") != "") | F.lit(match == "name")))


def match_log(
    conformed: DataFrame,
    watchlist: DataFrame,
    match: str = "name",
    how: str = "inner",
    qualifying_only: bool = True,
) -> DataFrame:
    """Joins conformed log rows to watch-list keys.

    ``how='inner'`` gives one row per (log row, watch-list row) pair, so
    namesakes multiply; ``how='left_semi'`` gives each matching log row once.
    """
    left_key, _ = MATCHERS[match]
    keys = bounded_broadcast(_match_keys(watchlist, match, qualifying_only))
    log = conformed.withColumn("_match_key", left_key())
    return log.join(keys, "_match_key", how).drop("_match_key")


def watchlist_hits(conformed: DataFrame, watchlist: DataFrame, match: str = "name") -> DataFrame:
    """Gold hits: one row per pair of a window log row and a qualifying watch-list row."""
    return match_log(conformed, watchlist, match, "inner").select(*GOLD_COLUMNS)


def watchlist_hit_rows(conformed: DataFrame, watchlist: DataFrame, match: str = "name") -> DataFrame:
    """Gold hits without namesake multiplication: each matching log row once."""
    return match_log(conformed, watchlist, match, "left_semi").select(*GOLD_COLUMNS)


def watchlist_unseen(conformed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watch-list rows whose upper-cased name no log row of the window looked up.

    The log side is first reduced to the distinct names that are on the
    watch-list at all (a broadcast semi join plus a map-side distinct), so the
    anti join only ever sees watch-list-sized inputs.
    """
    wl_keys = bounded_broadcast(
        watchlist.select(F.upper("employee_name").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    )
    seen = (
        conformed.select(F.upper("subject_name").alias("_k"))
        .join(wl_keys, "_k", "left_semi")
        .distinct()
    )
    return (
        watchlist.withColumn("_k", F.upper("employee_name"))
        .join(seen, "_k", "left_anti")
        .drop("_k")
        .select(*WATCHLIST_COLUMNS)
    )


def join_cardinality(conformed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Distribution of watch-list matches per window log row (status not filtered)."""
    counts = bounded_broadcast(
        watchlist.select(F.upper("employee_name").alias("_k"))
        .where(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_row = conformed.select(F.upper("subject_name").alias("_k")).join(counts, "_k", "left")
    return (
        per_row.select(F.coalesce("_n", F.lit(0)).cast("bigint").alias("matches"))
        .groupBy("matches")
        .agg(F.count(F.lit(1)).alias("log_rows"))
    )


def executive_roster(roster: DataFrame, prefixes: Sequence[str] = EXECUTIVE_PREFIXES) -> DataFrame:
    """Roster rows whose title is on the watch-list (all roster columns kept)."""
    return roster.where(prefix_flag("cargo", prefixes))


def actor_lookups(conformed: DataFrame, roster: DataFrame,
                  prefixes: Sequence[str] = EXECUTIVE_PREFIXES) -> DataFrame:
    """Look-ups made by executives: the acting login is an executive's ``login_ad``."""
    execs = bounded_broadcast(
        executive_roster(roster, prefixes)
        .select(
            F.lower(F.trim("login_ad")).alias("_login"),
            F.col("nome").alias("employee_name"),
            F.col("cargo").alias("title"),
        )
        .where(F.col("_login").isNotNull())
    )
    return (
        conformed.withColumn("_login", F.lower(F.trim("actor")))
        .join(execs, "_login", "inner")
        .select(*CONFORMED_COLUMNS, "employee_name", "title")
    )


def repeated_lookups(log_ranked: DataFrame, watchlist: DataFrame, start, end) -> DataFrame:
    """Repeats (rank 2+) in the window whose actor is not an executive name.

    ``log_ranked`` holds every log row with ``_rank`` within its look-up key,
    computed before any date filter.
    """
    names = bounded_broadcast(
        watchlist.select(F.col("employee_name").alias("actor")).where(F.col("actor").isNotNull()).distinct()
    )
    repeats = log_ranked.where((F.col("_rank") >= 2) & in_window("event_date", start, end))
    return repeats.join(names, "actor", "left_anti").select(*CONFORMED_COLUMNS)
