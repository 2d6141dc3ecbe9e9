"""Alerting and reporting over the gold hits: summary row, threshold rule,
per-user HTML tables, spot checks and gold invariants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.dates import lit_date, report_path_text
from vigia.functions.text import composite_key, html_escape
from vigia.session import bounded_broadcast
from vigia.plans.log import GOLD_COLUMNS, KEY_PARTS
from vigia.operators.quality import one_row


def recent(gold: DataFrame, as_of, days: int) -> DataFrame:
    """Gold rows with event_date >= as_of - days (no upper bound)."""
    return gold.where(F.col("event_date") >= F.date_sub(lit_date(as_of), days))


def alert_summary(gold: DataFrame, as_of, days: int, root: str) -> DataFrame:
    """Exactly one row: hits, distinct users and ids, first and last date, report path."""
    r = recent(gold, as_of, days)
    return r.agg(
        F.count(F.lit(1)).cast("bigint").alias("hits"),
        F.count_distinct("actor").cast("bigint").alias("distinct_users"),
        F.count_distinct("subject_id").cast("bigint").alias("distinct_ids"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    ).withColumn("report_path", F.lit(report_path_text(root, as_of)))


DEFAULT_TEMPLATE = (
    "{hits} consulta(s) de CPF de executivos por {distinct_users} usuario(s), "
    "{distinct_ids} CPF(s) distintos. Relatorio: {report_path}"
)


def threshold_alert(summary: DataFrame, threshold: float = 0.0, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Alert state and message as one row: TRIGGERED when hits > threshold, else OK."""
    value = F.coalesce(F.col("hits"), F.lit(0)).cast("double")
    message: Column = F.lit(template)
    for name in ("hits", "distinct_users", "distinct_ids", "report_path"):
        message = F.replace(message, F.lit("{" + name + "}"), F.coalesce(F.col(name).cast("string"), F.lit("")))
    fired = value > F.lit(float(threshold))
    return summary.select(
        F.when(fired, "TRIGGERED").otherwise("OK").alias("state"),
        value.alias("metric_value"),
        F.when(fired, message).alias("message"),
    )


def _html_row(cols: list[str]) -> Column:
    cells = [F.concat(F.lit("<td>"), html_escape(c), F.lit("</td>")) for c in cols]
    return F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))


def report_tables(gold: DataFrame, as_of, days: int, chunk: int = 50_000) -> DataFrame:
    """One HTML table per actor (NULL actor is its own group), rows ordered by seq, loaded_at.

    Rows are first joined into chunks of consecutive sequence numbers (many
    tasks per actor), then the ordered chunks are joined per actor, so a busy
    actor's rows are not sorted in one task.
    """
    r = recent(gold, as_of, days).select(*GOLD_COLUMNS)
    cols = list(GOLD_COLUMNS)
    header = "<tr>" + "".join(f"<th>{c}</th>" for c in cols) + "</tr>"
    rows = r.select(
        "actor", "seq", "loaded_at", _html_row(cols).alias("_tr"),
        F.floor(F.col("seq") / chunk).alias("_chunk"),
    )
    key = F.struct(F.col("actor").isNull().alias("_null"), F.coalesce("actor", F.lit("")).alias("_a"))
    chunks = rows.groupBy(key.alias("_k"), "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("seq", "loaded_at", "_tr"))), lambda x: x["_tr"]), ""
        ).alias("_html"),
    )
    per_actor = chunks.groupBy("_k").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "_html"))), lambda x: x["_html"]), ""
        ).alias("_body"),
    )
    return per_actor.select(
        F.when(~F.col("_k._null"), F.col("_k._a")).alias("actor"),
        "row_count",
        F.concat(F.lit("<table><thead>" + header + "</thead><tbody>"), F.col("_body"), F.lit("</tbody></table>")).alias(
            "html"
        ),
    )


def spot_check(gold: DataFrame, n: int = 10) -> DataFrame:
    """The first n gold rows by seq, loaded_at, file, lookup_key (a top-n, not a sort of all rows)."""
    return gold.orderBy("seq", "loaded_at", "file", "lookup_key").limit(n)


def gold_invariants(gold: DataFrame, conformed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Five checks: normalized dates, keys found in silver, join consistency,
    recomputable key, unique sequence numbers; one row each with failures."""
    parts = [F.translate(c, "-", "/") if c == "date_text" else F.col(c) for c in KEY_PARTS]
    recomputed = composite_key(*parts)
    stats = gold.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date_text").contains("/")).alias("date_normalized"),
        F.count_if(~F.coalesce(F.col("lookup_key") == recomputed, F.lit(False))).alias("key_consistent"),
        F.count_distinct("seq").alias("_distinct_seq"),
    )
    orphan = (
        gold.select("lookup_key").where(F.col("lookup_key").isNotNull()).distinct()
        .join(conformed.select("lookup_key").distinct(), "lookup_key", "left_anti")
        .agg(F.count(F.lit(1)).alias("keys_in_silver"))
    )
    names = bounded_broadcast(
        watchlist.select(F.upper("employee_name").alias("_k")).where(F.col("_k").isNotNull())
        .groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    )
    matches = gold.select(F.upper("subject_name").alias("_k")).join(names, "_k").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_matches")
    )
    row = one_row(stats, orphan, matches)
    checks = [
        ("date_normalized", F.col("date_normalized")),
        ("keys_in_silver", F.col("keys_in_silver")),
        ("join_consistent", F.abs(F.col("_matches") - F.col("rows"))),
        ("key_consistent", F.col("key_consistent")),
        ("seq_unique", F.col("rows") - F.col("_distinct_seq")),
    ]
    structs = [
        F.struct(F.lit(n).alias("check"), v.cast("bigint").alias("failures"), (v == 0).alias("passed"))
        for n, v in checks
    ]
    return row.select(F.inline(F.array(*structs)))
