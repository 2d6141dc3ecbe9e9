"""Packaged audit jobs over a folder of tables: conform, watch-list and hits.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables,
reads what it needs and returns the result as a lazy DataFrame. Run
parameters default to the full audit span (see ``vigia.jobs.params``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.text import composite_key, prefix_flag_array
from vigia.jobs.params import AUDIT_END, AUDIT_START
from vigia.jobs.sql_common import (
    GOLD_COLS_SQL,
    LOG_COLS_SQL,
    PARSED_LOG_CTE,
    QUALIFYING_SQL,
    WATCHLIST_CTE,
    conformed_cte,
)
from vigia.operators.macros import batch_macro
from vigia.operators.reconcile import multiset_diff
from vigia.operators.sets import top_groups
from vigia.operators.sinks import overwrite_parquet
from vigia.plans.log import GOLD_COLUMNS
from vigia.operators.windows import first_per_key, later_rows, numbered_copies, shared_keys
from vigia.plans import log as logplan
from vigia.plans import watchlist as wl
from vigia.session import bounded_broadcast, cut_lineage, read_table, work_path


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_log")


def _roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_roster")


def conformed(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Conformed log rows of the window (lazy, not written)."""
    return logplan.conform_log(_log(spark, data_dir), start, end)


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch-list of executives (lazy, not written)."""
    return wl.build_watchlist(_roster(spark, data_dir))


# ---------------------------------------------------------------- silver layer

def conform_log(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END,
                silver_path: str | None = None) -> DataFrame:
    """Silver log for the window, written (replacing the previous run) and read back."""
    path = silver_path or work_path(spark, "silver_log")
    return overwrite_parquet(conformed(spark, data_dir, start, end), path)


CONFORM_LOG_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}
SELECT {LOG_COLS_SQL}, event_date, lookup_key FROM conformed"""


def build_watchlist(spark: SparkSession, data_dir: str, silver_path: str | None = None) -> DataFrame:
    """Silver watch-list, written (replacing the previous run) and read back."""
    path = silver_path or work_path(spark, "silver_watchlist")
    return overwrite_parquet(watchlist(spark, data_dir), path)


BUILD_WATCHLIST_SQL = f"WITH {WATCHLIST_CTE} SELECT * FROM watchlist"


def quarantine_bad_dates(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Log rows with unparseable dates and the rules they break, written as a table."""
    out = path or work_path(spark, "quarantine")
    return overwrite_parquet(logplan.quarantine_bad_dates(_log(spark, data_dir)), out)


QUARANTINE_BAD_DATES_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT {LOG_COLS_SQL},
  list_filter([
    CASE WHEN date_text IS NULL THEN 'date_null' END,
    CASE WHEN date_text IS NOT NULL AND NOT (length(date_text) = 10 AND regexp_full_match(date_text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')) THEN 'date_format' END,
    CASE WHEN length(date_text) = 10 AND regexp_full_match(date_text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND event_date IS NULL THEN 'date_invalid' END
  ], lambda x: x IS NOT NULL) AS failed_rules
FROM parsed WHERE event_date IS NULL"""


# ---------------------------------------------------------------- gold hits

def watchlist_hits(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Flagship: window look-ups of a non-terminated executive's name (exact upper-case match)."""
    return wl.watchlist_hits(conformed(spark, data_dir, start, end), watchlist(spark, data_dir))


WATCHLIST_HITS_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}, {WATCHLIST_CTE}
SELECT {GOLD_COLS_SQL} FROM conformed c JOIN watchlist w ON upper(c.subject_name) = upper(w.employee_name)
WHERE {QUALIFYING_SQL}"""


def watchlist_hits_by_id(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Hits matched on the normalized taxpayer id instead of the name."""
    return wl.watchlist_hits(conformed(spark, data_dir, start, end), watchlist(spark, data_dir), match="id")


WATCHLIST_HITS_BY_ID_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}, {WATCHLIST_CTE}
SELECT {GOLD_COLS_SQL} FROM conformed c JOIN watchlist w
  ON regexp_replace(replace(replace(c.subject_id, '.', ''), '-', ''), '^0+', '') = w.tax_id_norm
WHERE w.tax_id_norm <> '' AND {QUALIFYING_SQL}"""


def watchlist_hits_folded(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Hits with accent-, case- and space-insensitive name matching."""
    return wl.watchlist_hits(conformed(spark, data_dir, start, end), watchlist(spark, data_dir), match="folded")


_FOLD = "regexp_replace(trim(upper(strip_accents({0})), ' \t\n\r'), '\\s+', ' ', 'g')"

WATCHLIST_HITS_FOLDED_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}, {WATCHLIST_CTE}
SELECT {GOLD_COLS_SQL} FROM conformed c JOIN watchlist w
  ON {_FOLD.format('c.subject_name')} = {_FOLD.format('w.employee_name')}
WHERE {_FOLD.format('w.employee_name')} <> '' AND {QUALIFYING_SQL}"""


def watchlist_hit_rows(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Hits without namesake multiplication: each matching log row once."""
    return wl.watchlist_hit_rows(conformed(spark, data_dir, start, end), watchlist(spark, data_dir))


WATCHLIST_HIT_ROWS_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}, {WATCHLIST_CTE}
SELECT {GOLD_COLS_SQL} FROM conformed c
WHERE EXISTS (SELECT 1 FROM watchlist w WHERE upper(c.subject_name) = upper(w.employee_name) AND {QUALIFYING_SQL})"""


def watchlist_unseen(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Watch-list rows whose name no window look-up used."""
    return wl.watchlist_unseen(conformed(spark, data_dir, start, end), watchlist(spark, data_dir))


WATCHLIST_UNSEEN_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}, {WATCHLIST_CTE}
SELECT w.* FROM watchlist w
WHERE NOT EXISTS (SELECT 1 FROM conformed c WHERE upper(c.subject_name) = upper(w.employee_name))"""


def watchlist_actor_lookups(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Look-ups performed by executives themselves (acting login on the watch-list)."""
    return wl.actor_lookups(conformed(spark, data_dir, start, end), _roster(spark, data_dir))


WATCHLIST_ACTOR_LOOKUPS_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}
SELECT c.*, r.nome AS employee_name, r.cargo AS title FROM conformed c JOIN staff_roster r
  ON lower(trim(c.actor)) = lower(trim(r.login_ad))
WHERE starts_with(upper(coalesce(r.cargo, '')), 'DIR') OR starts_with(upper(coalesce(r.cargo, '')), 'MEMBRO')
   OR starts_with(upper(coalesce(r.cargo, '')), 'PRES')"""


def check_join_cardinality(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Distribution of watch-list name matches per window look-up."""
    return wl.join_cardinality(conformed(spark, data_dir, start, end), watchlist(spark, data_dir))


CHECK_JOIN_CARDINALITY_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}, {WATCHLIST_CTE},
per_row AS (
  SELECT (SELECT count(*) FROM watchlist w WHERE upper(w.employee_name) = upper(c.subject_name)) AS matches
  FROM conformed c)
SELECT CAST(matches AS BIGINT) AS matches, CAST(count(*) AS BIGINT) AS log_rows FROM per_row GROUP BY matches"""


def hit_method_diff(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Look-ups found by the name match but not the id match, and the other way round."""
    c = conformed(spark, data_dir, start, end)
    w = watchlist(spark, data_dir)
    by_name = wl.watchlist_hit_rows(c, w, "name")
    by_id = wl.watchlist_hit_rows(c, w, "id")
    return multiset_diff(by_name, by_id, GOLD_COLUMNS, "name_only", "id_only")


_ID_NORM_SQL = "regexp_replace(replace(replace(c.subject_id, '.', ''), '-', ''), '^0+', '')"

HIT_METHOD_DIFF_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}, {WATCHLIST_CTE},
a AS (SELECT {GOLD_COLS_SQL} FROM conformed c WHERE EXISTS (SELECT 1 FROM watchlist w
        WHERE upper(c.subject_name) = upper(w.employee_name) AND {QUALIFYING_SQL})),
b AS (SELECT {GOLD_COLS_SQL} FROM conformed c WHERE EXISTS (SELECT 1 FROM watchlist w
        WHERE {_ID_NORM_SQL} = w.tax_id_norm AND w.tax_id_norm <> '' AND {QUALIFYING_SQL}))
SELECT 'name_only' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'id_only' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)"""


def audit_param_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hit audit once per row of the parameter table, stacked under ``param_id``.

    The parameter table is small and fixed: each row's window becomes its list
    of days, broadcast and equi-joined to the log on the event date, so every
    log row meets only the parameter rows whose window holds it. Hits are then
    matched by (param_id, name) against a watch-list built per parameter row
    (company and prefixes), also broadcast. One plan reads the log once.
    """
    params = read_table(spark, data_dir, "audit_params").select(
        "param_id", "company", "start_date", "end_date", "prefixes"
    )
    roster = _roster(spark, data_dir)
    p = bounded_broadcast(params)
    # Company scope as an equi-join key: a parameter row without company matches
    # every roster row through the (all, '') key each roster row also carries.
    scoped = p.withColumn("_scope", F.struct(F.col("company").isNull().alias("all"),
                                             F.coalesce("company", F.lit("")).alias("name")))
    keyed = roster.withColumn("_scope", F.explode(F.array(
        F.struct(F.lit(True).alias("all"), F.lit("").alias("name")),
        F.struct(F.lit(False).alias("all"), F.col("empresa").alias("name")),
    )))
    per_param_wl = (
        keyed.join(scoped, "_scope", "inner")
        .where(prefix_flag_array("cargo", "prefixes") & wl.not_terminated("status_igi"))
        .select("param_id", F.upper("nome").alias("_k"))
        .where(F.col("_k").isNotNull())
    )
    days = p.where(F.col("start_date") <= F.col("end_date")).select(
        "param_id", F.explode(F.sequence("start_date", "end_date")).alias("event_date")
    )
    # The span of all parameter windows (two dates from a control table) bounds the scan.
    span = params.where(F.col("start_date") <= F.col("end_date")).agg(
        F.min("start_date").alias("lo"), F.max("end_date").alias("hi")
    ).first()
    log = logplan.conform_log(_log(spark, data_dir), span["lo"], span["hi"])
    if span["lo"] is None:
        log = log.where(F.lit(False))
    in_param = log.join(bounded_broadcast(days), "event_date").withColumn("_k", F.upper("subject_name"))
    hits = in_param.join(bounded_broadcast(per_param_wl), ["param_id", "_k"], "inner")

    return hits.select(F.col("param_id").cast("int").alias("param_id"), *GOLD_COLUMNS)


AUDIT_PARAM_RUNS_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte('1900-01-01', '2999-12-31')},
pw AS (
  SELECT p.param_id, r.nome AS employee_name, r.status_igi AS access_status FROM audit_params p JOIN staff_roster r
    ON (p.company IS NULL OR r.empresa = p.company)
   AND len(list_filter(p.prefixes, lambda x: starts_with(upper(coalesce(r.cargo, '')), upper(x)))) > 0)
SELECT CAST(p.param_id AS INTEGER) AS param_id, {GOLD_COLS_SQL}
FROM audit_params p JOIN conformed c ON c.event_date BETWEEN p.start_date AND p.end_date
JOIN pw w ON w.param_id = p.param_id AND upper(c.subject_name) = upper(w.employee_name)
WHERE {QUALIFYING_SQL}"""


def audit_param_top_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with most hits in each audit setup, with the taxpayer ids they looked up.

    Each setup is an audit of its own, run on the look-ups of its window.
    """
    roster = _roster(spark, data_dir)

    def top_users(log: DataFrame, setup: Row) -> DataFrame:
        staff = roster if setup["company"] is None else roster.where(F.col("empresa") == setup["company"])
        listed = wl.build_watchlist(staff, setup["prefixes"] or ())
        return top_groups(wl.watchlist_hits(log, listed), "actor", "subject_id", k, "hits", "distinct_ids")

    log = logplan.conform_log(_log(spark, data_dir))
    return batch_macro(log, read_table(spark, data_dir, "audit_params"), top_users, "event_date")


AUDIT_PARAM_TOP_USERS_SQL = f"""WITH runs AS ({AUDIT_PARAM_RUNS_SQL}),
users AS (SELECT param_id, actor, CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT subject_id) AS BIGINT) AS distinct_ids
          FROM runs GROUP BY param_id, actor),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY param_id ORDER BY hits DESC, actor NULLS LAST) AS INTEGER) AS rank FROM users)
SELECT param_id, rank, actor, hits, distinct_ids FROM ranked WHERE rank <= 10"""


# ---------------------------------------------------------------- repeats

def _parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row, typed, with event date and key; date text still as loaded."""
    return logplan.typed_log(_log(spark, data_dir)).withColumns(
        {"event_date": logplan.event_date("date_text"), "lookup_key": logplan.lookup_key()}
    )


def repeated_lookups(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Second and later look-ups of a five-part key (ranked over the whole log), in the
    window, by actors whose login is not an executive's name."""
    parsed = _parsed_log(spark, data_dir)
    repeats = later_rows(parsed, ["lookup_key"], ["seq", "loaded_at", "file"])
    ranked = repeats.withColumn("_rank", F.lit(2)).withColumn("date_text", F.translate("date_text", "/", "-"))
    return wl.repeated_lookups(ranked, watchlist(spark, data_dir), start, end)


REPEATED_LOOKUPS_SQL = f"""WITH {PARSED_LOG_CTE}, {WATCHLIST_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY seq, loaded_at, file, actor NULLS FIRST,
  actor_name NULLS FIRST, subject_name NULLS FIRST, subject_id NULLS FIRST, date_text NULLS FIRST,
  time_text NULLS FIRST, note NULLS FIRST, loaded_by NULLS FIRST, active NULLS FIRST) AS rk FROM parsed)
SELECT seq, actor, actor_name, subject_name, subject_id, replace(date_text, '/', '-') AS date_text, time_text, note,
       file, loaded_at, loaded_by, active, event_date, lookup_key
FROM ranked r
WHERE rk >= 2 AND event_date BETWEEN DATE '{AUDIT_START}' AND DATE '{AUDIT_END}'
  AND NOT EXISTS (SELECT 1 FROM watchlist w WHERE w.employee_name = r.actor)"""


def first_lookup_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first look-up (by seq, loaded_at, file) of each five-part key over the whole log."""
    typed = logplan.typed_log(_log(spark, data_dir)).withColumn("lookup_key", logplan.lookup_key())
    return first_per_key(typed, ["lookup_key"], ["seq", "loaded_at", "file"]).select(
        *logplan.LOG_COLUMNS, "lookup_key"
    )


FIRST_LOOKUP_PER_KEY_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT {LOG_COLS_SQL}, lookup_key FROM parsed
QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY seq, loaded_at, file, actor NULLS FIRST,
  actor_name NULLS FIRST, subject_name NULLS FIRST, subject_id NULLS FIRST, date_text NULLS FIRST,
  time_text NULLS FIRST, note NULLS FIRST, loaded_by NULLS FIRST, active NULLS FIRST) = 1"""


def duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second and later rows per sequence number, numbered, with an exact-copy flag."""
    typed = logplan.typed_log(_log(spark, data_dir))
    return numbered_copies(typed, ["seq"], ["loaded_at", "file"], first=2).select(
        *logplan.LOG_COLUMNS, "copy_no", F.col("first_equal").alias("exact")
    )


DUPLICATE_LOADS_SQL = f"""WITH t AS (SELECT {LOG_COLS_SQL} FROM lookup_log),
r AS (SELECT *, row_number() OVER w AS copy_no,
        first_value(struct_pack(actor, actor_name, subject_name, subject_id, date_text, time_text, note, file,
          loaded_at, loaded_by, active)) OVER w AS f
      FROM t WINDOW w AS (PARTITION BY seq ORDER BY loaded_at, file, actor NULLS FIRST, actor_name NULLS FIRST,
        subject_name NULLS FIRST, subject_id NULLS FIRST, date_text NULLS FIRST, time_text NULLS FIRST,
        note NULLS FIRST, loaded_by NULLS FIRST, active NULLS FIRST))
SELECT {LOG_COLS_SQL}, CAST(copy_no AS INTEGER) AS copy_no,
  (f IS NOT DISTINCT FROM struct_pack(actor, actor_name, subject_name, subject_id, date_text, time_text, note, file,
     loaded_at, loaded_by, active)) AS exact
FROM r WHERE copy_no >= 2"""


def repeats_within_days(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END,
                        days: int = 30) -> DataFrame:
    """Look-ups repeating the same user, names and id within ``days`` of the previous one.

    The previous row of a key lies on the same or an earlier date. Only the
    distinct (key, date) pairs go through a window (bounded by the calendar),
    and the rows of one (key, date) follow each other with 0 days between. A previous
    look-up from before ``start - days`` is too old to count, so earlier rows are left out.
    So are look-ups whose key no other one has, which are most of a log: the rest is stored once,
    and only that goes through the steps per key.
    """
    key = composite_key("actor", "actor_name", "subject_name", "subject_id", sep="\u0001")
    dated = logplan.typed_log(_log(spark, data_dir)).withColumn("event_date", logplan.event_date("date_text")).where(
        F.col("event_date").between(F.date_sub(F.lit(start).cast("date"), days), F.lit(end).cast("date")))
    parsed = cut_lineage(shared_keys(dated, [key]), "repeats").withColumns({"lookup_key": logplan.lookup_key(), "_k": key})
    order = ["time_text", "seq", "loaded_at", "file"]
    days_df = parsed.groupBy("_k", "event_date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_k").orderBy("event_date")
    prev = days_df.withColumn("_prev_date", F.lag("event_date").over(w))
    firsts = first_per_key(parsed.select("_k", "event_date", *order, *[c for c in parsed.columns
                                                                       if c not in ("_k", "event_date", *order)]),
                           ["_k", "event_date"], order)
    firsts = firsts.withColumn("_is_first", F.lit(True))
    later = later_rows(parsed, ["_k", "event_date"], order).withColumn("_is_first", F.lit(False))
    rows = firsts.unionByName(later).join(prev.select("_k", "event_date", "_prev_date"), ["_k", "event_date"])
    gap = F.when(F.col("_is_first"), F.datediff("event_date", "_prev_date")).otherwise(F.lit(0))
    out = rows.withColumn("days_since_previous", gap.cast("int")).where(
        F.col("days_since_previous").isNotNull() & (F.col("days_since_previous") <= days)
        & F.col("event_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    return out.withColumn("date_text", F.translate("date_text", "/", "-")).select(
        *logplan.CONFORMED_COLUMNS, "days_since_previous"
    )


REPEATS_WITHIN_DAYS_SQL = f"""WITH {PARSED_LOG_CTE},
r AS (SELECT *, lag(event_date) OVER (PARTITION BY coalesce(actor, ''), coalesce(actor_name, ''),
        coalesce(subject_name, ''), coalesce(subject_id, '')
        ORDER BY event_date, time_text NULLS FIRST, seq, loaded_at, file, actor NULLS FIRST, actor_name NULLS FIRST,
          subject_name NULLS FIRST, subject_id NULLS FIRST, date_text NULLS FIRST, note NULLS FIRST,
          loaded_by NULLS FIRST, active NULLS FIRST, lookup_key) AS prev_date
      FROM parsed WHERE event_date IS NOT NULL)
SELECT seq, actor, actor_name, subject_name, subject_id, replace(date_text, '/', '-') AS date_text, time_text, note,
       file, loaded_at, loaded_by, active, event_date, lookup_key,
       CAST(event_date - prev_date AS INTEGER) AS days_since_previous
FROM r WHERE prev_date IS NOT NULL AND event_date - prev_date <= 30
  AND event_date BETWEEN DATE '{AUDIT_START}' AND DATE '{AUDIT_END}'"""

