"""Monitoring jobs over the access log: per-user and per-file activity, profiles,
expectations, gates, samples and labels.

Every job reads the whole log (or the audit window of it) and aggregates with
map-side combining first, so a login or file holding a large share of the rows
never sends all of them to one task. Windows run only over pre-aggregated rows
(days per user, distinct minutes per user, distinct values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.dates import (
    clock_hour,
    parse_clock,
    report_file,
    report_folder,
    report_subject,
    utc_date,
)
from vigia.functions.text import empty_to_null, is_eleven_digits, strip_id_punctuation
from vigia.jobs.params import AUDIT_END, AUDIT_START, REPORT_ROOT, REPORT_TITLE
from vigia.jobs.sql_common import LOG_COLS_SQL, PARSED_LOG_CTE, WATCHLIST_CTE, conformed_cte
from vigia.operators.aggregate import count_where, exact_median, frequency
from vigia.operators.quality import expect, one_row, profile
from vigia.operators.windows import global_tile, record_id
from vigia.plans import log as logplan
from vigia.plans import watchlist as wl
from vigia.session import bounded_broadcast, read_table


def _log(spark, data_dir):
    return read_table(spark, data_dir, "lookup_log")


def _parsed(spark, data_dir) -> DataFrame:
    return logplan.typed_log(_log(spark, data_dir)).withColumn("event_date", logplan.event_date("date_text"))


# ---------------------------------------------------------------- per user and day

def daily_actor_summary(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Per actor and event day: look-ups, distinct subjects and keys, repeats, load span, median hour."""
    c = logplan.conform_log(_log(spark, data_dir), start, end)
    keys = ["actor", "event_date"]
    main = c.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count_distinct("subject_id").alias("distinct_subjects"),
        F.count_distinct("lookup_key").alias("distinct_keys"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    med = exact_median(c.withColumn("_hour", clock_hour("time_text")), "_hour", keys).withColumnRenamed(
        "median", "median_hour"
    )
    return (
        main.join(med, [main[k].eqNullSafe(med[k]) for k in keys], "left")
        .select(
            main["actor"], main["event_date"], "lookups", "distinct_subjects", "distinct_keys",
            (F.col("lookups") - F.col("distinct_keys")).alias("repeats"),
            "first_loaded", "last_loaded", "median_hour",
        )
    )


_HOUR_SQL = ("CASE WHEN regexp_full_match(time_text, '([01]?[0-9]|2[0-3]):[0-5][0-9]') "
             "THEN CAST(split_part(time_text, ':', 1) AS INTEGER) END")

DAILY_ACTOR_SUMMARY_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}
SELECT actor, event_date, CAST(count(*) AS BIGINT) AS lookups,
  CAST(count(DISTINCT subject_id) AS BIGINT) AS distinct_subjects,
  CAST(count(DISTINCT lookup_key) AS BIGINT) AS distinct_keys,
  CAST(count(*) - count(DISTINCT lookup_key) AS BIGINT) AS repeats,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
  CAST(median({_HOUR_SQL}) AS DOUBLE) AS median_hour
FROM conformed GROUP BY actor, event_date"""


def actor_cumulative_daily(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Running total of each actor's look-ups, day by day (window over per-day counts only)."""
    c = logplan.conform_log(_log(spark, data_dir), start, end)
    days = c.groupBy("actor", "event_date").agg(F.count(F.lit(1)).alias("day_lookups"))
    w = Window.partitionBy("actor").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("cumulative", F.sum("day_lookups").over(w))


ACTOR_CUMULATIVE_DAILY_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()},
d AS (SELECT actor, event_date, count(*) AS day_lookups FROM conformed GROUP BY actor, event_date)
SELECT actor, event_date, CAST(day_lookups AS BIGINT) AS day_lookups,
  CAST(sum(day_lookups) OVER (PARTITION BY actor ORDER BY event_date) AS BIGINT) AS cumulative FROM d"""


def daily_activity_calendar(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Every day of the window for every active actor, with 0 on days without look-ups."""
    c = logplan.conform_log(_log(spark, data_dir), start, end).where(F.col("actor").isNotNull())
    counts = c.groupBy("actor", F.col("event_date").alias("day")).agg(F.count(F.lit(1)).alias("lookups"))
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 DAY"))
    calendar = counts.select("actor").distinct().select("actor", F.explode(days).alias("day"))
    return calendar.join(counts, ["actor", "day"], "left").select(
        "actor", "day", F.coalesce("lookups", F.lit(0)).cast("bigint").alias("lookups")
    )


DAILY_ACTIVITY_CALENDAR_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()},
a AS (SELECT DISTINCT actor FROM conformed WHERE actor IS NOT NULL),
d AS (SELECT CAST(day AS DATE) AS day FROM range(DATE '{AUDIT_START}', DATE '{AUDIT_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(day)),
n AS (SELECT actor, event_date, count(*) AS c FROM conformed WHERE actor IS NOT NULL GROUP BY ALL)
SELECT a.actor, d.day, CAST(coalesce(n.c, 0) AS BIGINT) AS lookups FROM a CROSS JOIN d
LEFT JOIN n ON n.actor = a.actor AND n.event_date = d.day"""


def lookup_gap_minutes(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Minutes since the same actor's previous look-up (event date plus clock time).

    Only the first row of an (actor, minute) group can have a non-zero gap: the
    gap to the actor's previous distinct minute. So the ordered pass runs over
    distinct minutes per actor (bounded by the calendar), and rows are matched
    back to them by a join; copies of the first row get 0.
    """
    c = logplan.conform_log(_log(spark, data_dir), start, end).where(F.col("actor").isNotNull())
    minutes = parse_clock("time_text")
    rows = c.withColumn(
        "event_ts",
        F.timestamp_seconds(F.unix_date("event_date").cast("bigint") * 86400 + minutes.cast("bigint") * 60),
    ).where(minutes.isNotNull())
    tuple_cols = ["actor", "seq", "loaded_at", "file", "event_ts"]
    counted = rows.groupBy(*tuple_cols).agg(F.count(F.lit(1)).alias("_n"))
    stamps = counted.groupBy("actor", "event_ts").agg(
        F.min(F.struct("seq", "loaded_at", "file")).alias("_first")
    )
    w = Window.partitionBy("actor").orderBy("event_ts")
    stamps = stamps.withColumn("_prev", F.lag("event_ts").over(w))
    joined = counted.join(stamps, ["actor", "event_ts"])
    is_first = F.struct("seq", "loaded_at", "file") == F.col("_first")
    gap = ((F.unix_seconds("event_ts") - F.unix_seconds("_prev")) / 60).cast("bigint")
    first_rows = joined.where(is_first).select(*tuple_cols, gap.alias("gap_minutes"))
    zero_rows = joined.withColumn("_m", F.col("_n") - F.when(is_first, 1).otherwise(0)).where(F.col("_m") > 0)
    zero_rows = zero_rows.select(
        *tuple_cols, F.lit(0).cast("bigint").alias("gap_minutes"),
        F.explode(F.array_repeat(F.lit(0), F.col("_m").cast("int"))).alias("_rep"),
    ).drop("_rep")
    return first_rows.unionByName(zero_rows).select(
        "actor", "seq", "loaded_at", "file", "event_ts", "gap_minutes"
    )


LOOKUP_GAP_MINUTES_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()},
t AS (SELECT actor, seq, loaded_at, file,
        CAST(event_date AS TIMESTAMP) + to_minutes(CAST(split_part(time_text, ':', 1) AS INTEGER) * 60
          + CAST(split_part(time_text, ':', 2) AS INTEGER)) AS event_ts
      FROM conformed WHERE actor IS NOT NULL AND regexp_full_match(time_text, '([01]?[0-9]|2[0-3]):[0-5][0-9]'))
SELECT actor, seq, loaded_at, file, event_ts,
  CAST(date_diff('minute', lag(event_ts) OVER (PARTITION BY actor ORDER BY event_ts, seq, loaded_at, file), event_ts)
    AS BIGINT) AS gap_minutes
FROM t"""


def actor_volume_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors split into four equal-count buckets by look-up volume (most active first).

    Ranks come from range partitioning with per-partition offsets, so no
    single task orders all actors.
    """
    counts = logplan.typed_log(_log(spark, data_dir)).where(F.col("actor").isNotNull()).groupBy("actor").agg(
        F.count(F.lit(1)).alias("lookups")
    )
    return global_tile(counts, 4, [F.col("lookups").desc(), F.col("actor").asc()], "quartile")


ACTOR_VOLUME_QUARTILES_SQL = """WITH c AS (SELECT actor, count(*) AS lookups FROM lookup_log WHERE actor IS NOT NULL GROUP BY actor)
SELECT actor, CAST(lookups AS BIGINT) AS lookups, CAST(ntile(4) OVER (ORDER BY lookups DESC, actor ASC) AS INTEGER) AS quartile
FROM c"""


def top_actors(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END, k: int = 20) -> DataFrame:
    """The k actors with most look-ups in the window (ties by actor, NULL last)."""
    c = logplan.conform_log(_log(spark, data_dir), start, end)
    per = c.groupBy("actor").agg(
        F.count(F.lit(1)).alias("lookups"), F.count_distinct("subject_id").alias("distinct_ids")
    )
    order = [F.col("lookups").desc(), F.col("actor").asc_nulls_last()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "actor", "lookups", "distinct_ids"
    )


TOP_ACTORS_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()},
g AS (SELECT actor, count(*) AS lookups, count(DISTINCT subject_id) AS distinct_ids FROM conformed GROUP BY actor)
SELECT CAST(row_number() OVER (ORDER BY lookups DESC, actor ASC NULLS LAST) AS INTEGER) AS rank, actor,
  CAST(lookups AS BIGINT) AS lookups, CAST(distinct_ids AS BIGINT) AS distinct_ids
FROM g ORDER BY lookups DESC, actor ASC NULLS LAST LIMIT 20"""


def top_subjects(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most looked-up taxpayer ids (punctuation removed) with their distinct users."""
    log = logplan.typed_log(_log(spark, data_dir)).withColumn("subject_id", strip_id_punctuation("subject_id"))
    per = log.where(F.col("subject_id").isNotNull()).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("lookups"), F.count_distinct("actor").alias("distinct_actors")
    )
    order = [F.col("lookups").desc(), F.col("subject_id").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "subject_id", "lookups", "distinct_actors",
    )


TOP_SUBJECTS_SQL = """WITH g AS (SELECT replace(replace(subject_id, '.', ''), '-', '') AS subject_id, count(*) AS lookups,
  count(DISTINCT actor) AS distinct_actors FROM lookup_log WHERE subject_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY lookups DESC, subject_id) AS INTEGER) AS rank, subject_id,
  CAST(lookups AS BIGINT) AS lookups, CAST(distinct_actors AS BIGINT) AS distinct_actors
FROM g ORDER BY lookups DESC, subject_id LIMIT 100"""


def monthly_actor_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look-ups per login (lower-cased, trimmed) and month of the audit span, one column per month."""
    p = _parsed(spark, data_dir).where(F.col("event_date").between("2026-09-01", "2026-12-31"))
    months = ["2026-09", "2026-10", "2026-11", "2026-12"]
    p = p.select(F.lower(F.trim("actor")).alias("login"), F.date_format("event_date", "yyyy-MM").alias("_m"))
    tab = p.groupBy("login").pivot("_m", months).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias("m_" + m.replace("-", "_")) for m in months]
    out = tab.select("login", *cols)
    return out.withColumn("total", sum((F.col("m_" + m.replace("-", "_")) for m in months), F.lit(0)).cast("bigint"))


MONTHLY_ACTOR_CROSSTAB_SQL = f"""WITH {PARSED_LOG_CTE},
p AS (SELECT lower(trim(actor)) AS login, event_date FROM parsed WHERE event_date BETWEEN DATE '2026-09-01' AND DATE '2026-12-31')
SELECT login,
  CAST(count(*) FILTER (WHERE month(event_date) = 9) AS BIGINT) AS m_2026_09,
  CAST(count(*) FILTER (WHERE month(event_date) = 10) AS BIGINT) AS m_2026_10,
  CAST(count(*) FILTER (WHERE month(event_date) = 11) AS BIGINT) AS m_2026_11,
  CAST(count(*) FILTER (WHERE month(event_date) = 12) AS BIGINT) AS m_2026_12,
  CAST(count(*) AS BIGINT) AS total
FROM p GROUP BY login"""


# ---------------------------------------------------------------- per file

def load_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional counts per source file: bad dates, missing users and ids, malformed ids, late rows."""
    p = _parsed(spark, data_dir)
    late = p["event_date"].isNotNull() & (F.date_diff(utc_date("loaded_at"), p["event_date"]) > 1)
    return p.groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"),
        *count_where(
            {
                "bad_dates": p["event_date"].isNull(),
                "null_actors": p["actor"].isNull(),
                "null_ids": p["subject_id"].isNull(),
                "ids_not_11": p["subject_id"].isNotNull() & ~is_eleven_digits("subject_id"),
                "late_rows": late,
            }
        ),
    )


LOAD_FILE_QUALITY_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT file, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE event_date IS NULL) AS BIGINT) AS bad_dates,
  CAST(count(*) FILTER (WHERE actor IS NULL) AS BIGINT) AS null_actors,
  CAST(count(*) FILTER (WHERE subject_id IS NULL) AS BIGINT) AS null_ids,
  CAST(count(*) FILTER (WHERE subject_id IS NOT NULL AND NOT regexp_full_match(subject_id, '[0-9]{{11}}')) AS BIGINT) AS ids_not_11,
  CAST(count(*) FILTER (WHERE event_date IS NOT NULL AND CAST(timezone('UTC', loaded_at) AS DATE) - event_date > 1) AS BIGINT) AS late_rows
FROM parsed GROUP BY file"""


def log_file_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load date, batch number and re-load mark parsed from each source file name."""
    pattern = r"^consultas_([0-9]{8})_([0-9]{2})\.txt(\.rp)?$"
    files = _log(spark, data_dir).groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    ok = F.col("file").rlike(pattern)
    return files.select(
        "file",
        F.when(ok, F.try_to_date(F.regexp_extract("file", pattern, 1), "yyyyMMdd")).alias("load_date"),
        F.when(ok, F.regexp_extract("file", pattern, 2).cast("int")).alias("batch_no"),
        (ok & (F.regexp_extract("file", pattern, 3) == ".rp")).alias("reload"),
        "rows",
    )


LOG_FILE_PARTS_SQL = r"""SELECT file,
  CASE WHEN regexp_full_match(file, 'consultas_([0-9]{8})_([0-9]{2})\.txt(\.rp)?')
    THEN try_strptime(regexp_extract(file, 'consultas_([0-9]{8})_', 1), '%Y%m%d')::DATE END AS load_date,
  CASE WHEN regexp_full_match(file, 'consultas_([0-9]{8})_([0-9]{2})\.txt(\.rp)?')
    THEN CAST(regexp_extract(file, 'consultas_[0-9]{8}_([0-9]{2})', 1) AS INTEGER) END AS batch_no,
  coalesce(regexp_full_match(file, 'consultas_([0-9]{8})_([0-9]{2})\.txt\.rp'), false) AS reload,
  CAST(count(*) AS BIGINT) AS rows
FROM lookup_log GROUP BY file"""


# ---------------------------------------------------------------- names and rows

def name_token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased words of looked-up names with their count and share of all words."""
    words = (
        _log(spark, data_dir)
        .where(F.col("subject_name").isNotNull())
        .select(F.explode(F.split(F.upper("subject_name"), r"(?U)\s+")).alias("token"))
        .where(F.col("token") != "")
    )
    return frequency(words, ["token"])


NAME_TOKEN_FREQUENCY_SQL = """WITH t AS (SELECT unnest(regexp_split_to_array(upper(subject_name), '\\s+')) AS token
  FROM lookup_log WHERE subject_name IS NOT NULL),
c AS (SELECT token, count(*) AS count FROM t WHERE token <> '' GROUP BY token)
SELECT token, CAST(count AS BIGINT) AS count, count / (SELECT sum(count) FROM c) AS share FROM c"""


def log_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log without exact duplicate rows (NULLs compare equal)."""
    return logplan.typed_log(_log(spark, data_dir)).distinct()


LOG_DISTINCT_ROWS_SQL = f"SELECT DISTINCT {LOG_COLS_SQL} FROM lookup_log"


def log_blank_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """'' becomes NULL in every text column; rows naming no subject at all are dropped."""
    log = logplan.typed_log(_log(spark, data_dir))
    cleaned = log.select(
        *[empty_to_null(n).alias(n) if t == "string" else F.col(n) for n, t in logplan.LOG_SCHEMA]
    )
    return cleaned.where(F.col("subject_name").isNotNull() | F.col("subject_id").isNotNull())


LOG_BLANK_CLEANUP_SQL = """SELECT seq, nullif(actor, '') AS actor, nullif(actor_name, '') AS actor_name,
  nullif(subject_name, '') AS subject_name, nullif(subject_id, '') AS subject_id, nullif(date_text, '') AS date_text,
  nullif(time_text, '') AS time_text, nullif(note, '') AS note, nullif(file, '') AS file, loaded_at,
  nullif(loaded_by, '') AS loaded_by, active
FROM lookup_log WHERE nullif(subject_name, '') IS NOT NULL OR nullif(subject_id, '') IS NOT NULL"""


def sample_lookups(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable sample: each distinct seq is kept with probability ``fraction``, decided by a
    hash of seq and seed only, so all copies of a chosen seq come together."""
    log = logplan.typed_log(_log(spark, data_dir))
    u = F.pmod(F.xxhash64(F.col("seq"), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return log.where(u < fraction)


def log_record_ids(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END,
                   first_id: int = 1) -> DataFrame:
    """Gap-free record ids for the window's conformed rows in event order.

    Order: event_date, time_text, seq, loaded_at, file, then the remaining
    columns (NULLs first), so ids are reproducible; exact copies are
    interchangeable.
    """
    c = logplan.conform_log(_log(spark, data_dir), start, end)
    names = ["event_date", "time_text", "seq", "loaded_at", "file"]
    names += [n for n in c.columns if n not in names]
    return record_id(c, [F.col(n).asc_nulls_first() for n in names], start=first_id)


_RECORD_ORDER = ", ".join(
    f"{n} NULLS FIRST" for n in ["event_date", "time_text", "seq", "loaded_at", "file", "actor", "actor_name",
                                 "subject_name", "subject_id", "date_text", "note", "loaded_by", "active",
                                 "lookup_key"]
)

LOG_RECORD_IDS_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}
SELECT CAST(row_number() OVER (ORDER BY {_RECORD_ORDER}) AS BIGINT) AS record_id, * FROM conformed"""


def report_file_label(spark: SparkSession, data_dir: str, root: str = REPORT_ROOT,
                      title: str = REPORT_TITLE) -> DataFrame:
    """E-mail subject, report folder and workbook path for each event date of the log."""
    dates = _parsed(spark, data_dir).where(F.col("event_date").isNotNull()).select("event_date").distinct()
    return dates.select(
        "event_date",
        report_subject(title, "event_date").alias("subject"),
        report_folder(root, "event_date").alias("folder"),
        report_file(root, "event_date").alias("file_path"),
    )


_MONTHS_SQL = ("['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', "
               "'Outubro', 'Novembro', 'Dezembro']")

REPORT_FILE_LABEL_SQL = f"""WITH {PARSED_LOG_CTE},
d AS (SELECT DISTINCT event_date FROM parsed WHERE event_date IS NOT NULL)
SELECT event_date, '{REPORT_TITLE}' || strftime(event_date, '%d_%m_%Y') AS subject,
  '{REPORT_ROOT}/' || strftime(event_date, '%Y') || '/' || {_MONTHS_SQL}[month(event_date)] AS folder,
  '{REPORT_ROOT}/' || strftime(event_date, '%Y') || '/' || {_MONTHS_SQL}[month(event_date)] || '/'
    || strftime(event_date, '%d-%m-%Y') || '.xlsx' AS file_path
FROM d"""


# ---------------------------------------------------------------- approximate monitoring

def approx_distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: exact look-ups and a HyperLogLog++ estimate of distinct subject ids."""
    log = _log(spark, data_dir)
    return log.groupBy("actor").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.approx_count_distinct("subject_id", 0.02).cast("bigint").alias("approx_subjects"),
    ).select("actor", "lookups", "approx_subjects")


def approx_daily_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: number of active days and approximate p50/p90/p99 of daily look-ups."""
    c = logplan.conform_log(_log(spark, data_dir)).where(F.col("actor").isNotNull())
    daily = c.groupBy("actor", "event_date").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], 10000)
    return daily.groupBy("actor").agg(F.count(F.lit(1)).alias("days"), q.alias("_q")).select(
        "actor", "days",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


# ---------------------------------------------------------------- profiles, rules and gates

def profile_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct values, nulls, min and max of every log column, in long form."""
    return profile(logplan.typed_log(_log(spark, data_dir)))


def _profile_sql() -> str:
    parts = []
    for n, t in logplan.LOG_SCHEMA:
        if t == "timestamp":
            render = "strftime(timezone('UTC', {0}({1})), '%Y-%m-%d %H:%M:%S.%f')"
        else:
            render = "CAST({0}({1}) AS VARCHAR)"
        parts.append(
            f"SELECT '{n}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(DISTINCT {n}) AS BIGINT) AS distinct_values, "
            f"CAST(count(*) - count({n}) AS BIGINT) AS nulls, "
            f"{render.format('min', n)} AS min_value, {render.format('max', n)} AS max_value FROM lookup_log"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_LOG_SQL = _profile_sql()


def log_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and table rules on the raw log, each fail or warn, with offending row counts."""
    log = logplan.typed_log(_log(spark, data_dir))
    rules = [
        ("seq_not_null", "fail", "row", F.col("seq").isNull()),
        ("date_format", "warn", "row", logplan.bad_date_flag("date_text")),
        ("subject_id_format", "warn", "row", ~is_eleven_digits("subject_id")),
        ("active_flag", "warn", "row", ~F.coalesce(F.col("active").isin(0, 1), F.lit(False))),
        ("note_length", "warn", "row", F.coalesce(F.length("note") > 255, F.lit(False))),
        ("non_empty", "fail", "table_empty", None),
        ("some_active", "fail", "table_none", F.coalesce(F.col("active") == 1, F.lit(False))),
    ]
    return expect(log, rules)


LOG_EXPECTATIONS_SQL = f"""WITH {PARSED_LOG_CTE},
a AS (SELECT
  count(*) FILTER (WHERE seq IS NULL) AS seq_not_null,
  count(*) FILTER (WHERE event_date IS NULL) AS date_format,
  count(*) FILTER (WHERE subject_id IS NULL OR NOT regexp_full_match(subject_id, '[0-9]{{11}}')) AS subject_id_format,
  count(*) FILTER (WHERE active IS NULL OR active NOT IN (0, 1)) AS active_flag,
  count(*) FILTER (WHERE length(note) > 255) AS note_length,
  CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS non_empty,
  CASE WHEN count(*) FILTER (WHERE active = 1) = 0 THEN 1 ELSE 0 END AS some_active
  FROM parsed)
SELECT rule, level, CAST(offending AS BIGINT) AS offending, offending = 0 AS passed FROM (
  SELECT 'seq_not_null' AS rule, 'fail' AS level, seq_not_null AS offending FROM a UNION ALL
  SELECT 'date_format', 'warn', date_format FROM a UNION ALL
  SELECT 'subject_id_format', 'warn', subject_id_format FROM a UNION ALL
  SELECT 'active_flag', 'warn', active_flag FROM a UNION ALL
  SELECT 'note_length', 'warn', note_length FROM a UNION ALL
  SELECT 'non_empty', 'fail', non_empty FROM a UNION ALL
  SELECT 'some_active', 'fail', some_active FROM a)"""


def check_unique_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether seq identifies a log row: rows, distinct keys, duplicated keys, pass flag."""
    per = _log(spark, data_dir).groupBy("seq").agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("seq").cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("seq").isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(F.col("seq").isNull(), F.col("_n"))), F.lit(0)).alias("_nulls"),
    ).select(
        "rows", "distinct_keys", "duplicated_keys",
        ((F.col("rows") == F.col("distinct_keys")) & (F.col("_nulls") == 0)).alias("passed"),
    )


CHECK_UNIQUE_SEQ_SQL = """WITH g AS (SELECT seq, count(*) AS n FROM lookup_log GROUP BY seq)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(count(seq) AS BIGINT) AS distinct_keys,
  CAST(count(*) FILTER (WHERE seq IS NOT NULL AND n > 1) AS BIGINT) AS duplicated_keys,
  coalesce(sum(n), 0) = count(seq) AND coalesce(sum(n) FILTER (WHERE seq IS NULL), 0) = 0 AS passed
FROM g"""


def check_actor_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acting logins that belong to no one on either roster sheet, with their row counts."""
    roster = read_table(spark, data_dir, "staff_roster")
    leavers = read_table(spark, data_dir, "roster_leavers")
    parents = (
        roster.select(F.lower(F.trim(roster.columns[6])).alias("login"))
        .unionByName(leavers.select(F.lower(F.trim(leavers.columns[6])).alias("login")))
        .where(F.col("login").isNotNull())
        .distinct()
    )
    logins = (
        _log(spark, data_dir)
        .select(F.lower(F.trim("actor")).alias("login"))
        .where(F.col("login").isNotNull())
        .groupBy("login")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return logins.join(bounded_broadcast(parents), "login", "left_anti")


CHECK_ACTOR_REFERENCES_SQL = """WITH p AS (SELECT lower(trim(login_ad)) AS login FROM staff_roster
  UNION SELECT lower(trim(login_ad)) FROM roster_leavers)
SELECT lower(trim(actor)) AS login, CAST(count(*) AS BIGINT) AS rows FROM lookup_log
WHERE actor IS NOT NULL AND lower(trim(actor)) NOT IN (SELECT login FROM p WHERE login IS NOT NULL)
GROUP BY 1"""


def bronze_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze source checks: log counts and date span, roster counts and active staff."""
    p = _parsed(spark, data_dir)
    roster = read_table(spark, data_dir, "staff_roster")
    log_stats = p.agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_distinct("seq").alias("distinct_seq"),
        F.min("event_date").alias("min_date"),
        F.max("event_date").alias("max_date"),
    )
    active = F.upper("status_fa") == "ATIVO"
    roster_stats = roster.agg(
        F.count(F.lit(1)).alias("roster_rows"),
        F.count_distinct("nome").alias("distinct_names"),
        F.count_if(active).alias("active"),
        F.count_if(F.col("status_fa").isNotNull() & ~active).alias("inactive"),
        F.count_if(F.col("cpf").isNull()).alias("null_tax_ids"),
    )
    row = one_row(log_stats, roster_stats)
    return row.select(
        *[F.col(c).cast("bigint").alias(c) if c not in ("min_date", "max_date") else F.col(c)
          for c in ["log_rows", "distinct_seq", "min_date", "max_date", "roster_rows", "distinct_names",
                    "active", "inactive", "null_tax_ids"]],
        ((F.col("log_rows") > 0) & (F.col("roster_rows") > 0) & (F.col("active") > 0)).alias("passed"),
    )


BRONZE_QUALITY_GATE_SQL = f"""WITH {PARSED_LOG_CTE},
l AS (SELECT count(*) AS log_rows, count(DISTINCT seq) AS distinct_seq, min(event_date) AS min_date,
        max(event_date) AS max_date FROM parsed),
r AS (SELECT count(*) AS roster_rows, count(DISTINCT nome) AS distinct_names,
        count(*) FILTER (WHERE upper(status_fa) = 'ATIVO') AS active,
        count(*) FILTER (WHERE status_fa IS NOT NULL AND upper(status_fa) <> 'ATIVO') AS inactive,
        count(*) FILTER (WHERE cpf IS NULL) AS null_tax_ids FROM staff_roster)
SELECT CAST(log_rows AS BIGINT) AS log_rows, CAST(distinct_seq AS BIGINT) AS distinct_seq, min_date, max_date,
  CAST(roster_rows AS BIGINT) AS roster_rows, CAST(distinct_names AS BIGINT) AS distinct_names,
  CAST(active AS BIGINT) AS active, CAST(inactive AS BIGINT) AS inactive, CAST(null_tax_ids AS BIGINT) AS null_tax_ids,
  log_rows > 0 AND roster_rows > 0 AND active > 0 AS passed
FROM l, r"""


def silver_quality_gate(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Silver statistics and gate: window log, whole-log bad dates, and the watch-list."""
    log = _log(spark, data_dir)
    c = logplan.conform_log(log, start, end)
    w = wl.build_watchlist(read_table(spark, data_dir, "staff_roster"))
    log_stats = c.agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_distinct("lookup_key").alias("distinct_keys"),
        F.count_if(F.col("actor").isNull()).alias("null_actors"),
        F.min("event_date").alias("min_date"),
        F.max("event_date").alias("max_date"),
    )
    bad = log.agg(F.count_if(logplan.bad_date_flag("date_text")).alias("bad_dates"))
    digits = strip_id_punctuation("tax_id")
    wl_stats = w.agg(
        F.count(F.lit(1)).alias("watch_rows"),
        F.count_distinct("employee_name").alias("distinct_names"),
        F.count_if(F.col("employee_name").isNull()).alias("null_names"),
        F.count_if(digits.isNull() | (F.length(digits) != 11)).alias("ids_not_11"),
    )
    row = one_row(log_stats, bad, wl_stats)
    counts = ["log_rows", "distinct_keys", "null_actors"]
    return row.select(
        *[F.col(n).cast("bigint").alias(n) for n in counts], "min_date", "max_date",
        *[F.col(n).cast("bigint").alias(n) for n in ["bad_dates", "watch_rows", "distinct_names", "null_names",
                                                       "ids_not_11"]],
        ((F.col("bad_dates") == 0) & (F.col("null_names") == 0)).alias("passed"),
    )


SILVER_QUALITY_GATE_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}, {WATCHLIST_CTE},
l AS (SELECT count(*) AS log_rows, count(DISTINCT lookup_key) AS distinct_keys,
        count(*) FILTER (WHERE actor IS NULL) AS null_actors, min(event_date) AS min_date, max(event_date) AS max_date
      FROM conformed),
b AS (SELECT count(*) FILTER (WHERE event_date IS NULL) AS bad_dates FROM parsed),
w AS (SELECT count(*) AS watch_rows, count(DISTINCT employee_name) AS distinct_names,
        count(*) FILTER (WHERE employee_name IS NULL) AS null_names,
        count(*) FILTER (WHERE tax_id IS NULL OR length(replace(replace(tax_id, '.', ''), '-', '')) <> 11) AS ids_not_11
      FROM watchlist)
SELECT CAST(log_rows AS BIGINT) AS log_rows, CAST(distinct_keys AS BIGINT) AS distinct_keys,
  CAST(null_actors AS BIGINT) AS null_actors, min_date, max_date, CAST(bad_dates AS BIGINT) AS bad_dates,
  CAST(watch_rows AS BIGINT) AS watch_rows, CAST(distinct_names AS BIGINT) AS distinct_names,
  CAST(null_names AS BIGINT) AS null_names, CAST(ids_not_11 AS BIGINT) AS ids_not_11,
  bad_dates = 0 AND null_names = 0 AS passed
FROM l, b, w"""


# ---------------------------------------------------------------- logins

def known_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every login known from both roster sheets and the workstation register, with where it occurs."""
    roster = read_table(spark, data_dir, "staff_roster")
    leavers = read_table(spark, data_dir, "roster_leavers")
    ws = read_table(spark, data_dir, "workstations")

    def norm(c):
        return F.lower(F.trim(c))

    parts = [
        roster.select(norm(roster.columns[6]).alias("login"), F.lit(True).alias("r"), F.lit(False).alias("w")),
        leavers.select(norm(leavers.columns[6]).alias("login"), F.lit(True).alias("r"), F.lit(False).alias("w")),
        ws.select(norm("login").alias("login"), F.lit(False).alias("r"), F.lit(True).alias("w")),
    ]
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (
        allp.where(F.col("login").isNotNull() & (F.col("login") != ""))
        .groupBy("login")
        .agg(F.max("r").alias("in_roster"), F.max("w").alias("in_workstations"))
    )


KNOWN_LOGINS_SQL = """WITH a AS (
  SELECT lower(trim(login_ad)) AS login, true AS r, false AS w FROM staff_roster
  UNION ALL SELECT lower(trim(login_ad)), true, false FROM roster_leavers
  UNION ALL SELECT lower(trim(login)), false, true FROM workstations)
SELECT login, bool_or(r) AS in_roster, bool_or(w) AS in_workstations FROM a
WHERE login IS NOT NULL AND login <> '' GROUP BY login"""


def actor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per login: log volume and span, the unique matching roster record, and workstations."""
    p = _parsed(spark, data_dir).withColumn("login", F.lower(F.trim("actor"))).where(F.col("login").isNotNull())
    vol = p.groupBy("login").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count_distinct("subject_id").alias("distinct_subjects"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    roster = read_table(spark, data_dir, "staff_roster")
    people = (
        roster.select(F.lower(F.trim("login_ad")).alias("login"), "nome", "departamento", "empresa")
        .where(F.col("login").isNotNull())
        .groupBy("login")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.first("nome").alias("employee_name"),
            F.first("departamento").alias("department"),
            F.first("empresa").alias("company"),
        )
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    ws = (
        read_table(spark, data_dir, "workstations")
        .select(F.lower(F.trim("login")).alias("login"))
        .groupBy("login")
        .agg(F.count(F.lit(1)).alias("workstations"))
    )
    return (
        vol.join(people, "login", "left")
        .join(ws, "login", "left")
        .select(
            "login", "lookups", "distinct_subjects", "first_date", "last_date", "employee_name", "department",
            "company", F.coalesce("workstations", F.lit(0)).cast("bigint").alias("workstations"),
        )
    )


ACTOR_PROFILE_SQL = f"""WITH {PARSED_LOG_CTE},
v AS (SELECT lower(trim(actor)) AS login, count(*) AS lookups, count(DISTINCT subject_id) AS distinct_subjects,
        min(event_date) AS first_date, max(event_date) AS last_date FROM parsed WHERE actor IS NOT NULL GROUP BY 1),
r AS (SELECT lower(trim(login_ad)) AS login, count(*) AS n, any_value(nome) AS employee_name,
        any_value(departamento) AS department, any_value(empresa) AS company
      FROM staff_roster WHERE login_ad IS NOT NULL GROUP BY 1),
w AS (SELECT lower(trim(login)) AS login, count(*) AS n FROM workstations GROUP BY 1)
SELECT v.login, CAST(v.lookups AS BIGINT) AS lookups, CAST(v.distinct_subjects AS BIGINT) AS distinct_subjects,
  v.first_date, v.last_date,
  CASE WHEN r.n = 1 THEN r.employee_name END AS employee_name,
  CASE WHEN r.n = 1 THEN r.department END AS department,
  CASE WHEN r.n = 1 THEN r.company END AS company,
  CAST(coalesce(w.n, 0) AS BIGINT) AS workstations
FROM v LEFT JOIN r ON r.login = v.login LEFT JOIN w ON w.login = v.login"""

