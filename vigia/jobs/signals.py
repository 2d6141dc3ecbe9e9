"""Further audit signals over the access log: off-hours activity, bursts of users on
one taxpayer, look-ups by logins of staff who had already left, staff looking
themselves up, days far above a user's usual volume, executives looked up from
another company, look-ups near an employee's hire or termination date, and the
share of look-ups made by service logins.

Roster-side inputs are snapshots, broadcast behind a size check; the log is
filtered to the window in the scan and never shuffled for these joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.dates import clock_hour, parse_date_either
from vigia.functions.text import normalize_id, strip_id_punctuation
from vigia.jobs.params import AUDIT_END, AUDIT_START
from vigia.jobs.sql_common import PARSED_LOG_CTE, WATCHLIST_CTE, conformed_cte
from vigia.operators.aggregate import count_where, exact_median
from vigia.plans import log as logplan
from vigia.plans import roster as rp
from vigia.plans import watchlist as wl
from vigia.session import bounded_broadcast, read_table

# Business hours: look-ups from OPEN_HOUR up to (not including) CLOSE_HOUR on weekdays.
OPEN_HOUR, CLOSE_HOUR = 7, 20


def off_hours_lookups(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Per acting user (NULL is a group): look-ups in the window, those outside business
    hours on weekdays (clock time before 07:00 or from 20:00), those on weekends, and the
    share of either; rows with an unreadable clock time count only as look-ups."""
    c = logplan.conform_log(read_table(spark, data_dir, "lookup_log"), start, end)
    hour = clock_hour("time_text")
    weekend = F.dayofweek("event_date").isin(1, 7)
    off = ~weekend & ((hour < OPEN_HOUR) | (hour >= CLOSE_HOUR))
    per = c.groupBy("actor").agg(
        F.count(F.lit(1)).alias("lookups"),
        *count_where({"off_hours": F.coalesce(off, F.lit(False)), "weekend": weekend}),
    )
    return per.withColumn("off_share", (F.col("off_hours") + F.col("weekend")) / F.col("lookups"))


OFF_HOURS_LOOKUPS_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()},
h AS (SELECT actor, event_date, CASE WHEN regexp_full_match(time_text, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
        THEN CAST(split_part(time_text, ':', 1) AS INTEGER) END AS hr FROM conformed)
SELECT actor, CAST(count(*) AS BIGINT) AS lookups,
  CAST(count(*) FILTER (WHERE dayofweek(event_date) NOT IN (0, 6) AND (hr < {OPEN_HOUR} OR hr >= {CLOSE_HOUR}))
    AS BIGINT) AS off_hours,
  CAST(count(*) FILTER (WHERE dayofweek(event_date) IN (0, 6)) AS BIGINT) AS weekend,
  (count(*) FILTER (WHERE dayofweek(event_date) NOT IN (0, 6) AND (hr < {OPEN_HOUR} OR hr >= {CLOSE_HOUR}))
    + count(*) FILTER (WHERE dayofweek(event_date) IN (0, 6))) / count(*) AS off_share
FROM h GROUP BY actor"""


def subject_lookup_bursts(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END,
                          min_actors: int = 3) -> DataFrame:
    """Taxpayer ids (punctuation removed) looked up by at least ``min_actors`` distinct users
    on one day, with the day's look-ups."""
    c = logplan.conform_log(read_table(spark, data_dir, "lookup_log"), start, end)
    per = (
        c.withColumn("subject_id_norm", strip_id_punctuation("subject_id"))
        .where(F.col("subject_id_norm").isNotNull() & (F.col("subject_id_norm") != ""))
        .groupBy("subject_id_norm", "event_date")
        .agg(F.count_distinct("actor").alias("actors"), F.count(F.lit(1)).alias("lookups"))
    )
    return per.where(F.col("actors") >= min_actors)


SUBJECT_LOOKUP_BURSTS_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}
SELECT replace(replace(subject_id, '.', ''), '-', '') AS subject_id_norm, event_date,
  CAST(count(DISTINCT actor) AS BIGINT) AS actors, CAST(count(*) AS BIGINT) AS lookups
FROM conformed WHERE replace(replace(subject_id, '.', ''), '-', '') <> ''
GROUP BY 1, 2 HAVING count(DISTINCT actor) >= 3"""


def leaver_lookups(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Window look-ups whose acting login (case and outer spaces ignored) belongs to a former
    employee whose termination date (dd/MM/yyyy or ISO on the former-staff sheet) is before
    the look-up's date; one row per (look-up, former-staff row)."""
    leavers = read_table(spark, data_dir, "roster_leavers")
    left = bounded_broadcast(
        leavers.select(
            F.lower(F.trim(leavers.columns[6])).alias("_login"),
            F.col(leavers.columns[0]).alias("employee_name"),
            parse_date_either(leavers.columns[11]).alias("left_on"),
        ).where(F.col("_login").isNotNull() & F.col("left_on").isNotNull())
    )
    c = logplan.conform_log(read_table(spark, data_dir, "lookup_log"), start, end)
    return (
        c.withColumn("_login", F.lower(F.trim("actor")))
        .join(left, "_login")
        .where(F.col("event_date") > F.col("left_on"))
        .select(*logplan.CONFORMED_COLUMNS, "employee_name", "left_on")
    )


_LEFT_ON = ("coalesce(CASE WHEN length(data_rescisao) = 10 AND regexp_full_match(data_rescisao, "
            "'[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(data_rescisao, '%d/%m/%Y')::DATE END, "
            "CASE WHEN length(data_rescisao) = 10 AND regexp_full_match(data_rescisao, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
            "THEN try_strptime(data_rescisao, '%Y-%m-%d')::DATE END)")

LEAVER_LOOKUPS_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()},
l AS (SELECT lower(trim(login_ad)) AS login, nome AS employee_name, {_LEFT_ON} AS left_on FROM roster_leavers)
SELECT c.*, l.employee_name, l.left_on FROM conformed c JOIN l ON lower(trim(c.actor)) = l.login
WHERE l.left_on IS NOT NULL AND c.event_date > l.left_on"""


def executive_self_lookups(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Window look-ups where the acting login's own roster taxpayer id equals the looked-up id
    (staff looking themselves up); ids compared without punctuation and leading zeros."""
    roster = read_table(spark, data_dir, "staff_roster")
    own = bounded_broadcast(
        roster.select(
            F.lower(F.trim("login_ad")).alias("_login"),
            normalize_id("cpf").alias("_id"),
            F.col("nome").alias("employee_name"),
        ).where(F.col("_login").isNotNull() & F.col("_id").isNotNull() & (F.col("_id") != ""))
    )
    c = logplan.conform_log(read_table(spark, data_dir, "lookup_log"), start, end)
    return (
        c.withColumns({"_login": F.lower(F.trim("actor")), "_id": normalize_id("subject_id")})
        .join(own, ["_login", "_id"])
        .select(*logplan.CONFORMED_COLUMNS, "employee_name")
    )


EXECUTIVE_SELF_LOOKUPS_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()},
r AS (SELECT lower(trim(login_ad)) AS login, regexp_replace(replace(replace(cpf, '.', ''), '-', ''), '^0+', '') AS id,
        nome AS employee_name FROM staff_roster)
SELECT c.*, r.employee_name FROM conformed c JOIN r ON lower(trim(c.actor)) = r.login
  AND regexp_replace(replace(replace(c.subject_id, '.', ''), '-', ''), '^0+', '') = r.id
WHERE r.login IS NOT NULL AND r.id IS NOT NULL AND r.id <> ''"""


def lookup_rate_outliers(spark: SparkSession, data_dir: str, k: float = 5.0) -> DataFrame:
    """Days on which an acting user's look-up count exceeds their own median daily count
    plus ``k`` times the median absolute deviation, the deviation taken as at least 1 so a
    perfectly steady user still needs ``k`` extra look-ups (conformed rows, all dates, NULL
    actor excluded). Medians are exact and taken per actor over that actor's active days."""
    c = logplan.conform_log(read_table(spark, data_dir, "lookup_log")).where(F.col("actor").isNotNull())
    daily = c.groupBy("actor", "event_date").agg(F.count(F.lit(1)).alias("lookups"))
    med = exact_median(daily, "lookups", ["actor"]).withColumnRenamed("median", "median_day")
    dev = daily.join(med, "actor").withColumn("_dev", F.abs(F.col("lookups") - F.col("median_day")))
    mad = exact_median(dev, "_dev", ["actor"]).withColumnRenamed("median", "mad")
    scored = dev.join(mad, "actor").withColumn(
        "threshold", F.col("median_day") + F.lit(k) * F.greatest(F.col("mad"), F.lit(1.0))
    )
    return scored.where(F.col("lookups") > F.col("threshold")).select(
        "actor", "event_date", "lookups", "median_day", "mad", "threshold"
    )


LOOKUP_RATE_OUTLIERS_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte('1900-01-01', '2999-12-31')},
d AS (SELECT actor, event_date, count(*) AS lookups FROM conformed WHERE actor IS NOT NULL GROUP BY ALL),
m AS (SELECT actor, CAST(median(lookups) AS DOUBLE) AS median_day FROM d GROUP BY actor),
v AS (SELECT d.*, m.median_day, abs(d.lookups - m.median_day) AS dev FROM d JOIN m USING (actor)),
a AS (SELECT actor, CAST(median(dev) AS DOUBLE) AS mad FROM v GROUP BY actor)
SELECT v.actor, v.event_date, CAST(v.lookups AS BIGINT) AS lookups, v.median_day, a.mad,
  v.median_day + 5.0 * greatest(a.mad, 1.0) AS threshold
FROM v JOIN a USING (actor) WHERE v.lookups > v.median_day + 5.0 * greatest(a.mad, 1.0)"""


def cross_company_lookups(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Watch-list hits (as in the flagship) where the acting login's company on the roster
    differs from the looked-up executive's company; one row per (hit, actor roster row)."""
    roster = read_table(spark, data_dir, "staff_roster")
    execs = bounded_broadcast(
        wl.build_watchlist(roster).where(wl.not_terminated())
        .select(F.upper("employee_name").alias("_k"), F.col("company").alias("executive_company"))
        .where(F.col("_k").isNotNull() & F.col("executive_company").isNotNull())
    )
    actors = bounded_broadcast(
        roster.select(F.lower(F.trim("login_ad")).alias("_login"), F.col("empresa").alias("actor_company"))
        .where(F.col("_login").isNotNull() & F.col("actor_company").isNotNull())
    )
    c = logplan.conform_log(read_table(spark, data_dir, "lookup_log"), start, end)
    return (
        c.withColumns({"_k": F.upper("subject_name"), "_login": F.lower(F.trim("actor"))})
        .join(execs, "_k")
        .join(actors, "_login")
        .where(F.col("actor_company") != F.col("executive_company"))
        .select(*logplan.CONFORMED_COLUMNS, "actor_company", "executive_company")
    )


CROSS_COMPANY_LOOKUPS_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()}, {WATCHLIST_CTE}
SELECT c.*, r.empresa AS actor_company, w.company AS executive_company
FROM conformed c JOIN watchlist w ON upper(c.subject_name) = upper(w.employee_name)
JOIN staff_roster r ON lower(trim(c.actor)) = lower(trim(r.login_ad))
WHERE w.access_status IS NOT NULL AND w.access_status <> 'DESLIGADO COMPLETAMENTE'
  AND w.company IS NOT NULL AND r.empresa IS NOT NULL AND r.empresa <> w.company"""


def hr_event_lookups(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END,
                     days: int = 3) -> DataFrame:
    """Window look-ups of an employee (upper-cased name, exact) within ``days`` of a hire or
    termination date on either roster sheet; one row per (look-up, roster date)."""
    roster = read_table(spark, data_dir, "staff_roster")
    leavers = read_table(spark, data_dir, "roster_leavers")
    sheets = rp.union_by_position([roster, leavers])
    events = sheets.select(
        F.upper("nome").alias("_k"), F.col("nome").alias("employee_name"),
        F.explode(F.array(
            F.struct(F.lit("hired").alias("event"), parse_date_either("data_admissao").alias("event_day")),
            F.struct(F.lit("left").alias("event"), parse_date_either("data_desligamento").alias("event_day")),
        )).alias("_e"),
    ).select("_k", "employee_name", "_e.event", "_e.event_day").where(
        F.col("_k").isNotNull() & F.col("event_day").isNotNull()
    )
    c = logplan.conform_log(read_table(spark, data_dir, "lookup_log"), start, end)
    gap = F.datediff("event_date", "event_day")
    return (
        c.withColumn("_k", F.upper("subject_name"))
        .join(bounded_broadcast(events), "_k")
        .where(F.abs(gap) <= days)
        .select(*logplan.CONFORMED_COLUMNS, "employee_name", "event", "event_day", gap.alias("days_from_event"))
    )


def _either_date_sql(c: str) -> str:
    return (f"coalesce(CASE WHEN length({c}) = 10 AND regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN try_strptime({c}, '%d/%m/%Y')::DATE END, CASE WHEN length({c}) = 10 AND "
            f"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END)")


HR_EVENT_LOOKUPS_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()},
s AS (SELECT nome, data_admissao AS h, data_desligamento AS l FROM staff_roster
      UNION ALL SELECT nome, data_admissao, data_rescisao FROM roster_leavers),
e AS (SELECT nome, 'hired' AS event, {_either_date_sql('h')} AS event_day FROM s
      UNION ALL SELECT nome, 'left', {_either_date_sql('l')} FROM s)
SELECT c.*, e.nome AS employee_name, e.event, e.event_day,
  CAST(c.event_date - e.event_day AS INTEGER) AS days_from_event
FROM conformed c JOIN e ON upper(c.subject_name) = upper(e.nome)
WHERE e.event_day IS NOT NULL AND abs(c.event_date - e.event_day) <= 3"""


def service_login_share(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Per event day: look-ups, those by service logins and their share. A service login is
    registered on a workstation but belongs to no one on either roster sheet (logins compared
    lower-cased and trimmed)."""
    roster = read_table(spark, data_dir, "staff_roster")
    leavers = read_table(spark, data_dir, "roster_leavers")
    people = roster.select(F.lower(F.trim(roster.columns[6])).alias("_login")).unionByName(
        leavers.select(F.lower(F.trim(leavers.columns[6])).alias("_login"))
    ).where(F.col("_login").isNotNull())
    machines = read_table(spark, data_dir, "workstations").select(F.lower(F.trim("login")).alias("_login"))
    service = bounded_broadcast(machines.join(people, "_login", "left_anti").distinct().withColumn("_svc", F.lit(True)))
    c = logplan.conform_log(read_table(spark, data_dir, "lookup_log"), start, end)
    flagged = c.withColumn("_login", F.lower(F.trim("actor"))).join(service, "_login", "left")
    return flagged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count_if(F.col("_svc").isNotNull()).cast("bigint").alias("service_lookups"),
    ).withColumn("service_share", F.col("service_lookups") / F.col("lookups"))


SERVICE_LOGIN_SHARE_SQL = f"""WITH {PARSED_LOG_CTE}, {conformed_cte()},
p AS (SELECT lower(trim(login_ad)) AS login FROM staff_roster UNION SELECT lower(trim(login_ad)) FROM roster_leavers),
s AS (SELECT DISTINCT lower(trim(login)) AS login FROM workstations
      WHERE lower(trim(login)) NOT IN (SELECT login FROM p WHERE login IS NOT NULL))
SELECT event_date, CAST(count(*) AS BIGINT) AS lookups,
  CAST(count(*) FILTER (WHERE lower(trim(actor)) IN (SELECT login FROM s)) AS BIGINT) AS service_lookups,
  count(*) FILTER (WHERE lower(trim(actor)) IN (SELECT login FROM s)) / count(*) AS service_share
FROM conformed GROUP BY event_date"""
