"""Who reviews the hits, and one trail of the look-ups from all channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.jobs.audit import watchlist, watchlist_hits
from vigia.jobs.landing import landing_records
from vigia.jobs.params import AUDIT_END, AUDIT_START
from vigia.plans import log as logplan
from vigia.plans.watchlist import not_terminated
from vigia.session import bounded_broadcast, cut_lineage, read_table


def _address(c: str) -> Column:
    """Login, address or status without case and outer spaces; blank ones are NULL."""
    return F.nullif(F.lower(F.trim(c)), F.lit(""))


def hit_reviewers(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Per login with hits: the nearest active managers up the reporting line, and the level they are on.

    All logins climb one level at a time. A login stops at its first level with a reviewer, or
    when a level holds no address that it has not met, so circular lines end.
    """
    people = cut_lineage(read_table(spark, data_dir, "staff_roster").select(
        _address("login_ad").alias("login"), _address("email").alias("email"), _address("gestor_email").alias("above"),
        F.coalesce(_address("status_fa") == "ativo", F.lit(False)).alias("active")), "people")
    hits = cut_lineage(watchlist_hits(spark, data_dir, start, end).groupBy(_address("actor").alias("login"))
                       .agg(F.count(F.lit(1)).alias("hits")), "hits")
    managers = people.where("email IS NOT NULL AND above IS NOT NULL").select(F.col("email").alias("address"), "above").distinct()
    active = people.where("active AND email IS NOT NULL").select(F.col("email").alias("address")).distinct()
    own = people.where("login IS NOT NULL AND email IS NOT NULL").select("login", F.col("email").alias("address")).distinct()

    level, found = 1, None
    reached = met = cut_lineage(hits.join(people.where("above IS NOT NULL"), "login")
                                .select("login", F.col("above").alias("address")).distinct(), "level")
    while not reached.isEmpty():
        here = cut_lineage(reached.join(active, "address", "left_semi").join(own, ["login", "address"], "left_anti")
                           .select("login", F.col("address").alias("reviewer_email"), F.lit(level).alias("level")), "reviewers")
        found = here if found is None else found.unionByName(here)
        reached = cut_lineage(reached.join(here, "login", "left_anti").join(managers, "address")
                              .select("login", F.col("above").alias("address")).distinct()
                              .join(met, ["login", "address"], "left_anti"), "level")
        met, level = met.unionByName(reached), level + 1
    if found is None:
        return hits.select("login", F.lit(None).cast("string").alias("reviewer_email"), F.lit(None).cast("int").alias("level"), "hits")
    return hits.join(found, "login", "left").select("login", "reviewer_email", "level", "hits")


def unified_audit_trail(spark: SparkSession, data_dir: str, landing_path: str | None = None) -> DataFrame:
    """Look-ups of the database log and of the portal's landing files in one layout, executives flagged.

    Every row of both sources stays, rows with unreadable dates included. Landing lines and files
    that give no record are stored under ``landing_path`` with the records.
    """
    log = logplan.typed_log(read_table(spark, data_dir, "lookup_log")).select(
        F.lit("log").alias("source"), F.col("seq").alias("record_id"), "actor", "subject_name", "subject_id",
        logplan.event_date("date_text").alias("event_date"), F.lit(None).cast("string").alias("channel"))
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int"))
    portal = landing_records(spark, data_dir, landing_path).select(
        F.lit("portal").alias("source"), F.col("event_id").alias("record_id"), F.col("login").alias("actor"),
        "subject_name", "subject_id", utc_day.alias("event_date"), "channel")
    names = bounded_broadcast(watchlist(spark, data_dir).where(not_terminated()).select(F.upper("employee_name").alias("_k"))
                              .where("_k IS NOT NULL").distinct().withColumn("_listed", F.lit(True)))
    trail = log.unionByName(portal)
    return (trail.withColumn("_k", F.upper("subject_name")).join(names, "_k", "left")
            .select(*trail.columns, F.coalesce("_listed", F.lit(False)).alias("on_watchlist")))
