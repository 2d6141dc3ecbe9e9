"""First contacts with taxpayers, and hits that the daily run came too early for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.dates import parse_clock
from vigia.functions.text import normalize_id
from vigia.jobs.audit import conformed, watchlist, watchlist_hits
from vigia.session import bounded_broadcast, read_table

RUN_HOUR, RUN_ZONE = 6, "America/Sao_Paulo"


def subject_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxpayer id: the first day it was looked up, by whom, and whether it is an executive's.

    Two minimums per id, combined before the exchange, so a much looked-up id gathers nowhere.
    """
    log = conformed(spark, data_dir, None, None).withColumn("subject_id_norm", normalize_id("subject_id"))
    # NULL times sort last; a NULL struct is ignored by the minimum.
    minute = F.coalesce(parse_clock("time_text"), F.lit(24 * 60))
    first = log.where(F.col("subject_id_norm") != "").groupBy("subject_id_norm").agg(
        F.min("event_date").alias("first_date"),
        F.min(F.when(F.col("actor").isNotNull(), F.struct("event_date", minute, "seq", "actor"))).alias("_named"))
    executives = bounded_broadcast(watchlist(spark, data_dir).select(F.col("tax_id_norm").alias("subject_id_norm"))
                                   .distinct().withColumn("_listed", F.lit(True)))
    return first.join(executives, "subject_id_norm", "left").select(
        "subject_id_norm", "first_date",
        F.when(F.col("_named.event_date") == F.col("first_date"), F.col("_named.actor")).alias("first_actor"),
        F.coalesce("_listed", F.lit(False)).alias("on_watchlist"))


def unreported_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch-list hits whose look-ups were first loaded after the last daily run that covers them.

    The run of a morning covers event dates from the day before, so the last chance is the run
    on the day after the event date.
    """
    hits = watchlist_hits(spark, data_dir, None, None)
    loads = (read_table(spark, data_dir, "lookup_log").groupBy("seq")
             .agg(F.min("loaded_at").alias("first_loaded_at")))
    day = F.date_add("event_date", 1)
    run = F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(RUN_HOUR), F.lit(0), F.lit(0), F.lit(RUN_ZONE))
    return hits.join(loads, "seq").where(F.col("first_loaded_at") >= run).select(*hits.columns, "first_loaded_at")
