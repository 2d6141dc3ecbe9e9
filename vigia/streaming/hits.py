"""Continuous hit detection and running daily totals over the arriving access log.

The log arrives as a file stream (source files in load order); the roster is a
fixed snapshot. The watch-list is built once, checked for size and broadcast,
so every micro-batch joins against it without shuffling the log.

* ``stream_watchlist_hits`` conforms each batch (bad dates to quarantine), joins
  it with the watch-list and appends hits into folders keyed by batch id, so a
  replayed batch rewrites its own output and a restart adds no duplicates.
* ``stream_daily_counts`` keeps a stateful aggregate per event date (look-ups
  and hits) without a watermark, so rows arriving days late are still counted;
  the complete result replaces the target table after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.plans import log as logplan
from vigia.plans import watchlist as wl
from vigia.session import bounded_broadcast, path_exists, stream_source

LOG_SCHEMA = ", ".join(f"{n} {t}" for n, t in logplan.LOG_SCHEMA)


def _log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    folder, name = stream_source(spark, source)
    reader = spark.readStream.schema(LOG_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_watchlist_hits(spark: SparkSession, source: str, roster: DataFrame, target: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends hits of every arriving log row (no date window); returns the hits table."""
    keys = bounded_broadcast(
        wl.build_watchlist(roster).where(wl.not_terminated()).select(F.upper("employee_name").alias("_match_key"))
        .where(F.col("_match_key").isNotNull())
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        suffix = f"batch_id={batch_id}"
        logplan.quarantine_bad_dates(batch).write.mode("overwrite").parquet(f"{target}/quarantine/{suffix}")
        conformed = logplan.conform_log(batch).withColumn("_match_key", F.upper("subject_name"))
        hits = conformed.join(keys, "_match_key").select(*logplan.GOLD_COLUMNS)
        hits.write.mode("overwrite").parquet(f"{target}/hits/{suffix}")

    query = (
        _log_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{target}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, f"{target}/hits"):
        return spark.createDataFrame([], ", ".join(
            ["event_date date"] + [f"{n} {t}" for n, t in logplan.LOG_SCHEMA] + ["lookup_key string"]))
    return spark.read.parquet(f"{target}/hits").select(*logplan.GOLD_COLUMNS)


def stream_daily_counts(spark: SparkSession, source: str, roster: DataFrame, target: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-date look-ups and hits; the result table is replaced after each batch."""
    counts = bounded_broadcast(
        wl.build_watchlist(roster).where(wl.not_terminated())
        .select(F.upper("employee_name").alias("_match_key")).where(F.col("_match_key").isNotNull())
        .groupBy("_match_key").agg(F.count(F.lit(1)).alias("_hits"))
    )
    stream = _log_stream(spark, source, max_files_per_trigger)
    conformed = logplan.conform_log(stream).withColumn("_match_key", F.upper("subject_name"))
    per_row = conformed.join(counts, "_match_key", "left")
    daily = per_row.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("lookups"), F.coalesce(F.sum("_hits"), F.lit(0)).cast("bigint").alias("hits")
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/daily")

    query = (
        daily.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", f"{target}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{target}/daily").select("event_date", "lookups", "hits")
