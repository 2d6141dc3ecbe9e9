"""Sinks: table writes, window replacement, routed and clustered files.

Writes go to Parquet folders (or catalog tables over them). Every sink here
is safe to run twice: a rerun with the same inputs leaves the same files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.cols import as_col
from vigia.functions.dates import as_date, lit_date
from vigia.session import folder_names


def overwrite_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Writes ``df`` to ``path`` replacing what was there, and returns the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def write_table(df: DataFrame, name: str, mode: str = "overwrite", comment: str | None = None,
                column_comments: dict[str, str] | None = None, path: str | None = None) -> None:
    """Saves ``df`` as a catalog table (schema replaced on overwrite) with comments."""
    if column_comments:
        df = df.select(
            *[as_col(c).alias(c, metadata={"comment": column_comments[c]}) if c in column_comments else as_col(c)
              for c in df.columns]
        )
    writer = df.write.mode(mode).format("parquet").option("overwriteSchema", "true")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    if comment is not None:
        text = comment.replace("'", "\\'")
        df.sparkSession.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('comment' = '{text}')")


def replace_window(df: DataFrame, path: str, date_col: str, start, end) -> DataFrame:
    """Idempotently replaces the dates ``start..end`` of a date-partitioned history.

    The history at ``path`` is partitioned by ``date_col``; it is created when
    absent and never recreated. Dynamic partition overwrite rewrites only the
    partitions present in the new rows; every requested date that already has
    a partition but no new rows is overwritten with an empty file set. Other
    dates are never touched. Rows outside the window are rejected. Assumes one
    writer at a time; a failed run is repaired by running it again.
    """
    spark = df.sparkSession
    first, last = as_date(start), as_date(end)
    d = as_col(date_col)
    inside = d.between(lit_date(first), lit_date(last))
    # One aggregate: rows outside the window, and the window days that get rows
    # (bounded by the window's length).
    probe = df.agg(
        F.count_if(~F.coalesce(inside, F.lit(False))).alias("outside"),
        F.collect_set(F.when(inside, d)).alias("days"),
    ).first()
    if probe["outside"]:
        raise ValueError(f"rows outside the window {first}..{last}")
    _empty_stale_partitions(df, path, date_col, first, last, set(probe["days"]))
    # Rebalance on the partition column: few files per date, skewed dates split by
    # adaptive execution, small ones coalesced.
    (df.hint("rebalance", date_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(path))
    return read_partitioned(spark, path, df.schema)


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads a partitioned folder back with the original column order and types."""
    back = spark.read.parquet(path)
    return back.select(*[as_col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _empty_stale_partitions(df: DataFrame, path: str, date_col: str, first: dt.date, last: dt.date,
                            new_days: set) -> None:
    """Overwrites, with no rows, the window's existing partitions that get no new rows.

    The history's folders are listed once.
    """
    empty = df.drop(date_col).where(F.lit(False))
    for name in folder_names(df.sparkSession, path):
        column, _, value = name.partition("=")
        if column == date_col and first.isoformat() <= value <= last.isoformat() and as_date(value) not in new_days:
            empty.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")


def write_by_group(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Routes rows to one folder per value of ``by`` (the column leaves the files), overwriting."""
    df.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).format(fmt).save(path)
    back = df.sparkSession.read.format(fmt).load(path)
    return back.select(*[as_col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])


def write_clustered(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str],
                    files: int | None = None) -> DataFrame:
    """Lays rows out for data skipping: range-partitioned on ``partition_by`` and sorted
    within files on ``sort_by``, so each file covers a narrow key range."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartitionByRange(n, *[as_col(c) for c in partition_by]).sortWithinPartitions(
        *[as_col(c) for c in sort_by]
    )
    laid.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """CSV with a header line; NULL written as an empty field, '' as a quoted empty string.

    Leading and trailing spaces are kept, timestamps carry microseconds and offset.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("sep", sep)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


# Placeholder the reader gives a quoted empty field, so it differs from NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_typed(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Reads CSV written by ``write_csv`` back with a declared schema; '' and NULL stay apart."""
    raw = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    return raw.select(
        *[F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
          if f.dataType.simpleString() == "string" else F.col(f.name) for f in raw.schema.fields]
    )
