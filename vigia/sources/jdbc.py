"""Database extract and load over JDBC.

The extract runs the date condition inside the database (a pushed-down
predicate in the table subquery) and splits the read into parallel ranges of
a numeric column, so each task reads one slice of the source table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.functions.dates import month_bounds


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """JDBC scan; with a partition column the read is split into ``num_partitions`` ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def month_extract_query(table: str, as_of, date_column: str = "date_text") -> str:
    """A subquery keeping the rows whose dd/MM/yyyy text falls in ``as_of``'s month.

    The condition is an IN list of the month's date texts, which every SQL
    database evaluates itself, so only the month's rows cross the network.
    """
    import datetime as dt

    first, last = month_bounds(as_of)
    days = [(first + dt.timedelta(days=i)).strftime("%d/%m/%Y") for i in range((last - first).days + 1)]
    in_list = ", ".join(f"'{d}'" for d in days)
    return f"(SELECT * FROM {table} WHERE {date_column} IN ({in_list})) month_rows"


def month_extract(spark: SparkSession, url: str, table: str, as_of, seq_bounds: tuple[int, int],
                  num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """The log rows of ``as_of``'s calendar month, read in parallel ranges of ``seq``."""
    lo, hi = seq_bounds
    return read_jdbc(spark, url, month_extract_query(table, as_of), "seq", lo, hi, num_partitions, properties)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """JDBC sink."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
