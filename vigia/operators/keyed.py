"""Tables stored in key buckets: a merge rewrites only the buckets that its updates fall into.

Every bucket is one partition folder, named after its number and the number of buckets. Rows
without a key (NULL or '') can match nothing, so they lie in folders of their own that no later
merge reads. A merge runs in three steps, each of which can be repeated:

1. the new content of the touched buckets is stored beside the table, under the batch's name;
2. that content replaces the buckets;
3. the batch is marked as applied.

A run that was interrupted is finished by running it again, and an applied batch changes
nothing any more. One merge at a time may write to a table.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.functions.cols import as_col
from vigia.operators.windows import first_per_key
from vigia.session import bounded_broadcast, folder_names, mark_done, path_exists

BUCKET, KEY = "_bucket", "_merge_key"
_NAME = re.compile(rf"{BUCKET}=b\d+of(\d+)")


def _bucket(buckets: int, without_key: str) -> Column:
    number = F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("string")
    return F.when(F.coalesce(F.col(KEY) != "", F.lit(False)), F.concat(F.lit("b"), number, F.lit(f"of{buckets}"))).otherwise(
        F.lit(without_key))


def _replace_buckets(rows: DataFrame, path: str) -> None:
    (rows.hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a table in key buckets."""
    stored = T.StructType([*schema.fields, T.StructField(BUCKET, T.StringType())])
    return spark.read.schema(stored).parquet(path).select(*[as_col(c) for c in schema.names])


def create_keyed(df: DataFrame, key: Column, path: str, buckets: int = 64) -> DataFrame:
    """Stores ``df`` at a new path in ``buckets`` key buckets; an existing table is an error.

    Choose so many buckets that one fits a few tasks: 64 for gigabytes, thousands for terabytes.
    """
    if path_exists(df.sparkSession, path):
        raise FileExistsError(path)
    _replace_buckets(df.withColumn(KEY, key.cast("string")).withColumn(BUCKET, _bucket(buckets, "none")).drop(KEY), path)
    return read_keyed(df.sparkSession, path, df.schema)


def merge_keyed(updates: DataFrame, key: Column, path: str, batch: str, order_by: Sequence[str] = (),
                buckets: int = 64) -> DataFrame:
    """Merges one batch of ``updates`` into the table at ``path`` and returns the whole table.

    All stored rows with an updated key give way to one row: the first of that key's updates in
    ``order_by``, the other columns breaking ties. Updates without a key are added. Files of
    buckets without updates stay as they are. ``buckets`` only counts for a table without rows.
    """
    spark, columns = updates.sparkSession, updates.columns
    log = f"{path.rstrip('/')}.merges/{batch}"
    if path_exists(spark, f"{log}/applied"):
        return read_keyed(spark, path, updates.schema)
    if not path_exists(spark, f"{log}/ready"):
        used = {int(m[1]) for name in folder_names(spark, path) if (m := _NAME.fullmatch(name))}
        placed = updates.withColumn(KEY, key.cast("string")).withColumn(
            BUCKET, _bucket(used.pop() if used else buckets, f"none-{batch}"))
        with_key = F.coalesce(F.col(KEY) != "", F.lit(False))
        new = first_per_key(placed.where(with_key), [BUCKET, KEY], order_by)
        merged = new.unionByName(placed.where(~with_key))
        # At most one name for each bucket.
        touched = [r[0] for r in placed.where(with_key).select(BUCKET).distinct().collect()]
        if touched and path_exists(spark, path):
            stored = T.StructType([*updates.schema.fields, T.StructField(BUCKET, T.StringType())])
            old = spark.read.schema(stored).parquet(path).where(F.col(BUCKET).isin(touched)).withColumn(KEY, key.cast("string"))
            keys = bounded_broadcast(placed.where(with_key).select(KEY).distinct())
            merged = merged.unionByName(old.join(keys, KEY, "left_anti"))
        merged.select(*[as_col(c) for c in columns], BUCKET).write.mode("overwrite").parquet(f"{log}/rows")
        mark_done(spark, f"{log}/ready")
    _replace_buckets(spark.read.parquet(f"{log}/rows"), path)
    mark_done(spark, f"{log}/applied")
    return read_keyed(spark, path, updates.schema)
