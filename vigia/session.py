"""Session helpers: shared work folders, bounded broadcasts and table reads.

Jobs never pick machine-local scratch space on a cluster. Intermediate tables,
streaming checkpoints and lineage cuts go under the shared folder the cluster
names in ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a fresh private folder, which is what tests run on.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bounds above which a lookup side is not broadcast but shuffled instead.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _conf_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None) or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, set up once per session.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a new private folder is created and registered; on a cluster
    an unset value is an error, since executors need storage they all see.
    """
    root = _conf_checkpoint_dir(spark)
    if root:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="vigia-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/vigia/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _fixed_size(dt: T.DataType) -> int:
    """Bytes a value of a fixed-width type takes (nested structs summed; text counted apart)."""
    if isinstance(dt, (T.ByteType, T.BooleanType)):
        return 1
    if isinstance(dt, T.ShortType):
        return 2
    if isinstance(dt, (T.IntegerType, T.DateType, T.FloatType)):
        return 4
    if isinstance(dt, T.DecimalType):
        return 8 if dt.precision <= 18 else 16
    if isinstance(dt, T.StructType):
        return sum(_fixed_size(f.dataType) for f in dt.fields)
    return 8


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Marks ``df`` for broadcast only when it provably fits: at most ``max_rows`` rows
    and at most ``max_bytes`` of data (fixed-width fields plus text lengths).

    The check is one aggregate over at most ``max_rows + 1`` rows of a side that
    is expected to be small (a roster snapshot, a control table). Beyond either
    bound the frame is returned as is and the join falls back to a shuffle,
    where adaptive execution splits skewed keys.
    """
    width = F.lit(0)
    fixed = 0
    for f in df.schema.fields:
        col = F.col("`" + f.name.replace("`", "``") + "`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            width = width + F.coalesce(F.octet_length(col), F.lit(0))
        elif isinstance(f.dataType, T.ArrayType):
            width = width + F.coalesce(F.size(col), F.lit(0)) * _fixed_size(f.dataType.elementType)
        else:
            fixed += _fixed_size(f.dataType)
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(width + fixed).alias("b")).first()
    rows, size = probe["n"], probe["b"] or 0
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materializes ``df`` as a Parquet table in the shared checkpoint folder and reads it back.

    The plan runs once (a reliable RDD checkpoint would compute it twice), the
    copy survives executor loss, and the read-back plan starts from the files.
    """
    path = work_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly remote) file system."""
    return _fs_status(spark, path) is not None


def mark_done(spark: SparkSession, path: str) -> None:
    """Leaves an empty file as the sign that a step is complete."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return [status.getPath().getName() for status in listed if status.isDirectory()]


def move_over(spark: SparkSession, source: str, target: str) -> None:
    """Renames a file to ``target`` in one step, replacing a file of that name."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    hadoop = jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    source = hadoop.Path(source)
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    context = hadoop.FileContext.getFileContext(files.getUri(), files.getConf())
    context.rename(files.makeQualified(source), files.makeQualified(hadoop.Path(target)), options)


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) to stream a table stored as a folder or as one file."""
    status = _fs_status(spark, path)
    if status is not None and status.isDirectory():
        return path, None
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder or "/", name
