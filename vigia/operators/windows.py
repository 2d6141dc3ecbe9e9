"""Row-order operators: first row per key, repeats, numbered copies, running totals, ids.

A key may hold a large share of all rows (a batch login, a double-loaded file).
So the per-key operators here avoid a window partitioned by that key: they
aggregate with ``min(struct(...))`` (combined map-side before the shuffle) and
join back, a join whose skewed partitions adaptive execution splits. Windows
are used only over pre-aggregated rows whose groups are bounded (days per
user, distinct rows per key), or over fixed range buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions.cols import ColumnOrName, as_col
from vigia.session import cut_lineage

COPIES_PER_BLOCK = 10_000

def _others(df: DataFrame, used: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in used]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row first in ``order_by`` (remaining columns break ties).

    Exact copies are interchangeable. Uses ``min(struct)``, which Spark combines
    on the map side, so a hot key never lands whole in one task.
    """
    rest = _others(df, list(keys) + list(order_by))
    packed = F.struct(*[as_col(c) for c in list(order_by) + rest])
    return (
        df.groupBy(*[as_col(k) for k in keys])
        .agg(F.min(packed).alias("_first"))
        .select(*[as_col(k) for k in keys], *[F.col("_first")[c].alias(c) for c in list(order_by) + rest])
        .select(*df.columns)
    )


def repeat_rows(df: DataFrame, times: str, name: str = "_nth") -> DataFrame:
    """Every row as often as its column ``times`` says, numbered from 0 in ``name``.

    The copies of a row are cut into blocks, and the blocks are dealt over all tasks before
    they are expanded. So a row with a great many copies fills neither a task nor an array.
    """
    blocks = df.withColumn("_block", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col(times).cast("long") - 1, F.lit(COPIES_PER_BLOCK).cast("long"))))
    end = F.least(F.col("_block") + COPIES_PER_BLOCK, F.col(times).cast("long")) - 1
    return blocks.repartition(*[as_col(c) for c in blocks.columns]).withColumn(
        name, F.explode(F.sequence("_block", end))).drop("_block")


def shared_keys(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """The rows whose key another row has too; NULL equals NULL.

    Only a hash of each key is counted. Different keys of equal hash may let a few single rows
    through, so this narrows the input of steps that look at repeated keys; it does not replace them.
    """
    marked = df.withColumn("_mark", F.xxhash64(*[as_col(k) for k in keys]))
    shared = marked.groupBy("_mark").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_mark")
    return marked.join(shared, "_mark", "left_semi").select(*[as_col(c) for c in df.columns])


def later_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Second and later rows per key in ``order_by`` order, each with its multiplicity.

    Rows alone with their key drop out first. Exact copies are then collapsed into one
    row with a count (map-side combine), the first row per key is found by aggregation,
    and every row except one instance of that first row is returned.
    """
    cols = df.columns
    rest = _others(df, list(keys) + list(order_by))
    counted = shared_keys(df, keys).groupBy(*[as_col(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    # With the count in it, both uses of the collapsed rows read the same columns and share one shuffle.
    packed = F.struct(*[as_col(c) for c in list(order_by) + rest], "_n")
    firsts = counted.groupBy(*[as_col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).agg(
        F.min(packed).alias("_first")
    )
    # NULL keys form a group of their own, so the join back is NULL-safe.
    cond = [as_col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    joined = counted.join(firsts, cond, "inner")
    is_first = packed.eqNullSafe(F.col("_first"))
    mult = F.col("_n") - F.when(is_first, 1).otherwise(0)
    repeats = joined.withColumn("_m", mult).where(F.col("_m") > 0).select(*cols, "_m")
    return repeat_rows(repeats, "_m").select(*cols)


def numbered_copies(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], first: int = 1) -> DataFrame:
    """Every row with ``copy_no`` (1, 2, ...) in ``order_by`` order within its key, from ``first`` on.

    Also adds ``first_equal``: the row equals the key's first row in every column.
    Copies are collapsed before the window, so the window sorts distinct rows
    per key only, and positions are re-expanded afterwards.
    """
    cols = df.columns
    rest = _others(df, list(keys) + list(order_by))
    order_all = list(order_by) + rest
    counted = df.groupBy(*[as_col(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*[as_col(k) for k in keys]).orderBy(*[as_col(c).asc_nulls_first() for c in order_all])
    ranked = counted.withColumns(
        {
            "_before": F.coalesce(
                F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "_pos": F.row_number().over(w),
        }
    )
    start = F.greatest(F.col("_before") + 1, F.lit(first))
    wanted = ranked.select(
        *cols, (F.col("_pos") == 1).alias("first_equal"), start.alias("_start"),
        (F.col("_before") + F.col("_n") - start + 1).alias("_m"),
    ).where(F.col("_m") > 0)
    return repeat_rows(wanted, "_m").select(
        *cols, (F.col("_start") + F.col("_nth")).cast("int").alias("copy_no"), "first_equal")


def running_total(df: DataFrame, value: str, by: Sequence[str], order_by: Sequence[str],
                  name: str = "cumulative") -> DataFrame:
    """Cumulative sum in a ROWS frame (tied rows do not share a total)."""
    w = (
        Window.partitionBy(*[as_col(c) for c in by])
        .orderBy(*[as_col(c) for c in order_by])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(name, F.sum(as_col(value)).over(w))


def multi_row_formula(df: DataFrame, name: str, expr, by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Adds a column computed from neighbouring rows.

    ``expr`` receives a function ``row(col, offset, default=None)`` that reads
    ``col`` ``offset`` rows away (negative: earlier rows) and returns a Column.
    """
    w = Window.partitionBy(*[as_col(c) for c in by]).orderBy(*[as_col(c) for c in order_by])

    def row(col, offset: int, default=None) -> Column:
        if offset == 0:
            return as_col(col)
        if offset < 0:
            return F.lag(as_col(col), -offset, default).over(w)
        return F.lead(as_col(col), offset, default).over(w)

    return df.withColumn(name, expr(row))


def tile(df: DataFrame, n: int, order_by: Sequence[Column], by: Sequence[str] = (), name: str = "tile") -> DataFrame:
    """Equal-count buckets 1..n within groups (the first ``count mod n`` buckets get one more)."""
    w = Window.partitionBy(*[as_col(c) for c in by]).orderBy(*order_by)
    return df.withColumn(name, F.ntile(n).over(w))


def global_tile(df: DataFrame, n: int, order_by: Sequence[Column], name: str = "tile") -> DataFrame:
    """Equal-count buckets 1..n over the whole frame, without a single-task window.

    Each row's global rank comes from ``record_id``; with ``total`` rows the
    first ``total mod n`` buckets hold ``total div n + 1`` rows, the others
    ``total div n`` (the usual tile rule).
    """
    ranked = record_id(df, order_by, start=1, name="_rank")
    total = ranked.select(F.count(F.lit(1))).scalar()
    size = F.floor(total / n)
    rem = total - size * n
    big = rem * (size + 1)
    r = F.col("_rank")
    bucket = F.when(r <= big, F.ceil(r / (size + 1))).otherwise(rem + F.ceil((r - big) / size))
    return ranked.withColumn(name, bucket.cast("int")).drop("_rank")


def record_id(df: DataFrame, order_by: Sequence[Column], start: int = 1, name: str = "record_id") -> DataFrame:
    """Gap-free sequential ids in a global order, without a single-task window.

    Rows are range-partitioned and sorted on ``order_by`` and materialized in
    the shared checkpoint folder; each partition's row count gives its offset
    (one small aggregate), and ids are offset plus position in the partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_pos = cut_lineage(
        sorted_df.withColumns(
            {"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}
        )
    )
    sizes = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_mono").alias("_base"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return (
        with_pos.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.lit(start) + F.col("_offset") + F.col("_mono") - F.col("_base")).cast("bigint"))
        .select(name, *df.columns)
    )


def global_cumsum(df: DataFrame, order_by: Sequence[Column], weight: str, name: str = "cumulative") -> DataFrame:
    """Running sum of ``weight`` in a global order, without a single-task window.

    Rows are range-partitioned on ``order_by`` and materialized; a window runs
    inside each range partition only, and per-partition totals give the offsets
    (one small aggregate, broadcast).
    """
    staged = cut_lineage(df.repartitionByRange(*order_by).withColumn("_part", F.spark_partition_id()))
    w = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn("_local", F.sum(weight).over(w))
    sizes = staged.groupBy("_part").agg(F.sum(weight).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return (
        local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def unique_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """First row per key; any row per key when order does not matter."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    return first_per_key(df, keys, order_by)
