"""Near-copies among vectors: an exact range join in cells around pivots.

1. Equal vectors collapse to one representative with its number of copies.
2. Each unit vector belongs to the cell of its nearest pivot; a label uses as many pivots as its
   number of vectors asks for. Two vectors within distance r can only be in different cells if
   each is at most 2 r further from the other's pivot than from its own (triangle inequality),
   and at most r from the plane halfway between the pivots.
3. A cell with many vectors is cut into blocks. Each pair of blocks is compared on its own, and
   gets only those vectors of either that may link into the other's cell. So no comparison grows
   with the cell.
4. A comparison returns a row per vector, not per pair: how many vectors it links to, and the
   smallest one it reaches within the two blocks.

Vectors spread evenly in many dimensions may link into nearly every cell, and are then sent to
every block of their label. So blocks are as large as a task's memory allows, not small: a label
of one block sends each vector once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.llm import words
from vigia.operators.graph import components
from vigia.session import bounded_broadcast, cut_lineage

# Vectors of up to 64 numbers; of longer ones as many fewer.
PER_CELL = 80_000
BLOCK = 80_000
MAX_PIVOTS = 256  # these are sent along with the tasks
_TILE = 2000  # vectors multiplied with as many others at a time


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one row each (all of one dimension)."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # no overflow in the squares
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _cells(pivots: dict[int, np.ndarray], radius: float):
    """Finds each vector's nearest pivot, its home, and the cells that it may link into, home included."""
    apart = {size: np.sqrt(np.maximum(2 - 2 * p @ p.T, 0)) for size, p in pivots.items()}

    @words.frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(3)], np.int64)
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                p = pivots[int(size)]
                far = np.sqrt(np.maximum(2 - 2 * _matrix(part.column(3)) @ p.T, 0))
                far[np.arange(len(p)) >= part.column(4).to_numpy()[:, None]] = np.inf
                home = far.argmin(axis=1)
                near = far[np.arange(len(home)), home][:, None]
                visits = far <= near + 2 * radius + 1e-9
                visits &= far ** 2 - near ** 2 <= 2 * radius * apart[int(size)][home] + 1e-9
                visits[np.arange(len(home)), home] = True
                ends = np.append(0, visits.sum(axis=1).cumsum()).astype(np.int32)
                cells = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(visits)[1].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(home.astype(np.int32)), cells],
                                                 [*part.schema.names[:4], "_home", "_cells"])
    return run


def _reach(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n places, the smallest place it reaches over the links (a, b)."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _join_blocks(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("_id")
        ids, copies = table["_id"].to_numpy(), table["_copies"].to_numpy()
        block, first, second = table["_block"].to_numpy(), table["_b1"][0].as_py(), table["_b2"][0].as_py()
        x = _matrix(table["_vector"].combine_chunks())
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i in range(0, len(left), _TILE):
            rows = left[i: i + _TILE]
            for j in range(i if first == second else 0, len(right), _TILE):
                others = right[j: j + _TILE]
                a, b = np.nonzero(x[rows] @ x[others].T >= threshold)
                a, b = rows[a], others[b]
                if first == second:  # each pair shows twice, and each vector with itself
                    a, b = a[a < b], b[a < b]
                if len(a):
                    links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
                    links += np.bincount(b, copies[a], len(ids)).astype(np.int64)
                    tied = np.flatnonzero(label != np.arange(len(ids)))  # a forest of the links so far, not the links
                    label = _reach(np.append(a, tied), np.append(b, label[tied]), len(ids))
        some = links > 0
        return pa.table({"_id": ids[some], "_links": links[some], "_to": ids[label[some]]})
    return run


def vector_copies(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                  vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links vectors of equal label with a cosine of at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable, itself included) and ``kept`` (true for that
    smallest id). Rows with a NULL id or label, and vectors that are NULL, empty, zero or hold
    NULL or non-finite numbers, link with nothing. So do vectors of different dimensions.
    """
    number = "float" if isinstance(vectors.schema[vector_col].dataType.elementType, T.FloatType) else "double"
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).alias("_label"),
                          F.col(vector_col).cast(f"array<{number}>").alias("_vector"))
    usable = (F.col("_id").isNotNull() & F.col("_label").isNotNull() & F.col("_vector").isNotNull()
              & F.forall("_vector", finite) & F.exists("_vector", lambda x: x != 0))
    marked = rows.withColumn("_mark1", F.when(usable, F.xxhash64("_vector"))).withColumn(
        "_mark2", F.when(usable, F.xxhash64(F.lit(1), F.reverse("_vector"))))
    same = ["_label", "_mark1", "_mark2"]
    classes = cut_lineage(marked.where("_mark1 IS NOT NULL").groupBy(same).agg(
        F.min("_id").alias("_rep"), F.count(F.lit(1)).alias("_copies"), F.first("_vector").alias("_vector")), "vectors")

    # Pivots: a bounded draw by hash for each dimension.
    sizes = {r["d"]: r["n"] for r in classes.groupBy(F.size("_vector").alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()}
    pivots = {}
    for size, n in sizes.items():
        drawn = (classes.where(F.size("_vector") == size).orderBy(F.xxhash64(F.lit("pivot"), "_rep"))
                 .limit(min(MAX_PIVOTS, -(-n * max(size, 64) // (64 * PER_CELL)))).select("_vector").toArrow())
        pivots[size] = _matrix(drawn["_vector"].combine_chunks())
    if not pivots:
        return marked.select(F.col("_id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                             F.col("_id").alias("component_id"), F.lit(True).alias("kept"))

    kind = dict(classes.dtypes)["_label"]
    sized = classes.withColumn("_size", F.size("_vector"))
    share = lambda limit: F.ceil(F.count(F.lit(1)) * F.greatest(F.col("_size"), F.lit(64)) / (64 * limit)).cast("int")
    pivots_used = sized.groupBy("_label", "_size").agg(F.least(F.lit(MAX_PIVOTS), share(PER_CELL)).alias("_pivots"))
    placed = cut_lineage(sized.join(bounded_broadcast(pivots_used), ["_label", "_size"]).select(
        F.col("_rep").alias("_id"), "_label", "_copies", "_vector", "_pivots").mapInArrow(
        _cells(pivots, math.sqrt(max(0.0, 2 - 2 * threshold))),
        f"_id long, _label {kind}, _copies long, _vector array<{number}>, _home int, _cells array<int>")
        .withColumn("_size", F.size("_vector")), "cells")
    group = ["_label", "_size"]
    blocks = bounded_broadcast(placed.groupBy(*group, "_home").agg(share(BLOCK).alias("_blocks")))
    name = lambda cell, block: F.shiftleft(F.col(cell).cast("long"), 32) + block
    spread = (placed.join(blocks, [*group, "_home"])
              .withColumn("_block", name("_home", F.pmod(F.xxhash64("_id"), F.col("_blocks"))))
              .select(*group, "_id", "_copies", "_vector", "_block", F.explode("_cells").alias("_cell"))
              .join(blocks.withColumnsRenamed({"_home": "_cell", "_blocks": "_others"}), [*group, "_cell"])
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_others") - 1)))
              .withColumn("_other", name("_cell", F.col("_other")))
              .select(*group, "_id", "_copies", "_vector", "_block",
                      F.least("_block", "_other").alias("_b1"), F.greatest("_block", "_other").alias("_b2")))
    found = cut_lineage(spread.groupBy(*group, "_b1", "_b2").applyInArrow(
        _join_blocks(threshold), "_id long, _links long, _to long"), "links")
    linked = components(found, "_id", "_to")
    counts = found.groupBy("_id").agg(F.sum("_links").alias("_links"))
    result = (classes.select(*same, "_rep", "_copies").join(counts.withColumnRenamed("_id", "_rep"), "_rep", "left")
              .join(linked.withColumnRenamed("node", "_rep"), "_rep", "left")
              .select(*same, (F.coalesce("_links", F.lit(0)) + F.col("_copies") - 1).alias("_links"),
                      F.coalesce("component", "_rep").alias("_component")))
    return (marked.join(result, same, "left")
            .select(F.col("_id").alias(id_col), F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("_component", "_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
