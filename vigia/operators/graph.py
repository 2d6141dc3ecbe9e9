"""Iterative operators: repeat a distributed transform until it converges, and
connected components built on it.

Every iteration is a set of joins and map-side combined ``min`` aggregates;
its result is written to the shared folder so lineage stays short and a
lost executor only costs the current iteration. Only a signature of the
result reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.session import cut_lineage


def iterate(start: DataFrame, step: Callable[[DataFrame], DataFrame],
            signature: Callable[[DataFrame], object]) -> DataFrame:
    """Applies ``step`` until ``signature`` gives the same value twice in a row.

    ``signature`` is a small summary, such as a count or a checksum, that changes as long as
    the result does.
    """
    current = cut_lineage(start)
    before = signature(current)
    while True:
        current = cut_lineage(step(current))
        after = signature(current)
        if after == before:
            return current
        before = after


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of an undirected graph: (node, component), where component is
    the smallest node reachable.

    Only nodes that are not their component's smallest are returned, so callers keep a
    node's own id where this has no row. Alternates large-star and small-star steps until the
    edges no longer change: each step links neighbours to the smallest node in sight, so the
    rounds grow far more slowly than the longest chain. NULL ends and self-links are ignored.
    """
    pairs = edges.select(F.greatest(a, b).alias("_u"), F.least(a, b).alias("_v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("_u") != F.col("_v"))).distinct()

    def checksum(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("_u", "_v").cast("decimal(38,0)"))).first()

    def stars(pairs: DataFrame) -> DataFrame:
        both = pairs.unionByName(pairs.select(F.col("_v").alias("_u"), F.col("_u").alias("_v")))
        nearest = both.groupBy("_u").agg(F.min("_v").alias("_m")).select("_u", F.least("_u", "_m").alias("_m"))
        large = both.where(F.col("_v") > F.col("_u")).join(nearest, "_u").select(
            F.col("_v").alias("_u"), F.col("_m").alias("_v")).distinct()
        smallest = large.groupBy("_u").agg(F.min("_v").alias("_m"))
        small = large.join(smallest, "_u").where(F.col("_v") != F.col("_m")).select(
            F.col("_v").alias("_u"), F.col("_m").alias("_v"))
        return small.unionByName(smallest.withColumnRenamed("_m", "_v")).distinct()

    return iterate(pairs, stars, checksum).select(F.col("_u").alias("node"), F.col("_v").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str,
                         left_nodes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Connected components of a bipartite graph of text nodes; each component is labelled
    with its smallest left node.

    ``edges`` holds (left, right) pairs; ``left_nodes`` may add isolated left
    nodes. Returns (left labels, right labels) as (node, label) frames.
    """
    # The prefix keeps the sides apart and sorts left nodes first.
    e = cut_lineage(edges.select(F.concat(F.lit("0"), left).alias("_a"), F.concat(F.lit("1"), right).alias("_b")).distinct())
    nodes = e.select("_a")
    if left_nodes is not None:
        nodes = nodes.unionByName(left_nodes.select(F.concat(F.lit("0"), left).alias("_a")))
    linked = components(e, "_a", "_b")
    text = lambda c: F.substring(c, 2, 2**31 - 1)
    return (
        nodes.distinct().join(linked, F.col("_a") == F.col("node"), "left").select(
            text("_a").alias(left), text(F.coalesce("component", "_a")).alias("label")),
        linked.where(F.col("node").startswith("1")).select(text("node").alias(right), text("component").alias("label")),
    )
