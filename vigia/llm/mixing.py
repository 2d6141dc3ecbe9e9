"""Mixing sources to target weights by repeating documents.

Tokens are summed per source. Each source's share of the mix follows from its weight, and its
repetition rate is target / size. A document is emitted floor(rate) times, plus once more with
a probability equal to the fraction, drawn from a hash of its id. Reruns draw the same copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm.words import word_array
from vigia.session import bounded_broadcast


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Adds ``target`` to one row per source (``_named``, ``_source``, ``source_size``).

    The total of all sizes is shared in proportion to the weights, which repeat over the
    sources in code-point order, NULL last. No target exceeds ``most`` times its source's size;
    the excess is shared again by weight. That is: target = min(cap, level * weight), with
    the one level that makes the targets add up. A source is at its cap if the level at which
    it reaches the cap would not use up the total.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("_named").desc(), "_source"))
    rising = Window.orderBy("_ratio").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sized = (sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights) + 1).cast("int")))
             .withColumn("_cap", most * F.col("source_size")).withColumn("_ratio", F.col("_cap") / F.col("_weight"))
             .withColumn("_total", F.sum("source_size").over(everything))
             .withColumn("_used", F.sum("_cap").over(rising)
                         + F.col("_ratio") * (F.sum("_weight").over(everything) - F.sum("_weight").over(rising)))
             .withColumn("_full", F.col("_used") <= F.col("_total")))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everything)
    left = F.col("_total") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_cap"))).over(everything), F.lit(0.0))
    return sized.select("_named", "_source", "source_size",
                        F.when(F.col("_full"), F.col("_cap")).otherwise(
                            F.least("_cap", left / open_weight * F.col("_weight"))).alias("target"))


def repetitions(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most: float = 3.0, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents with ``size`` (words), ``source_size``, ``target`` and ``copies``, one row each.

    ``copies`` is how often the mix takes the document, at most ``most`` times. A NULL or blank
    text has size 0. NULL sources form one source. A document without an id is drawn by its text.
    Columns of these names are replaced.
    """
    added = ("size", "source_size", "target", "copies")
    docs = docs.drop(*(c for c in docs.columns if c in added))
    sized = docs.withColumns({"size": F.size(word_array(F.col(text_col))).cast("long"),
                              "_named": F.col(source_col).isNotNull(), "_source": F.coalesce(source_col, F.lit(""))})
    totals = sized.groupBy("_named", "_source").agg(F.sum("size").alias("source_size"))
    targets = bounded_broadcast(source_targets(totals, weights, most))
    rate = F.coalesce(F.least(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(most)), F.lit(0.0))
    by = F.when(F.col(id_col).isNull(), F.xxhash64(F.lit(seed), text_col)).otherwise(F.xxhash64(F.lit(seed), id_col))
    draw = F.shiftrightunsigned(by, 11) / float(1 << 53)
    return (sized.join(targets, ["_named", "_source"])
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))
            .select(*docs.columns, *added))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: every document as many times as ``repetitions`` says, with its own columns only."""
    own = {name: f"_{i}" for i, name in enumerate(docs.columns)}  # so that no column of the documents is in the way
    taken = repetitions(docs.toDF(*own.values()), id_col=own[id_col], text_col=own[text_col], source_col=own[source_col], **options)
    copies = taken.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return copies.select(*own.values()).toDF(*own)
