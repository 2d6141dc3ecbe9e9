"""Prepares a document table for language-model training, in five stages.

Each stage takes the documents that its predecessor left and a folder of tables. Its result is
written as Parquet in the shared checkpoint folder and read again, so a lost executor costs one
stage at most. All stages but the last return documents with their own columns.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm import compression_quality
from vigia.llm.jobs import GOOD, SURROGATE_KEY, tokenizer_path
from vigia.llm.mixing import mix_sources
from vigia.llm.near_copies import near_copies
from vigia.llm.packing import pack_documents
from vigia.llm.surrogates import replace_personal_data
from vigia.session import bounded_broadcast, cut_lineage, read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the compression classifier, fitted on the labelled ones, rejects.

    Without labelled texts of both classes there is no classifier, and all documents stay.
    """
    model = compression_quality.train(docs, read_table(spark, sf_dir, "labels"))
    if not model.fitted:
        warnings.warn("too few labelled texts of both classes: no document is judged by its quality")
        return docs
    return compression_quality.score(docs, model).where(F.col("score") >= GOOD).drop("score")


def _numbered(docs: DataFrame, key: str) -> DataFrame:
    """Each pair of id and text once, with a number of its own in the new column ``key``.

    The number is the id. Where an id stands for several texts, all but one get a number from
    2**62 on, made from id and text. Rows without an id all stay, without a number.
    """
    text = F.xxhash64("text")
    repeated = cut_lineage(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(text).alias("_first")).where("_rows > 1"), "repeated-ids")
    rows = docs.withColumn(key, F.col("doc_id"))
    if repeated.isEmpty():
        return rows
    few = bounded_broadcast(repeated)
    further = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    distinct = (docs.join(few, "doc_id").dropDuplicates(["doc_id", "text"])
                .withColumn(key, F.when(text == F.col("_first"), F.col("doc_id")).otherwise(further)))
    return rows.join(few, "doc_id", "left_anti").select(*rows.columns).unionByName(
        cut_lineage(distinct.select(*rows.columns), "repeated-rows"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-copies, and one row of each repeated document."""
    key = "_row"
    while key in docs.columns:
        key += "_"
    rows = _numbered(docs, key)
    dropped = near_copies(rows, id_col=key).where(~F.col("kept")).select(key)
    return rows.join(bounded_broadcast(cut_lineage(dropped, "dropped")), key, "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by surrogates and updates the number of characters."""
    return replace_personal_data(docs, SURROGATE_KEY).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their shares."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the token ids of all documents, repeated ones included, in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path(), length=2048, keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the folder's documents and returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
