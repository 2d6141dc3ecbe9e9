"""Corpus jobs: each applies one operator to a whole table of a folder and returns its digest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm import compression_quality, ngram_model
from vigia.llm.lexical_search import lexical_search
from vigia.llm.mixing import repetitions
from vigia.llm.near_copies import near_copies
from vigia.llm.packing import pack_documents
from vigia.llm.quality_rules import quality_verdicts
from vigia.llm.repeated_passages import remove_repeats
from vigia.llm.source_divergence import source_divergence
from vigia.llm.surrogates import replace_personal_data
from vigia.llm.token_counts import prefix_tokens
from vigia.llm.url_rules import judge_urls
from vigia.llm.vector_copies import vector_copies
from vigia.session import read_table

# Surrogates of one run match those of another only under the same key. Set your own in production.
SURROGATE_KEY = os.environ.get("VIGIA_SURROGATE_KEY", "vigia").encode()
GOOD = 0.7  # score from which a document counts as good
SITES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


CONTEXT = 1024  # tokens beyond which a text is too long for one context


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file (by default that of the packing jobs) in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting site rule and verdict of every page's address."""
    return judge_urls(read_table(spark, data_dir, "pages"), SITES)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, on sets of four-word shingles."""
    return near_copies(read_table(spark, data_dir, "documents"), shingle=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return repetitions(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document; documents labelled good are the trusted ones."""
    labels = read_table(spark, data_dir, "labels")
    return quality_verdicts(read_table(spark, data_dir, "documents"), labels.where("quality = 1"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places all documents in sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(), length=2048).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return compression_quality.score(docs, compression_quality.train(docs, labels.where(~held_out)), columns=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates, and the number of replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, SURROGATE_KEY, count_col="replaced")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier one already holds, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents"), window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-equal embeddings within each label."""
    return vector_copies(read_table(spark, data_dir, "embeddings"), threshold=0.93)


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model learnt from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = ngram_model.train(docs.where(~held_out))
    return ngram_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one context."""
    counted = prefix_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    tokens = F.coalesce(F.try_element_at("prefix_tokens", F.lit(-1)), F.lit(0)).cast("long")
    return counted.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > CONTEXT).alias("over_limit"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's words differ from those of its language's other sources, and its most typical terms."""
    return source_divergence(read_table(spark, data_dir, "documents"), least_docs=3, top=200)
