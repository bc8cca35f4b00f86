"""One job per question about a corpus, each a function of the session and the folder of its tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm import (embeddings, language, licenses, lines, mixing, packing, quality, search, secrets, sharding,
                            simhash)
from featurelake.session import read_table


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2, 1 and holds 1.5 times the corpus."""
    return mixing.mixed_sizes(read_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token pieces go in sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of near copies it belongs to."""
    return simhash.near_copies(read_table(spark, data_dir, "documents"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one, and these passages."""
    return lines.without_repeated_chunks(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", F.size("removed_chunks").alias("n_removed"), "removed_chunks")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a network trained on three quarters of the labelled ones."""
    return language.identified(read_table(spark, data_dir, "documents"))


def find_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with one label and a cosine of 0.93 or more."""
    return embeddings.near_vectors(read_table(spark, data_dir, "embeddings"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document; sources count as owners and documents as their repositories."""
    return secrets.found_secrets(read_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 24 shards of near equal bytes, equal texts together."""
    return sharding.balanced_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.found_licenses(read_table(spark, data_dir, "documents"))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten other documents that match best by BM25 for every twentieth document."""
    docs = read_table(spark, data_dir, "documents")
    return search.best_matches(docs, docs.where("doc_id % 20 = 0"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbol, stop-word and line measures of every document, and whether it meets all quality rules."""
    return quality.judged(read_table(spark, data_dir, "documents"))
