"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of
the tables.  Its result is written and read again before the next one begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from featurelake.llm import language, lines, mixing, packing, simhash
from featurelake.llm.tables import stored
from featurelake.session import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in some language, which is filled in where it is missing; those without a letter go."""
    return language.with_known_language(docs)


def unique_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that stand in an earlier document."""
    return lines.with_unique_lines(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return mixing.mixed_documents(docs)


def packed_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, and where each piece stands in training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], with_ids=True)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unique_lines),
    ("near-duplicate removal", one_of_near_copies),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the written result of the last."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
