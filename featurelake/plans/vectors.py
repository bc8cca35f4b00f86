"""Jobs that vectorise the record corpus, group by group or as whole vectors.

Each job reads ``pe_records`` from ``data_dir``, keeps one row per ``sha256``
(repeated rows are copies) and projects feature groups.  Vectorising is a map
over rows, so the only shuffle is the de-duplication on ``sha256``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake import layout
from featurelake.operators import tables, vectors
from featurelake.session import read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records of ``pe_records``."""
    return vectors.distinct_records(read_table(spark, data_dir, "pe_records"))


def record_vectors(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """``sha256, label (-1 when null), subset, valid, features`` for every distinct record."""
    recs = records(spark, data_dir)
    out = vectors.vectorize(recs, version=version, keep=("sha256", "label", "subset"))
    return out.select("sha256", tables.label_or_unknown().alias("label"), "subset", "valid", "features")


def vectorize_records(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """The full feature vector of every record (version 2: 2,381 values; version 1: 2,351)."""
    layout.groups(version)
    return record_vectors(spark, data_dir, version).select("sha256", "label", "features")


def custom_group_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full vector of every record, followed by a group of the user's own: its sections' entropy."""
    return vectors.vectorize(records(spark, data_dir), keep=("sha256",),
                             extra=[vectors.section_entropy()]).select("sha256", "features")


def normalized_byte_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte and byte-entropy histograms divided by their totals (NULL elements for empty files)."""
    return records(spark, data_dir).select(
        "sha256",
        vectors.normalize_counts("histogram").alias("histogram_norm"),
        vectors.normalize_counts("byteentropy").alias("byteentropy_norm"))


def strings_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 104-value strings group."""
    return records(spark, data_dir).select("sha256", vectors.strings_vector().alias("values"))


def general_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10-value general group."""
    return records(spark, data_dir).select("sha256", vectors.general_vector().alias("values"))


def header_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 62-value header group with its five hashed blocks."""
    return vectors.group_vector(records(spark, data_dir), "header")


def section_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of all, zero-size, unnamed, read+execute and writable sections."""
    counts = vectors.section_counts_columns()
    return records(spark, data_dir).select(
        "sha256", *(c.cast("int").alias(n) for n, c in counts.items()))


def section_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 255-value section group."""
    return vectors.group_vector(records(spark, data_dir), "section")


def imports_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,280-value imports group."""
    return vectors.group_vector(records(spark, data_dir), "imports")


def exports_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 128-value exports group."""
    return vectors.group_vector(records(spark, data_dir), "exports")


def directories_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-value data-directories group."""
    return records(spark, data_dir).select("sha256", vectors.directories_vector().alias("values"))


def long_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record and non-zero (or NULL) cell, named from the feature catalog.

    The catalog has at most 2,381 rows, a fixed bound, so it is broadcast.
    """
    vecs = record_vectors(spark, data_dir)
    cells = (vecs.select("sha256", F.posexplode("features").alias("global_idx", "value"))
             .where(F.col("value").isNull() | (F.col("value") != 0)))
    cat = F.broadcast(layout.catalog(spark).drop("group_order"))
    return cells.join(cat, "global_idx").select(
        "sha256", "grp", F.col("global_idx").cast("int"), "local_idx", "name", "value")
