"""Jobs over whole files (``binaries``) and parser rows (``pe_sections``, ``pe_imports``, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators import content, nesting
from featurelake.session import read_table

# Reference SQL (DuckDB) for the digest job, over a view named ``binaries``.
CONTENT_DIGEST_SQL = """
SELECT sample_id, sha256(content) AS sha256, octet_length(content)::BIGINT AS size
FROM binaries
"""

# Reference SQL (DuckDB) for nesting exports, over a view named ``pe_exports``.
NEST_EXPORTS_SQL = """
SELECT sample_id,
       list(substr(name, 1, 10000) ORDER BY pos) AS exports,
       count(*)::BIGINT AS exports_count
FROM pe_exports
GROUP BY sample_id
"""


def binaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "binaries")


def content_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hex SHA-256 and size in bytes of every file."""
    return content.content_digest(binaries(spark, data_dir))


def byte_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each byte value in every file."""
    return content.byte_histogram(binaries(spark, data_dir).select("sample_id", "content"))


def byte_entropy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy-by-nibble histogram over sliding 2,048-byte windows of every file."""
    return content.byte_entropy_histogram(binaries(spark, data_dir).select("sample_id", "content"))


def string_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of printable strings of every file."""
    return content.string_stats(binaries(spark, data_dir).select("sample_id", "content"))


def marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path, URL, registry and MZ marker counts of every file."""
    return content.marker_counts(binaries(spark, data_dir))


def byte_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte values whose frequency varies among labelled files, with per-class mean frequencies."""
    labelled = (binaries(spark, data_dir)
                .where(F.col("label").isin(0, 1) & (F.octet_length("content") > 0))
                .select("sample_id", "label", "content"))
    return content.byte_frequency_profile(content.byte_histogram(labelled, keep=("label",)))


def nest_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered section list and entry section per file."""
    return nesting.nest_sections(read_table(spark, data_dir, "pe_sections"),
                                 read_table(spark, data_dir, "pe_entries"))


def nest_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library-to-functions map and import count per file."""
    return nesting.nest_imports(read_table(spark, data_dir, "pe_imports"))


def nest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered export names and export count per file."""
    return nesting.nest_exports(read_table(spark, data_dir, "pe_exports"))
