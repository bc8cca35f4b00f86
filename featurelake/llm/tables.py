"""Helpers the corpus operators share: stored tables, running totals and linked groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.session import ensure_checkpoint_dir, new_work_dir

# What separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table.

    Later steps read the files, so a lost executor costs at most a task, and nothing
    upstream runs twice.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, for wide tables that only one result needs.

    Spark deletes the files once nothing refers to them, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def running(df: DataFrame, keys: Sequence[str], value: Column, order: Sequence[str],
            name: str = "before", buckets: int = 1024, ties: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row within ``keys``.

    Rows are ordered by a hash bucket of the ``order`` columns, then by the columns
    themselves, then by ``ties``.  Each task sorts one bucket; the buckets' sums, at most ``buckets`` for a
    key, give where each bucket starts.  So no task holds a whole key, however hot it is.
    ``keys`` must not be null.  ``df`` is read twice: pass a stored table.
    """
    part = [*keys, "_bucket"]
    dealt = df.withColumn("_value", value.cast("long")).withColumn(
        "_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*part).agg(F.sum("_value").alias("_sum"))
              .select(*part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    within = Window.partitionBy(*part).orderBy(*order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn(name, F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(starts, part)
            .withColumn(name, F.col(name) + F.col("_start"))
            .drop("_bucket", "_value", "_start"))


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``: root is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest one, then its smaller neighbours.  Each step is a minimum per node and a
    join, so a node with very many links is spread over tasks.  Rounds grow with the
    logarithm of the longest chain; each is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def hand_over(links: DataFrame) -> DataFrame:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        return links.join(least, "a")

    state = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (hand_over(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct())
        small = hand_over(large)
        state = (small.select("a", F.col("m").alias("b"))
                 .unionByName(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                 .distinct().checkpoint())
        now = state.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
