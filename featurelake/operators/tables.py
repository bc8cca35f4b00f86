"""Metadata projections, filters, joins, sampling, splits and folds over keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of order-preserving buckets used to rank rows exactly without sending a
# whole partition key (a class, a month) to one task.
RANK_BUCKETS_BITS = 10


def label_or_unknown(col: str = "label") -> Column:
    """Label with NULL mapped to -1 (unlabelled)."""
    return F.coalesce(F.col(col), F.lit(-1)).cast("int")


def project_metadata(records: DataFrame, with_subset: bool = True) -> DataFrame:
    """``sha256, label, appeared, avclass[, subset]`` with -1 and "" for absent values."""
    cols = [
        F.col("sha256"),
        label_or_unknown().alias("label"),
        F.coalesce(F.col("appeared"), F.lit("")).alias("appeared"),
        F.coalesce(F.col("avclass"), F.lit("")).alias("avclass"),
    ]
    if with_subset:
        cols.append(F.col("subset"))
    return records.select(*cols)


def labelled_only(df: DataFrame, col: str = "label") -> DataFrame:
    """Rows labelled benign (0) or malicious (1)."""
    return df.where(F.col(col).isin(0, 1))


def restrict_to(features: DataFrame, keys: DataFrame, key: str = "sha256") -> DataFrame:
    """Feature rows whose key appears in ``keys`` (a semi join)."""
    return features.join(keys.select(key), key, "left_semi")


def missing_from(rows: DataFrame, keys: DataFrame, key: str = "sha256") -> DataFrame:
    """Rows whose key doesn't appear in ``keys`` (an anti join)."""
    return rows.join(keys.select(key), key, "left_anti")


def join_groups(tables: Sequence[DataFrame], metadata: DataFrame, key: str = "sha256") -> DataFrame:
    """Put group tables and metadata side by side by key (1:1 inner joins)."""
    out = metadata
    for t in tables:
        out = out.join(t, key, "inner")
    return out


def union_subsets(train: DataFrame, test: DataFrame) -> DataFrame:
    """Tag rows with their subset and append them, keeping duplicates."""
    return (train.withColumn("subset", F.lit("train"))
            .unionByName(test.withColumn("subset", F.lit("test"))))


def seeded_hash(seed: int, *cols: str) -> Column:
    """A 64-bit hash of the key columns mixed with ``seed``: a random but repeatable order."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def exact_rank(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
               bucket: Column) -> DataFrame:
    """Add ``rank0``, the 0-based position of each row in ``order`` within ``partition``.

    ``bucket`` must be monotone in ``order`` (an order-preserving prefix).  Rows
    are ranked within ``(partition, bucket)``; per-bucket counts, which are few,
    are cumulated into offsets and joined back (a broadcast once adaptive
    execution has measured them).  No task ever holds a whole
    partition, however large or skewed.
    """
    part = list(partition)
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(*part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_base = Window.partitionBy(*part) if part else Window
    w_cum = w_base.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_cum), F.lit(0)))
    w_in = Window.partitionBy(*part, "_bucket").orderBy(*order)
    ranked = with_bucket.withColumn("_r", F.row_number().over(w_in) - 1)
    return (ranked.join(offsets.drop("_n"), [*part, "_bucket"])
            .withColumn("rank0", (F.col("_offset") + F.col("_r")).cast("long"))
            .drop("_bucket", "_offset", "_r"))


def hash_bucket(h: Column, bits: int = RANK_BUCKETS_BITS) -> Column:
    """Top ``bits`` bits of a signed 64-bit hash: monotone in the hash."""
    return F.shiftright(h, 64 - bits)


def sample_n(df: DataFrame, n: int = 50000, seed: int = 42, key: str = "sha256") -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded hash of the key."""
    h = seeded_hash(seed, key)
    ranked = exact_rank(df.withColumn("_h", h), [], [F.col("_h"), F.col(key)], hash_bucket(F.col("_h")))
    return ranked.where(F.col("rank0") < n).drop("_h", "rank0")


def stratified_split(df: DataFrame, ratio: float = 0.8, seed: int = 42, key: str = "sha256",
                     label: str = "label") -> DataFrame:
    """Add ``split``: for each label with n rows exactly ``floor(ratio * n)`` are train.

    Rows are ordered by a seeded hash of the key, so the split does not depend on
    row order or partitioning.
    """
    with_h = df.withColumn("_h", seeded_hash(seed, key))
    ranked = exact_rank(with_h, [label], [F.col("_h"), F.col(key)], hash_bucket(F.col("_h")))
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))
    cut = F.floor(F.col("_class_n") * F.lit(ratio))
    return (ranked.join(sizes, label)
            .withColumn("split", F.when(F.col("rank0") < cut, "train").otherwise("test"))
            .drop("_h", "rank0", "_class_n"))


def time_folds(df: DataFrame, order_col: str = "appeared", key: str = "sha256", k: int = 3) -> DataFrame:
    """Expanding-window folds: ``(key, fold, role)`` for every row taking part in a fold.

    Rows are ranked by ``(order_col, key)`` with NULLs first.  With ``t = n div (k+1)``,
    fold ``i`` tests on ranks ``n - (k-i)*t`` .. ``+ t - 1`` and trains on all lower ranks.
    """
    bucket = F.concat_ws("\u0001", F.coalesce(F.col(order_col), F.lit("")),
                         F.substring(F.col(key), 1, 2))
    order = [F.col(order_col).asc_nulls_first(), F.col(key)]
    # A NULL order value sorts before every string; tag it so buckets stay monotone.
    bucket = F.concat(F.when(F.col(order_col).isNull(), F.lit("0")).otherwise(F.lit("1")), bucket)
    ranked = exact_rank(df, [], order, bucket)
    n = df.count()
    t = n // (k + 1)
    starts = [n - (k - i) * t for i in range(k)]
    folds = F.filter(F.array(*(
        F.struct(F.lit(i).alias("fold"),
                 F.when((F.col("rank0") >= s) & (F.col("rank0") < s + t), F.lit("test"))
                 .when(F.col("rank0") < s, F.lit("train")).alias("role"))
        for i, s in enumerate(starts))), lambda x: x["role"].isNotNull())
    return (ranked.select(key, F.explode(folds).alias("f"))
            .select(key, F.col("f.fold").cast("int").alias("fold"), F.col("f.role").alias("role")))


def fill_missing(col: str, value: float = 0.0) -> Column:
    """Array column with NULL, NaN and infinities replaced by ``value``."""
    return F.expr(
        f"transform({col}, x -> case when x is null or isnan(x) or x = double('inf') "
        f"or x = double('-inf') then cast({value} as float) else x end)")


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Add ``weight = n / (2 * n_class)``, so that each of the two classes carries half of the rows' weight.

    If one class is absent, the rows of the other still carry half.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    info = counts.withColumn("_n", F.sum("_nc").over(Window.partitionBy()))
    return (df.join(info, label)
            .withColumn("weight", F.col("_n") / (2 * F.col("_nc")))
            .drop("_nc", "_n"))
