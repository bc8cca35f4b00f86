"""Profiling of labels and feature vectors: class counts, group shape, sparsity, variance, correlation.

Vectors are ``array<float>`` columns in the layout of :mod:`featurelake.layout`.
Per-column statistics explode each vector into ``(global_idx, value)`` cells and
aggregate straight away: partial aggregation leaves at most one row per column
and task before the shuffle, so a hot value or class cannot overload a reducer.
Group-level counts are array expressions summed in one aggregate, with no explode.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake import layout
from featurelake.functions.batches import in_slices
from featurelake.operators.metrics import with_quantile_bucket

LABEL_NAMES = {-1: "Unknown", 0: "Benign", 1: "Malware"}


def label_name(col: str = "label") -> Column:
    c = F.col(col)
    expr = F.concat(F.lit("Label "), c.cast("string"))
    for value, name in LABEL_NAMES.items():
        expr = F.when(c == value, F.lit(name)).otherwise(expr)
    return expr


def class_distribution(meta: DataFrame) -> DataFrame:
    """Count and share per label plus a total row (label NULL, name ``Total``)."""
    counts = meta.rollup("label").agg(F.count(F.lit(1)).alias("n"), F.grouping("label").alias("_g"))
    total = F.sum(F.when(F.col("_g") == 1, F.col("n"))).over(Window.partitionBy())
    return counts.select(
        F.col("label").cast("int"),
        F.when(F.col("_g") == 1, F.lit("Total")).otherwise(label_name()).alias("name"),
        F.col("n").cast("long"),
        (F.lit(100.0) * F.col("n") / total).alias("pct"))


def class_imbalance(meta: DataFrame) -> DataFrame:
    """``n0, n1, ratio, level``: larger over smaller of classes 0 and 1, with its severity."""
    counts = meta.agg(F.count_if(F.col("label") == 0).alias("n0"),
                      F.count_if(F.col("label") == 1).alias("n1"))
    ratio = F.when((F.col("n0") > 0) & (F.col("n1") > 0),
                   F.greatest("n0", "n1") / F.least("n0", "n1"))
    level = (F.when(F.col("ratio") > 3, "severe").when(F.col("ratio") > 1.5, "mild")
             .when(F.col("ratio").isNotNull(), "balanced"))
    return counts.withColumn("ratio", ratio.cast("double")).withColumn("level", level)


def labels_by_period(meta: DataFrame, period: str = "appeared") -> DataFrame:
    """Counts per period and label (-1, 0, 1), zero-filled."""
    pivot = meta.groupBy(period).pivot("label", [-1, 0, 1]).agg(F.count(F.lit(1)))
    return pivot.select(
        period,
        *(F.coalesce(F.col(str(v)), F.lit(0)).cast("long").alias(name)
          for v, name in ((-1, "n_unlabelled"), (0, "n_benign"), (1, "n_malicious"))))


def _group_slice(g: layout.Group, col: str = "features") -> str:
    return f"slice({col}, {g.offset + 1}, {g.width})"


def _missing(x: str = "x") -> str:
    return f"({x} is null or isnan({x}))"


def group_dimensions(vectors: DataFrame, version: int = 2) -> DataFrame:
    """Width, share and running share of each group, widest first (ties in layout order).

    Widths are measured on the vectors themselves, so a vector that does not
    follow the layout shows up here.
    """
    gs = layout.groups(version)
    total = layout.total_width(version)
    widths = vectors.agg(*(F.max(F.size(F.expr(_group_slice(g)))).alias(g.name) for g in gs))
    stacked = widths.select(F.explode(F.array(*(
        F.struct(F.lit(g.name).alias("grp"), F.lit(g.order).alias("_o"),
                 F.col(g.name).cast("int").alias("width")) for g in gs))).alias("s")).select("s.*")
    w = Window.orderBy(F.desc("width"), "_o")
    ranked = (stacked.withColumn("rank", F.row_number().over(w).cast("int"))
              .withColumn("pct", F.lit(100.0) * F.col("width") / F.lit(float(total))))
    cum = F.sum("pct").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return ranked.select("grp", "rank", "width", "pct", cum.alias("cum_pct"))


def group_sparsity(vectors: DataFrame, version: int = 2) -> DataFrame:
    """Shares of zero, missing and other cells per group; rank 1 is the sparsest group."""
    gs = layout.groups(version)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for g in gs:
        s = _group_slice(g)
        aggs.append(F.sum(F.expr(f"size(filter({s}, x -> x = 0))")).alias(f"z_{g.name}"))
        aggs.append(F.sum(F.expr(f"size(filter({s}, x -> {_missing()}))")).alias(f"m_{g.name}"))
    sums = vectors.agg(*aggs)
    stacked = sums.select(F.explode(F.array(*(
        F.struct(F.lit(g.name).alias("grp"), F.lit(g.order).alias("_o"),
                 (F.col("_rows") * g.width).cast("long").alias("cells"),
                 F.coalesce(F.col(f"z_{g.name}"), F.lit(0)).alias("_z"),
                 F.coalesce(F.col(f"m_{g.name}"), F.lit(0)).alias("_m")) for g in gs))).alias("s")).select("s.*")
    def pct(c: Column) -> Column:
        return F.coalesce(F.try_divide(F.lit(100.0) * c, F.col("cells")), F.lit(0.0))

    out = stacked.select("grp", "_o", "cells", pct(F.col("_z")).alias("zero_pct"),
                         pct(F.col("_m")).alias("nan_pct"),
                         pct(F.col("cells") - F.col("_z") - F.col("_m")).alias("nonzero_pct"))
    w = Window.orderBy(F.desc("zero_pct"), "_o")
    return out.withColumn("rank", F.row_number().over(w).cast("int")).drop("_o")


DRIFT_BUCKET_BITS = 4

_MOMENTS = [("global_idx", T.IntegerType()), ("n", T.LongType()), ("sum", T.DoubleType()),
            ("mean", T.DoubleType()), ("m2", T.DoubleType()), ("min", T.DoubleType()),
            ("max", T.DoubleType())]


def _partition_moments(batches, col_pos: int = 0):
    """One partition's per-column count, sum, mean, squared deviations, min and max.

    Values are read as float64; NULL and NaN are missing.  Batches are merged with
    the pairwise update of Chan et al., so each column's squared deviations are
    taken about its own mean and large, nearly constant columns keep their
    precision.  Rows may differ in length: a cell's column is its list position.
    """
    n = total = mean = m2 = lo = hi = None
    for batch in in_slices(batches):
        arr = batch.column(col_pos)
        if isinstance(arr, pa.ChunkedArray):
            arr = arr.combine_chunks()
        if len(arr) == 0:
            continue
        flat = arr.flatten()
        x = flat.to_numpy(zero_copy_only=False).astype(np.float64)
        if flat.null_count:
            x[~np.asarray(flat.is_valid())] = np.nan
        offs = np.asarray(arr.offsets)[:len(arr) + 1].astype(np.int64)
        offs = offs - offs[0]
        lengths = np.diff(offs)
        width = int(lengths.max()) if len(lengths) else 0
        if width == 0:
            continue
        ok = ~np.isnan(x)
        if (lengths == width).all():
            grid = x.reshape(len(arr), width)
            have = ok.reshape(len(arr), width)
            bn = have.sum(axis=0)
            bs = np.where(have, grid, 0.0).sum(axis=0)
            bmean = np.divide(bs, bn, out=np.zeros(width), where=bn > 0)
            bm2 = np.where(have, (grid - bmean) ** 2, 0.0).sum(axis=0)
            with np.errstate(all="ignore"):
                blo = np.where(bn > 0, np.nanmin(np.where(have, grid, np.inf), axis=0), np.nan)
                bhi = np.where(bn > 0, np.nanmax(np.where(have, grid, -np.inf), axis=0), np.nan)
        else:
            pos = np.arange(len(x)) - np.repeat(offs[:-1], lengths)
            p, v = pos[ok], x[ok]
            bn = np.bincount(p, minlength=width)
            bs = np.bincount(p, weights=v, minlength=width)
            bmean = np.divide(bs, bn, out=np.zeros(width), where=bn > 0)
            bm2 = np.bincount(p, weights=(v - bmean[p]) ** 2, minlength=width)
            blo = np.full(width, np.inf)
            bhi = np.full(width, -np.inf)
            np.minimum.at(blo, p, v)
            np.maximum.at(bhi, p, v)
            blo[bn == 0] = np.nan
            bhi[bn == 0] = np.nan
        if n is None:
            n, total, mean, m2, lo, hi = bn.astype(np.int64), bs, bmean, bm2, blo, bhi
            continue
        if width > len(n):
            grow = width - len(n)
            n = np.concatenate([n, np.zeros(grow, np.int64)])
            total, mean, m2 = (np.concatenate([a, np.zeros(grow)]) for a in (total, mean, m2))
            lo, hi = (np.concatenate([a, np.full(grow, np.nan)]) for a in (lo, hi))
        k = slice(0, width)
        nn = n[k] + bn
        delta = bmean - mean[k]
        with np.errstate(all="ignore"):
            share = np.divide(bn, nn, out=np.zeros(width), where=nn > 0)
            m2[k] = m2[k] + bm2 + delta * delta * n[k] * share
            mean[k] = mean[k] + delta * share
            lo[k] = np.fmin(lo[k], blo)
            hi[k] = np.fmax(hi[k], bhi)
        n[k] = nn
        total[k] = total[k] + bs
    if n is None:
        return
    none = n == 0
    yield pa.RecordBatch.from_arrays([
        pa.array(np.arange(len(n), dtype=np.int32)), pa.array(n),
        pa.array(total, mask=none), pa.array(mean, mask=none), pa.array(m2, mask=none),
        pa.array(lo, mask=none), pa.array(hi, mask=none)],
        names=[name for name, _ in _MOMENTS])


def column_stats(vectors: DataFrame, col: str = "features") -> DataFrame:
    """Per column: non-null count, min, max, mean, sum, sample and population variance.

    NaN counts as missing.  Each partition sums its rows in NumPy and emits one row
    per column (no exploded cells); the partial rows are shuffled on the column
    index and merged exactly: ``m2 = sum(m2_p + n_p * (mean_p - mean)^2)``.
    """
    schema = T.StructType([T.StructField(name, t, name in ("sum", "mean", "m2", "min", "max"))
                           for name, t in _MOMENTS])
    partial = vectors.select(F.col(col)).mapInArrow(_partition_moments, schema)
    by_col = Window.partitionBy("global_idx")
    n_all = F.sum("n").over(by_col)
    mean_all = F.sum("sum").over(by_col) / n_all
    parts = partial.withColumn("_dev", F.when(F.col("n") > 0, F.col("m2") + F.col("n")
                                               * F.pow(F.col("mean") - mean_all, 2)))
    merged = parts.groupBy("global_idx").agg(
        F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.sum("sum").alias("sum"), F.sum("_dev").alias("_m2"))
    n = F.col("n")
    return merged.select(
        "global_idx", n, "min", "max",
        F.when(n > 0, F.col("sum") / n).alias("mean"),
        F.when(n > 0, F.col("sum")).alias("sum"),
        F.when(n > 1, F.col("_m2") / (n - 1)).alias("var_samp"),
        F.when(n > 0, F.col("_m2") / n).alias("var_pop"))


def with_catalog(df: DataFrame, spark: SparkSession, version: int = 2) -> DataFrame:
    """Attach ``grp``, ``group_order`` and ``local_idx`` (the catalog is at most 2,381 rows)."""
    cat = F.broadcast(layout.catalog(spark, version).select("global_idx", "grp", "group_order", "local_idx"))
    return df.join(cat, "global_idx")


def feature_variance(vectors: DataFrame, spark: SparkSession, version: int = 2) -> DataFrame:
    """Sample variance of every column; 0 with fewer than two distinct non-null values."""
    st = column_stats(vectors)
    variance = F.when(F.col("min") < F.col("max"), F.col("var_samp")).otherwise(F.lit(0.0))
    return with_catalog(st.select("global_idx", variance.alias("variance")), spark, version) \
        .select("grp", "global_idx", "variance")


def variance_bands(variances: DataFrame, version: int = 2) -> DataFrame:
    """Per group: mean, median and max variance; counts by band; share of low-variance columns."""
    widths = {g.name: g.width for g in layout.groups(version)}
    width = F.create_map(*[x for name, w in widths.items() for x in (F.lit(name), F.lit(w))])
    v = F.col("variance")
    agg = variances.groupBy("grp").agg(
        F.avg(v).alias("mean_var"), F.median(v).alias("median_var"), F.max(v).alias("max_var"),
        F.count_if(v == 0).cast("int").alias("n_zero"), F.count_if(v < 0.01).cast("int").alias("n_low"),
        F.count_if((v >= 0.01) & (v < 0.1)).cast("int").alias("n_mid"),
        F.count_if(v >= 0.1).cast("int").alias("n_high"))
    return agg.withColumn("low_share", F.col("n_low") / width[F.col("grp")])


def class_histograms(vectors: DataFrame, spark: SparkSession, groups: int = 6, bins: int = 50,
                     version: int = 2) -> DataFrame:
    """Class-split equal-width histograms of the first non-constant column of the first groups."""
    st = with_catalog(column_stats(vectors), spark, version)
    first = (st.where((F.col("group_order") < groups) & (F.col("min") < F.col("max")))
             .groupBy("grp").agg(F.min("global_idx").alias("global_idx")))
    labelled = vectors.where(F.col("label").isin(0, 1))
    # At most ``groups`` rows: the chosen column and its range over the labelled rows.
    ranges = with_catalog(column_stats(labelled), spark, version).select("global_idx", "min", "max")
    bounds = first.join(ranges, "global_idx").where(F.col("min").isNotNull()).collect()
    if not bounds:
        return vectors.sparkSession.createDataFrame(
            [], "grp string, global_idx int, label int, bin int, n bigint")
    picks = F.array(*(F.struct(F.lit(b["grp"]).alias("grp"), F.lit(b["global_idx"]).alias("global_idx"),
                               F.lit(float(b["min"])).alias("lo"), F.lit(float(b["max"])).alias("hi"))
                      for b in bounds))
    picked = labelled.select("label", "features", F.explode(picks).alias("p")).select(
        "p.grp", "p.global_idx", "label", "p.lo", "p.hi",
        F.get(F.col("features"), F.col("p.global_idx")).cast("double").alias("x"))
    b = F.least(F.lit(bins - 1),
                F.floor(F.lit(float(bins)) * (F.col("x") - F.col("lo"))
                        / F.nullif(F.col("hi") - F.col("lo"), F.lit(0.0))))
    return (picked.where(F.col("x").isNotNull() & ~F.isnan("x"))
            .groupBy("grp", F.col("global_idx").cast("int").alias("global_idx"),
                     F.col("label").cast("int").alias("label"), b.cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("n")))


def pairwise_moments(df: DataFrame, col: str, dim: int, shift: Sequence[float] | None = None) -> DataFrame:
    """Pairwise-complete sums ``(i, j, n, sx, sy, sxx, syy, sxy)`` for all ``i < j`` of an array column.

    Each partition adds up its rows as matrix products in NumPy (``O(dim^2)`` per
    row, no pair rows) and emits one row per pair; a ``groupBy(i, j)`` then sums
    the partitions.  ``shift`` (for example the column means) is subtracted first
    so that large values lose no precision.
    """
    offset = np.asarray(shift if shift is not None else np.zeros(dim), dtype=np.float64)
    schema = T.StructType([T.StructField(n, t, False) for n, t in [
        ("i", T.IntegerType()), ("j", T.IntegerType()), ("n", T.DoubleType()),
        ("sx", T.DoubleType()), ("sy", T.DoubleType()), ("sxx", T.DoubleType()),
        ("syy", T.DoubleType()), ("sxy", T.DoubleType())]])
    iu, ju = np.triu_indices(dim, k=1)

    def run(batches):
        n = np.zeros((dim, dim))
        sx = np.zeros((dim, dim))
        sxx = np.zeros((dim, dim))
        sxy = np.zeros((dim, dim))
        for batch in in_slices(batches):
            arr = batch.column(0)
            if len(arr) == 0:
                continue
            flat = arr.flatten()
            values = flat.to_numpy(zero_copy_only=False).astype(np.float64)
            if flat.null_count:
                values[~np.asarray(flat.is_valid())] = np.nan
            x = values.reshape(len(arr), dim) - offset
            m = (~np.isnan(x)).astype(np.float64)
            x0 = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sx += x0.T @ m
            sxx += (x0 * x0).T @ m
            sxy += x0.T @ x0
        yield pa.RecordBatch.from_arrays([
            pa.array(iu.astype(np.int32)), pa.array(ju.astype(np.int32)), pa.array(n[iu, ju]),
            pa.array(sx[iu, ju]), pa.array(sx[ju, iu]), pa.array(sxx[iu, ju]),
            pa.array(sxx[ju, iu]), pa.array(sxy[iu, ju])], schema=pa.schema([
                (f.name, pa.int32() if f.name in "ij" else pa.float64(), False) for f in schema.fields]))

    sized = df.select(F.col(col)).where(F.size(col) == dim)
    partial = sized.mapInArrow(run, schema)
    return partial.groupBy("i", "j").agg(*(F.sum(c).alias(c) for c in
                                           ("n", "sx", "sy", "sxx", "syy", "sxy")))


def pearson(moments: DataFrame) -> DataFrame:
    """Add ``r`` from pairwise sums; NULL when either column is constant over the shared rows."""
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    vy = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    # Sums of a constant column leave a rounding residue; treat tiny spreads as zero.
    eps = F.lit(1e-12)
    defined = (F.col("n") > 1) & (vx > eps * F.greatest(F.lit(1.0), F.col("sxx"))) \
        & (vy > eps * F.greatest(F.lit(1.0), F.col("syy")))
    r = F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(vx * vy))))
    return moments.withColumn("r", r)


def feature_correlations(vectors: DataFrame, first: int = 20, version: int = 2,
                         groups: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlations among the first ``first`` columns of three groups 10-100 wide."""
    gs = layout.groups(version)
    if groups is None:
        chosen = [g for g in gs if 10 <= g.width <= 100][:3]
    else:
        chosen = [g for g in gs if g.name in groups]
    out = None
    for g in chosen:
        d = min(first, g.width)
        sub = vectors.select(F.slice("features", g.offset + 1, d).alias("x"))
        shift = _column_means(sub, "x", d)
        part = pearson(pairwise_moments(sub, "x", d, shift)).select(
            F.lit(g.name).alias("grp"), "i", "j", "r")
        out = part if out is None else out.unionByName(part)
    return out


def _column_means(df: DataFrame, col: str, dim: int) -> list[float]:
    """Means of the ``dim`` columns of an array column (one aggregate; ``dim`` values to the driver)."""
    row = df.agg(*(F.avg(F.get(F.col(col), i)).alias(f"m{i}") for i in range(dim))).first()
    return [float(v) if v is not None and v == v else 0.0 for v in row]


def sample_sparsity(vectors: DataFrame, version: int = 2) -> DataFrame:
    """Non-zero count and sparsity per record and group, plus one row per record for ``all``."""
    gs = layout.groups(version)
    def nonzero(s: str) -> str:
        return f"size(filter({s}, x -> not {_missing()} and x != 0))"

    items = [F.struct(F.lit(g.name).alias("grp"), F.expr(nonzero(_group_slice(g))).alias("nonzero"),
                      F.lit(g.width).alias("_w")) for g in gs]
    items.append(F.struct(F.lit("all").alias("grp"), F.expr(nonzero("features")).alias("nonzero"),
                          F.lit(layout.total_width(version)).alias("_w")))
    return (vectors.select("sha256", F.explode(F.array(*items)).alias("s"))
            .select("sha256", "s.grp", F.col("s.nonzero").cast("int").alias("nonzero"),
                    (F.lit(100.0) * (1 - F.col("s.nonzero") / F.col("s._w"))).alias("sparsity_pct")))


def sample_value_stats(vectors: DataFrame, keep: Sequence[str] = ("sha256",)) -> DataFrame:
    """``keep`` columns and min, max, mean, median and population std over each record's non-null values."""
    vals = F.expr("array_sort(transform(filter(features, x -> not " + _missing() + "), x -> cast(x as double)))")
    base = vectors.select(*keep, vals.alias("_v")).withColumn("_n", F.size("_v"))
    mean = F.expr("aggregate(_v, 0D, (a, x) -> a + x) / _n")
    median = F.expr("if(_n % 2 = 1, _v[_n div 2], (_v[_n div 2 - 1] + _v[_n div 2]) / 2)")
    with_mean = base.withColumn("_mean", F.when(F.col("_n") > 0, mean))
    std = F.expr("sqrt(aggregate(_v, 0D, (a, x) -> a + (x - _mean) * (x - _mean)) / _n)")
    return with_mean.select(
        *keep,
        F.when(F.col("_n") > 0, F.array_min("_v")).alias("min"),
        F.when(F.col("_n") > 0, F.array_max("_v")).alias("max"),
        F.col("_mean").alias("mean"),
        F.when(F.col("_n") > 0, median).alias("median"),
        F.when(F.col("_n") > 0, std).alias("std"))


def value_counts(vectors: DataFrame, part: str = "subset") -> DataFrame:
    """``global_idx, value, train, test``: how often each value of a column occurs in either part; missing ones are left out.

    Vectors must be equally long.  Tasks sort a few hundred rows at once, column by column, and
    pass on each different value with its counts, not every cell.
    """
    def count(batches):
        for batch in in_slices(batches, 1024):
            train = np.asarray(batch.column(0))
            flat = batch.column(1).flatten()
            x = np.where(np.asarray(flat.is_valid()), flat.to_numpy(zero_copy_only=False), np.nan).reshape(len(train), -1).T
            order = np.argsort(x, axis=1)
            x, train = np.take_along_axis(x, order, 1), train[order]
            first = np.ones(x.shape, bool)
            first[:, 1:] = x[:, 1:] != x[:, :-1]
            start = np.flatnonzero(first)
            n, n_train = np.diff(np.append(start, x.size)), np.add.reduceat(train.ravel(), start, dtype=np.int64)
            value = x.ravel()[start]
            there = ~np.isnan(value)
            yield pa.RecordBatch.from_arrays([pa.array(c[there]) for c in (
                (start // x.shape[1]).astype(np.int32), value.astype(np.float32), n_train, n - n_train)], ["global_idx", "value", "train", "test"])

    cells = vectors.where(F.col(part).isin("train", "test")).select((F.col(part) == "train").cast("int").alias("train"), "features")
    return cells.mapInArrow(count, "global_idx int, value float, train long, test long").groupBy("global_idx", "value").agg(
        F.sum("train").alias("train"), F.sum("test").alias("test"))


def drift(vectors: DataFrame, spark: SparkSession, version: int = 2, part: str = "subset") -> DataFrame:
    """Kolmogorov-Smirnov distance of every column between the parts ``train`` and ``test``; missing values are left out."""
    return drift_of_counts(value_counts(vectors, part), spark, version)


def drift_of_counts(counts: DataFrame, spark: SparkSession, version: int = 2) -> DataFrame:
    """The distances from :func:`value_counts`, which is read more than once: pass a stored table if it is large.

    Running shares are taken per quantile bucket and offset by the buckets before, so no task
    holds a whole column.
    """
    placed = with_quantile_bucket(counts, "global_idx", "value", DRIFT_BUCKET_BITS)
    sums = placed.groupBy("global_idx", "_b").agg(F.sum("train").alias("_train"), F.sum("test").alias("_test"))
    column = Window.partitionBy("global_idx")
    earlier = column.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("global_idx", "_b", *(F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in ("train", "test")),
                          *(F.sum(f"_{c}").over(column).alias(f"n_{c}") for c in ("train", "test")))
    within = Window.partitionBy("global_idx", "_b").orderBy("value")
    shares = [(F.sum(c).over(within) + F.col(f"_{c}")) for c in ("train", "test")]
    running = placed.join(offsets, ["global_idx", "_b"]).select(
        "global_idx", "n_train", "n_test", F.try_divide(shares[0], F.col("n_train")).alias("a"), F.try_divide(shares[1], F.col("n_test")).alias("b"))
    found = running.groupBy("global_idx").agg(F.max("n_train").alias("n_train"), F.max("n_test").alias("n_test"), F.max(F.abs(F.col("a") - F.col("b"))).alias("ks"))
    return layout.catalog(spark, version).join(found, "global_idx", "left").select(
        "global_idx", "grp", "local_idx", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_train", "n_test")), "ks")
