"""Feature selection and scaling: fit a per-group cleaning plan and apply it as one projection.

Fitting needs per-column statistics (one aggregation) and, for the header,
section and data-directory groups, pairwise correlations (per-partition Gram
sums).  Only per-column results reach the driver.  The fitted plan is a list of
kept column indices; applying it is a single array projection, and it is saved
as an ML transformer so it travels inside a saved ``PipelineModel``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake import layout
from featurelake.operators import profiling

VARIANCE_THRESHOLD = 0.005
CORRELATION_THRESHOLD = 0.95
TOP_EXPORTS = 10
CORRELATION_GROUPS = ("header", "section", "datadirectories")
BINARIZE_GROUPS = ("imports",)
TOP_K_GROUPS = ("exports",)


def labelled_stats(vectors: DataFrame, spark: SparkSession, version: int = 2) -> DataFrame:
    """Column statistics over labelled rows (label 0 or 1), with the catalog attached."""
    labelled = vectors.where(F.col("label").isin(0, 1))
    return profiling.with_catalog(profiling.column_stats(labelled), spark, version)


def _is_constant():
    return (F.col("n") == 0) | (F.col("min") == F.col("max"))


def constant_features(stats: DataFrame) -> DataFrame:
    """Columns with a single non-null value (or none) over the rows the statistics cover."""
    return stats.where(_is_constant()).select("grp", F.col("local_idx").cast("int"), "global_idx")


def low_variance_features(stats: DataFrame, threshold: float = VARIANCE_THRESHOLD) -> DataFrame:
    """Population variance of non-constant columns outside the byte groups, and whether it passes."""
    return (stats.where(~_is_constant() & ~F.col("grp").isin(*layout.VARIANCE_EXEMPT))
            .select("grp", "global_idx", F.col("var_pop").alias("variance"),
                    (F.col("var_pop") > threshold).alias("kept")))


def top_sum_columns(stats: DataFrame, group: str = "exports", k: int = TOP_EXPORTS,
                    threshold: float = VARIANCE_THRESHOLD) -> DataFrame:
    """The ``k`` surviving columns of ``group`` with the largest signed sums (all if at most ``k``)."""
    cand = stats.where((F.col("grp") == group) & ~_is_constant() & (F.col("var_pop") > threshold))
    ranked = cand.select("global_idx", F.col("sum").alias("total"),
                         F.row_number().over(_rank_window()).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k).select("rank", "global_idx", "total")


def _rank_window() -> Window:
    return Window.orderBy(F.desc("sum"), F.asc("global_idx"))


def correlated_features(vectors: DataFrame, stats: DataFrame,
                        groups: Sequence[str] = CORRELATION_GROUPS,
                        threshold: float = CORRELATION_THRESHOLD,
                        variance_threshold: float = VARIANCE_THRESHOLD) -> DataFrame:
    """Columns dropped because an earlier candidate of their group has ``|r| > threshold``.

    Candidates are the columns of ``groups`` that pass the variance filter.  A
    column is dropped even when its partner is itself dropped; ``partner_idx`` is
    the lowest such partner.
    """
    labelled = vectors.where(F.col("label").isin(0, 1))
    cand_rows = (stats.where(F.col("grp").isin(*groups) & ~_is_constant()
                             & (F.col("var_pop") > variance_threshold))
                 .select("grp", "global_idx", "mean").orderBy("global_idx").collect())
    spark = vectors.sparkSession
    out = spark.createDataFrame([], "grp string, global_idx int, partner_idx int")
    for grp in groups:
        rows = [r for r in cand_rows if r["grp"] == grp]
        if len(rows) < 2:
            continue
        idx = [int(r["global_idx"]) for r in rows]
        shift = [float(r["mean"]) for r in rows]
        picked = ", ".join(f"get(features, {i})" for i in idx)
        sub = labelled.selectExpr(f"array({picked}) as x")
        pairs = profiling.pearson(profiling.pairwise_moments(sub, "x", len(idx), shift))
        lookup = F.lit(idx).cast("array<int>")
        hits = (pairs.where(F.abs(F.col("r")) > threshold)
                .select(F.get(lookup, F.col("i")).alias("partner_idx"),
                        F.get(lookup, F.col("j")).alias("global_idx")))
        dropped = hits.groupBy("global_idx").agg(F.min("partner_idx").alias("partner_idx"))
        out = out.unionByName(dropped.select(F.lit(grp).alias("grp"), F.col("global_idx").cast("int"),
                                             F.col("partner_idx").cast("int")))
    return out


def cleaning_plan(vectors: DataFrame, spark: SparkSession, version: int = 2,
                  variance_threshold: float = VARIANCE_THRESHOLD,
                  correlation_threshold: float = CORRELATION_THRESHOLD,
                  top_k: int = TOP_EXPORTS) -> DataFrame:
    """Fit the cleaning plan on the labelled rows of ``vectors``.

    Per group: drop constant columns; outside the byte groups keep population
    variance above the threshold; then header, section and data directories drop
    correlated columns, and exports keep the ``top_k`` largest sums when more
    remain.  Returns ``(group, local_idx, global_idx, position)`` in vector order;
    a group may end up empty.
    """
    stats = labelled_stats(vectors, spark, version).cache()
    non_constant = stats.where(~_is_constant())
    kept = non_constant.where(F.col("grp").isin(*layout.VARIANCE_EXEMPT)
                              | (F.col("var_pop") > variance_threshold))
    dropped = correlated_features(vectors, stats, threshold=correlation_threshold,
                                  variance_threshold=variance_threshold)
    kept = kept.join(dropped.select("global_idx"), "global_idx", "left_anti")
    n_exports = kept.where(F.col("grp").isin(*TOP_K_GROUPS)).count()
    if n_exports > top_k:
        top = top_sum_columns(stats, TOP_K_GROUPS[0], top_k, variance_threshold).select("global_idx")
        kept = kept.where(~F.col("grp").isin(*TOP_K_GROUPS)).unionByName(
            kept.join(top, "global_idx", "left_semi"))
    rows = kept.select("grp", "local_idx", "global_idx").orderBy("global_idx").collect()
    stats.unpersist()
    plan = [(r["grp"], int(r["local_idx"]), int(r["global_idx"]), pos) for pos, r in enumerate(rows)]
    return spark.createDataFrame(plan, "group string, local_idx int, global_idx int, position int")


class FeatureSelector(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Applies a fitted cleaning plan: keeps listed columns and binarises chosen ranges.

    The output is an ``array<float>`` column, or an ML vector when ``asVector``.
    ``width`` is the expected input width; rows of another width are rejected.
    """

    indices = Param(Params._dummy(), "indices", "kept global column indices, in output order",
                    typeConverter=TypeConverters.toListInt)
    binarize = Param(Params._dummy(), "binarize", "flat [start, end) index pairs to binarise",
                     typeConverter=TypeConverters.toListInt)
    width = Param(Params._dummy(), "width", "expected input vector width",
                  typeConverter=TypeConverters.toInt)
    asVector = Param(Params._dummy(), "asVector", "emit an ML vector", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol="features", outputCol="clean", indices=None, binarize=None,
                 width=2381, asVector=False):
        super().__init__()
        self._setDefault(indices=[], binarize=[], width=2381, asVector=False)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        idx = self.getOrDefault(self.indices)
        bins = self.getOrDefault(self.binarize)
        width = self.getOrDefault(self.width)
        src = F.col(self.getInputCol())
        checked = F.when(F.size(src) == width, src).otherwise(
            F.raise_error(F.concat(F.lit(f"feature vector width differs from {width}: "),
                                   F.size(src).cast("string"))))
        base = df.withColumn("_src", checked)
        picked = F.transform(F.lit(idx).cast("array<int>") if idx else F.array().cast("array<int>"),
                             lambda k: F.when(
                                 F.lit(False) if not bins else _in_ranges(k, bins),
                                 (F.get(F.col("_src"), k) > 0).cast("float"))
                             .otherwise(F.get(F.col("_src"), k)))
        out = base.withColumn(self.getOutputCol(), picked).drop("_src")
        if self.getOrDefault(self.asVector):
            out = out.withColumn(self.getOutputCol(), array_to_vector(
                F.transform(self.getOutputCol(), lambda x: F.coalesce(x.cast("double"), F.lit(0.0)))))
        return out


def _in_ranges(k, bins: Sequence[int]):
    cond = F.lit(False)
    for start, end in zip(bins[0::2], bins[1::2]):
        cond = cond | ((k >= start) & (k < end))
    return cond


def selector_from_plan(plan: DataFrame, version: int = 2, input_col: str = "features",
                       output_col: str = "clean", as_vector: bool = False) -> FeatureSelector:
    """Build the transformer from a fitted plan (a small table, at most 2,381 rows)."""
    idx = [int(r["global_idx"]) for r in plan.orderBy("position").collect()]
    bins = []
    for g in layout.groups(version):
        if g.name in BINARIZE_GROUPS:
            bins += [g.offset, g.offset + g.width]
    return FeatureSelector(inputCol=input_col, outputCol=output_col, indices=idx, binarize=bins,
                           width=layout.total_width(version), asVector=as_vector)


class Standardizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """``(x - mean) / std`` per column with fitted means and deviations; NULL stays NULL.

    Columns with zero deviation carry a scale of 1, so they are only centred.
    With ``asVector`` the output is an ML vector with NULL read as 0.
    """

    means = Param(Params._dummy(), "means", "column means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "column scales", typeConverter=TypeConverters.toListFloat)
    asVector = Param(Params._dummy(), "asVector", "emit an ML vector", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol="features", outputCol="features", means=None, stds=None, asVector=False):
        super().__init__()
        self._setDefault(means=[], stds=[], asVector=False)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        means = self.getOrDefault(self.means)
        stds = self.getOrDefault(self.stds)
        scaled = F.zip_with(
            F.zip_with(F.col(self.getInputCol()), F.lit(means), lambda x, m: x.cast("double") - m),
            F.lit(stds), lambda d, sd: d / sd)
        if self.getOrDefault(self.asVector):
            scaled = array_to_vector(F.transform(scaled, lambda x: F.coalesce(x, F.lit(0.0))))
        return df.withColumn(self.getOutputCol(), scaled)


def fit_standardizer(train: DataFrame, col: str = "features", out: str | None = None,
                     as_vector: bool = False) -> Standardizer:
    """Fit per-column means and population deviations on ``train`` (one value per column to the driver).

    A column is constant if its least value is its largest; its computed deviation may not be exactly 0.
    """
    stats = profiling.column_stats(train, col).select("global_idx", "mean", "var_pop", "min", "max").collect()
    width = max((int(r["global_idx"]) for r in stats), default=-1) + 1
    means = [0.0] * width
    stds = [1.0] * width
    for r in stats:
        i = int(r["global_idx"])
        means[i] = float(r["mean"]) if r["mean"] is not None else 0.0
        if r["var_pop"] and r["min"] < r["max"]:
            stds[i] = float(r["var_pop"]) ** 0.5
    return Standardizer(inputCol=col, outputCol=out or col, means=means, stds=stds, asVector=as_vector)


def standardize(train: DataFrame, others: DataFrame | None = None, col: str = "features",
                out: str = "features") -> DataFrame:
    """Standardise ``others`` (or ``train``) with statistics fitted on ``train``."""
    return fit_standardizer(train, col, out).transform(train if others is None else others)
