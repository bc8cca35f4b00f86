"""Jobs over the record corpus: metadata, sampling, splits, profiling and feature cleaning.

Every job reads ``pe_records`` and keeps one row per ``sha256``.  Vectors come
from :func:`featurelake.plans.vectors.record_vectors`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake import layout
from featurelake.operators import cleaning, pca, profiling, tables
from featurelake.plans.vectors import record_vectors, records
from featurelake.session import new_work_dir
from featurelake.sources import stores

# Reference SQL (DuckDB) over a view ``pe_records``: one metadata row per record.
CORPUS_METADATA_SQL = """
SELECT sha256, coalesce(any_value(label), -1)::INT AS label,
       coalesce(any_value(appeared), '') AS appeared, coalesce(any_value(avclass), '') AS avclass,
       any_value(subset) AS subset
FROM pe_records GROUP BY sha256
"""

# Reference SQL (DuckDB): label counts with a total row.
CLASS_DISTRIBUTION_SQL = """
WITH m AS (SELECT sha256, coalesce(any_value(label), -1) AS label FROM pe_records GROUP BY sha256),
c AS (SELECT label, count(*) AS n FROM m GROUP BY label),
t AS (SELECT sum(n) AS total FROM c)
SELECT label::INT AS label,
       CASE label WHEN -1 THEN 'Unknown' WHEN 0 THEN 'Benign' WHEN 1 THEN 'Malware'
            ELSE 'Label ' || label END AS name,
       n::BIGINT AS n, 100.0 * n / total AS pct FROM c, t
UNION ALL SELECT NULL, 'Total', total::BIGINT, 100.0 FROM t
"""

# Reference SQL (DuckDB): benign/malicious ratio and its severity.
CLASS_IMBALANCE_SQL = """
WITH m AS (SELECT sha256, any_value(label) AS label FROM pe_records GROUP BY sha256),
c AS (SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM m)
SELECT n0::BIGINT AS n0, n1::BIGINT AS n1,
       CASE WHEN n0 > 0 AND n1 > 0 THEN greatest(n0, n1)::DOUBLE / least(n0, n1) END AS ratio,
       CASE WHEN n0 = 0 OR n1 = 0 THEN NULL
            WHEN greatest(n0, n1)::DOUBLE / least(n0, n1) > 3 THEN 'severe'
            WHEN greatest(n0, n1)::DOUBLE / least(n0, n1) > 1.5 THEN 'mild' ELSE 'balanced' END AS level
FROM c
"""

# Reference SQL (DuckDB): counts per month and label, zero-filled.
LABELS_BY_MONTH_SQL = """
WITH m AS (SELECT sha256, coalesce(any_value(label), -1) AS label,
                  coalesce(any_value(appeared), '') AS appeared FROM pe_records GROUP BY sha256)
SELECT appeared, count(*) FILTER (WHERE label = -1)::BIGINT AS n_unlabelled,
       count(*) FILTER (WHERE label = 0)::BIGINT AS n_benign,
       count(*) FILTER (WHERE label = 1)::BIGINT AS n_malicious
FROM m GROUP BY appeared
"""

# Reference SQL (DuckDB): class-balancing weights.
BALANCED_WEIGHTS_SQL = """
WITH m AS (SELECT sha256, any_value(label) AS label FROM pe_records GROUP BY sha256 HAVING label IN (0, 1)),
c AS (SELECT label, count(*) AS nc FROM m GROUP BY label),
t AS (SELECT sum(nc) AS n FROM c)
SELECT m.sha256, m.label::INT AS label, t.n / (2 * c.nc) AS weight FROM m JOIN c USING (label), t
"""

LOW_VARIANCE_LEVEL = 0.01


def metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.project_metadata(records(spark, data_dir))


def corpus_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """One metadata row per record: label (-1 when absent), month, family, subset."""
    return metadata(spark, data_dir)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of records per label, plus a total row."""
    return profiling.class_distribution(metadata(spark, data_dir))


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Larger over smaller of the benign and malicious counts, with its severity."""
    return profiling.class_imbalance(metadata(spark, data_dir))


def labels_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per appearance month and label."""
    return profiling.labels_by_period(metadata(spark, data_dir))


def sample_records(spark: SparkSession, data_dir: str, n: int = 50000, seed: int = 42) -> DataFrame:
    """A repeatable random sample of ``min(n, records)`` records."""
    return tables.sample_n(metadata(spark, data_dir).select("sha256", "label"), n, seed)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.labelled_only(metadata(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """Exact 80/20 train/test split of labelled records within each class."""
    split = tables.stratified_split(labelled(spark, data_dir).select("sha256", "label"), ratio, seed)
    return split.select("sha256", "label", "split")


def time_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Expanding-window time folds over labelled training records."""
    train = tables.labelled_only(records(spark, data_dir)).where(F.col("subset") == "train")
    return tables.time_folds(train.select("sha256", "appeared"), "appeared", "sha256", k)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balancing weight of every labelled record."""
    weighted = tables.balanced_weights(labelled(spark, data_dir).select("sha256", "label"))
    return weighted.select("sha256", "label", "weight")


def group_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width, share and running share of each feature group."""
    return profiling.group_dimensions(record_vectors(spark, data_dir))


def group_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero, missing and other shares of each group over all records."""
    return profiling.group_sparsity(record_vectors(spark, data_dir))


def feature_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of every feature column over all records."""
    return profiling.feature_variance(record_vectors(spark, data_dir), spark)


def variance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group summary of column variances."""
    return profiling.variance_bands(feature_variance(spark, data_dir))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-split histograms of one representative column of each of the first six groups."""
    return profiling.class_histograms(record_vectors(spark, data_dir), spark)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among the leading columns of three small groups."""
    store = stores.table_store(new_work_dir(spark, "feature_correlations"))
    store.write("vectors", record_vectors(spark, data_dir).select("features"))
    return profiling.feature_correlations(store.read(spark, "vectors"))


def top_groups(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Top groups by width, zero share, low-variance count and mean variance."""
    vecs = record_vectors(spark, data_dir).cache()
    dims = profiling.group_dimensions(vecs).select("grp", F.lit("width").alias("measure"),
                                                   F.col("width").cast("double").alias("value"))
    sparse = profiling.group_sparsity(vecs).select("grp", F.lit("zero_pct").alias("measure"),
                                                   F.col("zero_pct").alias("value"))
    bands = profiling.variance_bands(profiling.feature_variance(vecs, spark))
    low = bands.select("grp", F.lit("n_low").alias("measure"), F.col("n_low").cast("double").alias("value"))
    mean = bands.select("grp", F.lit("mean_var").alias("measure"), F.col("mean_var").alias("value"))
    allm = dims.unionByName(sparse).unionByName(low).unionByName(mean)
    w = Window.partitionBy("measure").orderBy(F.desc("value"), F.asc("grp"))
    top = (allm.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
           .select("measure", "rank", "grp", "value"))
    try:
        # At most k rows for each of the four measures.
        rows = top.collect()
    finally:
        vecs.unpersist()
    return spark.createDataFrame(rows, top.schema)


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus summary as ``(metric, value)`` rows."""
    vecs = record_vectors(spark, data_dir).cache()
    width = layout.total_width()
    counts = vecs.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("label") == -1).alias("u"),
                      F.count_if(F.col("label") == 0).alias("b"),
                      F.count_if(F.col("label") == 1).alias("m"))
    low = profiling.feature_variance(vecs, spark).agg(
        F.count_if(F.col("variance") < LOW_VARIANCE_LEVEL).alias("low"))
    zero = profiling.group_sparsity(vecs).agg(F.avg("zero_pct").alias("zero"))
    row = counts.first()
    n = row["n"]
    values = [("n_samples", float(n)), ("n_features", float(width)),
              ("samples_per_feature", n / width), ("n_groups", float(len(layout.groups()))),
              ("n_unlabelled", float(row["u"])), ("n_benign", float(row["b"])),
              ("n_malicious", float(row["m"])), ("n_low_variance", float(low.first()["low"])),
              ("mean_zero_pct", float(zero.first()["zero"] or 0.0))]
    vecs.unpersist()
    return spark.createDataFrame(values, "metric string, value double")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-table summary of the corpus, also written as a table."""
    out = summary_metrics(spark, data_dir)
    stores.table_store(new_work_dir(spark, "dataset_summary")).write("summary", out)
    return out


def dataset_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality findings that fire: imbalance, width, low variance, sparsity, too few samples."""
    summary = {r["metric"]: r["value"] for r in summary_metrics(spark, data_dir).collect()}
    ratio = class_imbalance(spark, data_dir).first()["ratio"]
    n, d = summary["n_samples"], summary["n_features"]
    rules = [
        ("imbalance", ratio, ratio is not None and ratio > 2, "warning"),
        ("wide", d, d > 1000, "warning"),
        ("low_variance", summary["n_low_variance"], summary["n_low_variance"] > 50, "warning"),
        ("sparse_50", summary["mean_zero_pct"], summary["mean_zero_pct"] > 50, "warning"),
        ("sparse_70", summary["mean_zero_pct"], summary["mean_zero_pct"] > 70, "warning"),
        ("sparse_80", summary["mean_zero_pct"], summary["mean_zero_pct"] > 80, "severe"),
        ("few_samples_10x", 10 * d - n, n < 10 * d, "severe"),
        ("few_samples_50x", 50 * d - n, n < 50 * d, "warning"),
    ]
    fired = [(name, float(v), level) for name, v, hit, level in rules if hit]
    return spark.createDataFrame(fired, "rule string, value double, level string")


def sample_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero count and sparsity of every record per group and overall."""
    return profiling.sample_sparsity(record_vectors(spark, data_dir))


def sample_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics across each record's feature vector."""
    return profiling.sample_value_stats(record_vectors(spark, data_dir))


def labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_vectors(spark, data_dir).where(F.col("label").isin(0, 1))


def constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns constant over the labelled records."""
    return cleaning.constant_features(cleaning.labelled_stats(labelled_vectors(spark, data_dir), spark))


def low_variance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance of each non-constant labelled column outside the byte groups."""
    return cleaning.low_variance_features(cleaning.labelled_stats(labelled_vectors(spark, data_dir), spark))


def top_export_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten surviving export columns with the largest sums."""
    return cleaning.top_sum_columns(cleaning.labelled_stats(labelled_vectors(spark, data_dir), spark))


def correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header, section and directory columns dropped for correlation above 0.95."""
    vecs = labelled_vectors(spark, data_dir).cache()
    stats = cleaning.labelled_stats(vecs, spark).cache()
    try:
        # At most one row per feature column, so the result is small and bounded.
        dropped = cleaning.correlated_features(vecs, stats)
        rows = dropped.collect()
        schema = dropped.schema
    finally:
        stats.unpersist()
        vecs.unpersist()
    return spark.createDataFrame(rows, schema)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the test subset has drifted away from the training subset, column by column."""
    store = stores.table_store(new_work_dir(spark, "feature_drift"))
    store.write("value_counts", profiling.value_counts(record_vectors(spark, data_dir)))
    return profiling.drift_of_counts(store.read(spark, "value_counts"), spark)


def write_clean_groups(spark: SparkSession, data_dir: str) -> str:
    """Fit the cleaning plan on labelled records; write it, its selector and the cleaned groups.  Returns their folder."""
    out_dir = new_work_dir(spark, "clean_feature_groups")
    store = stores.table_store(out_dir)
    store.write("vectors", labelled_vectors(spark, data_dir))
    vecs = store.read(spark, "vectors")
    store.write("plan", cleaning.cleaning_plan(vecs, spark))
    plan = store.read(spark, "plan")
    selector = cleaning.selector_from_plan(plan)
    selector.write().save(f"{out_dir}/selector")
    kept = {r["group"]: r["count"] for r in plan.groupBy("group").count().collect()}
    stores.group_store(out_dir).write(selector.transform(vecs), [(g.name, kept.get(g.name, 0)) for g in layout.groups()], "clean")
    return out_dir


def clean_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns that cleaning keeps, in vector order; the cleaned groups and metadata are written."""
    return stores.table_store(write_clean_groups(spark, data_dir)).read(spark, "plan")


def load_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and cleaned features of every labelled record, put together from the stored groups."""
    return stores.group_store(write_clean_groups(spark, data_dir)).read(spark)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors standardised with statistics of the training subset."""
    vecs = record_vectors(spark, data_dir)
    train = vecs.where(F.col("subset") == "train")
    return cleaning.standardize(train, vecs).select("sha256", "subset", "features")


def pca_sample(spark: SparkSession, data_dir: str, n: int = 50000, seed: int = 42) -> DataFrame:
    """The profiling sample's vectors, missing values filled and columns standardised over the sample."""
    sample = sample_records(spark, data_dir, n, seed).select("sha256")
    vecs = tables.restrict_to(record_vectors(spark, data_dir), sample).select("sha256", "label", "features").cache()
    return pca.prepare(vecs).cache()


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection of the sample on its leading principal components."""
    prepared = pca_sample(spark, data_dir)
    return pca.project(prepared, pca.fit(prepared), ["sha256", "label"])


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained and cumulative variance per component; the 80/90/95 % levels are written as a table."""
    fitted = pca.fit(pca_sample(spark, data_dir))
    store = stores.table_store(new_work_dir(spark, "pca_explained_variance"))
    store.write("levels", pca.levels(fitted, spark))
    return pca.explained(fitted, spark)
