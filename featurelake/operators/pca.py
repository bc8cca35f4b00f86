"""Principal components of a record sample: fill, standardise, project.

The columns are standardised first, so their covariance is their correlation
matrix (up to a constant factor).  MLlib aggregates that matrix on the
executors; the one ``width x width`` matrix, bounded by the layout, is
decomposed on the driver with LAPACK.  Signs are fixed so that each
component's largest loading is positive.  Projection is a per-partition
matrix product over Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.functions.batches import in_slices
from featurelake.operators import cleaning, tables

MAX_COMPONENTS = 50
LEVELS = (0.8, 0.9, 0.95)


@dataclass
class PcaFit:
    components: np.ndarray      # width x k, sign-fixed
    ratios: list[float]
    width: int


def prepare(vectors: DataFrame, col: str = "features") -> DataFrame:
    """Fill missing values with 0 and standardise over the rows given (population deviation)."""
    filled = vectors.withColumn(col, tables.fill_missing(col))
    return cleaning.standardize(filled, filled, col, col)


def fit(prepared: DataFrame, k: int | None = None, col: str = "features") -> PcaFit:
    """Fit ``min(MAX_COMPONENTS, width)`` components (or ``k``) on prepared vectors.

    Constant columns have no correlation; they carry no variance and are given
    zero rows and columns.  Eigenvalue ties keep the order of the decomposition.
    """
    width = prepared.select(F.size(col)).first()[0]
    n = min(k or MAX_COMPONENTS, width)
    data = prepared.select(array_to_vector(col).alias("_x")).cache()
    corr = np.nan_to_num(Correlation.corr(data, "_x").head()[0].toArray(), nan=0.0)
    # The correlation of a constant column is undefined; it carries no variance.
    variance = data.select(Summarizer.variance(F.col("_x")).alias("v")).head()["v"].toArray()
    data.unpersist()
    constant = variance <= 0
    corr[constant, :] = 0.0
    corr[:, constant] = 0.0
    values, vectors = np.linalg.eigh(corr)
    order = np.argsort(-values, kind="stable")[:n]
    comps = vectors[:, order]
    for j in range(n):
        size = np.abs(comps[:, j])  # of loadings that are largest but for rounding, the first decides the sign
        if comps[int(np.argmax(size >= size.max() - 1e-9)), j] < 0:
            comps[:, j] = -comps[:, j]
    total = float(np.trace(corr))
    ratios = [float(v) / total if total > 0 else 0.0 for v in values[order]]
    return PcaFit(comps, ratios, width)


def project(prepared: DataFrame, pca: PcaFit, keep: list[str], col: str = "features") -> DataFrame:
    """``keep`` columns plus ``pcs``: each row's projection on the fitted components."""
    comps = pca.components
    width, k = comps.shape
    schema = T.StructType([*(prepared.schema[c] for c in keep),
                           T.StructField("pcs", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in in_slices(batches):
            arr = batch.column(col)
            flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            x = np.nan_to_num(flat.reshape(len(arr), width))
            p = (x @ comps).reshape(-1)
            offsets = np.arange(0, len(arr) * k + 1, k, dtype=np.int32)
            pcs = pa.ListArray.from_arrays(pa.array(offsets), pa.array(p))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [pcs],
                                             names=[*keep, "pcs"])

    return prepared.select(*keep, col).mapInArrow(run, schema)


def explained(pca: PcaFit, spark) -> DataFrame:
    """``(component, ratio, cumulative)`` for every fitted component."""
    cum = np.cumsum(pca.ratios)
    rows = [(i + 1, r, float(c)) for i, (r, c) in enumerate(zip(pca.ratios, cum))]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def levels(pca: PcaFit, spark, levels_: tuple[float, ...] = LEVELS) -> DataFrame:
    """Least number of components reaching each cumulative level, and the width it saves."""
    cum = np.cumsum(pca.ratios)
    rows = []
    for level in levels_:
        hit = np.nonzero(cum >= level - 1e-12)[0]
        k = int(hit[0]) + 1 if len(hit) else None
        rows.append((float(level), k, pca.width - k if k is not None else None))
    return spark.createDataFrame(rows, "level double, components int, saved int")
