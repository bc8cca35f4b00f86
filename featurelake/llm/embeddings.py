"""Near-duplicate embeddings: cross-polytope hashing after fast Hadamard rotations.

A vector is rotated pseudorandomly, and its hash is the axis that lies nearest.  Two such
hashes make a bucket number; each of ``TABLES`` tables also probes the bucket next to it,
with the less certain axis replaced by its runner-up.  Vectors that meet in a bucket are
compared by cosine.  A bucket of any size is compared in blocks of ``BLOCK`` vectors, and a
block returns one row per linked vector, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.tables import components, stored

TABLES = 8
PROBES = 2
BLOCK = 2000
LEAST_COSINE = 0.93


def _rotated(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Three rounds of random signs and a Walsh-Hadamard transform; the width is a power of two."""
    n, width = x.shape
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = x.reshape(n, -1, 2, half)
            x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], 2).reshape(n, width)
            half *= 2
        x /= np.sqrt(width)
    return x


def bucket_codes(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """``(vectors, tables * PROBES)`` bucket numbers; numbers of different tables differ."""
    n, dims = vectors.shape
    width = max(2, 1 << (dims - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :dims] = vectors
    codes = np.empty((n, tables, PROBES), np.int64)
    for table in range(tables):
        axes, doubt = [], []
        for part in (0, 1):
            y = _rotated(padded, np.random.default_rng((table, part, width)))
            nearest = np.argpartition(-np.abs(y), 1, axis=1)[:, :2]
            size = np.take_along_axis(y, nearest, 1)
            order = np.argsort(-np.abs(size), axis=1, kind="stable")
            nearest, size = np.take_along_axis(nearest, order, 1), np.take_along_axis(size, order, 1)
            axes.append(2 * nearest + (size < 0))
            doubt.append(np.abs(size[:, 0]) - np.abs(size[:, 1]))
        (a, b), base = axes, 2 * width
        codes[:, table, 0] = a[:, 0] * base + b[:, 0]
        codes[:, table, 1] = np.where(doubt[0] < doubt[1], a[:, 1] * base + b[:, 0], a[:, 0] * base + b[:, 1])
        codes[:, table] += table * base * base
    return codes.reshape(n, -1)


def _codes(vectors: pd.Series) -> pd.Series:
    found: list = [None] * len(vectors)
    sizes = vectors.map(len)
    for size in sizes.unique():
        at = np.flatnonzero(sizes == size)
        for k, codes in zip(at, bucket_codes(np.stack(vectors.iloc[at].to_list()).astype("f8"))):
            found[k] = codes
    return pd.Series(found)


def _links_in(vectors: np.ndarray, codes: np.ndarray, code: int, left: np.ndarray,
              right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows ``left`` and ``right``: how many each row has, and the first row it reaches.

    Vectors that meet in several buckets are counted in that with the smallest number only.
    """
    similar = vectors[left] @ vectors[right].T >= LEAST_COSINE
    a, b = (x[k] for x, k in zip((left, right), np.nonzero(similar)))
    if left is right:
        a, b = a[a < b], b[a < b]
    first = np.full(len(a), np.iinfo(np.int64).max)
    for k in range(codes.shape[1]):
        for other in range(k - k % PROBES, k - k % PROBES + PROBES):
            same = codes[a, k] == codes[b, other]
            first[same] = np.minimum(first[same], codes[a, k][same])
    counted = first == code
    n = np.bincount(a[counted], minlength=len(vectors)) + np.bincount(b[counted], minlength=len(vectors))
    reach = np.arange(len(vectors))
    while len(a):
        low = np.minimum(reach[a], reach[b])
        if (reach[a] == low).all() and (reach[b] == low).all():
            break
        np.minimum.at(reach, a, low)
        np.minimum.at(reach, b, low)
    return n, reach


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``task``, the vectors of one comparison, become ``row, links, reached``."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        task = rows["task"].to_numpy()
        ids, block, code = (rows[c].to_numpy() for c in ("row", "block", "code"))
        found = []
        starts = np.flatnonzero(np.r_[True, task[1:] != task[:-1]])
        for first, end in zip(starts, np.r_[starts[1:], len(task)]):
            if end - first < 2:
                continue
            part = rows.slice(first, end - first)
            x = np.array(part["vector"].to_pylist(), "f8")
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            blocks = np.unique(block[first:end])
            left = np.flatnonzero(block[first:end] == blocks[0])
            right = left if part["alone"][0].as_py() else np.flatnonzero(block[first:end] != blocks[0])
            n, reach = _links_in(x, np.array(part["codes"].to_pylist()), code[first], left, right)
            own = ids[first:end]
            linked = np.flatnonzero((n > 0) | (reach != np.arange(len(n))))
            found.append((own[linked], n[linked], own[reach[linked]]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, "i8")] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "links", "reached"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        task = rows["task"].to_numpy()
        last = int(np.searchsorted(task, task[-1])) if len(task) else 0
        if last:
            yield compare(rows.slice(0, last))
        held = rows.slice(last)
    if held:
        yield compare(held)


def near_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for ``vec_id, embedding, label``.

    Vectors link if their labels are equal and their cosine is at least ``LEAST_COSINE``.
    Null and zero vectors, those with null or non-finite components, and those without a
    label link with nothing.  So do vectors of different length.  Repeated rows are vectors
    of their own and link with each other.  An empty table gives no rows.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string").alias("label"),
                                 F.col("embedding").cast("array<double>").alias("vector"),
                                 F.monotonically_increasing_id().alias("row")), "vectors")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull())
    hashed = stored(usable.withColumn("codes", F.pandas_udf(_codes, "array<long>")("vector")), "hashed_vectors")

    meeting = ["label", "dims", "code"]
    entries = hashed.select("row", "label", F.size("vector").alias("dims"), F.explode(F.array_distinct("codes")).alias("code"))
    crowded = (entries.groupBy(*meeting).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
               .withColumn("blocks", F.ceil(F.col("n") / BLOCK)).drop("n"))
    shared = (entries.join(crowded, meeting)
              .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("row", "code", "block", (F.col("block") == F.col("other")).alias("alone"),
                      F.xxhash64(*meeting, F.least("block", "other"), F.greatest("block", "other")).alias("task")))
    found = stored(shared.join(hashed.select("row", "vector", "codes"), "row").repartition("task")
                   .sortWithinPartitions("task").mapInArrow(_compared, "row long, links long, reached long"),
                   "vector_links")
    groups = components(found.select(F.col("row").alias("a"), F.col("reached").alias("b")))
    rooted = (rows.select("row", "vec_id")
              .join(found.groupBy("row").agg(F.sum("links").alias("links")), "row", "left")
              .join(groups.withColumnRenamed("node", "row"), "row", "left")
              .withColumn("root", F.coalesce("root", "row")))
    least = rooted.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return rooted.join(least, "root").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
