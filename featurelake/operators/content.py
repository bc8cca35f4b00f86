"""Byte-level features of whole files: digest, byte histogram, entropy histogram, strings, markers.

Input is a table of samples ``(sample_id, content binary, ...)``.  Content is
decoded as ISO-8859-1, which maps every byte to exactly one character, so string
functions and regular expressions see the raw bytes.

The byte histogram, the entropy histogram and the string statistics are
per-file NumPy counts in Arrow batches: maps over files with no shuffle, since
Spark SQL has no byte-count or run-length function.  The Python loop runs once
per file; all work on a file's bytes is vectorised.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 1024          # entropy step; also the unit bytes are exploded in
WINDOW = 2048         # entropy window
MIN_STRING = 5        # shortest printable run counted as a string

# Marker patterns counted over the whole content: paths and URLs ignoring case,
# registry roots and MZ headers respecting case.
MARKERS = {
    "paths": r"(?i)c:\\",
    "urls": r"(?i)https?://",
    "registry": r"HKEY_",
    "mz": r"MZ",
}


def latin1(col: str = "content") -> Column:
    return F.decode(F.col(col), "ISO-8859-1")


def content_digest(samples: DataFrame, key: str = "sample_id") -> DataFrame:
    """Lower-case hex SHA-256 and byte length of each file."""
    return samples.select(key, F.sha2(F.col("content"), 256).alias("sha256"),
                          F.octet_length("content").cast("long").alias("size"))


def _histogram_kernel(kind: str):
    """Per-file NumPy kernel over ``(key, content)`` Arrow batches: one 256-count array per file.

    ``kind`` is ``bytes`` (count of each byte value) or ``entropy`` (joint
    histogram of window entropy bin and high nibble).  A file is one row, so the
    Python loop runs once per file; all work on its bytes is vectorised.
    """
    def byte_counts(raw: np.ndarray) -> np.ndarray:
        return np.bincount(raw, minlength=256)

    def entropy_counts(raw: np.ndarray) -> np.ndarray:
        cells = np.zeros(256, dtype=np.int64)
        n = len(raw)
        if n == 0:
            return cells
        nibble = (raw >> 4).astype(np.int64)
        if n < WINDOW:
            windows = np.bincount(nibble, minlength=16).reshape(1, 16)
        else:
            n_windows = (n - WINDOW) // BLOCK + 1
            used = (n_windows + 1) * BLOCK
            blocks = np.bincount(np.arange(used) // BLOCK * 16 + nibble[:used],
                                 minlength=(n_windows + 1) * 16).reshape(n_windows + 1, 16)
            windows = blocks[:-1] + blocks[1:]
        p = windows / float(WINDOW)
        with np.errstate(divide="ignore", invalid="ignore"):
            h = -np.where(windows > 0, p * np.log2(p), 0.0).sum(axis=1)
        rows = np.minimum(15, np.floor(h * 4)).astype(np.int64)
        flat = (rows[:, None] * 16 + np.arange(16)[None, :]).ravel()
        return np.bincount(flat, weights=windows.ravel(), minlength=256).astype(np.int64)

    count = byte_counts if kind == "bytes" else entropy_counts

    def run(batches):
        for batch in batches:
            content = batch.column("content")
            out = np.zeros((len(content), 256), dtype=np.int64)
            for i, value in enumerate(content.to_pylist()):
                if value:
                    out[i] = count(np.frombuffer(value, dtype=np.uint8))
            offsets = pa.array(np.arange(0, 256 * len(content) + 1, 256, dtype=np.int32))
            hist = pa.ListArray.from_arrays(offsets, pa.array(out.ravel()))
            kept = [n for n in batch.schema.names if n != "content"]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + [hist], names=kept + ["counts"])

    return run


def _all_counts_kernel(batches):
    """Byte histogram, entropy histogram and string statistics of every file in one pass."""
    byte_kernel = _histogram_kernel("bytes")
    entropy_kernel = _histogram_kernel("entropy")
    for batch in batches:
        kept = [n for n in batch.schema.names if n != "content"]
        only = pa.RecordBatch.from_arrays([batch.column(kept[0]), batch.column("content")],
                                          names=[kept[0], "content"])
        hist = next(byte_kernel([only])).column("counts")
        ent = next(entropy_kernel([only])).column("counts")
        strs = next(_strings_kernel([only]))
        cols = [batch.column(n) for n in kept] + [hist, ent] + [strs.column(i) for i in range(1, 6)]
        names = kept + ["histogram", "byteentropy", "numstrings", "avlength", "printables",
                        "printabledist", "entropy"]
        yield pa.RecordBatch.from_arrays(cols, names=names)


def byte_features(samples: DataFrame, key: str = "sample_id", keep: Sequence[str] = ()) -> DataFrame:
    """Every byte-level feature of each file in one pass over its content.

    ``key``, ``keep``, ``sha256``, ``size``, the marker counts, ``histogram``,
    ``byteentropy`` and the string statistics, one row per file.  Digest and markers
    are JVM expressions in the same projection; the counts are one NumPy step.
    Nothing is joined, so the content is read once and never shuffled.
    """
    text = latin1()
    base = samples.select(
        key, *keep, F.sha2(F.col("content"), 256).alias("sha256"),
        F.octet_length("content").cast("long").alias("size"),
        *(F.regexp_count(text, F.lit(p)).cast("long").alias(name) for name, p in MARKERS.items()),
        "content")
    passed = [f for f in base.schema.fields if f.name != "content"]
    counts = T.ArrayType(T.LongType())
    schema = T.StructType(passed + [
        T.StructField("histogram", counts, False), T.StructField("byteentropy", counts, False),
        T.StructField("numstrings", T.LongType(), False), T.StructField("avlength", T.DoubleType(), False),
        T.StructField("printables", T.LongType(), False), T.StructField("printabledist", counts, False),
        T.StructField("entropy", T.DoubleType(), False)])
    return base.mapInArrow(_all_counts_kernel, schema)


def _per_file_counts(samples: DataFrame, key: str, kind: str, out: str, keep: Sequence[str] = ()) -> DataFrame:
    base = samples.select(key, *keep, "content")
    schema = T.StructType([base.schema[c] for c in (key, *keep)]
                          + [T.StructField("counts", T.ArrayType(T.LongType()), False)])
    return base.mapInArrow(_histogram_kernel(kind), schema).withColumnRenamed("counts", out)


def byte_histogram(samples: DataFrame, key: str = "sample_id", keep: Sequence[str] = ()) -> DataFrame:
    """Count of each byte value 0-255; empty content gives 256 zeros.

    A map over files with no shuffle: each file's bytes are counted with NumPy.
    ``keep`` columns are passed through, so callers need no join back to the files.
    """
    return _per_file_counts(samples, key, "bytes", "histogram", keep)


def byte_entropy_histogram(samples: DataFrame, key: str = "sample_id") -> DataFrame:
    """Joint histogram of window entropy bin (rows) and high nibble (columns), flattened.

    Windows of 2,048 bytes start every 1,024 bytes and must fit entirely; a file
    shorter than a window is one window of all its bytes.  ``p = c / 2048``
    always, so a short window has a lower entropy than its own byte distribution.
    The entropy bin is ``min(15, floor(4 * H))`` and every byte of a window adds
    one to the cell of its bin and high nibble.  A map over files with no
    shuffle: nibbles are counted per 1,024-byte block and each window adds up its
    two blocks, in NumPy.
    """
    return _per_file_counts(samples, key, "entropy", "byteentropy")


def _string_run_stats(raw: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Count, total length and 96-bin character counts of the printable runs of one file."""
    printable = (raw >= 0x20) & (raw <= 0x7F)
    edges = np.diff(np.concatenate(([0], printable.astype(np.int8), [0])))
    starts = np.flatnonzero(edges == 1)
    lengths = np.flatnonzero(edges == -1) - starts
    keep = lengths >= MIN_STRING
    starts, lengths = starts[keep], lengths[keep]
    if len(starts) == 0:
        return 0, 0, np.zeros(96, dtype=np.int64)
    # Mark run starts and ends, then a running sum selects the bytes inside kept runs.
    marks = np.zeros(len(raw) + 1, dtype=np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + lengths, -1)
    inside = np.cumsum(marks[:-1]) > 0
    dist = np.bincount(raw[inside].astype(np.int64) - 0x20, minlength=96)
    return len(starts), int(lengths.sum()), dist


def _strings_kernel(batches):
    for batch in batches:
        content = batch.column(1)
        n = len(content)
        numstrings = np.zeros(n, dtype=np.int64)
        printables = np.zeros(n, dtype=np.int64)
        dist = np.zeros((n, 96), dtype=np.int64)
        for i, value in enumerate(content.to_pylist()):
            if value:
                numstrings[i], printables[i], dist[i] = _string_run_stats(np.frombuffer(value, dtype=np.uint8))
        with np.errstate(divide="ignore", invalid="ignore"):
            avlength = np.where(numstrings > 0, printables / np.maximum(numstrings, 1), 0.0)
            p = dist / np.maximum(printables, 1)[:, None]
            entropy = -np.where(dist > 0, p * np.log2(np.where(dist > 0, p, 1.0)), 0.0).sum(axis=1)
        offsets = pa.array(np.arange(0, 96 * n + 1, 96, dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(numstrings), pa.array(avlength), pa.array(printables),
             pa.ListArray.from_arrays(offsets, pa.array(dist.ravel())), pa.array(entropy)],
            names=[batch.schema.names[0], "numstrings", "avlength", "printables", "printabledist", "entropy"])


def string_stats(samples: DataFrame, key: str = "sample_id") -> DataFrame:
    """Count, mean length, total length, 96-bin character histogram and entropy of the strings.

    Strings are maximal runs of at least five bytes in 0x20-0x7F.  A map over files
    with no shuffle: runs are found and counted per file with NumPy.
    """
    base = samples.select(key, "content")
    schema = T.StructType([
        base.schema[key], T.StructField("numstrings", T.LongType(), False),
        T.StructField("avlength", T.DoubleType(), False), T.StructField("printables", T.LongType(), False),
        T.StructField("printabledist", T.ArrayType(T.LongType()), False),
        T.StructField("entropy", T.DoubleType(), False)])
    return base.mapInArrow(_strings_kernel, schema)


def marker_counts(samples: DataFrame, key: str = "sample_id") -> DataFrame:
    """Non-overlapping counts of path, URL, registry and MZ markers over the whole content."""
    text = latin1()
    return samples.select(key, *(F.regexp_count(text, F.lit(p)).cast("long").alias(name)
                                 for name, p in MARKERS.items()))


def byte_frequency_profile(histograms: DataFrame, key: str = "sample_id") -> DataFrame:
    """Per byte value: population variance of its frequency, and mean frequency per class.

    Input rows are ``(key, label, histogram)`` of labelled, non-empty files.
    Only byte values whose frequency varies across files are returned.  Each file
    contributes 256 rows to an aggregation on the byte value; partial
    aggregation reduces that to 256 rows per task before the shuffle.
    """
    freq = histograms.select(
        "label", F.expr("transform(array(aggregate(histogram, 0L, (a, x) -> a + x)), t -> transform(histogram, n -> n / t))[0]")
        .alias("_shares")).select("label", F.posexplode("_shares").alias("byte", "f"))
    stats = freq.groupBy("byte").agg(
        F.var_pop("f").alias("variance"), F.min("f").alias("_lo"), F.max("f").alias("_hi"),
        F.avg(F.when(F.col("label") == 0, F.col("f"))).alias("mean_0"),
        F.avg(F.when(F.col("label") == 1, F.col("f"))).alias("mean_1"))
    return (stats.where(F.col("_lo") < F.col("_hi"))
            .select(F.col("byte").cast("int"), "variance", "mean_0", "mean_1"))
