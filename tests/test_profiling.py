"""Column statistics against a brute-force computation on odd rows."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from featurelake.functions import hashing
from featurelake.operators import cleaning, profiling


def _brute(rows):
    by_col: dict[int, list[float]] = {}
    for row in rows:
        for i, v in enumerate(row or []):
            by_col.setdefault(i, [])
            if v is not None and not math.isnan(v):
                by_col[i].append(v)
    out = {}
    for i, vals in by_col.items():
        a = np.asarray(vals, dtype=np.float64)
        n = len(a)
        out[i] = (n, a.min() if n else None, a.max() if n else None, a.mean() if n else None,
                  a.var(ddof=1) if n > 1 else None, a.var() if n else None)
    return out


def test_column_stats_ragged_null_nan(spark):
    rows = [[1.0, None, 3.0], [2.0], [float("nan"), 5.0, 7.0, 9.0], None, [],
            [1.0e9 + 0.25, 4.0, 3.0], [1.0e9 + 0.75, None, None, None]]
    df = spark.createDataFrame([(r,) for r in rows], "features array<double>").repartition(3)
    got = {r["global_idx"]: r for r in profiling.column_stats(df).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    for i, (n, lo, hi, mean, var_samp, var_pop) in want.items():
        r = got[i]
        assert r["n"] == n
        for key, value in (("min", lo), ("max", hi), ("mean", mean), ("var_samp", var_samp),
                           ("var_pop", var_pop)):
            if value is None:
                assert r[key] is None, (i, key)
            else:
                assert math.isclose(r[key], value, rel_tol=1e-9, abs_tol=1e-9), (i, key, r[key], value)


def test_column_stats_all_missing_column(spark):
    df = spark.createDataFrame([([None, 1.0],), ([float("nan"), 2.0],)], "features array<double>")
    got = {r["global_idx"]: r for r in profiling.column_stats(df).collect()}
    assert got[0]["n"] == 0 and got[0]["mean"] is None and got[0]["var_pop"] is None
    assert got[1]["n"] == 2 and math.isclose(got[1]["var_pop"], 0.25)


def test_constant_column_is_only_centred(spark):
    rows = spark.range(3000).selectExpr("array(0.1D, cast(id as double)) as features")
    scaler = cleaning.fit_standardizer(rows)
    assert scaler.getOrDefault(scaler.stds) == pytest.approx([1.0, np.arange(3000).std()])


def test_wide_rows_take_little_memory():
    """Statistics of 4,000 made-up vectors handed over at once: their own 38 MB aside, only a few rows are held."""
    values = pa.array(np.random.default_rng(1).random(4000 * 2381, dtype=np.float32))
    batch = pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(values, 2381).cast(pa.list_(pa.float32()))], ["features"])
    tracemalloc.start()
    [found] = profiling._partition_moments([batch])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["n"].to_pylist() == [4000] * 2381 and peak < 40e6


def test_tokens_are_hashed_a_few_rows_at_a_time(spark):
    """Made-up tokens: 1,000 rows in one partition become dense with the values that single rows have."""
    tokens = spark.range(1000, numPartitions=1).selectExpr(
        "id", "transform(sequence(0, id % 4), k -> named_struct('t', concat('é', id * k), 'w', 1D + k, 'n', 50, 'o', 3)) as tokens")
    dense = hashing.densify(tokens, {"tokens": ("dense", 53)}, hashed=True)
    alone = hashing.densify(tokens.repartition(500), {"tokens": ("dense", 53)}, hashed=True)
    assert sorted(map(tuple, dense.collect())) == sorted(map(tuple, alone.collect()))
