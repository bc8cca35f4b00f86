"""Profiles of made-up vectors against NumPy, and rules, rankings and records worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelake import layout
from featurelake.operators import detection, metrics, pca, profiling, tables
from featurelake.plans import ingest


@pytest.fixture(scope="module")
def matrix():
    """30 made-up vectors, half of their cells 0; NaN stands for a missing value."""
    rnd = np.random.default_rng(2)
    x = np.where(rnd.random((30, layout.total_width())) < 0.5, 0, rnd.normal(size=(30, layout.total_width()))).astype(np.float32)
    x[rnd.random(x.shape) < 0.01] = np.nan
    x[:, 5] = 3
    return x


@pytest.fixture(scope="module")
def vectors(spark, matrix):
    rows = [(f"r{i:02d}", i % 2, [None if np.isnan(v) and k % 2 else float(v) for k, v in enumerate(x)]) for i, x in enumerate(matrix)]
    return spark.createDataFrame(rows, "sha256 string, label int, features array<float>").repartition(3).cache()


def test_group_sparsity(vectors, matrix):
    got = {r.grp: r for r in profiling.group_sparsity(vectors).collect()}
    for g in layout.groups():
        cells = matrix[:, g.offset:g.offset + g.width]
        assert got[g.name].cells == cells.size
        assert got[g.name].zero_pct == pytest.approx(100 * (cells == 0).mean())
        assert got[g.name].nan_pct == pytest.approx(100 * np.isnan(cells).mean())
    assert [r.zero_pct for r in sorted(got.values(), key=lambda r: r.rank)] == sorted((r.zero_pct for r in got.values()), reverse=True)


def test_sparsity_and_statistics_of_each_record(vectors, matrix):
    whole = {r.sha256: r for r in profiling.sample_sparsity(vectors).where("grp = 'all'").collect()}
    for r in profiling.sample_value_stats(vectors).collect():
        x = matrix[int(r.sha256[1:])].astype(float)
        assert [r.min, r.max, r["mean"], r.median, r.std] == pytest.approx(
            [np.nanmin(x), np.nanmax(x), np.nanmean(x), np.nanmedian(x), np.nanstd(x)])
        assert whole[r.sha256].nonzero == (np.nan_to_num(x) != 0).sum()


def test_correlations(vectors, matrix):
    g = next(g for g in layout.groups() if g.name == "general")
    for r in profiling.feature_correlations(vectors, first=4, groups=["general"]).collect():
        a, b = matrix[:, g.offset + r.i].astype(float), matrix[:, g.offset + r.j].astype(float)
        both = ~np.isnan(a) & ~np.isnan(b)
        assert r.r == pytest.approx(np.corrcoef(a[both], b[both])[0, 1], abs=1e-6)


def test_variance_bands(spark):
    rows = [("general", i, v) for i, v in enumerate([0.0, 0.005, 0.05, 0.2, 1.0])]
    r = profiling.variance_bands(spark.createDataFrame(rows, "grp string, global_idx int, variance double")).first()
    assert (r.n_zero, r.n_low, r.n_mid, r.n_high) == (1, 2, 1, 2)
    assert (r.median_var, r.max_var, r.low_share) == (0.05, 1.0, 0.2)


def test_principal_components(spark):
    rnd = np.random.default_rng(4)
    x = rnd.normal(size=(200, 2)) @ np.array([[1, 1, 0, 1], [0, 0, 1, 0.5]]) + 0.01 * rnd.normal(size=(200, 4))
    df = spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(x)], "sha256 string, features array<float>")
    prepared = pca.prepare(df)
    fitted = pca.fit(prepared, 4)
    z = (x - x.mean(0)) / x.std(0)
    values = np.sort(np.linalg.eigvalsh(np.corrcoef(z.T)))[::-1]
    assert fitted.ratios == pytest.approx((values / values.sum()).tolist(), abs=1e-5) and sum(fitted.ratios) == pytest.approx(1)
    scores = {r.sha256: r.pcs for r in pca.project(prepared, fitted, ["sha256"]).collect()}
    assert np.array([scores[str(i)] for i in range(200)]) == pytest.approx(z @ fitted.components, abs=1e-4)
    # The first two columns weigh the same but for rounding; the first of them decides the sign.
    assert fitted.components[0, 0] > 0


def test_leaderboard_ties(spark):
    rows = [("c", .9, .9, .8, .5), ("a", .9, .9, .8, .5), ("b", .1, .1, .9, .1), ("d", .9, .9, .8, .6)]
    ranked = metrics.compare_runs(spark.createDataFrame(rows, "run_id string, accuracy double, precision double, recall double, f1 double"),
                                  spark.createDataFrame([("a", "gbt")], "run_id string, model string")).collect()
    assert {r.run_id: (r.rank, r.model) for r in ranked} == {"b": (1, None), "d": (2, None), "a": (3, "gbt"), "c": (4, None)}


def test_first_rule_names_the_candidate(spark):
    at = dt.datetime(2026, 3, 1)
    rows = [(1, "D:\\a.exe", "a.exe", "u", "run", 0.5, 3_000_000, "AB"), (2, "D:\\a.exe", "spy.exe", "u", "run", 0.5, 3_000_000, "cd"),
            (3, "D:\\a.exe", "a.exe", "u", None, 0.5, 3_000_000, None), (4, "D:\\a.exe", "a.exe", "u", "run", 1.0, 3_000_000, "ef"),
            (5, "C:\\Windows\\x.exe", "spy.exe", "u", "run", 0.5, 3_000_000, "AB"), (6, None, "spy.exe", "u", "run", 0.5, 3_000_000, "AB")]
    events = spark.createDataFrame([(i, "h", at, 7, *r) for i, *r in rows], (
        "event_id long, host string, ts timestamp, pid long, exe string, name string, username string, cmdline string, "
        "cpu_percent double, write_bytes long, sha256 string"))
    verdicts = spark.createDataFrame([("ab", 1), ("cd", 0), ("ef", None)], "sha256 string, verdict int")
    assert {r.event_id: r.rule for r in detection.rule_candidates(events, verdicts).collect()} == {1: "model", 2: "keyword", 3: "behavior"}


def test_missing_values_are_filled(spark):
    df = spark.createDataFrame([([1.0, None, float("nan"), float("inf"), float("-inf")],)], "x array<float>")
    assert df.select(tables.fill_missing("x")).first()[0] == [1, 0, 0, 0, 0]


def test_records_of_files_with_and_without_parser_rows(spark):
    files = spark.createDataFrame([(1, b"MZ" * 40, 1), (2, b"", 0)], "sample_id long, content binary, label int")
    sections = spark.createDataFrame([(1, 0, " .text ", 100, 10, 20, 6.0, ["X"])], (
        "sample_id long, pos int, name string, rva long, size long, vsize long, entropy double, props array<string>"))
    entries = spark.createDataFrame([(1, 105)], "sample_id long, entry_rva long")
    imports = spark.createDataFrame([(1, 0, "K.DLL", "f", None), (1, 1, "K.DLL", "g", None)],
                                    "sample_id long, pos int, library string, function string, ordinal int")
    exports = spark.createDataFrame([(1, 0, "start")], "sample_id long, pos int, name string")
    one, two = ingest.build_records(files, sections, entries, imports, exports).orderBy("sample_id").collect()
    assert (one.general["size"], one.general.imports, one.general.exports, one.exports) == (80, 2, 1, ["start"])
    assert len(one.section.sections) == 1 and sum(len(f) for f in one.imports.values()) == 2
    assert (two.general["size"], two.general.imports, two.section.entry, two.section.sections, two.imports, two.exports) == (0, 0, "", [], {}, [])
    plain = ingest.build_unparsed_records(files, ("sample_id", "label")).where("sample_id = 2").first()
    assert plain.asDict(True) == two.asDict(True)
