"""Operators on small rows built here, with answers worked out from the definitions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from featurelake.operators import cleaning, content, detection, metrics, nesting, tables


@pytest.fixture(scope="module")
def files(spark):
    rows = [(1, b""), (2, b"\x00" * 2048), (3, b"\x00" * 3071), (4, b"\x00" * 3072), (5, b"A" * 1024),
            (6, bytes(range(256)) * 8), (7, b"abcd\x00abcde"),
            (8, b"C:\\ c:\\ HTTP:// https:// HKEY_ hkey_ MZMZ mz"), (9, b"\x00" * 4), (10, bytes([127]) * 6)]
    return spark.createDataFrame(rows, "sample_id long, content binary")


def by_id(df, col):
    return {r.sample_id: r[col] for r in df.collect()}


def test_byte_histogram(files):
    h = by_id(content.byte_histogram(files), "histogram")
    assert h[1] == [0] * 256
    assert h[6] == [8] * 256
    assert h[9][0] == 4 and sum(h[9]) == 4


def test_byte_features_one_pass(files):
    """The one-pass features equal the separate operators file by file."""
    both = {r.sample_id: r for r in content.byte_features(files).collect()}
    parts = [content.content_digest(files), content.byte_histogram(files), content.byte_entropy_histogram(files),
             content.string_stats(files), content.marker_counts(files)]
    for part in parts:
        for r in part.collect():
            for name, value in r.asDict().items():
                assert both[r.sample_id][name] == value, (r.sample_id, name)


def test_entropy_windows(files):
    e = by_id(content.byte_entropy_histogram(files), "byteentropy")
    assert e[1] == [0] * 256
    assert e[2][0] == 2048 and e[3][0] == 2048 and e[4][0] == 4096
    assert e[5][36] == 1024 and sum(e[5]) == 1024
    assert e[6][240:] == [128] * 16 and sum(e[6]) == 2048


def test_strings(files):
    s = {r.sample_id: r for r in content.string_stats(files).collect()}
    assert (s[6].numstrings, s[6].avlength) == (8, 96.0)
    assert s[6].entropy == pytest.approx(6.584963, abs=1e-6)
    assert (s[7].numstrings, s[7].printables) == (1, 5)
    assert (s[5].numstrings, s[5].entropy) == (1, 0.0)
    assert s[10].numstrings == 1  # DEL counts as printable
    assert (s[1].numstrings, s[1].printabledist) == (0, [0] * 96)


def test_markers(files):
    m = {r.sample_id: r for r in content.marker_counts(files).collect()}
    assert (m[8].paths, m[8].urls, m[8].registry, m[8].mz) == (2, 2, 1, 2)
    assert (m[1].paths, m[1].urls, m[1].registry, m[1].mz) == (0, 0, 0, 0)


def test_digest(files):
    d = by_id(content.content_digest(files), "sha256")
    assert d[1] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def _ts(seconds):
    return dt.datetime(2026, 3, 1) + dt.timedelta(seconds=seconds)


def test_cooldown_chain(spark):
    times = [0, 300, 600, 601, 1201, 1202]
    rows = [(i, "h", "c:\\a.exe", _ts(t)) for i, t in enumerate(times)]
    rows += [(100, "h", "c:\\b.exe", _ts(5)), (101, "other", "c:\\a.exe", _ts(10))]
    df = spark.createDataFrame(rows, "event_id long, host string, exe_key string, ts timestamp")
    out = detection.alert_cooldown(df.repartition(3))
    got = sorted(r.event_id for r in out.collect())
    assert got == [0, 3, 5, 100, 101]


def test_behaviour_rule(spark):
    df = spark.createDataFrame([(1.0, 3000000), (0.5, 2000000), (0.5, 2000001), (None, 5000000)],
                               "cpu_percent double, write_bytes long")
    assert [r.h for r in df.select(detection.behavior_hit().alias("h")).collect()] == [False, False, True, False]


def test_system_rule(spark):
    rows = [("C:\\Windows.old\\x.exe", "bob", "x.exe"), (None, "bob", "x.exe"), ("", "bob", "x.exe"),
            ("d:\\x.exe", "NT AUTHORITY\\SYSTEM", "x.exe"), ("d:\\x.exe", None, "SvcHost.exe"),
            ("d:\\x.exe", None, None), ("d:\\x.exe", " system", "x.exe")]
    df = spark.createDataFrame(rows, "exe string, username string, name string")
    assert [r.s for r in df.select(detection.is_system().alias("s")).collect()] == \
        [True, True, True, True, True, False, False]


def test_best_epoch_rule(spark):
    accs = [0.9, 0.90006, 0.90012, 0.90015, 0.90018]
    rows = [("r", "m", i + 1, a) for i, a in enumerate(accs)] + [("r", "m", 5, 0.90018)]
    df = spark.createDataFrame(rows, "run_id string, model string, epoch int, test_accuracy double")
    r = metrics.best_epoch(df, patience=2).first()
    assert (r.best_epoch, r.stop_epoch, r.n_epochs) == (3, 5, 5)
    assert r.best_accuracy == pytest.approx(0.90012)
    empty = spark.createDataFrame([("q", "m", 1, None)], "run_id string, model string, epoch int, test_accuracy double")
    e = metrics.best_epoch(empty, patience=2).first()
    assert (e.best_epoch, e.best_accuracy, e.stop_epoch) == (None, None, 1)


def test_binary_metrics_from_counts(spark):
    cells = [(0, 0, 78593), (0, 1, 1407), (1, 0, 1916), (1, 1, 78084)]
    rows = [(y, p) for y, p, n in cells for _ in range(n)]
    df = spark.createDataFrame(rows, "label int, prediction int").withColumn("run_id", F.lit("r"))
    m = metrics.binary_metrics(df).first()
    assert (round(m.accuracy, 6), round(m.precision, 6), round(m.recall, 6), round(m.f1, 6)) == \
        (0.979231, 0.9823, 0.97605, 0.979165)
    none = spark.createDataFrame([(1, 0), (0, 0)], "label int, prediction int").withColumn("run_id", F.lit("r"))
    z = metrics.binary_metrics(none).first()
    assert (z.precision, z.recall, z.f1) == (0.0, 0.0, 0.0)


def test_roc_with_ties(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.8), (0, 0.1)]
    df = spark.createDataFrame(rows, "label int, probability double").withColumn("run_id", F.lit("r"))
    r = metrics.roc_auc(df, max_fpr=0.5).first()
    # Points (0,0) (.5,.5) (.5,1) (1,1): area 0.125 + 0.5 = 0.625.
    assert r.auc == pytest.approx(0.625)
    a = 0.125
    assert r.pauc == pytest.approx(0.5 * (1 + (a - 0.125) / (0.5 - 0.125)))


def test_exact_stratified_split(spark):
    rows = [(f"k{i:04d}", i % 3 == 0 and 1 or 0) for i in range(1003)]
    df = spark.createDataFrame(rows, "sha256 string, label int")
    out = tables.stratified_split(df.repartition(7)).collect()
    again = {r.sha256: r.split for r in tables.stratified_split(df.repartition(2)).collect()}
    assert len(out) == 1003 and {r.sha256: r.split for r in out} == again
    for label in (0, 1):
        n = sum(1 for _, lab in rows if lab == label)
        assert sum(1 for r in out if r.label == label and r.split == "train") == int(0.8 * n)


def test_time_folds_ten_rows(spark):
    rows = [(f"s{i}", f"2018-{i + 1:02d}") for i in range(10)]
    df = spark.createDataFrame(rows, "sha256 string, appeared string")
    got = {(r.sha256, r.fold): r.role for r in tables.time_folds(df).collect()}
    for fold, (lo, hi) in enumerate([(4, 5), (6, 7), (8, 9)]):
        assert {f"s{i}" for i in range(10) if got.get((f"s{i}", fold)) == "test"} == {f"s{lo}", f"s{hi}"}
        assert {f"s{i}" for i in range(10) if got.get((f"s{i}", fold)) == "train"} == {f"s{i}" for i in range(lo)}


def test_sample_exact_size(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(500)], "sha256 string")
    assert tables.sample_n(df, 37).count() == 37
    assert tables.sample_n(df, 5000).count() == 500


def test_nest_sections_entry_rules(spark):
    sections = spark.createDataFrame([
        (1, 0, ".text", 100, 10, 50, 5.0, ["SECTION_CHARACTERISTICS.MEM_EXECUTE"]),
        (1, 1, ".data", 200, 10, 50, None, ["MEM_WRITE"]),
        (1, 1, ".data", 200, 10, 50, None, ["MEM_WRITE"]),
        (2, 0, "a", 0, 0, 10, 1.0, ["X.MEM_READ"]), (2, 1, "b", 10, 0, 10, 1.0, ["Y.MEM_EXECUTE"]),
    ], "sample_id long, pos int, name string, rva long, size long, vsize long, entropy double, props array<string>")
    entries = spark.createDataFrame([(1, 210), (2, None), (3, 5)], "sample_id long, entry_rva long")
    out = {r.sample_id: r for r in nesting.nest_sections(sections, entries).collect()}
    assert out[1].entry == ".data" and [s.name for s in out[1].sections] == [".text", ".data"]
    assert out[1].sections[0].props == ["MEM_EXECUTE"] and out[1].sections[1].entropy is None
    assert out[2].entry == "b"
    assert out[3].entry == "" and out[3].sections == []


def test_nest_imports(spark):
    rows = [(1, 0, "KERNEL32.dll", "CreateFileA", None), (1, 1, "kernel32.dll", None, 7),
            (1, 2, "KERNEL32.dll", "x" * 10005, None), (1, 3, "KERNEL32.dll", "CreateFileA", None)]
    df = spark.createDataFrame(rows, "sample_id long, pos int, library string, function string, ordinal int")
    r = nesting.nest_imports(df).first()
    assert r.imports_count == 4
    assert r.imports["kernel32.dll"] == ["ordinal7"]
    assert r.imports["KERNEL32.dll"] == ["CreateFileA", "x" * 10000, "CreateFileA"]


def test_cleaning_rules(spark):
    # Column 0 constant, 1 with variance 0.25, 2 and 3 nearly equal, 4 negated copy of 2.
    rows = [(f"k{i}", i % 2, [1.0, float(i % 2), float(i), float(i) + 0.001 * (i % 3), -float(i)])
            for i in range(20)]
    vecs = spark.createDataFrame(rows, "sha256 string, label int, features array<float>")
    from featurelake.operators import profiling
    stats = profiling.column_stats(vecs).withColumn("grp", F.lit("header")).withColumn("local_idx", F.col("global_idx"))
    assert [r.global_idx for r in cleaning.constant_features(stats).collect()] == [0]
    low = {r.global_idx: (round(r.variance, 6), r.kept) for r in cleaning.low_variance_features(stats, 0.3).collect()}
    assert low[1] == (0.25, False)
    dropped = {r.global_idx: r.partner_idx for r in cleaning.correlated_features(vecs, stats).collect()}
    assert dropped == {3: 2, 4: 2}


def test_binarize_and_width_check(spark):
    sel = cleaning.FeatureSelector(inputCol="f", outputCol="o", indices=[0, 2, 3], binarize=[2, 4], width=4)
    df = spark.createDataFrame([([-2.0, 0.0, 3.0, -1.0],)], "f array<float>")
    assert sel.transform(df).first().o == [-2.0, 1.0, 0.0]
    bad = spark.createDataFrame([([1.0],)], "f array<float>")
    with pytest.raises(Exception):
        sel.transform(bad).collect()


def test_quantile_buckets_are_even_for_crowded_scores(spark):
    rnd = random.Random(6)
    rows = [("a", min(1.0, max(0.0, rnd.choice([0, 1]) + rnd.gauss(0, 1e-4)))) for _ in range(8000)] + [("b", 0.5)] * 3
    got = metrics.with_quantile_bucket(spark.createDataFrame(rows, "run_id string, p double").distinct(), "run_id", "p", 4).toPandas()
    one = got[got.run_id == "a"].sort_values("p")
    assert one._b.is_monotonic_increasing and one.groupby("_b").size().max() <= 2 * len(one) / 16
