"""Known answers for line statuses, valid records, class weights, histogram ranges and alarm thresholds."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from featurelake import schema
from featurelake.operators import metrics, profiling, tables, vectors
from featurelake.sources import records


def _record(**changes):
    """A made-up file description in which every group is present."""
    zeros = [0] * 256
    whole = {
        "sha256": "ab", "appeared": "2018-01", "label": 0, "avclass": "", "histogram": zeros, "byteentropy": zeros,
        "strings": {"numstrings": 0, "avlength": 0.0, "printabledist": [0] * 96, "printables": 0, "entropy": 0.0,
                    "paths": 0, "urls": 0, "registry": 0, "MZ": 0},
        "general": {"size": 1, "vsize": 1, "has_debug": 0, "exports": 0, "imports": 0, "has_relocations": 0,
                    "has_resources": 0, "has_signature": 0, "has_tls": 0, "symbols": 0},
        "section": {"entry": "", "sections": []}, "imports": {"a.dll": ["f"]}, "exports": [], "datadirectories": [],
    }
    return json.dumps(whole | changes)


def _statuses(spark, lines):
    df = spark.createDataFrame([("s", i, x) for i, x in enumerate(lines)], "shard string, line_no long, line string")
    return [r.status for r in records.parse_lines(df).orderBy("line_no").collect()]


def test_line_statuses(spark):
    lines = [_record(), _record(imports={"a.dll": [7]}), _record(exports=[1]), _record(section={"entry": 5}),
             _record(header={"coff": {"machine": 3}}), _record(histogram=[0] * 255 + [None]), "\u0085  ", "{"]
    assert _statuses(spark, lines) == ["ok"] + ["malformed"] * 5 + ["blank", "malformed"]


def test_records_with_missing_fields_are_not_valid(spark):
    general, strings = json.loads(_record())["general"], json.loads(_record())["strings"]
    general.pop("size")
    strings.pop("entropy")
    df = spark.createDataFrame([(0, _record()), (1, _record(general=general)), (2, _record(general={})),
                                (3, _record(strings=strings)), (4, _record(strings={}))], "n int, line string")
    parsed = df.select("n", F.from_json("line", schema.RAW_RECORD).alias("r")).select("n", "r.*")
    out = vectors.vectorize(parsed, groups=["strings", "general"], keep=["n"])
    assert {r.n: r.valid for r in out.collect()} == {0: True, 1: False, 2: False, 3: False, 4: False}


def test_one_class_carries_half_the_weight(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1)], "sha256 string, label int")
    assert [r.weight for r in tables.balanced_weights(df).collect()] == [0.5, 0.5]


def test_histogram_range_is_that_of_labelled_rows(spark):
    # The first value goes from 0 to 8 over labelled rows; an unlabelled row has 30.
    rows = [("a", 0, 0.0), ("b", 1, 8.0), ("c", -1, 30.0)]
    df = spark.createDataFrame([(k, y, [x] + [0.0] * 2380) for k, y, x in rows],
                               "sha256 string, label int, features array<float>")
    got = {(r.label, r.bin) for r in profiling.class_histograms(df, spark).where("global_idx = 0").collect()}
    assert got == {(0, 0), (1, 49)}


def test_lines_survive_a_new_split_size(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(2000)]
    (tmp_path / "a.jsonl").write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        table = records.read_record_lines(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
        got = {r.line_no: r.line for r in table.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 1: x for i, x in enumerate(lines)}


def test_alarm_threshold(spark):
    rows = [("r", "a", 0.1, 0), ("r", "b", 0.4, 0), ("r", "c", 0.3, 1), ("r", "d", 0.4, 1), ("r", "e", 0.9, 1),
            ("only benign", "a", 0.2, 0)]
    df = spark.createDataFrame(rows, "run_id string, sha256 string, probability double, label int")
    got = {r.run_id: tuple(r)[1:7] for r in metrics.operating_thresholds(df).collect()}
    assert got == {"r": (2, 3, 0.4, 0, 1, 0.0), "only benign": (1, 0, None, None, None, None)}


def test_families_by_recall(spark):
    rows = [("r", "a", 0.9, 1, 1), ("r", "b", 0.2, 1, 0), ("r", "c", 0.9, 1, 1), ("r", "d", 0.1, 0, 0)]
    df = spark.createDataFrame(rows, "run_id string, sha256 string, probability double, label int, prediction int")
    families = spark.createDataFrame([("a", "Zeta"), ("b", "zeta"), ("c", ""), ("d", "")], "sha256 string, avclass string")
    got = [(r.family, r.n, r.detected, r["rank"]) for r in metrics.family_recall(df, families).orderBy("rank").collect()]
    assert got == [("zeta", 2, 1, 1), ("", 1, 1, 2)]
