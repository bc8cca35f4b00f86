"""Reading JSON-lines shards from files: exact per-file line numbers, also across splits."""

from __future__ import annotations

import os
import tempfile

from featurelake.sources import records as sources


def _write_shards(root: str) -> dict[tuple[str, int], str]:
    # Made-up lines for the test: records, blank lines, broken JSON and a repeated line.
    want = {}
    shards = {
        "raw/train/a.jsonl": [f'{{"sha256": "a{i:04d}", "label": {i % 2}, "pad": "{"x" * (i % 37)}"}}'
                              for i in range(400)] + ["", "   ", '{"sha256": "cut', '{"sha256": "a0001"}'],
        "raw/train/b.jsonl": ['{"sha256": "b1"}', "", '{"sha256": "b2"}'],
        "raw/test/c.jsonl": ['{"sha256": "c1", "label": 1}'],
        "raw/test/empty.jsonl": [],
        "raw/test/odd name+1.jsonl": ['{"sha256": "d1"}', ""],
    }
    for name, lines in shards.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
        for i, line in enumerate(lines, start=1):
            want[(name, i)] = line
    with open(os.path.join(root, "raw", "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a shard\n")
    return want


def test_line_numbers_exact_across_splits(spark):
    root = tempfile.mkdtemp(prefix="featurelake-shards-")
    want = _write_shards(root)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = sources.read_record_lines(spark, root)
        got = {(r["shard"], r["line_no"]): r["line"] for r in df.collect()}
        n_parts = df.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == want
    assert n_parts > 1


def test_parsed_file_lines_classify(spark):
    root = tempfile.mkdtemp(prefix="featurelake-shards-")
    _write_shards(root)
    parsed = sources.parse_lines(sources.read_record_lines(spark, root))
    status = {(r["shard"], r["line_no"]): r["status"] for r in parsed.collect()}
    assert status[("raw/train/a.jsonl", 401)] == "blank"
    assert status[("raw/train/a.jsonl", 402)] == "blank"
    assert status[("raw/train/a.jsonl", 403)] == "malformed"
    assert status[("raw/train/b.jsonl", 3)] == "ok"
    accepted = sources.accepted_records(parsed)
    assert accepted.count() == 404
    assert accepted.where("sha256 = 'c1'").first()["subset"] == "test"
