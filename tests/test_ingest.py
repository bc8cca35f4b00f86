"""Record-line parsing on made-up lines, and the vector store's partitioned round trip."""

from __future__ import annotations

import json

from conftest import data_dir
from featurelake.plans import ingest
from featurelake.sources import records


def test_line_statuses(spark):
    good = json.dumps({"sha256": "ab", "label": 1, "histogram": [0] * 256})
    # Made-up shard lines: one of each kind of damage.
    lines = [good, "", "   \t", good[:20], '{"sha256": 123}', json.dumps({"sha256": "ab", "general": {"size": "9"}}),
             json.dumps({"sha256": "", "label": 0}), json.dumps({"sha256": "cd", "histogram": [1, 2]}),
             "[1, 2]", good + " trailing", json.dumps({"sha256": "ef"})]
    df = spark.createDataFrame([("raw/train/s0.jsonl", i + 1, line) for i, line in enumerate(lines)],
                               "shard string, line_no long, line string")
    got = [r.status for r in records.parse_lines(df).orderBy("line_no").collect()]
    assert got == ["ok", "blank", "blank", "malformed", "malformed", "malformed", "malformed", "malformed",
                   "malformed", "malformed", "ok"]


def test_vector_store_round_trip(spark):
    d = data_dir("sf0.001")
    rows = ingest.build_vector_store(spark, d)
    assert rows.count() == rows.select("sha256").distinct().count()
    assert {len(r.features) for r in rows.collect()} == {2381}
