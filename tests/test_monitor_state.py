"""The streaming cooldown on made-up process observations: its alerts, and how many values its state holds."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from featurelake import schema
from featurelake.streaming import monitor

START = datetime(2026, 3, 1, 12, 0, tzinfo=timezone.utc)


def test_state_grows_with_time_spans_not_with_hosts(spark, tmp_path):
    rnd = random.Random(5)
    seen = [(k, f"host{k % 1500}" if k % 1500 else None, rnd.randrange(1800)) for k in range(3000)]
    # The second file comes after the first is decided in part; its last row only moves time forward.
    later = [(3000 + k, f"host{k}", 5000 + rnd.randrange(600)) for k in range(1, 50)] + [(4000, "end", 200_000)]

    def arrive(rows):
        spark.createDataFrame([(i, host, START + timedelta(seconds=s), 1, "tool.exe", "d:\\tool.exe", "someone", "tool --hook", 0.0, 0, None)
                               for i, host, s in rows], schema.SNAPSHOT).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    verdicts, progress = spark.createDataFrame([], "sha256 string, verdict int"), []
    for rows in (seen, later):
        arrive(rows)
        query = monitor.start_monitor(spark, str(tmp_path / "in"), verdicts, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        monitor.drain(query)
        progress += query.recentProgress
    held = [o["numRowsTotal"] for p in progress for o in p["stateOperators"] if o["operatorName"].startswith("transformWithState")]
    assert 0 < max(held) < 1500

    expected, last = set(), {}
    for i, host, s in sorted(seen + later[:-1], key=lambda row: (row[2], row[0])):
        if host not in last or s > last[host] + 600:
            expected.add(i)
            last[host] = s
    got = [r.event_id for r in spark.read.schema(monitor.OUTPUT_SCHEMA).parquet(str(tmp_path / "out")).collect()]
    assert len(got) == len(set(got)) and set(got) - {4000} == expected
