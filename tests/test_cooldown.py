"""The alert cooldown against a plain replay, with keys that span one or many parts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from featurelake.operators import detection
from featurelake.plans import scoring


SCHEMA = "event_id long, host string, exe_key string, ts timestamp"


def _ts(seconds: float | None) -> dt.datetime | None:
    return None if seconds is None else dt.datetime(2026, 3, 1) + dt.timedelta(seconds=seconds)


def _greedy(rows, gap=600.0):
    by_key = {}
    for eid, host, exe, t in rows:
        by_key.setdefault((host, exe), []).append((t, eid))
    out = set()
    for items in by_key.values():
        last = None
        for t, eid in sorted(items):
            if last is None or t > last + gap:
                out.add(eid)
                last = t
    return out


def _emitted(df):
    return {r.event_id for r in detection.alert_cooldown(df).collect()}


@pytest.fixture(params=[1, 4, 31])
def partitions(spark, request):
    """Few and many parts; the small size keeps Spark from joining them again."""
    names = {"spark.sql.shuffle.partitions": str(request.param), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield request.param
    for k, v in old.items():
        spark.conf.set(k, v)


def test_worked_example(spark, partitions):
    times = [0, 300, 600, 601, 1201, 1202]
    rows = [(i, "h", "c:\\a.exe", _ts(t)) for i, t in enumerate(times)]
    rows += [(100, "h", "c:\\b.exe", _ts(5)), (101, "other", "c:\\a.exe", _ts(10)), (102, "other", "c:\\a.exe", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert _emitted(df) == {0, 3, 5, 100, 101}
    assert _emitted(df.limit(0)) == set()


@pytest.mark.parametrize("span", [2_000, 200_000, 3_000_000])
def test_hot_key_matches_greedy(spark, partitions, span):
    # Made-up observations: one key holds most rows, with repeated times and a NULL executable.
    rnd = random.Random(span)
    rows = []
    for host, exe, n, width in [("hot", "c:\\p.exe", 3000, span), ("h2", None, 200, 20_000),
                                ("h3", "c:\\q.exe", 50, 5_000), ("h4", "c:\\r.exe", 1, 10)]:
        for _ in range(n):
            t = float(rnd.randrange(width)) if rnd.random() > 0.1 else 600.0 * rnd.randrange(5)
            rows.append((len(rows), host, exe, t))
    df = spark.createDataFrame([(e, h, x, _ts(t)) for e, h, x, t in rows], SCHEMA)
    assert _emitted(df) == _greedy(rows)


def test_tables_match_greedy(spark, partitions):
    for name in ("odd", "sf0.01"):
        events = scoring.user_events(spark, os.path.join(os.environ["TEST_DATA_DIR"], name))
        cand = events.withColumn("exe_key", detection.exe_key()).select("event_id", "host", "exe_key", "ts")
        rows = cand.where("ts is not null").select("event_id", "host", "exe_key", F.unix_micros("ts") / 1e6).collect()
        want = _greedy(map(tuple, rows))
        assert _emitted(cand) == want and want
