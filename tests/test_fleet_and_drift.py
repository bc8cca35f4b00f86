"""Tracing and judging executables, drift, explanations and doubtful labels against plain recomputation."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from featurelake import layout
from featurelake.operators import detection, profiling
from featurelake.plans import scoring, training

FOLDER = data_dir("sf0.001")


def test_spread_and_rule_counts(spark):
    events = scoring.user_events(spark, FOLDER).withColumns({"k": detection.keyword_hit(), "b": detection.behavior_hit()}).toPandas()
    events["sha256"] = events.sha256.str.lower()
    verdict = {r.sha256: r.verdict for r in scoring.verdicts(spark, FOLDER).collect()}
    run = detection.default_run(scoring.scores(spark, FOLDER))
    since = {}
    for r in scoring.scores(spark, FOLDER).where("probability > 0.5").collect():
        if r.run_id == run:
            key = r.sha256.lower()
            since[key] = min(since.get(key, r.scored_at), r.scored_at)
    want = {}
    for sha, group in events[events.sha256.notna() & (events.sha256 != "")].groupby("sha256"):
        if verdict.get(sha) == 1:
            hosts = sorted((g.ts.min(), host, g) for host, g in group.groupby("host"))
            for place, (first, host, g) in enumerate(hosts, 1):
                want[sha, host] = (place, first, g.ts.max(), len(g), int((g.ts < since[sha]).sum()))
    got = {(r.sha256, r.host): (r.arrival, r.first_seen, r.last_seen, r.n_observations, r.n_before)
           for r in scoring.trace_malware_spread(spark, FOLDER).collect()}
    assert got == want and got

    labels = defaultdict(int)
    for r in scoring.records(spark, FOLDER).where("label in (0, 1)").select("sha256", "label").collect():
        labels[r.sha256.lower()] |= r.label
    hits = {sha: (verdict.get(sha) == 1, g.k.any(), g.b.any()) for sha, g in events.groupby("sha256") if sha in labels}
    rules = {r.rule: r for r in scoring.evaluate_detection_rules(spark, FOLDER).collect()}
    assert list(rules) == ["model", "keyword", "behavior", "any"]
    for k, rule in enumerate(rules):
        cells = [(labels[sha], any(h) if k == 3 else h[k]) for sha, h in hits.items()]
        r = rules[rule]
        assert (r.tp, r.fp, r.fn, r.tn) == tuple(cells.count(c) for c in ((1, True), (0, True), (1, False), (0, False)))


def test_drift(spark):
    """Made-up vectors with ties, missing values and a column that no test record has."""
    rnd = np.random.default_rng(8)
    x = np.round(rnd.normal(size=(120, layout.total_width())), 1)
    x[rnd.random(x.shape) < 0.1] = np.nan
    part = np.where(np.arange(120) % 3, "train", "test")
    x[part == "test", 7] = np.nan
    x[:, 9] = 4
    rows = [(str(p), [None if np.isnan(v) else float(v) for v in r]) for p, r in zip(part, x)]
    got = {r.global_idx: r for r in profiling.drift(spark.createDataFrame(rows, "subset string, features array<float>"), spark).collect()}
    assert len(got) == layout.total_width() and got[7].ks is None and got[9].ks == 0
    for column in (0, 1, 500, 2380):
        a, b = (x[part == p, column] for p in ("train", "test"))
        a, b = np.sort(a[~np.isnan(a)]), np.sort(b[~np.isnan(b)])
        every = np.r_[a, b]
        ks = np.abs(np.searchsorted(a, every, "right") / len(a) - np.searchsorted(b, every, "right") / len(b)).max()
        assert (got[column].n_train, got[column].n_test) == (len(a), len(b)) and got[column].ks == pytest.approx(ks)


def test_equal_values_are_counted_before_they_are_shuffled(spark):
    """Made-up columns: one constant, one of three values with gaps, one without values; other subsets are left out."""
    rows = [(("train", "test", "other")[k % 3], [5.0, (None, float("nan"), 1.0, 2.0, -3.0)[k % 5], None]) for k in range(300)]
    counts = profiling.value_counts(spark.createDataFrame(rows, "subset string, features array<float>").coalesce(1))
    want = {(0, 5.0): (100, 100), **{(1, v): (20, 20) for v in (1.0, 2.0, -3.0)}}
    assert {(r.global_idx, r.value): (r.train, r.test) for r in counts.collect()} == want
    assert counts.count() == len(want) and "Generate" not in counts._jdf.queryExecution().executedPlan().toString()


def test_contributions_add_up_to_the_score(spark):
    rows = training.explain_verdicts(spark, FOLDER, n_trees=3, depth=3).toPandas()
    assert len(rows) and (rows.contribution != 0).all()
    for _, group in rows.groupby("sha256"):
        p = group.probability.iloc[0]
        assert group.base.iloc[0] + group.contribution.sum() == pytest.approx(np.log(p / (1 - p)))
        ordered = group.sort_values("rank").contribution.abs()
        assert p > 0.5 and sorted(group["rank"]) == list(range(1, len(group) + 1)) and ordered.is_monotonic_decreasing


def test_alerts_of_a_new_model(spark):
    alerts = training.guard_fleet(spark, FOLDER, n_trees=2, depth=3)
    assert alerts.where("(rule = 'model') <> coalesce(probability > 0.5, false)").count() == 0
    gaps = alerts.select("host", F.lower("exe").alias("exe"), F.unix_micros("ts").alias("t")).toPandas().sort_values("t")
    assert (gaps.groupby(["host", "exe"]).t.diff().dropna() > 600_000_000).all() and len(gaps)


def test_doubtful_labels(spark):
    rows = training.find_suspect_labels(spark, FOLDER, n_trees=1, depth=2).toPandas().sort_values("rank")
    assert list(rows["rank"]) == list(range(1, len(rows) + 1)) and rows.doubt.is_monotonic_decreasing
    sizes = rows.groupby(["label", "fold"]).size().unstack(fill_value=0)
    assert ((sizes.max(axis=1) - sizes.min(axis=1)) <= 1).all()
    assert np.allclose(rows.doubt, np.where(rows.label == 0, rows.probability, 1 - rows.probability))
