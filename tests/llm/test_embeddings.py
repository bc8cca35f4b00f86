"""Near-duplicate embeddings against all pairs."""

from __future__ import annotations

import numpy as np

from featurelake.llm import embeddings


def _brute(x, labels):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    return (unit @ unit.T >= embeddings.LEAST_COSINE) & (labels[:, None] == labels) & ~np.eye(len(x), dtype=bool)


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 40)  # buckets of near copies span several blocks
    rnd = np.random.default_rng(4)
    x = rnd.normal(size=(500, 24))
    x[:150] = x[0] + rnd.normal(scale=0.15, size=(150, 24))
    x[200:220] = 3 * x[220:240]
    labels = np.arange(500) % 2
    links = _brute(x, labels)
    df = spark.createDataFrame([(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, labels))],
                               "vec_id long, embedding array<double>, label int").repartition(3)
    rows = {r.vec_id: r for r in embeddings.near_vectors(df).collect()}
    got = np.array([rows[i].n_links for i in range(500)])
    assert (got <= links.sum(1)).all() and got.sum() >= 0.99 * links.sum()
    assert all(rows[i].kept == (rows[i].component_id == i) for i in range(500))
    assert len({rows[i].component_id for i in range(0, 150, 2)}) == 1


def test_odd_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [0.0, 0.0], 1), (4, None, 1), (5, [1.0, None], 1),
            (6, [1.0, float("nan")], 1), (7, [1.0, 0.0], None), (8, [1.0, 0.0], 2), (9, [1.0, 0.0, 0.0], 1), (2, [2.0, 0.0], 1),
            (10, [], 1)]
    schema = "vec_id long, embedding array<float>, label int"
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in embeddings.near_vectors(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, 2, 1), (2, 2, 1), (2, 2, 1), *((i, 0, i) for i in range(3, 11))]
    assert embeddings.near_vectors(spark.createDataFrame([], schema)).count() == 0
