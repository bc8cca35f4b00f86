"""Custom feature groups, the corpus classifier and the parameter search over time folds."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelake.plans import training, vectors


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_custom_group_follows_the_unchanged_vector(spark, folder):
    plain = {r.sha256: r.features for r in vectors.vectorize_records(spark, folder).collect()}
    entropies = {r.sha256: [e for e in r.e or [] if e is not None] for r in vectors.records(spark, folder).select(
        "sha256", F.col("section.sections.entropy").alias("e")).collect()}
    extended = vectors.custom_group_vectors(spark, folder).collect()
    assert len(extended) == len(plain)
    for r in extended:
        assert r.features[:-3] == plain[r.sha256]
        e = entropies[r.sha256]
        np.testing.assert_allclose(r.features[-3:], [min(e), sum(e) / len(e), max(e)] if e else [0, 0, 0], rtol=1e-6)


def test_corpus_classifier_scores_every_record(spark, folder):
    scores = training.train_corpus_classifier(spark, folder, n_trees=3, depth=4).toPandas()
    assert len(scores) == scores.sha256.nunique() == vectors.records(spark, folder).count()
    assert scores.probability.between(0, 1).all()
    assert ((scores.probability > 0.5) == (scores.prediction == 1)).all()
    fitted = scores[(scores.subset == "train") & scores.label.isin([0, 1])]
    assert (fitted.label == fitted.prediction).mean() > fitted.label.value_counts(normalize=True).max()


def test_search_ranks_sets_by_mean_partial_area(spark, folder):
    grid = {"n_trees": (1, 2), "learning_rate": (0.1,), "max_leaves": (4,), "feature_share": (0.5,), "row_share": (1.0,)}
    ranked = training.search_boosted_params(spark, folder, grid).toPandas().sort_values("rank")
    assert list(ranked["rank"]) == [1, 2] and set(ranked.n_trees) == {1, 2}
    folds = ranked[["pauc_0", "pauc_1", "pauc_2"]].astype(float)
    np.testing.assert_allclose(ranked.mean_pauc.astype(float), folds.mean(axis=1))
    assert ranked.mean_pauc.is_monotonic_decreasing
