"""Training on made-up rows and on the small corpus: prefixes, merged forests, stop rules and saved models."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from conftest import data_dir
from featurelake.operators import cleaning
from featurelake.plans import corpus
from featurelake.plans import training as jobs
from featurelake.sources import stores

MEASURES = ("accuracy", "precision", "recall", "f1")


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    """300 made-up rows whose label mostly follows two of six columns; the last column is constant."""
    rnd = random.Random(3)
    data = []
    for i in range(300):
        x = [rnd.random() for _ in range(5)]
        label = float(x[0] + x[1] > 1) if rnd.random() < 0.9 else float(rnd.randrange(2))
        data.append((f"{i:04d}", label, "train" if i % 5 else "test", [*x[:4], None if i % 7 == 0 else x[4], 1.0]))
    path = str(tmp_path_factory.mktemp("rows") / "rows")
    spark.createDataFrame(data, "sha256 string, label double, split string, features array<float>").coalesce(1).write.parquet(path)
    return spark.read.parquet(path).withColumn("x", array_to_vector(F.transform(
        "features", lambda v: F.coalesce(v.cast("double"), F.lit(0.0)))))


def probabilities(model, rows):
    return [r.p for r in model.transform(rows).orderBy("sha256").select(F.get(vector_to_array("probability"), 1).alias("p")).collect()]


def test_importance_ranks_every_cleaned_column(spark):
    ranked = jobs.feature_importance(spark, data_dir("sf0.001"), n_trees=2, depth=3).toPandas()
    assert sorted(ranked["rank"]) == list(range(1, len(ranked) + 1)) and ranked.global_idx.is_unique
    assert ranked.importance.sum() == pytest.approx(1) and (ranked.importance >= 0).all()
    ordered = ranked.sort_values("rank")
    assert ordered.importance.is_monotonic_decreasing


def test_network_is_saved_with_its_scaler_and_checks_the_width(spark, monkeypatch):
    root = []
    monkeypatch.setattr(jobs, "new_work_dir", lambda s, job: root.append(corpus.new_work_dir(s, job)) or root[-1])
    history = jobs.train_network_model(spark, data_dir("sf0.001"), hidden=(4,), max_epochs=2, iterations_per_epoch=2)
    assert history.where("is_best").count() <= 1 and 1 <= history.count() <= 2
    model, width = stores.model_store(f"{root[0]}/network").load(spark)
    narrow = spark.createDataFrame([([1.0] * (width - 1),)], "features array<float>")
    with pytest.raises(Exception, match="width"):
        model.transform(narrow).collect()


def test_classifiers_are_ranked_on_the_same_records(spark):
    small = {"gbt_deep": {"trees_per_epoch": 1, "max_epochs": 1}, "gbt_medium": {"trees_per_epoch": 1, "max_epochs": 1},
             "gbt_shallow": {"max_trees": 1}, "forest": {"first": 2, "last": 2}, "mlp": {"hidden": (3,), "max_epochs": 1}}
    ranked = jobs.select_classifier(spark, data_dir("sf0.001"), small).toPandas().sort_values("rank")
    assert list(ranked["rank"]) == [1, 2, 3, 4, 5] and set(ranked.model) == set(small)
    keys = list(zip(-ranked.recall, -ranked.f1, -ranked.precision, -ranked.accuracy, ranked.model))
    assert keys == sorted(keys)


def test_score_binaries(spark):
    rows = jobs.score_binaries(spark, data_dir("sf0.001"), n_trees=3, depth=3).collect()
    assert len(rows) == 30
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == int(r.probability > 0.5) for r in rows)


def test_standard_deviation_of_constant_columns_is_one(spark, rows):
    scaler = cleaning.fit_standardizer(rows.where("split = 'train'"), "features", "z", as_vector=True)
    z = np.array([r.z.toArray() for r in scaler.transform(rows.where("split = 'train'")).select("z").collect()])
    assert np.abs(z[:, 5]).max() < 1e-12 and z[:, :4].std(0) == pytest.approx(np.ones(4), rel=1e-5)
