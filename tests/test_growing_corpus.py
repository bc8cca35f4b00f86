"""Adding shards to a stored corpus, and how classifiers age as months pass."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from featurelake.plans import ingest, training
from featurelake.sources import stores

FOLDER = data_dir("sf0.001")


def _rows(df):
    return sorted(map(tuple, df.select(*ingest.STORED).collect()), key=lambda r: r[0])


def _store(spark, root):
    held = ingest.build_vector_store(spark, FOLDER).orderBy("sha256").limit(12)
    store = stores.vector_store(str(root))
    store.write(held)
    return store


def test_shards_are_added_once_and_in_any_portion(spark, tmp_path):
    lines = ingest.record_lines(spark, FOLDER)
    whole, portions = _store(spark, tmp_path / "whole"), _store(spark, tmp_path / "portions")
    before = _rows(whole.read(spark))
    # Made-up conflict: a stored key arrives again with another label, from a test shard.
    known = lines.limit(1).select(F.lit("raw/test/again").alias("shard"), F.lit(1).cast("long").alias("line_no"),
                                  F.lit(f'{{"sha256": "{before[0][0]}", "label": 7}}').alias("line"))
    files = {f: os.stat(f).st_mtime_ns for f in map(str, (tmp_path / "whole").rglob("*.parquet"))}
    added = _rows(ingest.add_shards(spark, whole, lines.unionByName(known)))
    assert added and all(os.stat(f).st_mtime_ns == t for f, t in files.items())
    assert _rows(whole.read(spark)) == sorted(before + added, key=lambda r: r[0])
    assert ingest.add_shards(spark, whole, lines).count() == 0
    for shard in sorted(r.shard for r in lines.select("shard").distinct().collect()):
        ingest.add_shards(spark, portions, lines.where(F.col("shard") == shard))
    assert _rows(portions.read(spark)) == _rows(whole.read(spark))
    metadata = stores.table_store(whole.root).read(spark, "metadata")
    assert sorted((r.sha256, r.subset) for r in metadata.collect()) == [r[:2] for r in _rows(whole.read(spark))]


def test_extended_corpus_keeps_what_it_held(spark):
    rows = ingest.extend_vector_store(spark, FOLDER)
    assert rows.count() == rows.select("sha256").distinct().count()
    assert _rows(rows.where("not added")) == _rows(ingest.build_vector_store(spark, FOLDER))
    arrived = {r.sha256 for r in ingest.featurize_record_shards(spark, FOLDER).select("sha256").collect()}
    held = set(pq.read_table(f"{FOLDER}/pe_records.parquet", columns=["sha256"])["sha256"].to_pylist())
    assert {r.sha256 for r in rows.where("added").select("sha256").collect()} == arrived - held


def test_each_month_is_tested_by_models_of_earlier_ones(spark, tmp_path):
    records = spark.read.parquet(f"{data_dir('sf0.01')}/pe_records.parquet").dropDuplicates(["sha256"])
    # Made-up months: the first has one class only.
    month = F.when(F.col("label") == 0, F.element_at(F.array(*map(F.lit, ["2020-01", "2020-02", "2020-03", ""])), 1 + F.pmod(F.hash("sha256"), F.lit(4))))
    records.where("label in (-1, 0, 1)").withColumn("appeared", F.coalesce(month, F.element_at(
        F.array(F.lit("2020-02"), F.lit("2020-03")), 1 + F.pmod(F.hash("sha256"), F.lit(2))))).write.parquet(str(tmp_path / "pe_records.parquet"))
    used = spark.read.parquet(str(tmp_path / "pe_records.parquet")).where("label in (0, 1) and appeared <> ''").toPandas()
    sizes = used.groupby("appeared").size()
    got = {(r.trained_to, r.tested): r for r in training.model_ageing(spark, str(tmp_path), n_trees=2, depth=3).collect()}
    assert set(got) == {("2020-01", "2020-02"), ("2020-01", "2020-03"), ("2020-02", "2020-03")}
    for (trained, tested), row in got.items():
        assert (row.n_train, row.n_test) == (sizes[sizes.index <= trained].sum(), sizes[tested])
    assert all(v is None for v in got["2020-01", "2020-02"][4:])
    last = got["2020-02", "2020-03"]
    share = used[used.appeared <= "2020-02"].label.mean()
    assert last.train_accuracy > max(share, 1 - share) and 0 <= last.accuracy <= 1
    assert last.f1 == pytest.approx(2 * last.precision * last.recall / ((last.precision + last.recall) or 1))
