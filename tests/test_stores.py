"""The group store and reading folders of files, on small made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from conftest import data_dir
from featurelake.operators import cleaning
from featurelake.plans import corpus, ingest
from featurelake.sources import records, stores


@pytest.fixture
def rows(spark, tmp_path):
    data = [(f"k{i}", i % 2, [float(i), None, -1.0, float(i * i)]) for i in range(50)]
    spark.createDataFrame(data, "sha256 string, label int, features array<float>").write.parquet(str(tmp_path / "rows"))
    return spark.read.parquet(str(tmp_path / "rows"))


def test_groups_come_back_in_order_without_a_shuffle(spark, rows, tmp_path):
    store = stores.group_store(str(tmp_path / "store"))
    store.write(rows, [("b", 1), ("none", 0), ("a", 3)], buckets=3)
    back = store.read(spark)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("Bucketed: true") >= 3
    assert sorted(r.values for r in store.read_group(spark, "b").collect()) == [[float(i)] for i in range(50)]


def test_a_new_session_can_read_the_groups(spark, rows, tmp_path):
    store = stores.group_store(str(tmp_path / "store"))
    store.write(rows, [("a", 2), ("b", 2)])
    for table in spark.catalog.listTables():
        if table.name.startswith("featurelake_"):
            spark.sql(f"DROP TABLE {table.name}")
    assert store.read(spark).count() == 50
    with pytest.raises(Exception, match="exists"):
        store.write(rows, [("a", 2), ("b", 2)])


def test_training_matrix_is_what_the_plan_selects(spark):
    folder = data_dir("sf0.001")
    matrix = {r.sha256: r for r in corpus.load_training_matrix(spark, folder).collect()}
    selector = cleaning.selector_from_plan(corpus.clean_feature_groups(spark, folder))
    want = selector.transform(corpus.labelled_vectors(spark, folder)).collect()
    assert len(want) == len(matrix)
    assert all(matrix[r.sha256].features == r.clean and matrix[r.sha256].label == r.label for r in want)


def test_files_of_any_depth_are_analysed(spark, tmp_path):
    contents = {"a.exe": b"MZ" + bytes(range(256)) * 20, "b c+1%.exe": b"", "same.exe": b"C:\\Windows\\x.dll" * 50,
                "copy.exe": b"C:\\Windows\\x.dll" * 50}
    for k, (name, content) in enumerate(contents.items()):
        folder = tmp_path.joinpath("tree", *["sub folder"] * k)
        folder.mkdir(parents=True, exist_ok=True)
        folder.joinpath(name).write_bytes(content)
    read = {r.file: bytes(r.content) for r in records.read_binaries(spark, str(tmp_path / "tree"), "*.exe").collect()}
    assert read == contents
    got = {r.file: r for r in ingest.analyze_file_folder(spark, str(tmp_path / "tree")).collect()}
    assert set(got) == set(contents)
    for name, content in contents.items():
        assert (got[name].sha256, got[name]["size"]) == (hashlib.sha256(content).hexdigest(), len(content))
        assert got[name].sparsity_pct == pytest.approx(100 * (1 - got[name].nonzero / 2381))
    assert got["same.exe"][1:] == got["copy.exe"][1:] and got["b c+1%.exe"].nonzero < 10
    assert got["a.exe"].max == np.float32(len(contents["a.exe"])) and got["a.exe"].median == 0
