"""Sinks and stores: group tables, the partitioned vector store, small result tables and models.

All paths are arguments; nothing here deletes data.  Writes use ``errorifexists``
by default so a run never overwrites another run's output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from featurelake.operators.tables import join_groups, missing_from, union_subsets
from featurelake.operators.vectors import split_groups


@dataclass(frozen=True)
class TableStore:
    """Named Parquet tables under one folder: metadata, history, importance, summaries."""
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, name: str, df: DataFrame, mode: str = "errorifexists") -> str:
        df.write.mode(mode).parquet(self.path(name))
        return self.path(name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))


def table_store(root: str) -> TableStore:
    return TableStore(root)


@dataclass(frozen=True)
class VectorStore:
    """Feature vectors with metadata, partitioned by ``subset`` so a subset read prunes files."""
    root: str

    @property
    def matrix_path(self) -> str:
        return f"{self.root.rstrip('/')}/matrix"

    def write(self, features: DataFrame, mode: str = "errorifexists") -> None:
        """Write the matrix by subset, large ones by many tasks, plus metadata per subset and combined."""
        (features.hint("rebalance", "subset").write.mode(mode)
         .partitionBy("subset").parquet(self.matrix_path))
        spark, tables = features.sparkSession, TableStore(self.root)
        for subset in ("train", "test"):
            tables.write(f"metadata_{subset}", self.read(spark, subset).select("sha256", "label", "appeared", "avclass"), mode)
        tables.write("metadata", union_subsets(*(tables.read(spark, f"metadata_{s}") for s in ("train", "test"))), mode)

    def extend(self, features: DataFrame) -> None:
        """Append rows to the matrix, and to the metadata tables what the matrix holds beyond them.

        Stored files are left alone.  If a run breaks off between the two steps, the next one
        completes the metadata.
        """
        features.hint("rebalance", "subset").write.mode("append").partitionBy("subset").parquet(self.matrix_path)
        spark, tables = features.sparkSession, TableStore(self.root)

        for subset in ("train", "test"):
            rows = self.read(spark, subset).select("sha256", "label", "appeared", "avclass")
            tables.write(f"metadata_{subset}", missing_from(rows, tables.read(spark, f"metadata_{subset}")), "append")
        both = union_subsets(*(tables.read(spark, f"metadata_{s}") for s in ("train", "test")))
        tables.write("metadata", missing_from(both, tables.read(spark, "metadata")), "append")

    def read(self, spark: SparkSession, subset: str | None = None) -> DataFrame:
        """All rows, or only ``train`` / ``test`` (a partition filter: other files are not read)."""
        df = spark.read.parquet(self.matrix_path)
        return df if subset is None else df.where(F.col("subset") == subset)


def vector_store(root: str) -> VectorStore:
    return VectorStore(root)


@dataclass(frozen=True)
class GroupStore:
    """Feature groups in one table, partitioned by group and bucketed by key, next to their metadata.

    Each group is a folder of its own that can be read alone.  Equal keys lie in equally
    numbered buckets, so putting groups side by side needs no shuffle.
    """
    root: str

    def write(self, rows: DataFrame, widths: Sequence[tuple[str, int]], col: str = "features",
              keep: Sequence[str] = ("label",), key: str = "sha256", buckets: int | None = None) -> None:
        """Cut the vectors in ``col`` into groups of ``widths``, in order, and write all of them in one job.

        ``rows`` is read twice: pass a stored table.  ``buckets`` defaults to the number of
        shuffle partitions; choose it so that one bucket of all groups fits into a task.
        """
        spark = rows.sparkSession
        count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        meta = rows.select(key, *keep)
        layout_rows = [(k, name, width, count, key, ", ".join(f"`{c}` {kind}" for c, kind in meta.dtypes)) for k, (name, width) in enumerate(widths)]
        TableStore(self.root).write("group_layout", spark.createDataFrame(
            layout_rows, "position int, grp string, width int, buckets int, key string, metadata string"))
        named = F.array(*(F.struct(F.lit(name).alias("grp"), F.col(name).alias("values")) for name, _ in widths))
        cut = split_groups(rows.repartition(count, key).select(key, col), col, widths)
        groups, metadata = self._tables(spark, written=False)
        cut.select(key, F.inline(named)).select(key, "values", "grp").write.insertInto(groups)
        meta.repartition(count, key).write.insertInto(metadata)

    def read(self, spark: SparkSession, col: str = "features") -> DataFrame:
        """The metadata with all groups put together again in column ``col``, joined bucket by bucket."""
        order = self._layout(spark)
        groups, metadata = (spark.table(name) for name in self._tables(spark))
        parts = [groups.where(F.col("grp") == r["grp"]).select(r["key"], F.col("values").alias(r["grp"])).hint("merge")
                 for r in order]
        return join_groups(parts, metadata, order[0]["key"]).select(
            *metadata.columns, F.concat(*(r["grp"] for r in order)).alias(col))

    def read_group(self, spark: SparkSession, name: str) -> DataFrame:
        """One group alone as ``key, values``; the other groups' files are not read."""
        return spark.table(self._tables(spark)[0]).where(F.col("grp") == name).drop("grp")

    def _layout(self, spark: SparkSession) -> list[Row]:
        return TableStore(self.root).read(spark, "group_layout").orderBy("position").collect()

    def _tables(self, spark: SparkSession, written: bool = True) -> tuple[str, str]:
        """The catalog's names of both tables, which a new session must define before it can use the buckets."""
        first = self._layout(spark)[0]
        stem = "featurelake_" + hashlib.md5(self.root.encode()).hexdigest()
        names = f"{stem}_groups", f"{stem}_metadata"
        key, buckets = first["key"], first["buckets"]
        columns = (f"`{key}` string, `values` array<float>, grp string", first["metadata"])
        for name, declared, split, folder in zip(names, columns, ("PARTITIONED BY (grp)", ""), ("groups", "metadata")):
            if not spark.catalog.tableExists(name):
                place = f"{self.root.rstrip('/')}/{folder}".replace("'", "\\'")
                spark.sql(f"CREATE TABLE {name} ({declared}) USING parquet {split} CLUSTERED BY (`{key}`) "
                          f"SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{place}'")
                if split and written:
                    spark.catalog.recoverPartitions(name)
        return names


def group_store(root: str) -> GroupStore:
    return GroupStore(root)


@dataclass(frozen=True)
class ModelStore:
    """A saved ``PipelineModel`` (preparation plus classifier) with its expected input width."""
    root: str

    def save(self, model: PipelineModel, width: int) -> None:
        model.write().save(f"{self.root.rstrip('/')}/model")
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(width,)], "width int").write.mode("errorifexists").parquet(
            f"{self.root.rstrip('/')}/width")

    def load(self, spark: SparkSession) -> tuple[PipelineModel, int]:
        model = PipelineModel.load(f"{self.root.rstrip('/')}/model")
        width = spark.read.parquet(f"{self.root.rstrip('/')}/width").first()["width"]
        return model, int(width)


def model_store(root: str) -> ModelStore:
    return ModelStore(root)
