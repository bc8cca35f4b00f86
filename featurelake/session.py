"""Session settings, table access and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session key naming a shared folder for tables, models and stream checkpoints
# written by jobs.  When unset, jobs fall back to ``spark.checkpoint.dir`` and then
# to the SQL warehouse folder, both of which a cluster points at shared storage.
WORK_DIR_CONF = "featurelake.work.dir"


def build_session(master: str = "local[*]", app: str = "featurelake",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings every job in this package assumes."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their outputs."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/") + "/featurelake"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/featurelake"


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused output folder for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the session's checkpoint folder; name one under the work root only if none is set."""
    current = checkpoint_dir(spark)
    if current:
        return current
    path = new_work_dir(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return path
