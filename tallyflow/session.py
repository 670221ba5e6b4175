"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tallyflow",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the library (UTC clock, AQE on, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and their text outputs
    below this folder, so it must be visible to every executor (HDFS, object
    store, shared mount).  The setting is read from the session; a caller who
    runs without it must set it first.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder with the SparkContext for ``DataFrame.checkpoint``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, computed now and kept in the shared folder; the shuffle files behind them go at once."""
    ensure_checkpoint_dir(rows.sparkSession)
    with _shuffles_removed(rows.sparkSession):
        return rows.checkpoint()


def written(rows: DataFrame, path: str) -> DataFrame:
    """The rows, written as Parquet and read again; the shuffle files behind them go at once."""
    with _shuffles_removed(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of a query when it ends, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(checkpoint_root(spark), "tallyflow-runs", f"{job}-{stamp}-{uuid.uuid4().hex[:8]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that its URI names."""
    return _file_system(spark, path, lambda fs, p: fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the file system that its URI names."""
    return _file_system(spark, path, lambda fs, p: fs.getFileStatus(p).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; a missing folder is empty."""
    return _file_system(spark, path, lambda fs, p: [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else [])


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table; ``path`` must lie in a folder that :func:`new_run_dir` gave to this run."""
    _file_system(spark, path, lambda fs, p: fs.delete(p, True))


def _file_system(spark: SparkSession, path: str, ask):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return ask(location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), location)
