"""Session settings shared by every job.

Jobs work on wall-clock timestamps (``TIMESTAMP_NTZ``) and on UTC instants. Both are only
unambiguous when the session time zone is UTC, so every job pins it, also on sessions it is
handed. Everything else (shuffle partitions, AQE, memory) is left to whoever built the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job needs for correct results; applied to any session a job receives.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings we recommend for the panel workloads; applied only by ``build_session``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "hourlypanel",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for scripts and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = {**RECOMMENDED_CONF, **REQUIRED_CONF,
            "spark.sql.shuffle.partitions": str(shuffle_partitions)}
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the settings that results depend on; returns the same session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep state or store models work below it. On a cluster it is a
    shared file system path. Only a session in local mode without a setting gets a fresh folder
    of its own, since there the driver and the executors share one machine; on a cluster an
    unset folder is an error, never a machine-local default.
    """
    # The configured folder is stable across sessions (saved models are found again); the
    # context's own checkpoint folder is a per-run subfolder below it.
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="hourlypanel-checkpoints-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(SparkContext.setCheckpointDir) before running stateful or incremental jobs")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def folder_entries(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, bytes and time of change of each entry of a folder, by name; nothing if the folder is missing."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    return sorted((f.getPath().getName(), files.getContentSummary(f.getPath()).getLength(), f.getModificationTime())
                  for f in files.listStatus(folder))


def table_path(data_dir: str, name: str) -> str:
    """Location of one landed table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir \
        else f"{data_dir.rstrip('/')}/{name}.parquet"
