"""Spark session and working-folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job of the package relies on: UTC wall clock for the
# timestamp-without-zone columns, adaptive execution for skew and partition
# sizing, and ANSI mode (Spark's default) so bad casts fail loudly unless a
# try_* function is used on purpose.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "demandseries", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    On a cluster, leave ``master`` to the launcher and size
    ``shuffle_partitions`` to the data (about 128-256 MB per shuffle partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    Jobs that save stages or cut lineage write below this folder, which on a
    cluster must be visible to every executor (HDFS, object store). It is read
    from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
