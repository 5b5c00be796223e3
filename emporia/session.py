"""Session helpers: a configured SparkSession and the shared work folder.

Jobs never assume a machine-local scratch folder.  Tables that a job writes on
its own behalf (fan-out outputs, replay checks, streaming sinks) go under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is absent (a laptop or a test) does :func:`work_dir` pick one below the
session's warehouse folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "emporia",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session set up the way the jobs expect: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; without a setting, one below the warehouse in local mode and an error on a cluster."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    root = os.path.join(warehouse, "_emporia_checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, run-specific folder for the tables one job writes."""
    return f"{checkpoint_root(spark)}/emporia/{name}/{uuid.uuid4().hex}"
