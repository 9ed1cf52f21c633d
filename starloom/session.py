"""Session setup shared by the command line, the jobs and the tests."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic (overflow raises, as in the source
# systems), UTC dates, and adaptive execution for runtime join choice, partition
# coalescing and skewed-partition splitting.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

# Input that one task reads from files and from a shuffle, unless the session sets it. Reports
# combine rows in memory before they shuffle them; packed sales lines take up to thirty times their
# size there.
TASK_INPUT = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def build_session(master: str | None = None, app_name: str = "starloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **TASK_INPUT, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster sets it; jobs that cut lineage write there so a lost executor
    never loses a materialized intermediate result.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def share_package(spark: SparkSession) -> None:
    """Let Python workers find this package where it is installed for the calling process."""
    installed, workers = str(Path(__file__).parents[1]), spark.sparkContext.environment
    paths = workers.get("PYTHONPATH", "").split(os.pathsep)
    if installed not in paths:
        workers["PYTHONPATH"] = os.pathsep.join(filter(None, [installed, *paths]))


def sizing_conf(input_bytes: int, target_partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of Parquet input.

    Scan splits and shuffle partitions are sized to about ``target_partition_bytes``
    so each task's data fits executor memory; adaptive execution then merges shuffle
    partitions that come out smaller and splits skewed ones.
    """
    partitions = max(1, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes":
            str(4 * target_partition_bytes),
    }
