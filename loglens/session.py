"""Spark session settings the jobs are designed for, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions at runtime, and the session time zone is UTC so timestamps
# print as the UTC instants the jobs compute with.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Sizing for a large cluster reading on the order of 100 TB of logs. Scan
# splits of 512 MB keep the task count near 200,000; shuffles start from
# many partitions and adaptive execution coalesces them towards 256 MB, so
# every partition fits an executor's memory whatever the stage's volume.
# Lookup-sized tables (host labels, per-host totals) are broadcast up to
# 64 MB, measured at runtime; larger ones are sort-merge joined, and a
# partition over 5x the median and 1 GB is split.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "loglens",
                  extra_conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings in ``RECOMMENDED_CONF``,
    plus ``CLUSTER_CONF`` when ``cluster`` is true."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {}), **(extra_conf or {})}
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="loglens-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/loglens-{purpose}-{uuid.uuid4().hex}"


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet to a new folder below the shared checkpoint
    folder and return the table read back.

    This cuts the lineage like ``checkpoint()`` but computes the plan once
    (a reliable checkpoint of an unpersisted plan computes it twice) and
    survives the loss of any executor. Row order across partitions is not
    kept; callers carry any order they need in a column.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.parquet(folder)
