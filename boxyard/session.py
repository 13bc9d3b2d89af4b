"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings for plans at scale: adaptive execution re-plans joins from runtime
# sizes (broadcasting only sides measured below the threshold), splits skewed
# partitions of hot keys and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one entry per registration seq or changed column) lives
    # in RocksDB on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra) -> SparkSession:
    """A session for local runs; on a cluster use the cluster's own builder."""
    builder = (
        SparkSession.builder.master(master)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, outputs, quarantines and streaming
    progress below it, so a lost executor never loses state.  The setting must
    name a folder every executor sees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so no run overwrites another."""
    return os.path.join(checkpoint_root(spark), "boxyard", job, uuid.uuid4().hex)
