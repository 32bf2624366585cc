"""Session set-up and the shared scratch location for tables a job writes."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime broadcast conversion, partition
# coalescing and skew-join splitting), UTC session clock, Arrow for pandas exchange.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "snapcast", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions_for(input_bytes: int, cores: int, target_bytes: int = 256 * 1024 * 1024) -> int:
    """A starting shuffle partition count for an input size: about ``target_bytes`` of input per
    partition, never fewer than two per core. Adaptive execution coalesces what turns out small,
    so erring high costs little while erring low makes tasks spill."""
    return max(2 * cores, -(-int(input_bytes) // int(target_bytes)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written intermediate tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's checkpoint folder). Only
    a local-mode session without one gets a fresh temporary folder, so local runs work too; on a
    cluster a missing setting is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="snapcast-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder path under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "snapcast", job, uuid.uuid4().hex)
