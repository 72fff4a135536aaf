"""Session helpers: shared scratch storage and the settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a distributed file system); jobs keep lineage cuts,
    staging tables and stream checkpoints below it. Only a local session without the setting
    gets a fresh temporary folder of its own, so tests can run anywhere.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="flatbed-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the checkpoint root for one run's working table."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def default_cores(spark: SparkSession) -> int:
    """The cores a job may count on: Spark's default parallelism."""
    return int(spark.sparkContext.defaultParallelism)
