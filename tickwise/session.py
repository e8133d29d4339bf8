"""Spark session settings and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job on this library expects; AQE re-plans joins and coalesces
# small shuffles at run time, and skew-join splitting guards hot keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName("tickwise")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, staged tables and saved models of the jobs live
    below it, so that a lost executor or a restarted driver finds them again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one run of a job below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}/{run_id or uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the session's checkpoint folder the SparkContext's checkpoint directory."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(f"{root}/rdd")
    return sc.getCheckpointDir()


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and read it back, cutting its lineage.

    Used where two branches of a plan must see the very same rows of a
    non-deterministic step (a sampled range partitioning): both then read
    the checkpointed files, which also survive the loss of an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
