"""Spark session settings and the shared work folder.

On a cluster the session comes from the platform; `configure` only fills settings that are unset.
Jobs that cut lineage or keep state (streaming checkpoints, stored tables) write below the
folder named by `spark.checkpoint.dir`, which a cluster points at shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import warnings

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins and partition counts from runtime sizes;
# skew-join splitting is a second line of defence behind the explicit hot-person salting.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Per-person rows are wide and costly to compute but few bytes after partial aggregation;
    # a small floor keeps several tasks on the final stages when a shuffle is small.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cohortlens",
                  extra: dict | None = None) -> SparkSession:
    """A local session for development and tests (the UI stays off)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("COHORTLENS_DRIVER_MEMORY", "8g"))
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables: the session's checkpoint dir.

    A `spark.checkpoint.dir` setting is registered with the context when needed. Without one, a
    local-mode session (a development run or a test) gets a fresh folder, with a warning; any
    other session fails, since a machine-local folder is not shared by the executors.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir is unset: point it at storage every executor shares")
    local = tempfile.mkdtemp(prefix="cohortlens-")
    warnings.warn(
        "spark.checkpoint.dir is unset; using local folder %s (set it to shared storage on a cluster)"
        % local
    )
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder below the work root for one run of `job`; never reused across runs."""
    return "%s/%s/run-%s" % (work_root(spark), job, uuid.uuid4().hex[:12])
