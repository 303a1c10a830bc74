"""Session settings the operators rely on, and the shared working folder.

All timestamps are UTC, so the session time zone must be UTC for day and
hour buckets to be calendar days and clock hours.  Adaptive execution is
left on so that joins against small dimensions become broadcasts only when
their measured size allows it, and so that skewed join partitions (one busy
room, one chatty bot) are split at run time.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library expects to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "parley") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir``.  Only a local session with no
    such setting gets a folder of its own, made here and registered as the
    checkpoint folder; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running parley jobs")
    made = tempfile.mkdtemp(prefix="parley-")
    sc.setCheckpointDir(made)
    return made


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused output folder for one run of a job."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
