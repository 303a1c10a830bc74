"""Stream jobs over a folder of logs, run until they have read everything.

Each job writes under a fresh run folder (or ``out``) with its checkpoint
beside its tables; running it again with the same ``out`` resumes from the
checkpoint and neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.session import run_dir
from parley.streaming import ingest, jobs


def stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the frame log as a stream; the per-frame outcome equals the batch ingest."""
    return jobs.run_ingest(spark, root, out or run_dir(spark, "stream-ingest"))


def stream_rejections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rejected frames per clock hour and reason, counted as the frame stream is ingested."""
    out = out or run_dir(spark, "stream-rejections")
    jobs.run_ingest(spark, root, out)
    return ingest.rejection_counts(spark, out)


def stream_room_activity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accepted frames per room in five-minute windows, counted as the frame stream is ingested."""
    out = out or run_dir(spark, "stream-room-activity")
    jobs.run_ingest(spark, root, out)
    return ingest.room_activity(spark, out)
