"""Running the ingest stream over a folder of logs until they have read everything.

Each job reads its log as a file stream under the declared schema, keeps
its checkpoint under its output folder and appends what it emits to a
Parquet table there; rerunning with the same folder resumes from the
checkpoint.  The availableNow trigger reads what the log holds now and
stops, which is also how a scheduled run catches up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.streaming import ingest


def run_ingest(spark: SparkSession, root: str, out: str, log_root: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the frame log through the ingest; returns the per-frame outcome stored so far."""
    ingest.run_ingest(spark, root, out, frames_root=log_root, max_files_per_trigger=max_files_per_trigger)
    return ingest.ingested(spark, out)
