"""Continuous ingest of the frame log, and the counts kept alongside it.

Each micro-batch is decoded and resolved against users and rooms read
afresh, then split into accepted messages and quarantined rejects.  A frame
already stored by an earlier micro-batch is skipped with an anti join
against the stored ids of the same UTC day (copies share their receive
time, so they share the day partition).  Every table is partitioned by
``day`` and ``batch_id`` and written with dynamic partition overwrite, so a
micro-batch replayed after a failure rewrites exactly its own partitions
and changes nothing.  Nothing is dropped for lateness: no watermark is
involved.

The same batches feed two running counts, kept as per-batch partial sums:
rejected frames per clock hour and reason, and accepted frames per room in
five-minute windows.  Reading a count sums its partials.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.functions.times import utc_hour
from parley.operators import resolve
from parley.sources.sinks import only_partitions_of, read_if_exists, with_day
from parley.sources.tables import read_log, scan_table

MESSAGES = "id BIGINT, room_id BIGINT, user_id BIGINT, content STRING, date_added TIMESTAMP, day DATE, batch_id BIGINT"
QUARANTINE = ("frame_id BIGINT, conn_id BIGINT, path STRING, payload STRING, received_at TIMESTAMP, reason STRING, "
              "day DATE, batch_id BIGINT")
REJECTION_COUNTS = "hour TIMESTAMP, reason STRING, frames BIGINT, batch_id BIGINT"
ROOM_ACTIVITY = "room_id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, messages BIGINT, batch_id BIGINT"
WINDOW = "5 minutes"


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _not_stored_before(spark: SparkSession, rows: DataFrame, path: str, ddl: str, key: str, batch_id: int) -> DataFrame:
    stored = read_if_exists(spark, path, ddl)
    if stored is None:
        return rows
    earlier = only_partitions_of(rows, stored, ["day"]).filter(F.col("batch_id") < F.lit(batch_id)).select(key)
    return rows.join(earlier, key, "left_anti")


def ingest_batch(spark: SparkSession, root: str, out: str):
    """The ``foreachBatch`` function writing one micro-batch under ``out``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        users = scan_table(spark, root, "users")
        rooms = scan_table(spark, root, "rooms")
        resolved = resolve.to_store(batch, users, rooms).persist()
        try:
            accepted = with_day(resolve.as_messages(resolved), "date_added")
            accepted = _not_stored_before(spark, accepted, os.path.join(out, "messages"), MESSAGES, "id", batch_id)
            accepted = accepted.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
            rejected = with_day(resolved.filter(~F.col("accepted")).select(
                "frame_id", "conn_id", "path", "payload", "received_at", "reason"), "received_at")
            rejected = _not_stored_before(spark, rejected, os.path.join(out, "quarantine"), QUARANTINE, "frame_id",
                                          batch_id)
            rejected = rejected.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
            _overwrite_partitions(accepted, os.path.join(out, "messages"), ["day", "batch_id"])
            _overwrite_partitions(rejected, os.path.join(out, "quarantine"), ["day", "batch_id"])
            hourly = rejected.groupBy(utc_hour(F.col("received_at")).alias("hour"), "reason", "batch_id").agg(
                F.count(F.lit(1)).alias("frames"))
            _overwrite_partitions(hourly, os.path.join(out, "rejection_counts"), ["batch_id"])
            windows = accepted.groupBy("room_id", F.window("date_added", WINDOW).alias("w"), "batch_id").agg(
                F.count(F.lit(1)).alias("messages")).select(
                "room_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "messages", "batch_id")
            _overwrite_partitions(windows, os.path.join(out, "room_activity"), ["batch_id"])
            accepted.unpersist()
            rejected.unpersist()
        finally:
            resolved.unpersist()
    return process


def start_ingest(spark: SparkSession, frames: DataFrame, root: str, out: str, checkpoint: str,
                 available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start the ingest stream of ``frames`` (a streaming DataFrame) writing under ``out``."""
    writer = frames.writeStream.foreachBatch(ingest_batch(spark, root, out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_ingest(spark: SparkSession, root: str, out: str, frames_root: str | None = None,
               max_files_per_trigger: int | None = None) -> None:
    """Ingest everything the frame log holds now, resuming from ``out/_checkpoint``."""
    frames = read_log(spark, frames_root or root, "frames", stream=True, max_files_per_trigger=max_files_per_trigger)
    query = start_ingest(spark, frames, root, out, os.path.join(out, "_checkpoint"))
    query.awaitTermination()


def ingested(spark: SparkSession, out: str) -> DataFrame:
    """The per-frame ingest outcome of everything the stream stored under ``out``."""
    acc = spark.read.schema(MESSAGES).parquet(os.path.join(out, "messages"))
    rej = read_if_exists(spark, os.path.join(out, "quarantine"), QUARANTINE)
    accepted = acc.select(F.col("id").alias("frame_id"), F.lit(True).alias("accepted"),
                          F.lit(None).cast("string").alias("reason"), "id", "room_id", "user_id", "content",
                          "date_added")
    if rej is None:
        return accepted
    rejected = rej.select("frame_id", F.lit(False).alias("accepted"), "reason",
                          F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("bigint").alias("room_id"),
                          F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("string").alias("content"),
                          F.lit(None).cast("timestamp").alias("date_added"))
    return accepted.unionByName(rejected)


def rejection_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rejected frames per clock hour and reason, summed over the stored partial counts."""
    parts = spark.read.schema(REJECTION_COUNTS).parquet(os.path.join(out, "rejection_counts"))
    return parts.groupBy("hour", "reason").agg(F.sum("frames").cast("bigint").alias("frames"))


def room_activity(spark: SparkSession, out: str) -> DataFrame:
    """Accepted frames per room and five-minute window, summed over the stored partial counts."""
    parts = spark.read.schema(ROOM_ACTIVITY).parquet(os.path.join(out, "room_activity"))
    return parts.groupBy("room_id", "window_start", "window_end").agg(
        F.sum("messages").cast("bigint").alias("messages"))
