"""Streams of intervals that are written once: sockets' memberships and login sessions.

An interval is final when both its start and its end have arrived, in whatever order
and however late.  Until then its event waits in the stream's state.  What never ends
is written only when the caller closes the log: then an open interval ends at its
cap, and an end event that comes after that is ignored.

Tables below the stream's folder, all written by `batch_id`, so that a repeated micro-batch
replaces only what it wrote itself:

* `seen`: key and kind of every event, by its UTC day.  A copy has the same day, so only
  the days of a micro-batch are looked up to tell copies.
* `waiting`: the events whose interval isn't final, as each micro-batch leaves them.
* `batches`: a row for each micro-batch.
* `intervals`: the results.  Those of a closed log carry the negative of the next batch's number.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley import schemas
from parley.operators import access, delivery
from parley.session import run_dir
from parley.sources.sinks import only_partitions_of, read_or_empty, with_day
from parley.sources.tables import read_log


@dataclass(frozen=True)
class Intervals:
    """The log of a stream, the key of its intervals, the kind that starts one, and how events fold into intervals."""

    log: str
    key: str
    starts: str
    fold: Callable[[DataFrame], DataFrame]
    results: str


SUBSCRIPTIONS = Intervals("connection_events", "conn_id", "connect", delivery.subscriptions,
                          "conn_id BIGINT, path STRING, group STRING, start TIMESTAMP, end TIMESTAMP")
SESSIONS = Intervals("auth_events", "session_id", "login", access.login_sessions,
                     "session_id BIGINT, user_id BIGINT, start TIMESTAMP, end TIMESTAMP")


def _write(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path))


def _waiting(spark: SparkSession, out: str, spec: Intervals, batch_id: int) -> DataFrame:
    """The events that micro-batch `batch_id` left waiting, less those whose interval was closed since."""
    stored = read_or_empty(spark, os.path.join(out, "waiting"), f"{schemas.TABLES[spec.log]}, batch_id BIGINT")
    closed = _intervals(spark, out, spec).filter(F.col("batch_id") == -(batch_id + 2)).select(spec.key)
    return stored.filter(F.col("batch_id") == batch_id).drop("batch_id").join(closed, spec.key, "left_anti")


def _intervals(spark: SparkSession, out: str, spec: Intervals) -> DataFrame:
    return read_or_empty(spark, os.path.join(out, "intervals"), f"{spec.results}, batch_id BIGINT")


def take_batch(spark: SparkSession, out: str, spec: Intervals) -> Callable[[DataFrame, int], None]:
    """The function that handles one micro-batch of the log."""

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = with_day(batch.dropDuplicates([spec.key, "kind"]), "ts").persist()
        seen_path = os.path.join(out, "seen")
        seen = read_or_empty(spark, seen_path, f"{spec.key} BIGINT, kind STRING, day DATE, batch_id BIGINT")
        before = only_partitions_of(rows, seen, ["day"]).filter(F.col("batch_id") < batch_id)
        fresh = rows.join(before, ["day", spec.key, "kind"], "left_anti").select(*batch.columns, "day").persist()
        _write(fresh.select(spec.key, "kind", "day"), seen_path, batch_id, "day")
        events = _waiting(spark, out, spec, batch_id - 1).unionByName(fresh.drop("day")).persist()
        final = events.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n")).filter("n = 2").select(spec.key)
        _write(spec.fold(events.join(final, spec.key, "left_semi")), os.path.join(out, "intervals"), batch_id)
        _write(events.join(final, spec.key, "left_anti"), os.path.join(out, "waiting"), batch_id)
        _write(spark.range(1), os.path.join(out, "batches"), batch_id)
        for frame in (rows, fresh, events):
            frame.unpersist()

    return process


def close_log(spark: SparkSession, out: str, spec: Intervals) -> None:
    """Write the intervals that are still open, each up to its cap; done again, it adds nothing.

    End events without a start stay in the state.
    """
    last = read_or_empty(spark, os.path.join(out, "batches"), "id BIGINT, batch_id BIGINT").agg(F.max("batch_id")).first()[0]
    if last is not None:
        left = _waiting(spark, out, spec, last).filter(F.col("kind") == spec.starts)
        (spec.fold(left).withColumn("batch_id", F.lit(-(last + 2)).cast("long")).write.mode("append")
         .partitionBy("batch_id").parquet(os.path.join(out, "intervals")))


def run_intervals(spark: SparkSession, root: str, spec: Intervals, out: str | None = None, close: bool = True,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read what the log below `root` holds now, resuming from `out`; returns all intervals written so far.

    With `close`, the log is taken as complete, and open intervals are written too.
    """
    out = out or run_dir(spark, "intervals")
    rows = read_log(spark, root, spec.log, stream=True, max_files_per_trigger=max_files_per_trigger)
    query = (rows.writeStream.foreachBatch(take_batch(spark, out, spec)).option("checkpointLocation", os.path.join(out, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if close:
        close_log(spark, out, spec)
    return _intervals(spark, out, spec).drop("batch_id")


def stream_subscriptions(spark: SparkSession, root: str, **how) -> DataFrame:
    """Each socket's membership interval, written once when it has ended or the log is closed."""
    return run_intervals(spark, root, SUBSCRIPTIONS, **how)


def stream_login_sessions(spark: SparkSession, root: str, **how) -> DataFrame:
    """Each login session, written once when it has ended or the log is closed."""
    return run_intervals(spark, root, SESSIONS, **how)
