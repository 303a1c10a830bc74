"""Streams whose results are revised when a late event changes them.

Whether a request passes the gate depends on login events that may arrive days or
weeks later.  Instead of waiting for them and dropping
what comes after, every micro-batch stores its rows, finds the results that they
can change, and decides those again with the batch operators from all rows
stored so far.  The newest decision of each key holds, so at any time the
results equal those of a batch run over the rows read, however late or in what
order these came.  A micro-batch writes only its own `batch_id` partitions: one
that is repeated after a failure writes the same rows again.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley import schemas
from parley.operators import access
from parley.session import run_dir
from parley.sources.tables import read_log

Logs = dict[str, DataFrame]


@dataclass(frozen=True)
class Revised:
    """The logs of a stream, the key of its results, which keys new rows touch, and how these are decided."""

    logs: tuple[str, ...]
    key: str
    results: str
    touched: Callable[[Logs, Logs], DataFrame]
    decide: Callable[[SparkSession, str, DataFrame, Logs], DataFrame]


def _write(rows: DataFrame, path: str, batch_id: int) -> None:
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(f"{ddl}, batch_id BIGINT").parquet(path)


def revise_batch(spark: SparkSession, root: str, out: str, spec: Revised) -> Callable[[DataFrame, int], None]:
    """The function that handles one micro-batch of rows tagged with their log."""

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh, stored = {}, {}
        batch = batch.persist()
        for log in spec.logs:
            path = os.path.join(out, log)
            _write(batch.filter(F.col("_log") == log).select(f"{log}.*"), path, batch_id)
            rows = _read(spark, path, schemas.TABLES[log]).filter(F.col("batch_id") <= batch_id)
            fresh[log], stored[log] = rows.filter(F.col("batch_id") == batch_id).drop("batch_id"), rows.drop("batch_id")
        batch.unpersist()
        touched = os.path.join(out, "touched")
        _write(spec.touched(fresh, stored).distinct(), touched, batch_id)
        keys = _read(spark, touched, f"{spec.key} BIGINT").filter(F.col("batch_id") == batch_id).select(spec.key)
        _write(spec.decide(spark, root, keys, stored), os.path.join(out, "decided"), batch_id)

    return process


def run_revised(spark: SparkSession, root: str, spec: Revised, log_root: str | None = None, out: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read what the logs hold now, resuming from `out`, and return the results that hold after it.

    `root` has the stored tables and, without `log_root`, the logs too.
    """
    out = out or run_dir(spark, "revisions")
    tagged = []
    for log in spec.logs:
        rows = read_log(spark, log_root or root, log, stream=True, max_files_per_trigger=max_files_per_trigger)
        kinds = {other: spark.createDataFrame([], schemas.TABLES[other]).schema.simpleString() for other in spec.logs}
        tagged.append(rows.select(F.lit(log).alias("_log"), *[
            F.struct(*rows.columns).alias(log) if other == log else F.lit(None).cast(kinds[other]).alias(other) for other in spec.logs]))
    both = tagged[0] if len(tagged) == 1 else tagged[0].unionByName(tagged[1])
    query = (both.writeStream.foreachBatch(revise_batch(spark, root, out, spec))
             .option("checkpointLocation", os.path.join(out, "_checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    newest = _read(spark, os.path.join(out, "touched"), f"{spec.key} BIGINT").groupBy(spec.key).agg(F.max("batch_id").alias("batch_id"))
    decided = _read(spark, os.path.join(out, "decided"), spec.results)
    return decided.join(newest, [spec.key, "batch_id"]).select(*[c for c in decided.columns if c != "batch_id"])


def _requests_of(fresh: Logs, stored: Logs) -> DataFrame:
    """New requests, and stored ones of the sessions with new events."""
    again = stored["requests"].join(fresh["auth_events"].select("session_id").distinct(), "session_id", "left_semi")
    return fresh["requests"].select("request_id").union(again.select("request_id"))


GATE = Revised(("requests", "auth_events"), "request_id", "request_id BIGINT, route STRING, slug STRING, access STRING", _requests_of,
               lambda spark, root, keys, stored: access.gate_requests(
                   stored["requests"].join(keys, "request_id", "left_semi"), stored["auth_events"]))


def stream_gate_requests(spark: SparkSession, root: str, **where) -> DataFrame:
    """Whether each page request may pass, as requests and login events stream in."""
    return run_revised(spark, root, GATE, **where)
