"""Jobs that keep the stores small and lawful: archive, compaction, erasure."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley import schemas
from parley.operators import erasure, history
from parley.plans.ingest import MESSAGE_ORDER, MESSAGES_BY_DAY
from parley.plans.inputs import Tables
from parley.session import run_dir
from parley.sources.sinks import append_new, read_if_exists, replace_partitions, with_day, write_snapshot

MEGABYTE = 1 << 20


def archive_messages(spark: SparkSession, root: str, cutoff: str = "2026-03-16 00:00:00+00:00", out: str | None = None,
                     archive: str | None = None) -> DataFrame:
    """Move messages from before the cutoff to an archive, but for those that a history page shows.

    Adds them to `archive` (by default ``out/archive``), by UTC day, and only then writes
    the new live store, ``out/messages``.  What the archive holds already leaves the live store
    too, so a run that was stopped can be repeated.  Returns every message with the store it is in.
    """
    t = Tables(spark, root)
    out = out or run_dir(spark, "archive")
    archive = archive or os.path.join(out, "archive")
    narrow = t.messages.select("id", "room_id", "user_id", "date_added")
    shown = history.first_messages(history.known_authors(narrow, t.users), history.HISTORY_SIZE).join(
        t.rooms.select(F.col("id").alias("room_id")), "room_id", "left_semi").select("id")
    old = t.messages.filter(F.col("date_added") < F.lit(cutoff).cast("timestamp")).join(shown, "id", "left_anti")
    archived = append_new(spark, with_day(old, "date_added"), archive, "id", MESSAGES_BY_DAY, ["day"])
    live = history.distinct_messages(t.messages.join(archived.select("id"), "id", "left_anti"))
    write_snapshot(live.select(*history.MESSAGE_COLUMNS), os.path.join(out, "messages"), sort_by=MESSAGE_ORDER)
    live = spark.read.schema(schemas.MESSAGES).parquet(os.path.join(out, "messages"))
    return live.withColumn("archived", F.lit(False)).unionByName(archived.drop("day").withColumn("archived", F.lit(True)))


def _files_by_day(spark: SparkSession, store: str) -> DataFrame:
    """Rows, files and bytes of each day of a message store; no column is read."""
    files = spark.read.schema(MESSAGES_BY_DAY).parquet(store).select("day", "_metadata.file_path", "_metadata.file_size")
    return files.groupBy("day", "file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes")).groupBy("day").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def _write_merged(rows: DataFrame, path: str) -> None:
    """Write days in full, in place of all that an earlier pass left there."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path)


def compact_messages(spark: SparkSession, store: str, target: int = 128 * MEGABYTE) -> DataFrame:
    """Merge the small files of each closed day of a message store into files of about `target` bytes, in place.

    The latest day is still being written and stays as it is.  Merged days are first
    written in full to a folder beside the data that readers don't see.  If a run is stopped
    while it exchanges the files of a day, the next one takes the day from there.
    """
    merged = os.path.join(store, "_merged")
    plain = schemas.MESSAGES
    before = {r.day: r for r in _files_by_day(spark, store).collect()}  # One row for each day.
    left = read_if_exists(spark, merged, MESSAGES_BY_DAY)
    lost = [] if left is None else [r.day for r in left.select("day").distinct().collect() if r.day not in before]
    if lost:
        replace_partitions(spark, left.filter(F.col("day").isin(lost)), store, "day", [str(day) for day in lost], plain)
        before = {r.day: r for r in _files_by_day(spark, store).collect()}
    closed, now = sorted(before)[:-1], before
    # Large files pack rows better than small ones, so a day may need fewer files than its size said at first.
    while crowded := [(day, -(-now[day].bytes // target)) for day in closed if now[day].files > 1 + 2 * now[day].bytes // target]:
        days = [day for day, _ in crowded]
        wanted = F.broadcast(spark.createDataFrame(crowded, "day date, _files long"))  # One row for each day.
        rows = spark.read.schema(MESSAGES_BY_DAY).parquet(store).filter(F.col("day").isin(days)).join(wanted, "day")
        dealt = rows.withColumn("_part", F.expr("pmod(xxhash64(id), _files)")).repartition("day", "_part").drop("_part", "_files")
        _write_merged(dealt.sortWithinPartitions("day", *MESSAGE_ORDER), merged)
        replace_partitions(spark, spark.read.schema(MESSAGES_BY_DAY).parquet(merged), store, "day", [str(day) for day in days], plain)
        now = {r.day: r for r in _files_by_day(spark, store).collect()}
    if left is not None or now is not before:
        _write_merged(spark.createDataFrame([], MESSAGES_BY_DAY), merged)  # Nothing is left to exchange.
    report = [(day, before[day].rows, before[day].files, now[day].files) for day in closed]
    return spark.createDataFrame(report, "day date, rows long, files_before long, files_after long")


def erase_users(spark: SparkSession, root: str, ids: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Erase users (by default every id divisible by 5) from all tables and logs that hold something of theirs.

    Writes each table without their rows, users last, so that a run that was stopped can
    be repeated, and ``out/frames_to_review``: payloads that can't be decoded but may hold
    a name.  Returns how many rows went, by table and id.
    """
    t = Tables(spark, root)
    out = out or run_dir(spark, "erase-users")
    tables = {name: getattr(t, name) for name in erasure.KEYS}
    ids = t.users.filter("id % 5 = 0").select("id") if ids is None else ids
    erased = None
    for name, (keys, on) in erasure.rows_of_users(tables, ids).items():
        path = os.path.join(run_dir(spark, "erased"), name)
        write_snapshot(keys, path)
        keys = spark.read.schema(keys.schema).parquet(path)
        write_snapshot(tables[name].join(keys, on, "left_anti").select(*tables[name].columns), os.path.join(out, name))
        counts = tables[name].join(keys, on, "left_semi").groupBy(F.col(erasure.KEYS[name]).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
        counts = counts.select(F.lit(name).alias("table"), "id", "rows")
        erased = counts if erased is None else erased.unionByName(counts)
    write_snapshot(erasure.unreadable_frames(t.frames), os.path.join(out, "frames_to_review"))
    return erased
