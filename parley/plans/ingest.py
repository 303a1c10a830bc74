"""Ingest and refresh jobs: frames in, message store and quarantine out.

Each job writes under a fresh run folder inside the shared folder named by
``spark.checkpoint.dir`` (or under ``out`` when the caller names one) and
returns what it wrote, read back from storage.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley import schemas
from parley.operators import history, maintenance, matching, reports, resolve, sketches
from parley.plans.inputs import Tables
from parley.session import run_dir
from parley.sources import frame_logs, site_dumps
from parley.sources.sinks import (MICROSECONDS, append_new, only_partitions_of, read_if_exists, replace_partitions, with_day,
                                  write_json_lines, write_snapshot)
from parley.sources.tables import read_frames
from parley.operators.delivery import deliveries, subscriptions

MESSAGES_BY_DAY = schemas.MESSAGES + ", day DATE"
# Constraints a refreshed message snapshot must satisfy.
REFRESH_GUARANTEES = ("messages_id_duplicate", "messages_orphan_room", "messages_orphan_user", "messages_id_null")
# Message snapshots are written in this order within each file, for row-group skipping by room.
MESSAGE_ORDER = ["room_id", "date_added", "id"]
QUARANTINE = "frame_id BIGINT, conn_id BIGINT, path STRING, payload STRING, received_at TIMESTAMP, reason STRING, day DATE"


def store_frames(spark: SparkSession, resolved: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Append accepted frames of ``resolve.to_store`` to ``out/messages`` and rejects to ``out/quarantine``, both by UTC day.

    Both appends skip ids already stored, so rerunning on the same log
    leaves both tables unchanged.  A frame is in one of them only: one that is
    accepted after a repair leaves quarantine, one that fails for another reason
    by then gets that reason, and a stored message stays stored.
    """
    quarantine = os.path.join(out, "quarantine")
    rerun = read_if_exists(spark, quarantine, QUARANTINE) is not None
    resolved = resolved.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = with_day(resolve.as_messages(resolved), "date_added")
        rejected = with_day(resolved.filter(~F.col("accepted")).select(
            "frame_id", "conn_id", "path", "payload", "received_at", "reason"), "received_at")
        stored = append_new(spark, accepted, os.path.join(out, "messages"), "id", MESSAGES_BY_DAY, ["day"])
        if rerun:
            ids = only_partitions_of(rejected, stored, ["day"]).select("day", F.col("id").alias("frame_id"))
            rejected = rejected.join(ids, ["day", "frame_id"], "left_anti")
        quarantined = append_new(spark, rejected, quarantine, "frame_id", QUARANTINE, ["day"])
        if rerun:
            quarantined = judge_quarantine(spark, with_day(resolved, "received_at").select("frame_id", "day", F.col("reason").alias("now")), out)
    finally:
        resolved.unpersist()
    return stored, quarantined


def judge_quarantine(spark: SparkSession, verdicts: DataFrame, out: str) -> DataFrame:
    """Apply new verdicts (frame_id, day, now) to ``out/quarantine``: frames without a reason leave it, others get theirs.

    Only days on which something changes are written anew.
    """
    path = os.path.join(out, "quarantine")
    held = spark.read.schema(QUARANTINE).parquet(path)
    judged = held.join(verdicts.withColumn("_judged", F.lit(True)), ["day", "frame_id"], "left")
    changed = F.col("_judged").isNotNull() & ~F.col("now").eqNullSafe(F.col("reason"))
    days = [r["day"] for r in judged.filter(changed).select("day").distinct().collect()]
    if days:
        left = judged.filter(F.col("day").isin(days) & (F.col("_judged").isNull() | F.col("now").isNotNull()))
        left = left.withColumn("reason", F.coalesce("now", "reason")).select(*held.columns)
        replace_partitions(spark, left, path, "day", [str(day) for day in days], QUARANTINE.removesuffix(", day DATE"))
    return spark.read.schema(QUARANTINE).parquet(path)


def replay_rejects(spark: SparkSession, root: str, users: DataFrame | None = None, rooms: DataFrame | None = None,
                   out: str | None = None) -> DataFrame:
    """Judge rejected frames again after users and rooms were repaired, and store those that now pass.

    By default, the repair is the merging of users with one name and of rooms with
    one slug.  Returns each frame that the stored users and rooms reject, with its first
    reason, its new one, and its message if it has none.  Recovered frames move from
    ``out/quarantine`` to ``out/messages``; done again, nothing changes.
    """
    t = Tables(spark, root)
    out = out or run_dir(spark, "replay")
    users = maintenance.without_duplicates(t.users, "username") if users is None else users
    rooms = maintenance.without_duplicates(t.rooms, "slug") if rooms is None else rooms
    resolved = resolve.to_store(t.frames, t.users, t.rooms).persist(StorageLevel.MEMORY_AND_DISK)
    rejected = resolved.filter(~F.col("accepted")).select(*t.frames.columns, F.col("reason").alias("first_reason"))
    path = os.path.join(run_dir(spark, "replayed"), "judged")
    write_snapshot(resolve.resolve(rejected, users, rooms).select(
        "frame_id", "first_reason", "reason", "accepted", "room_id", "user_id", "content", "received_at"), path)
    store_frames(spark, resolved, out)
    judged = spark.read.parquet(path)
    append_new(spark, with_day(resolve.as_messages(judged), "date_added"), os.path.join(out, "messages"), "id", MESSAGES_BY_DAY, ["day"])
    judge_quarantine(spark, with_day(judged, "received_at").select("frame_id", "day", F.col("reason").alias("now")), out)
    return judged.select("frame_id", "first_reason", "reason", "room_id", "user_id", "content",
                         F.when(F.col("accepted"), F.col("received_at")).alias("date_added"))


def import_frame_log(spark: SparkSession, path: str, out: str | None = None, stream: bool = False) -> DataFrame:
    """Load a log of JSON text lines into ``out/frames``, and lines that can't be read into ``out/broken_lines``.

    As a stream, it takes the lines that have come since the last run with the same
    ``out``; as a batch, all of them, in place of an earlier run's.
    """
    out = out or run_dir(spark, "frame-log")
    lines = frame_logs.read_lines(spark, path, stream)
    tables = {"frames": frame_logs.frames_of(lines), "broken_lines": frame_logs.broken_lines(lines)}
    for name, rows in tables.items():
        target = os.path.join(out, name)
        if stream:
            # Each sink keeps account of its own files, so a repeated micro-batch adds no row twice.
            (rows.writeStream.format("parquet").option("path", target).option("checkpointLocation", os.path.join(out, f"_checkpoint_{name}"))
             .trigger(availableNow=True).start().awaitTermination())
        else:
            write_snapshot(rows, target)
    return read_frames(spark, out)


def import_site_dump(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load a text dump of the site's database into the tables ``rooms``, ``users`` and ``messages`` below ``out``.

    Lines that can't be read are listed in ``out/broken_lines``.  Passwords and e-mail
    addresses are stored nowhere.  Returns the records of all three kinds.
    """
    out = out or run_dir(spark, "site-dump")
    lines = site_dumps.read_lines(spark, path)
    write_snapshot(site_dumps.records(lines), os.path.join(out, "records"))
    write_snapshot(site_dumps.broken_lines(lines), os.path.join(out, "broken_lines"))
    records = spark.read.parquet(os.path.join(out, "records"))
    for kind in ("room", "user", "message"):
        columns = [field.split()[0] for field in schemas.TABLES[f"{kind}s"].split(", ")]
        write_snapshot(records.filter(F.col("kind") == kind).select(*columns), os.path.join(out, f"{kind}s"))
    return records


def match_site_messages(spark: SparkSession, site: DataFrame, frames: DataFrame, users: DataFrame, rooms: DataFrame,
                        out: str | None = None) -> DataFrame:
    """Find the logged frame that each of the site's own messages came from.

    Writes ``out/messages``: the site's messages, and with new ids above theirs the accepted
    frames that have none.  Returns each accepted frame with its message, if it has one.
    """
    out = out or run_dir(spark, "site-messages")
    # Read several times, so it is resolved once and stored.
    write_snapshot(resolve.accepted_messages(frames, users, rooms), os.path.join(out, "accepted"))
    accepted = spark.read.schema(schemas.MESSAGES).parquet(os.path.join(out, "accepted"))
    write_snapshot(matching.match_messages(accepted, site), os.path.join(out, "matches"))
    matches = spark.read.parquet(os.path.join(out, "matches"))
    alone = accepted.join(matches.filter("message_id is null").select(F.col("frame_id").alias("id")), "id", "left_semi")
    last = site.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    added = maintenance.assign_ids(alone.withColumnRenamed("id", "frame_id"), "frame_id", last)
    write_snapshot(site.select(*history.MESSAGE_COLUMNS).unionByName(added.select(*history.MESSAGE_COLUMNS)),
                   os.path.join(out, "messages"), sort_by=MESSAGE_ORDER)
    return matches


def outcome_of(stored: DataFrame, quarantined: DataFrame) -> DataFrame:
    """The per-frame ingest result, rebuilt from the two stored tables."""
    acc = stored.select(F.col("id").alias("frame_id"), F.lit(True).alias("accepted"),
                        F.lit(None).cast("string").alias("reason"), "id", "room_id", "user_id", "content",
                        "date_added")
    rej = quarantined.select("frame_id", F.lit(False).alias("accepted"), "reason",
                             F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("bigint").alias("room_id"),
                             F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("string").alias("content"),
                             F.lit(None).cast("timestamp").alias("date_added"))
    return acc.unionByName(rej)


def ingest_frames(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode and resolve the frame log, store accepted frames and quarantine the rest."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "ingest")
    stored, quarantined = store_frames(spark, resolve.to_store(t.frames, t.users, t.rooms), out)
    return outcome_of(stored, quarantined)


def append_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the accepted frames of the log to a day-partitioned message table; a rerun adds nothing."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "append")
    rows = with_day(resolve.accepted_messages(t.frames, t.users, t.rooms), "date_added")
    return append_new(spark, rows, os.path.join(out, "messages"), "id", MESSAGES_BY_DAY, ["day"])


def merge_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the log's accepted frames into the message snapshot, written to a new location."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "merge")
    merged = maintenance.merge_messages(t.messages, resolve.accepted_messages(t.frames, t.users, t.rooms))
    path = os.path.join(out, "messages")
    write_snapshot(merged, path, sort_by=MESSAGE_ORDER)
    return spark.read.schema(schemas.MESSAGES).parquet(path)


def lost_parents(spark: SparkSession, messages: DataFrame, t: Tables) -> tuple[DataFrame, DataFrame]:
    """The ids of rooms and of users that ``messages`` name but the tables lack, stored so that their size is known."""
    out, found = run_dir(spark, "lost"), []
    for col, parent in (("room_id", t.rooms), ("user_id", t.users)):
        write_snapshot(maintenance.lost_ids(messages, col, parent), os.path.join(out, col))
        found.append(spark.read.schema("id BIGINT").parquet(os.path.join(out, col)))
    return found[0], found[1]


def repair_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Collapse copies and set orphans aside: kept rows to a new snapshot, orphans to quarantine."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "repair")
    judged = maintenance.repair_messages(t.messages, *lost_parents(spark, t.messages, t))
    write_snapshot(judged, os.path.join(out, "judged"))
    judged = spark.read.parquet(os.path.join(out, "judged"))
    write_snapshot(judged.filter(F.col("kept")).select(*history.MESSAGE_COLUMNS), os.path.join(out, "messages"),
                   sort_by=MESSAGE_ORDER)
    write_snapshot(judged.filter(~F.col("kept")), os.path.join(out, "orphans"))
    return judged


def daily_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nightly refresh: ingest the log, merge it, drop copies and orphans, rebuild every history page.

    Writes ``ingest`` (accepted frames and the quarantine of rejected
    ones), ``judged`` (every merged message with its verdict), ``orphans``,
    ``messages`` (the refreshed snapshot, by day), ``audit`` with the
    integrity counts of the new snapshot, and ``histories``.  Fails when the
    audit finds copies or orphans in the new snapshot.
    """
    t = Tables(spark, root)
    out = out or run_dir(spark, "refresh")
    store_frames(spark, resolve.to_store(t.frames, t.users, t.rooms), os.path.join(out, "ingest"))
    ingested = spark.read.schema(MESSAGES_BY_DAY).parquet(os.path.join(out, "ingest", "messages"))
    merged = maintenance.merge_messages(t.messages, ingested.drop("day"))
    named = ["room_id", "user_id"]
    lost_rooms, lost_users = lost_parents(spark, t.messages.select(*named).unionByName(ingested.select(*named)), t)
    # Judged once and stored; the orphans and the new snapshot are both read from it.
    write_snapshot(maintenance.repair_messages(merged, lost_rooms, lost_users), os.path.join(out, "judged"))
    judged = spark.read.parquet(os.path.join(out, "judged"))
    write_snapshot(judged.filter(~F.col("kept")), os.path.join(out, "orphans"))
    snapshot_path = os.path.join(out, "messages")
    write_snapshot(with_day(judged.filter(F.col("kept")).select(*history.MESSAGE_COLUMNS), "date_added"),
                   snapshot_path, ["day"], sort_by=MESSAGE_ORDER)
    snapshot = spark.read.schema(MESSAGES_BY_DAY).parquet(snapshot_path).drop("day")
    audit_path = os.path.join(out, "audit")
    write_snapshot(maintenance.audit_integrity(t.rooms, t.users, snapshot), audit_path)
    # The audit is one row per constraint (14 rows); the refresh must leave no copies and no orphans.
    broken = {r["check"]: r["violations"] for r in spark.read.parquet(audit_path).collect()
              if r["check"] in REFRESH_GUARANTEES and r["violations"]}
    if broken:
        raise RuntimeError(f"refreshed message snapshot fails its audit: {broken}")
    pages = history.room_histories(snapshot, t.rooms, t.users, lost_users=lost_users)
    pages_path = os.path.join(out, "histories")
    write_snapshot(pages, pages_path)
    return spark.read.parquet(pages_path).select(
        "room_id", "slug", "pos", "message_id", "username", "content", "date_added")


def deliver_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the log, fan accepted frames out to group members, write one JSON line per delivery."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "deliver")
    store_frames(spark, resolve.to_store(t.frames, t.users, t.rooms), os.path.join(out, "ingest"))
    stored_ids = spark.read.schema(MESSAGES_BY_DAY).parquet(os.path.join(out, "ingest", "messages")).select(
        F.col("id").alias("frame_id"))
    accepted = resolve.accepted_frames(t.frames, t.users, t.rooms).join(stored_ids, "frame_id", "left_semi")
    sent = deliveries(accepted, subscriptions(t.connection_events))
    path = os.path.join(out, "deliveries")
    write_json_lines(sent, path)
    return spark.read.schema("frame_id BIGINT, conn_id BIGINT, group STRING, payload STRING, ts TIMESTAMP").option(
        "timestampFormat", MICROSECONDS).json(path)


def rejection_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected frames per UTC day and reason."""
    t = Tables(spark, root)
    return reports.rejection_report(resolve.resolve(t.frames, t.users, t.rooms))


def room_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Accepted frames stored in another room than their socket's."""
    t = Tables(spark, root)
    return reports.room_mismatch_report(resolve.resolve_frames(t.frames, t.users, t.rooms))


def duplicate_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frame ids written to the log more than once."""
    return reports.duplicate_frames(Tables(spark, root).frames)


def heavy_hitter_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Rooms receiving the largest shares of accepted frames, from frequent-item summaries."""
    t = Tables(spark, root)
    stored = resolve.accepted_messages(t.frames, t.users, t.rooms)
    return sketches.heavy_hitters(stored, "room_id")
