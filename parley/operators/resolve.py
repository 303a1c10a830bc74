"""Resolving frames against users and rooms: the ingest decision.

Checks run in the order a frame handler runs them and the first failure is
the reason: the payload must be one strict JSON object (``malformed_json``),
carry all three keys (``missing_key``), name exactly one user
(``unknown_user``) and exactly one room (``unknown_room``), and carry a
non-null message (``null_message``).  Users and rooms are first reduced to
one row per username and slug with a match count, so each frame meets at
most one row of each.  Only ids and names of frames go through these joins: a
large share of all frames names one room, and their texts would all come to one
task.  What was found meets the frame again where its copies are collapsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import frames as frame_codec
from parley.functions.paths import group_of, room_name

MALFORMED_JSON = "malformed_json"
MISSING_KEY = "missing_key"
UNKNOWN_USER = "unknown_user"
UNKNOWN_ROOM = "unknown_room"
NULL_MESSAGE = "null_message"
REASONS = [MALFORMED_JSON, MISSING_KEY, UNKNOWN_USER, UNKNOWN_ROOM, NULL_MESSAGE]

#: About how much text a task gets where frames meet their copies.
TASK_BYTES = 64 << 20

INGEST_COLUMNS = ["frame_id", "accepted", "reason", "id", "room_id", "user_id", "content", "date_added"]


def _unique_keys(table: DataFrame, key: str, id_name: str, n_name: str) -> DataFrame:
    return table.groupBy(F.col(key).alias(f"_{key}")).agg(
        F.count(F.lit(1)).alias(n_name), F.min("id").alias(id_name))


def _found(frames: DataFrame, users: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per frame and copy, the user and room that its payload names (``_found``), with the number of matches."""
    named = frame_codec.decode_columns(frames.select("frame_id", "payload")).select("frame_id", F.xxhash64("payload").alias("_copy"), "username", "room")
    by_name = _unique_keys(users, "username", "_user_id", "_user_n")
    by_slug = _unique_keys(rooms, "slug", "_room_id", "_room_n")
    return (named.join(by_name, named["username"] == by_name["_username"], "left")
            .join(by_slug, named["room"] == by_slug["_slug"], "left")
            .select("frame_id", "_copy", F.struct("_user_id", "_user_n", "_room_id", "_room_n").alias("_found")))


def resolve(frames: DataFrame, users: DataFrame, rooms: DataFrame, tasks: int | None = None) -> DataFrame:
    """Decode and resolve each distinct frame.

    Keeps the frame's own columns and adds the decoded payload columns,
    ``reason`` (NULL when accepted), ``accepted``, and for accepted frames
    ``user_id``, ``room_id`` and ``content``.  Frames are dealt out to ``tasks``
    tasks, or to as many as the session has for a shuffle.
    """
    own = F.struct(*[c for c in frames.columns if c != "frame_id"]).alias("_frame")
    both = frames.select("frame_id", F.xxhash64("payload").alias("_copy"), own).unionByName(_found(frames, users, rooms), allowMissingColumns=True)
    if tasks:
        both = both.repartition(tasks, "frame_id")
    # Should copies differ, both come from the same one.
    one = lambda column: F.min_by(column, F.when(F.col(column).isNotNull(), F.col("_copy"))).alias(column)
    distinct = both.groupBy("frame_id").agg(one("_frame"), one("_found")).select("frame_id", "_frame.*", "_found.*")
    joined = frame_codec.decode_columns(distinct.select(*frames.columns, "_user_id", "_user_n", "_room_id", "_room_n"))
    reason = (F.when(F.col("status") == frame_codec.MALFORMED, F.lit(MALFORMED_JSON))
              .when(F.col("status") == frame_codec.MISSING_KEY, F.lit(MISSING_KEY))
              .when(F.coalesce(F.col("_user_n"), F.lit(0)) != 1, F.lit(UNKNOWN_USER))
              .when(F.coalesce(F.col("_room_n"), F.lit(0)) != 1, F.lit(UNKNOWN_ROOM))
              .when(F.col("message_is_null"), F.lit(NULL_MESSAGE)))
    accepted = F.col("reason").isNull()
    return (joined.withColumn("reason", reason)
            .withColumn("accepted", accepted)
            .withColumn("user_id", F.when(accepted, F.col("_user_id")))
            .withColumn("room_id", F.when(accepted, F.col("_room_id")))
            .withColumn("content", F.when(accepted, F.col("message")))
            .drop("_user_id", "_user_n", "_room_id", "_room_n"))


def _tasks_for(frames: DataFrame) -> int | None:
    """How many tasks the texts of ``frames`` need at ``TASK_BYTES`` each; None if the session's own number will do."""
    size = frames.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    tasks = -(-size // TASK_BYTES)
    return tasks if tasks > int(frames.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def to_store(frames: DataFrame, users: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each distinct frame as the stores keep it: with its message if it was accepted, else as it was sent.

    Of the resolved columns, several hold a frame's text; this has it once, for jobs that keep
    the frames in memory while they write them.  A log is measured first, so that more
    frames make more tasks, not larger ones: a stream keeps its number of shuffle partitions for good.
    """
    sent = [F.when(~F.col("accepted"), F.col(c)).alias(c) for c in ("conn_id", "path", "payload")]
    return resolve(frames, users, rooms, _tasks_for(frames)).select("frame_id", *sent, "received_at", "reason", "accepted", "user_id", "room_id", "content")


def ingest_outcome(resolved: DataFrame) -> DataFrame:
    """The ingest result per frame: accepted rows carry the message to store."""
    accepted = F.col("accepted")
    return resolved.select(
        "frame_id", "accepted", "reason",
        F.when(accepted, F.col("frame_id")).alias("id"),
        "room_id", "user_id", "content",
        F.when(accepted, F.col("received_at")).alias("date_added"),
    )


def ingest_frames(frames: DataFrame, users: DataFrame, rooms: DataFrame) -> DataFrame:
    """One row per distinct frame_id: accepted with its message, or rejected with its reason."""
    return ingest_outcome(resolve(frames, users, rooms))


def as_messages(resolved: DataFrame) -> DataFrame:
    """Accepted frames as message rows: id = frame_id, date_added = received_at."""
    return resolved.filter(F.col("accepted")).select(
        F.col("frame_id").alias("id"), "room_id", "user_id", "content", F.col("received_at").alias("date_added"))


def accepted_messages(frames: DataFrame, users: DataFrame, rooms: DataFrame) -> DataFrame:
    """The message rows an ingest of ``frames`` would store."""
    return as_messages(resolve(frames, users, rooms))


def resolve_frames(frames: DataFrame, users: DataFrame, rooms: DataFrame) -> DataFrame:
    """The ingest decision plus the socket's room and whether the payload names another room."""
    resolved = resolve(frames, users, rooms)
    socket_room = room_name(F.col("path"))
    mismatch = F.when(F.col("accepted"), F.coalesce(F.col("room") != socket_room, F.lit(True)))
    return resolved.select(
        "frame_id", "conn_id", "received_at", "reason", "room_id", "user_id", "content",
        socket_room.alias("socket_room"), mismatch.alias("room_mismatch"))


def accepted_frames(frames: DataFrame, users: DataFrame, rooms: DataFrame) -> DataFrame:
    """Accepted frames with what delivery needs: group, message as JSON, sender's claims."""
    resolved = resolve(frames, users, rooms).filter(F.col("accepted"))
    return resolved.select(
        "frame_id", "conn_id", "path", "received_at", "room_id", "user_id", "content",
        "message_type", "message_json", "username", "room",
        group_of(room_name(F.col("path"))).alias("group"))


def encode_frames(frames: DataFrame, users: DataFrame, rooms: DataFrame) -> DataFrame:
    """Outbound JSON text of each accepted frame."""
    acc = resolve(frames, users, rooms).filter(F.col("accepted"))
    return acc.select("frame_id", frame_codec.encode_payload(
        F.col("message_json"), F.col("username"), F.col("room")).alias("payload"))
