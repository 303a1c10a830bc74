"""History pages and message listings, as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.frames import decode_frames as decode
from parley.functions.paths import with_group as add_group
from parley.operators import analytics, history, lookup, resolve
from parley.plans.inputs import Tables
from parley.sources.tables import read_frames as read_frame_log
from parley.sources.tables import scan_table as scan


def room_histories(spark: SparkSession, root: str, n: int = history.HISTORY_SIZE) -> DataFrame:
    """Every room's history page: its oldest ``n`` messages with authors."""
    t = Tables(spark, root)
    return history.room_histories(t.messages, t.rooms, t.users, n)


def room_history(spark: SparkSession, root: str, slug: str = "lobby", n: int = history.HISTORY_SIZE) -> DataFrame:
    """The history page of the room with this slug."""
    t = Tables(spark, root)
    return history.room_history(t.messages, t.rooms, slug, n)


def room_messages(spark: SparkSession, root: str, room_id: int = 1) -> DataFrame:
    """Every message of one room."""
    return history.room_messages(Tables(spark, root).messages, room_id)


def ordered_messages(spark: SparkSession, root: str) -> DataFrame:
    """All messages numbered oldest first."""
    return history.ordered_messages(Tables(spark, root).messages)


def with_authors(spark: SparkSession, root: str) -> DataFrame:
    """Messages of known users with the author's name."""
    t = Tables(spark, root)
    return history.with_authors(t.messages, t.users)


def room_directory(spark: SparkSession, root: str) -> DataFrame:
    """The room list page."""
    return history.room_directory(Tables(spark, root).rooms)


def hidden_history(spark: SparkSession, root: str) -> DataFrame:
    """Per room, the messages the history page never shows."""
    t = Tables(spark, root)
    return history.hidden_history(t.messages, t.rooms, t.users)


def scan_table(spark: SparkSession, root: str, name: str = "messages") -> DataFrame:
    """A stored table read under its declared schema (messages by default)."""
    return scan(spark, root, name)


def read_frames(spark: SparkSession, root: str) -> DataFrame:
    """The raw frame log."""
    return read_frame_log(spark, root)


def lookup_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Look up the room names of every socket path in the connection log."""
    t = Tables(spark, root)
    keys = add_group(t.connection_events).select(F.col("room_name").alias("key"))
    return lookup.lookup_rooms(keys, t.rooms)


def lookup_users(spark: SparkSession, root: str) -> DataFrame:
    """Look up every username the frame payloads claim."""
    t = Tables(spark, root)
    keys = decode(t.frames).select(F.col("username").alias("key"))
    return lookup.lookup_users(keys, t.users)


def with_group(spark: SparkSession, root: str) -> DataFrame:
    """Room name and broadcast group of every distinct socket path."""
    t = Tables(spark, root)
    paths = t.connection_events.select("path").unionByName(t.frames.select("path")).distinct()
    return add_group(paths).select("path", "room_name", "group")


def search_messages(spark: SparkSession, root: str, term: str = "pel") -> DataFrame:
    """Messages containing a term, ignoring case."""
    return analytics.search_messages(Tables(spark, root).messages, term)


def user_messages(spark: SparkSession, root: str, user_id: int = 1) -> DataFrame:
    """Every message of one user with its room's slug."""
    t = Tables(spark, root)
    return analytics.user_messages(t.messages, t.rooms, user_id)


def decode_frames(spark: SparkSession, root: str) -> DataFrame:
    """Strictly decoded payload of every distinct frame."""
    return decode(Tables(spark, root).frames)


def resolve_frames(spark: SparkSession, root: str) -> DataFrame:
    """The ingest decision of every frame, with the socket room and the mismatch flag."""
    t = Tables(spark, root)
    return resolve.resolve_frames(t.frames, t.users, t.rooms)


def encode_frames(spark: SparkSession, root: str) -> DataFrame:
    """Outbound JSON text of every accepted frame."""
    t = Tables(spark, root)
    return resolve.encode_frames(t.frames, t.users, t.rooms)
