"""Which rows of every table and log belong to chosen users, so that all of them can be erased."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.frames import MALFORMED, decode_columns
from parley.functions.validation import clean_field, nfkc

#: The tables that hold personal data, with the column that names their rows.  Users come last, since the others are found by them.
KEYS = {"messages": "id", "frames": "frame_id", "requests": "request_id", "auth_events": "session_id", "signups": "request_id", "users": "id"}


def rows_of_users(tables: dict[str, DataFrame], ids: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """For each table, keys of the rows that belong to the users with these ids, and the columns to find them by.

    Logs name people by text: frames and sign-ups go by exact username, even if a user
    who stays has the same one.  Requests go by the sessions that the users had.
    """
    gone = ids.select("id").distinct()
    users = gone.select(F.col("id").alias("user_id"))
    names = tables["users"].join(gone, "id", "left_semi").filter("username is not null").select("username").distinct()
    sessions = tables["auth_events"].join(users, "user_id", "left_semi").select("session_id").distinct()
    frames = decode_columns(tables["frames"].select("frame_id", "payload")).join(names, "username", "left_semi")
    written = tables["signups"].filter("username is not null").select(
        "request_id", F.explode(F.array("username", nfkc(clean_field(F.col("username"))))).alias("username"))
    return {
        "messages": (users, ["user_id"]),
        "frames": (frames.select("frame_id").distinct(), ["frame_id"]),
        "requests": (sessions, ["session_id"]),
        "auth_events": (users, ["user_id"]),
        "signups": (written.join(names, "username", "left_semi").select("request_id").distinct(), ["request_id"]),
        "users": (gone, ["id"]),
    }


def unreadable_frames(frames: DataFrame) -> DataFrame:
    """Frames whose payload can't be decoded: they name nobody, but their text may still hold a name."""
    return decode_columns(frames).filter(F.col("status") == MALFORMED).select(*frames.columns)
