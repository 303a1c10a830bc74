"""Stored messages and the room history page.

The history page of a room lists its oldest ``n`` messages (25 by default)
in ``date_added`` order, ties broken by id, with each author's name.  The
bulk form computes every room's page at once: known authors are kept with a
semi join, then a ``dense_rank`` per room with a filter ``<= n`` which Spark
plans as a ``WindowGroupLimit``: each map task keeps at most ``n`` distinct
messages per room before the shuffle, so one busy room never moves more
than ``n`` rows per task.  Exact copies of a message share its id and
timestamp, so they share a dense rank and are collapsed after the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.operators.ranking import global_positions

MESSAGE_COLUMNS = ["id", "room_id", "user_id", "content", "date_added"]
HISTORY_SIZE = 25


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message id (rows sharing an id are exact copies)."""
    return messages.dropDuplicates(["id"])


def known_authors(messages: DataFrame, users: DataFrame, lost_users: DataFrame | None = None) -> DataFrame:
    """Messages whose user_id names an existing user.

    ``lost_users`` has the ids of authors that aren't in ``users``, if they are known already.
    """
    if lost_users is not None:
        return messages.filter("user_id is not null").join(lost_users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    return messages.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")


def first_messages(messages: DataFrame, n: int, partition_col: str = "room_id", pos_col: str = "pos") -> DataFrame:
    """The first ``n`` distinct messages of every ``partition_col`` by (date_added, id).

    Copies of a message count once; ``pos_col`` runs from 1.
    """
    w = Window.partitionBy(partition_col).orderBy("date_added", "id")
    ranked = messages.withColumn(pos_col, F.dense_rank().over(w)).filter(F.col(pos_col) <= n)
    return ranked.dropDuplicates([partition_col, "id"]).withColumn(pos_col, F.col(pos_col).cast("bigint"))


def with_authors(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Each distinct message of a known user, with the author's username."""
    authors = users.select(F.col("id").alias("user_id"), "username")
    return distinct_messages(messages).join(authors, "user_id", "inner").select(
        "id", "room_id", "user_id", "username", "content", "date_added")


def room_histories(messages: DataFrame, rooms: DataFrame, users: DataFrame, n: int = HISTORY_SIZE,
                   lost_users: DataFrame | None = None) -> DataFrame:
    """Every room's history page: its oldest ``n`` messages of known authors."""
    top = first_messages(known_authors(messages, users, lost_users), n)
    slugs = rooms.select(F.col("id").alias("room_id"), "slug")
    names = users.select(F.col("id").alias("user_id"), "username")
    return (top.join(slugs, "room_id", "inner").join(names, "user_id", "inner")
            .select("room_id", "slug", "pos", F.col("id").alias("message_id"), "username", "content", "date_added"))


def unique_room_by_slug(rooms: DataFrame, slug: str) -> DataFrame:
    """The id of the one room with exactly this slug; no row when none or several match."""
    return (rooms.filter(F.col("slug") == F.lit(slug)).groupBy("slug")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("room_id"))
            .filter(F.col("_n") == 1).select("room_id"))


def room_history(messages: DataFrame, rooms: DataFrame, slug: str = "lobby", n: int = HISTORY_SIZE) -> DataFrame:
    """One room's history page, chosen by exact slug; authors are not checked."""
    # At most one id comes back; as a literal it reaches the Parquet scan, which can
    # skip the row groups of every other room.
    found = unique_room_by_slug(rooms, slug).collect()
    room_id = found[0]["room_id"] if found else None
    mine = messages.filter(F.col("room_id") == F.lit(room_id)) if room_id is not None else messages.limit(0)
    return first_messages(mine, n).select("pos", F.col("id").alias("message_id"), "user_id", "content", "date_added")


def room_messages(messages: DataFrame, room_id: int = 1) -> DataFrame:
    """Every distinct message of one room, orphans included."""
    return distinct_messages(messages.filter(F.col("room_id") == F.lit(room_id))).select(*MESSAGE_COLUMNS)


def ordered_messages(messages: DataFrame) -> DataFrame:
    """All distinct messages numbered oldest first, ties broken by id."""
    numbered = global_positions(distinct_messages(messages), ["date_added", "id"], "pos")
    return numbered.select("pos", *MESSAGE_COLUMNS)


def room_directory(rooms: DataFrame) -> DataFrame:
    """The room list: each room's stored name and its page link."""
    return rooms.select("id", "name", F.concat(F.lit("/rooms/"), F.col("slug"), F.lit("/")).alias("link"))


def hidden_history(messages: DataFrame, rooms: DataFrame, users: DataFrame, n: int = HISTORY_SIZE) -> DataFrame:
    """Per room, how many messages fall beyond the history page and when the first of them was sent."""
    counted = known_authors(messages, users).join(
        rooms.select(F.col("id").alias("room_id")).distinct(), "room_id", "left_semi")
    totals = counted.groupBy("room_id").agg(F.count_distinct("id").alias("total"))
    first_hidden = (first_messages(counted, n + 1).filter(F.col("pos") == n + 1)
                    .select("room_id", F.col("date_added").alias("first_hidden_at")))
    return (totals.join(first_hidden, "room_id", "left")
            .select("room_id", "total",
                    F.least(F.col("total"), F.lit(n)).cast("bigint").alias("shown"),
                    F.greatest(F.col("total") - F.lit(n), F.lit(0)).cast("bigint").alias("hidden"),
                    "first_hidden_at"))
