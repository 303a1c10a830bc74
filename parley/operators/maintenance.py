"""Keeping the stored tables consistent: edits, deletes, repairs and audits.

Parquet enforces no keys, so the constraints of the stored tables are
operators here: edits are validated against the snapshot before they are
applied, deletes cascade to messages with anti joins, and an audit counts
every violation.  Every operator returns a new snapshot; writing it is the
caller's job (see ``parley.plans``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.validation import clean_field, room_errors
from parley.operators.history import MESSAGE_COLUMNS, distinct_messages
from parley.operators.ranking import global_positions
from parley.session import shared_dir


def assign_ids(rows: DataFrame, order_col: str, last_id: int, out_col: str = "id") -> DataFrame:
    """Ids ``last_id + 1 ..`` in ascending ``order_col`` order, without gaps and repeatably."""
    return global_positions(rows, [order_col], out_col, start=last_id + 1)


def validate_rooms(changes: DataFrame) -> DataFrame:
    """Per change: stripped name and slug and their errors."""
    c = changes.withColumn("name", clean_field(F.col("name"))).withColumn("slug", clean_field(F.col("slug")))
    return c.withColumn("errors", room_errors(F.col("name"), F.col("slug")))


def upsert_rooms(rooms: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of room edits; returns ``(new rooms snapshot, outcome per change)``.

    Invalid edits and updates of unknown ids are rejected; of the remaining
    edits to one id the latest wins and the others are superseded; a
    surviving edit whose slug another room holds, or an earlier surviving
    edit asks for, is rejected with ``slug_taken``.
    """
    shared_dir(rooms.sparkSession)
    checked = validate_rooms(changes)
    ids = rooms.select(F.col("id").alias("_known")).distinct()
    checked = checked.join(ids, checked["id"] == ids["_known"], "left")
    unknown = F.col("id").isNotNull() & F.col("_known").isNull() & (F.size("errors") == 0)
    checked = checked.withColumn("errors", F.when(unknown, F.array(F.lit("unknown_id"))).otherwise(F.col("errors")))
    eligible = F.size("errors") == 0
    # Inserts never supersede each other: each is its own target.
    target = F.coalesce(F.col("id").cast("string"), F.concat(F.lit("new:"), F.col("change_id").cast("string")))
    latest = Window.partitionBy("_target").orderBy(F.col("change_id").desc())
    cand = checked.filter(eligible).withColumn("_target", target).withColumn("_r", F.row_number().over(latest))
    superseded = cand.filter(F.col("_r") > 1).select("change_id", F.lit(True).alias("_superseded"))
    survivors = cand.filter(F.col("_r") == 1)
    holders = rooms.select(F.col("slug").alias("_held"), F.col("id").alias("_holder"))
    clash = (survivors.join(holders, survivors["slug"] == holders["_held"], "inner")
             .filter(F.col("id").isNull() | (F.col("_holder") != F.col("id")))
             .select("change_id").distinct().withColumn("_held_by_room", F.lit(True)))
    first_ask = Window.partitionBy("slug").orderBy("change_id")
    asked = survivors.withColumn("_ask", F.row_number().over(first_ask)).select("change_id", "_ask")
    judged = (checked.join(superseded, "change_id", "left").join(clash, "change_id", "left")
              .join(asked, "change_id", "left"))
    is_superseded = F.coalesce(F.col("_superseded"), F.lit(False))
    taken = F.col("_ask").isNotNull() & (F.coalesce(F.col("_held_by_room"), F.lit(False)) | (F.col("_ask") > 1))
    errors = F.when(is_superseded, F.array().cast("array<string>")).when(
        taken, F.array(F.lit("slug_taken"))).otherwise(F.col("errors"))
    applied = ~is_superseded & ~taken & (F.size("errors") == 0)
    judged = judged.withColumn("errors", errors).withColumn("_applied", applied).checkpoint()
    last_id = rooms.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    inserts = judged.filter(F.col("_applied") & F.col("id").isNull()).select("change_id")
    new_ids = global_positions(inserts, ["change_id"], "_new_id", start=last_id + 1)
    judged = judged.join(new_ids, "change_id", "left")
    room_id = F.when(F.col("_applied"), F.coalesce(F.col("id"), F.col("_new_id")))
    outcome = (F.when(F.col("_applied"), F.lit("applied"))
               .when(is_superseded, F.lit("superseded")).otherwise(F.lit("rejected")))
    outcomes = judged.select("change_id", outcome.alias("outcome"), "errors", room_id.alias("room_id"),
                             "name", "slug")
    applied_rows = outcomes.filter(F.col("outcome") == "applied").select(
        F.col("room_id").alias("id"), "name", "slug")
    snapshot = rooms.select("id", "name", "slug").join(applied_rows.select("id"), "id", "left_anti").unionByName(
        applied_rows)
    return snapshot, outcomes.select("change_id", "outcome", "errors", "room_id")


def audit_integrity(rooms: DataFrame, users: DataFrame, messages: DataFrame) -> DataFrame:
    """Violations per constraint of the stored tables; a clean snapshot gives zeros."""
    def nulls(df: DataFrame, **checks: Column) -> DataFrame:
        counts = df.agg(*[F.count_if(check).cast("bigint").alias(name) for name, check in checks.items()])
        return counts.unpivot([], list(checks), "check", "violations")

    def duplicates(df: DataFrame, name: str, col: str) -> DataFrame:
        held = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        return held.agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("violations")).select(
            F.lit(name).alias("check"), "violations")

    def orphans(name: str, col: str, parent: DataFrame) -> DataFrame:
        keys = parent.select(F.col("id").alias(col)).filter(F.col(col).isNotNull())
        lost = messages.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
        return lost.agg(F.count_distinct("id").cast("bigint").alias("violations")).select(
            F.lit(name).alias("check"), "violations")

    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ["room_id", "user_id", "content", "date_added"]])
    parts = [
        nulls(rooms, rooms_id_null=F.col("id").isNull(), rooms_name_null=F.col("name").isNull(),
              rooms_slug_null=F.col("slug").isNull()),
        nulls(users, users_id_null=F.col("id").isNull(), users_username_null=F.col("username").isNull()),
        nulls(messages, messages_id_null=F.col("id").isNull(), messages_null=any_null),
        duplicates(rooms, "rooms_id_duplicate", "id"),
        duplicates(rooms, "rooms_slug_duplicate", "slug"),
        duplicates(users, "users_id_duplicate", "id"),
        duplicates(users, "users_username_duplicate", "username"),
        duplicates(messages, "messages_id_duplicate", "id"),
        orphans("messages_orphan_room", "room_id", rooms),
        orphans("messages_orphan_user", "user_id", users),
    ]
    return reduce(DataFrame.unionByName, parts)


def delete_rooms(rooms: DataFrame, messages: DataFrame, deleted_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove rooms and, by cascade, their messages; returns ``(rooms, messages)``."""
    gone = deleted_ids.select(F.col("id")).distinct()
    kept_messages = messages.join(gone.withColumnRenamed("id", "room_id"), "room_id", "left_anti")
    return rooms.join(gone, "id", "left_anti"), kept_messages.select(*MESSAGE_COLUMNS)


def delete_users(users: DataFrame, messages: DataFrame, deleted_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove users and, by cascade, their messages; returns ``(users, messages)``."""
    gone = deleted_ids.select(F.col("id")).distinct()
    kept_messages = messages.join(gone.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
    return users.join(gone, "id", "left_anti"), kept_messages.select(*MESSAGE_COLUMNS)


def lost_ids(messages: DataFrame, col: str, parent: DataFrame) -> DataFrame:
    """The distinct values of ``col`` in ``messages`` that are no id of ``parent``, as ``id``."""
    return messages.select(F.col(col).alias("id")).filter("id is not null").distinct().join(parent.select("id"), "id", "left_anti")


def repair_messages(messages: DataFrame, lost_rooms: DataFrame, lost_users: DataFrame) -> DataFrame:
    """One row per message id, kept or set aside as ``orphan_room`` / ``orphan_user``.

    ``lost_rooms`` and ``lost_users`` have the ``lost_ids`` of the messages.  They are few where
    most messages have their room and author, and once stored they are known to be, so
    that texts needn't be moved to meet them.
    """
    rooms = lost_rooms.select(F.col("id").alias("room_id"), F.lit(True).alias("_room_lost"))
    users = lost_users.select(F.col("id").alias("user_id"), F.lit(True).alias("_user_lost"))
    j = distinct_messages(messages).join(rooms, "room_id", "left").join(users, "user_id", "left")
    room_ok = F.col("_room_lost").isNull() & F.col("room_id").isNotNull()
    user_ok = F.col("_user_lost").isNull() & F.col("user_id").isNotNull()
    problem = F.when(~room_ok, F.lit("orphan_room")).when(~user_ok, F.lit("orphan_user"))
    return j.select(*MESSAGE_COLUMNS, (room_ok & user_ok).alias("kept"), problem.alias("problem"))


def merge_messages(messages: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` message rows by id; a stored row wins a shared id."""
    stored = distinct_messages(messages).select(*MESSAGE_COLUMNS)
    fresh = distinct_messages(incoming).select(*MESSAGE_COLUMNS).join(stored.select("id"), "id", "left_anti")
    return stored.unionByName(fresh)


def merged_ids(table: DataFrame, name: str) -> DataFrame:
    """For each row that shares its ``name`` with a row of a lower id: ``old_id`` and ``new_id``, the lowest."""
    shared = table.filter(F.col(name).isNotNull()).groupBy(name).agg(
        F.min("id").alias("new_id"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    return table.join(shared, name).filter("id <> new_id").select(F.col("id").alias("old_id"), "new_id").distinct()


def without_duplicates(table: DataFrame, name: str) -> DataFrame:
    """The rows that stay when those with exactly equal names are merged: the one with the lowest id of each."""
    return table.join(merged_ids(table, name).select(F.col("old_id").alias("id")), "id", "left_anti").select(*table.columns)


def merge_duplicates(messages: DataFrame, room_ids: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Each distinct message with the ids that stay in place of merged ones, and whether that ``moved`` it.

    Ids without an entry, those of no room or user among them, are kept.
    """
    rooms = room_ids.select(F.col("old_id").alias("room_id"), F.col("new_id").alias("_room"))
    users = user_ids.select(F.col("old_id").alias("user_id"), F.col("new_id").alias("_user"))
    joined = distinct_messages(messages).join(rooms, "room_id", "left").join(users, "user_id", "left")
    return joined.select("id", F.coalesce("_room", "room_id").alias("room_id"), F.coalesce("_user", "user_id").alias("user_id"),
                         "content", "date_added", (F.col("_room").isNotNull() | F.col("_user").isNotNull()).alias("moved"))
