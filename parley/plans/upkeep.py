"""Maintenance jobs: audits, cascading deletes, room edits and bulk sign-ups.

Snapshots are written to new locations under the run folder.  On a delete
the new messages snapshot is written before the new parent snapshot: a
failure between the two writes leaves the old parents with fewer messages,
which is consistent, never messages whose parent is gone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley import schemas
from parley.operators import access, accounts, analytics, maintenance
from parley.plans.inputs import Tables
from parley.plans.ingest import MESSAGE_ORDER
from parley.session import run_dir
from parley.sources.sinks import append_new, write_snapshot

OUTCOMES = "change_id BIGINT, outcome STRING, errors ARRAY<STRING>, room_id BIGINT"
SIGNUP_OUTCOMES = "request_id BIGINT, outcome STRING, errors ARRAY<STRING>, user_id BIGINT, username STRING"


def audit_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every key, uniqueness and not-null constraint."""
    t = Tables(spark, root)
    return maintenance.audit_integrity(t.rooms, t.users, t.messages)


def _divisible_by_five(df: DataFrame) -> DataFrame:
    return df.filter(F.col("id") % 5 == 0).select("id")


def delete_rooms(spark: SparkSession, root: str, ids: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Delete rooms (by default every id divisible by 5) and their messages."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "delete-rooms")
    gone = ids if ids is not None else _divisible_by_five(t.rooms)
    rooms, messages = maintenance.delete_rooms(t.rooms, t.messages, gone)
    write_snapshot(messages, os.path.join(out, "messages"), sort_by=MESSAGE_ORDER)
    write_snapshot(rooms, os.path.join(out, "rooms"))
    return spark.read.schema(schemas.MESSAGES).parquet(os.path.join(out, "messages"))


def delete_users(spark: SparkSession, root: str, ids: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Delete users (by default every id divisible by 5) and their messages."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "delete-users")
    gone = ids if ids is not None else _divisible_by_five(t.users)
    users, messages = maintenance.delete_users(t.users, t.messages, gone)
    write_snapshot(messages, os.path.join(out, "messages"), sort_by=MESSAGE_ORDER)
    write_snapshot(users, os.path.join(out, "users"))
    return spark.read.schema(schemas.MESSAGES).parquet(os.path.join(out, "messages"))


def validate_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Errors of each room change."""
    return maintenance.validate_rooms(Tables(spark, root).room_changes).select("change_id", "name", "slug", "errors")


def upsert_rooms(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the batch of room changes; write the new rooms snapshot and the outcomes."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "upsert-rooms")
    rooms, outcomes = maintenance.upsert_rooms(t.rooms, t.room_changes)
    write_snapshot(outcomes, os.path.join(out, "outcomes"))
    outcomes = spark.read.schema(OUTCOMES).parquet(os.path.join(out, "outcomes"))
    write_snapshot(rooms, os.path.join(out, "rooms"))
    return outcomes


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Fresh user ids for the distinct sign-up requests, above the highest user id."""
    t = Tables(spark, root)
    last_id = t.users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    requests = t.signups.select("request_id").distinct()
    return maintenance.assign_ids(requests, "request_id", last_id).select("request_id", "id")


def validate_usernames(spark: SparkSession, root: str) -> DataFrame:
    """Username errors of each sign-up."""
    t = Tables(spark, root)
    return accounts.validate_usernames(t.signups, t.users).select("request_id", "username", "errors")


def validate_passwords(spark: SparkSession, root: str) -> DataFrame:
    """Password policy errors of each sign-up."""
    t = Tables(spark, root)
    return accounts.validate_passwords(t.signups, t.users, t.common_passwords).select("request_id", "errors")


def register_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Create users for the valid sign-ups; write the users snapshot and the outcomes."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "register")
    outcomes = accounts.register_users(t.signups, t.users, t.common_passwords)
    write_snapshot(outcomes, os.path.join(out, "outcomes"))
    outcomes = spark.read.schema(SIGNUP_OUTCOMES).parquet(os.path.join(out, "outcomes"))
    write_snapshot(accounts.new_users(t.users, outcomes), os.path.join(out, "users"))
    return outcomes


def signup_logins(spark: SparkSession, root: str, at: str = "2026-03-31 00:00:00+00:00", out: str | None = None) -> DataFrame:
    """Create users for the valid sign-ups and log each in at the time of the batch.

    Writes the users snapshot and appends a login for each created user to
    ``out/auth_events``, the part of the auth log that this job adds.  A user who has
    a login there gets no other, so the same batch can be run again.
    """
    t = Tables(spark, root)
    out = out or run_dir(spark, "signup-logins")
    created = register_users(spark, root, out).filter("outcome = 'created'")
    # User ids run on without gaps from the highest one, and so do session ids.
    last = t.users.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    last_session = t.auth_events.agg(F.coalesce(F.max("session_id"), F.lit(0))).first()[0]
    logins = created.select((F.col("user_id") - F.lit(last) + F.lit(last_session)).alias("session_id"), "user_id",
                            F.lit("login").alias("kind"), F.lit(at).cast("timestamp").alias("ts"))
    log = append_new(spark, logins, os.path.join(out, "auth_events"), "user_id", schemas.AUTH_EVENTS)
    return created.select("request_id", "user_id", "username").join(access.login_sessions(log), "user_id").select(
        "request_id", "user_id", "username", "session_id", "start", "end")


def merge_duplicates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge rooms that share a slug and users that share a username, and move their messages along.

    Writes ``merged_ids`` (kind, old_id, new_id) for use on the logs, then the new
    ``messages``, and only then ``rooms`` and ``users`` without the merged rows.
    """
    t = Tables(spark, root)
    out = out or run_dir(spark, "merge-duplicates")
    ids = [maintenance.merged_ids(table, name).withColumn("kind", F.lit(kind))
           for kind, table, name in (("room", t.rooms, "slug"), ("user", t.users, "username"))]
    write_snapshot(ids[0].unionByName(ids[1]), os.path.join(out, "merged_ids"))
    merged = spark.read.parquet(os.path.join(out, "merged_ids"))
    write_snapshot(maintenance.merge_duplicates(t.messages, merged.filter("kind = 'room'"), merged.filter("kind = 'user'")),
                   os.path.join(out, "moved"))
    moved = spark.read.parquet(os.path.join(out, "moved"))
    write_snapshot(moved.drop("moved"), os.path.join(out, "messages"), sort_by=MESSAGE_ORDER)
    write_snapshot(maintenance.without_duplicates(t.rooms, "slug"), os.path.join(out, "rooms"))
    write_snapshot(maintenance.without_duplicates(t.users, "username"), os.path.join(out, "users"))
    return moved


def username_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Users whose names collide ignoring case."""
    return analytics.username_collisions(Tables(spark, root).users)
