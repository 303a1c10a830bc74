"""Bulk key lookups that tell found, not found and ambiguous apart.

A lookup succeeds only when exactly one row carries the key, compared
exactly (case, white space and Unicode form all count).  The dimension is
reduced to one row per key with its match count before the join, so the
join is many-to-one and the keys side is never multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOUND, NOT_FOUND, AMBIGUOUS = "found", "not_found", "ambiguous"


def key_matches(table: DataFrame, key_col: str, id_col: str = "id") -> DataFrame:
    """One row per distinct key: how many rows hold it and, when exactly one, its id."""
    return table.groupBy(F.col(key_col).alias("key")).agg(
        F.count(F.lit(1)).alias("matches"), F.min(id_col).alias("_id"))


def lookup(keys: DataFrame, table: DataFrame, key_col: str, out_id: str) -> DataFrame:
    """Resolve each distinct non-NULL key of ``keys.key`` against ``table.key_col``."""
    wanted = keys.select("key").filter(F.col("key").isNotNull()).distinct()
    matched = key_matches(table.join(wanted.withColumnRenamed("key", key_col), key_col, "left_semi"), key_col)
    joined = wanted.join(matched, "key", "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    status = F.when(matches == 1, F.lit(FOUND)).when(matches == 0, F.lit(NOT_FOUND)).otherwise(F.lit(AMBIGUOUS))
    return joined.select("key", status.alias("status"), matches.alias("matches"),
                         F.when(matches == 1, F.col("_id")).alias(out_id))


def lookup_rooms(keys: DataFrame, rooms: DataFrame) -> DataFrame:
    """Look rooms up by slug."""
    return lookup(keys, rooms, "slug", "room_id")


def lookup_users(keys: DataFrame, users: DataFrame) -> DataFrame:
    """Look users up by username."""
    return lookup(keys, users, "username", "user_id")
