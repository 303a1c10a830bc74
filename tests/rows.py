"""Small hand-built tables for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from parley import schemas

UTC = dt.timezone.utc


def at(hh: int, mm: int = 0, day: int = 2) -> dt.datetime:
    return dt.datetime(2026, 3, day, hh, mm, tzinfo=UTC)


def table(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def one_user_two_rooms(spark):
    users = table(spark, "users", [(1, "ann")])
    rooms = table(spark, "rooms", [(1, "A", "a"), (2, "B", "b")])
    return users, rooms
