"""UTC calendar days and clock hours, whatever the session time zone.

``to_date`` and ``date_trunc`` follow the session time zone; these work on
epoch microseconds instead, so a day is always a UTC day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _floor_to(ts: Column, unit: int) -> Column:
    """Epoch microseconds of ``ts`` rounded down to a multiple of ``unit``, in exact integer arithmetic."""
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date((_floor_to(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC clock hour holding a timestamp."""
    return F.timestamp_micros(_floor_to(ts, MICROS_PER_HOUR))


def day_start(day: Column) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * MICROS_PER_DAY)


def hours_between(first: Column, last: Column) -> Column:
    """The clock hours from ``first`` to ``last`` inclusive (both hour starts); empty when ``last < first``.

    Built from integer hour offsets, so a daylight-saving change in the
    session time zone cannot drop or repeat an hour.
    """
    first_us, last_us = F.unix_micros(first), F.unix_micros(last)
    count = ((last_us - first_us) / F.lit(MICROS_PER_HOUR)).cast("bigint")
    offsets = F.when(last_us >= first_us, F.sequence(F.lit(0).cast("bigint"), count)).otherwise(
        F.array().cast("array<bigint>"))
    return F.transform(offsets, lambda k: F.timestamp_micros(first_us + k * F.lit(MICROS_PER_HOUR)))


def plus_seconds(ts: Column, seconds: int) -> Column:
    """``ts`` plus an exact duration.

    Spark adds the whole days of a day-time interval as calendar days of the
    session time zone, so ``ts + INTERVAL 24 HOURS`` can be 23 or 25 hours
    around a daylight-saving change; this adds microseconds instead.
    """
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(seconds) * 1_000_000))
