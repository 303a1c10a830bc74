"""Folding start and end events into live intervals.

A socket's membership and a login session have the same shape: the
earliest start event opens the interval, and the earliest end event at or
after it closes it, but never later than a fixed cap.  The start side is
aggregated per key first; end events are joined to it on the key and
reduced again on the same key, so the second aggregation reuses the join's
partitioning and no key's rows are ever gathered into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.times import plus_seconds, utc_hour


def fold_intervals(events: DataFrame, key: str, start_kind: str, end_kind: str, cap_seconds: int,
                   carry: dict[str, str]) -> DataFrame:
    """One row per ``key`` with a start event: start, first_end (or NULL) and capped end.

    ``carry`` maps output names to columns taken from the earliest start row.
    """
    starts = events.filter(F.col("kind") == F.lit(start_kind)).groupBy(key).agg(
        F.min("ts").alias("start"),
        *[F.min_by(F.col(src), F.col("ts")).alias(dst) for dst, src in carry.items()],
    )
    ends = events.filter(F.col("kind") == F.lit(end_kind)).select(key, F.col("ts").alias("_end_ts"))
    joined = starts.join(ends, key, "left")
    folded = joined.groupBy(key, "start", *carry.keys()).agg(
        F.min(F.when(F.col("_end_ts") >= F.col("start"), F.col("_end_ts"))).alias("first_end"))
    limit = plus_seconds(F.col("start"), cap_seconds)
    return folded.withColumn("end", F.least(F.col("first_end"), limit))


def open_counts(intervals: DataFrame, key: str) -> DataFrame:
    """For every ``start``, as ``t``, how many intervals of its ``key`` are then open.

    An interval that ends at an instant no longer counts for those that start
    at it.  Starts and ends are swept per clock hour, on top of what the net
    changes of earlier hours leave open, so a busy key is spread over its hours.
    """
    live = intervals.filter(F.col("start") < F.col("end"))
    changes = live.select(key, F.col("start").alias("t"), F.lit(1).alias("_delta")).unionByName(
        live.select(key, F.col("end").alias("t"), F.lit(-1).alias("_delta"))).withColumn("_hour", utc_hour(F.col("t")))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy(key, "_hour").agg(F.sum("_delta").alias("_net")).select(
        key, "_hour", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_carried"))
    in_hour = Window.partitionBy(key, "_hour").orderBy("t", "_delta").rowsBetween(Window.unboundedPreceding, 0)
    return (changes.join(carried, [key, "_hour"])
            .withColumn("open", F.col("_carried") + F.sum("_delta").over(in_hour))
            .filter(F.col("_delta") == 1).select(key, "t", "open"))
