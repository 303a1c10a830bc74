"""Operational reports over the frame and connection logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.times import utc_date
from parley.functions.paths import group_of, room_name
from parley.functions.times import plus_seconds
from parley.operators.delivery import MEMBERSHIP_CAP, subscription_intervals



def rejection_report(resolved: DataFrame) -> DataFrame:
    """Rejected frames per UTC day and reason."""
    return resolved.filter(~F.col("accepted")).groupBy(utc_date(F.col("received_at")).alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("frames"))


def room_mismatch_report(resolved_frames: DataFrame) -> DataFrame:
    """Accepted frames stored in another room than their socket's, per (socket room, stored room)."""
    return resolved_frames.filter(F.col("room_mismatch")).groupBy("socket_room", "room_id").agg(
        F.count_distinct("frame_id").alias("frames"), F.count_distinct("user_id").alias("senders"))


def duplicate_frames(frames: DataFrame) -> DataFrame:
    """Frame ids written more than once, and whether the copies are identical."""
    cols = frames.columns
    distinct_rows = frames.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy("frame_id").agg(
        F.sum("_n").cast("bigint").alias("copies"),
        (F.count(F.lit(1)) == 1).alias("identical"),
        F.min_by("conn_id", "received_at").alias("conn_id"),
        F.min("received_at").alias("received_at")).filter(F.col("copies") > 1)


def connection_anomalies(connection_events: DataFrame) -> DataFrame:
    """Sockets whose log is incomplete, repeated, overlong or names an invalid group."""
    ev = connection_events
    kinds = ev.groupBy("conn_id").agg(
        F.max((F.col("kind") == "connect").cast("int")).alias("_has_connect"),
        F.max((F.col("kind") == "disconnect").cast("int")).alias("_has_disconnect"),
        F.max(group_of(room_name(F.col("path"))).isNull().cast("int")).alias("_bad_group"))
    repeated = (ev.groupBy(*ev.columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                .select("conn_id").distinct().withColumn("_repeated", F.lit(1)))
    folded = subscription_intervals(ev).select("conn_id", "start", "first_end")
    j = kinds.join(folded, "conn_id", "left").join(repeated, "conn_id", "left")
    has_connect = F.col("_has_connect") == 1
    codes = F.array_sort(F.array_compact(F.array(
        F.when(~has_connect & (F.col("_has_disconnect") == 1), F.lit("no_connect")),
        F.when(has_connect & F.col("first_end").isNull(), F.lit("no_disconnect")),
        F.when(has_connect & (F.col("first_end") > plus_seconds(F.col("start"), MEMBERSHIP_CAP)), F.lit("capped")),
        F.when(F.col("_bad_group") == 1, F.lit("bad_group")),
        F.when(F.col("_repeated") == 1, F.lit("repeated")),
    )))
    return j.select("conn_id", codes.alias("anomalies")).filter(F.size("anomalies") > 0)


def frames_per_connection(resolved: DataFrame, subs: DataFrame) -> DataFrame:
    """Per socket seen in frames: frames, accepted, rejected, first and last, and whether it subscribed."""
    per_conn = resolved.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"))
    subscribed = subs.select("conn_id").distinct().withColumn("subscribed", F.lit(True))
    return per_conn.join(subscribed, "conn_id", "left").withColumn(
        "subscribed", F.coalesce(F.col("subscribed"), F.lit(False)))
