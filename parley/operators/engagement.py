"""What users do next and what they missed: funnels, unread messages, retention, words of rooms, posts without a login.

Most of these ask, for many points in time, what follows in a log.  Pairing points
with events would multiply busy keys.  So points and events are put in one order
instead, per key and UTC day, and what lies beyond the day comes from one summary
row for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.paths import route_of
from parley.functions.times import MICROS_PER_DAY, day_start, utc_date
from parley.operators.access import ALLOWED, gate, login_sessions
from parley.operators.history import distinct_messages

#: A word: letters, numbers and combining marks of any script, not beginning with a mark.
WORD = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*+"


def _after(points: DataFrame, events: DataFrame, key: str, at: str, in_day: Column, later: Column, over_days: Column) -> DataFrame:
    """Points with `_now` from the events that follow on their day and `_later` from those of later days.

    `events` has the key and `ts`.  `in_day` is taken over the rows from the point on, `later`
    over the events of a day, and `over_days` over these of the days to come.
    """
    marked = points.withColumn("ts", F.col(at)).withColumn("_event", F.lit(False)).unionByName(
        events.select(key, "ts").withColumn("_event", F.lit(True)), allowMissingColumns=True).withColumn("_day", utc_date(F.col("ts")))
    days = events.groupBy(key, utc_date(F.col("ts")).alias("_day")).agg(later.alias("_of_day"))
    wanted = points.select(key, utc_date(F.col(at)).alias("_day")).distinct().withColumn("_of_day", F.lit(None).cast(days.schema["_of_day"].dataType))
    to_come = Window.partitionBy(key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each day of a key, whatever happened on it.
    summed = days.unionByName(wanted).groupBy(key, "_day").agg(F.max("_of_day").alias("_of_day")).withColumn("_later", over_days.over(to_come))
    # An event at the very time of a point comes after it in this order; counts tell the two apart by `ts`.
    # From the last row back, since Spark carries on a frame that grows, and adds up one that shrinks anew for each row.
    rest = Window.partitionBy(key, "_day").orderBy(F.desc("ts"), F.desc("_event")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.withColumn("_now", in_day.over(rest)).filter(~F.col("_event")).join(summed.drop("_of_day"), [key, "_day"]).drop("ts", "_event", "_day")


def next_event(points: DataFrame, events: DataFrame, key: str, at: str, out: str) -> DataFrame:
    """The points with the time of the first event of their key at or after `at`, null if none follows."""
    found = _after(points, events, key, at, F.min(F.when(F.col("_event"), F.col("ts"))), F.min("ts"), F.min("_of_day"))
    return found.withColumn(out, F.coalesce("_now", "_later")).drop("_now", "_later")


def events_after(points: DataFrame, events: DataFrame, key: str, at: str, out: str) -> DataFrame:
    """The points with the number of events of their key after `at`, those at that very time left out."""
    # Moved on by the smallest step of time, so that `at or after` means `after`.
    moved = points.withColumn("_at", F.timestamp_micros(F.unix_micros(at) + 1))
    found = _after(moved, events, key, "_at", F.count_if("_event"), F.count(F.lit(1)), F.sum("_of_day"))
    return found.withColumn(out, (F.col("_now") + F.coalesce("_later", F.lit(0))).cast("long")).drop("_now", "_later", "_at")


def session_funnel(auth_events: DataFrame, requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Per UTC day of login: sessions, and those that saw the room list, then opened a room, then posted."""
    sessions = login_sessions(auth_events)
    made = requests.select("session_id", "ts", route_of(F.col("path")).alias("route")).filter("session_id is not null")
    in_time = lambda c: F.when(F.col(c) < F.col("end"), F.col(c)).alias(c)
    keep = [F.col(c) for c in ("session_id", "user_id", "start", "end")]
    reached = next_event(sessions, made.filter("route = 'rooms'"), "session_id", "start", "saw").select(*keep, in_time("saw"))
    opened = next_event(reached.filter("saw is not null"), made.filter("route = 'room'"), "session_id", "saw", "opened").select(*keep, in_time("opened"))
    posts = messages.select("user_id", F.col("date_added").alias("ts"))
    posted = next_event(opened.filter("opened is not null"), posts, "user_id", "opened", "posted").select(*keep, in_time("posted"))
    none = F.lit(None).cast("timestamp")
    stages = [reached.select("start", "saw", none.alias("opened"), none.alias("posted"), F.lit(1).alias("n")),
              opened.select("start", none.alias("saw"), "opened", none.alias("posted"), F.lit(0).alias("n")),
              posted.select("start", none.alias("saw"), none.alias("opened"), "posted", F.lit(0).alias("n"))]
    return stages[0].unionByName(stages[1]).unionByName(stages[2]).groupBy(utc_date(F.col("start")).alias("day")).agg(
        F.sum("n").cast("long").alias("sessions"), F.count("saw").alias("saw_rooms"), F.count("opened").alias("opened_room"), F.count("posted").alias("posted"))


def unread_messages(messages: DataFrame, rooms: DataFrame, users: DataFrame, requests: DataFrame, auth_events: DataFrame) -> DataFrame:
    """Per user and room they visited: their latest visit, and how many messages came after it."""
    posts = messages.select("user_id", "room_id", F.col("date_added").alias("ts"))
    sessions = login_sessions(auth_events)
    slugs = rooms.groupBy("slug").agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("room_id")).filter("_n = 1").drop("_n")
    views = gate(requests, sessions).filter((F.col("route") == "room") & (F.col("access") == ALLOWED)).select("session_id", "slug", "ts")
    views = views.join(sessions.select("session_id", "user_id"), "session_id").join(slugs, "slug").select("user_id", "room_id", "ts")
    visits = posts.unionByName(views).groupBy("user_id", "room_id").agg(F.max("ts").alias("last_seen"))
    known = visits.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").join(
        rooms.select(F.col("id").alias("room_id")), "room_id", "left_semi")
    posted = messages.select("id", "room_id", F.col("date_added").alias("ts")).distinct()
    return events_after(known, posted, "room_id", "last_seen", "unread").select("user_id", "room_id", "last_seen", "unread")


def user_retention(messages: DataFrame) -> DataFrame:
    """Per week of first posting and weeks since: the cohort's size and how many of it posted."""
    week = F.trunc(utc_date(F.col("date_added")), "week")
    active = messages.select("user_id", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    counts = active.withColumn("cohort_week", cohort).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    # One row for each pair of weeks from here on.
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    later = F.floor(F.date_diff("week", "cohort_week") / 7).cast("long")
    return counts.select("cohort_week", later.alias("weeks_later"), size.alias("cohort_users"), "active_users")


def room_keywords(messages: DataFrame, n: int = 10) -> DataFrame:
    """The `n` words that most set each room apart: used in many of its messages and in few other rooms."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("content", F.lit(WORD), F.lit(0)), F.lower))
    held = distinct_messages(messages).select("room_id", F.explode(words).alias("word"))
    counts = held.groupBy("room_id", "word").agg(F.count(F.lit(1)).alias("messages"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_rooms"))
    every = messages.agg(F.count_distinct("room_id").alias("_all"))  # One row.
    score = F.round(F.col("messages") * F.log(F.col("_all") / F.col("_rooms")), 6)
    scored = counts.join(spread, "word").join(F.broadcast(every)).withColumn("score", score).filter("score > 0")
    rank = F.row_number().over(Window.partitionBy("room_id").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= n).select("room_id", F.col("rank").cast("long").alias("rank"), "word", "messages", "score")


def logged_in_times(sessions: DataFrame) -> DataFrame:
    """When each user was logged in: intervals (user_id, day, start, end) within a UTC day that don't touch."""
    last = F.timestamp_micros(F.unix_micros("end") - 1)
    days = sessions.filter("start < end").select("user_id", "start", "end", F.explode(F.sequence(utc_date(F.col("start")), utc_date(last))).alias("day"))
    midnight = day_start(F.col("day"))
    parts = days.select("user_id", "day", F.greatest("start", midnight).alias("start"),
                        F.least("end", F.timestamp_micros(F.unix_micros(midnight) + MICROS_PER_DAY)).alias("end")).distinct()
    order = Window.partitionBy("user_id", "day").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("start") > reached), 1).otherwise(0)
    numbered = parts.withColumn("_new", begins).withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "day", "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_run")


def unauthenticated_posts(accepted: DataFrame, auth_events: DataFrame) -> DataFrame:
    """Accepted frames whose author had no live session when they came in."""
    live = logged_in_times(login_sessions(auth_events)).select(F.col("user_id").alias("_user"), "day", "start", "end")
    posts = accepted.withColumn("_day", utc_date(F.col("received_at")))
    covered = ((F.col("user_id") == F.col("_user")) & (F.col("_day") == F.col("day"))
               & (F.col("start") <= F.col("received_at")) & (F.col("received_at") < F.col("end")))
    return posts.join(live, covered, "left_anti").select("frame_id", "conn_id", "user_id", "room_id", "received_at")
