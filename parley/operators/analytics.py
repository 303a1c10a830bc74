"""Activity statistics over the stored messages.

Every statistic counts a message once per id.  Aggregations are plain
``groupBy`` aggregations, which Spark combines on the map side first, so a
busy room or a chatty bot only adds partial sums to the shuffle.  Ranked
reports (top rooms per day, top posters per room) filter a ``row_number``
and are planned with a ``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.times import day_start, plus_seconds, utc_date, utc_hour
from parley.functions.text import code_points, is_blank, is_empty
from parley.operators.history import MESSAGE_COLUMNS, distinct_messages

BURST_GAP = 30 * 60


def _without_text(messages: DataFrame, **measures: Column) -> DataFrame:
    """Distinct messages with measures of their text in its place, so that no text is shuffled."""
    return distinct_messages(messages.select(
        "id", "room_id", "user_id", "date_added", *[measure.alias(name) for name, measure in measures.items()]))


def room_activity_heatmap(messages: DataFrame) -> DataFrame:
    """Per room, UTC weekday (1 = Monday) and UTC hour of day: messages and distinct authors.

    The weekly rhythm of each room, for planning moderation shifts.
    """
    m = distinct_messages(messages)
    day = utc_date(F.col("date_added"))
    hour = ((F.unix_micros("date_added") - F.unix_micros(day_start(day))) / F.lit(3_600_000_000)).cast("int")
    return m.groupBy("room_id", ((F.dayofweek(day) + 5) % 7 + 1).alias("weekday"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("authors"))


def flag_empty(messages: DataFrame) -> DataFrame:
    """Per distinct message: whether its content is exactly the empty string (blank text is not empty)."""
    return _without_text(messages, is_empty=is_empty(F.col("content"))).select("id", "is_empty")


def room_daily_activity(messages: DataFrame) -> DataFrame:
    """Per room and UTC day: messages, distinct authors, empty messages, first and last times."""
    m = _without_text(messages, _empty=is_empty(F.col("content")))
    return m.groupBy("room_id", utc_date(F.col("date_added")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("authors"),
        F.count_if("_empty").alias("empty"),
        F.min("date_added").alias("first_at"),
        F.max("date_added").alias("last_at"))


def user_activity(messages: DataFrame) -> DataFrame:
    """Per author id: messages, rooms posted in, empty messages, first and last times."""
    m = _without_text(messages, _empty=is_empty(F.col("content")))
    return m.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("room_id").alias("rooms"),
        F.count_if("_empty").alias("empty"),
        F.min("date_added").alias("first_at"),
        F.max("date_added").alias("last_at"))


def room_summary(rooms: DataFrame, messages: DataFrame) -> DataFrame:
    """One line per room, silent rooms included."""
    per_room = distinct_messages(messages).groupBy("room_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("authors"),
        F.max("date_added").alias("last_at"))
    r = rooms.select(F.col("id").alias("room_id"), "name", "slug")
    return r.join(per_room, "room_id", "left").select(
        "room_id", "name", "slug",
        F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce(F.col("authors"), F.lit(0)).cast("bigint").alias("authors"),
        "last_at")


def empty_rooms(rooms: DataFrame, messages: DataFrame) -> DataFrame:
    """Rooms no message refers to."""
    used = messages.select(F.col("room_id").alias("id"))
    return rooms.join(used, "id", "left_anti").select(F.col("id").alias("room_id"), "name", "slug")


def top_rooms_daily(messages: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` rooms with the most messages (ties to the lower room id)."""
    counts = distinct_messages(messages).groupBy(utc_date(F.col("date_added")).alias("day"), "room_id").agg(
        F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("day").orderBy(F.col("messages").desc(), F.col("room_id").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "day", F.col("rank").cast("bigint").alias("rank"), "room_id", "messages")


def top_posters_per_room(messages: DataFrame, k: int = 3) -> DataFrame:
    """Per room, the ``k`` users with the most messages (ties to the lower user id)."""
    counts = distinct_messages(messages).groupBy("room_id", "user_id").agg(F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("room_id").orderBy(F.col("messages").desc(), F.col("user_id").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "room_id", F.col("rank").cast("bigint").alias("rank"), "user_id", "messages")


def active_users_daily(messages: DataFrame) -> DataFrame:
    """Per UTC day: messages, distinct posters and distinct rooms, orphans included."""
    return distinct_messages(messages).groupBy(utc_date(F.col("date_added")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("room_id").alias("active_rooms"))


def message_length_stats(messages: DataFrame) -> DataFrame:
    """Per room: message count, total, longest and mean length in code points, and blank messages."""
    m = _without_text(messages, _len=code_points(F.col("content")), _blank=is_blank(F.col("content")))
    return m.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_len").cast("bigint").alias("total_chars"),
        F.max("_len").cast("bigint").alias("max_chars"),
        (F.sum("_len") / F.count(F.lit(1))).cast("double").alias("mean_chars"),
        F.count_if("_blank").alias("blank"))


def user_room_matrix(messages: DataFrame) -> DataFrame:
    """Messages and the latest message time per (user, room) pair."""
    return distinct_messages(messages).groupBy("user_id", "room_id").agg(
        F.count(F.lit(1)).alias("messages"), F.max("date_added").alias("last_at"))


def conversation_bursts(messages: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """Split each room's messages into bursts separated by more than ``gap`` seconds of silence.

    The previous message of each message is found within its (room, hour);
    the first message of an hour looks back to the last message of the
    room's previous active hour, taken from a per-(room, hour) summary.  The
    burst number is the count of burst starts so far: per-hour start counts
    are summed over earlier hours on the small summary, and a running sum
    inside each hour adds the rest.  No window spans more than one hour of
    one room, apart from those over the per-hour summary.
    """
    m = distinct_messages(messages).select("room_id", "id", "user_id", "date_added").withColumn(
        "hour", utc_hour(F.col("date_added")))
    in_hour = Window.partitionBy("room_id", "hour").orderBy("date_added", "id")
    m = m.withColumn("_prev", F.lag("date_added").over(in_hour))
    hours = m.groupBy("room_id", "hour").agg(F.max("date_added").alias("_last"))
    by_hour = Window.partitionBy("room_id").orderBy("hour")
    hours = hours.withColumn("_prev_hour_last", F.lag("_last").over(by_hour)).select("room_id", "hour", "_prev_hour_last")
    m = m.join(hours, ["room_id", "hour"], "inner").withColumn(
        "_before", F.coalesce(F.col("_prev"), F.col("_prev_hour_last")))
    m = m.withColumn("_starts", (F.col("_before").isNull() | (F.col("date_added") > plus_seconds(F.col("_before"), gap))).cast("int"))
    starts = m.groupBy("room_id", "hour").agg(F.sum("_starts").alias("_hour_starts"))
    starts = starts.withColumn(
        "_base", F.coalesce(F.sum("_hour_starts").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    m = m.join(starts.select("room_id", "hour", "_base"), ["room_id", "hour"], "inner").withColumn(
        "burst", (F.col("_base") + F.sum("_starts").over(in_hour.rowsBetween(Window.unboundedPreceding, 0))).cast("bigint"))
    return m.groupBy("room_id", "burst").agg(
        F.min("date_added").alias("start_at"),
        F.max("date_added").alias("end_at"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("authors"))


def flood_candidates(messages: DataFrame, min_posts: int = 3) -> DataFrame:
    """Users who posted the exact same non-blank text at least ``min_posts`` times in one room."""
    m = distinct_messages(messages.filter(~is_blank(F.col("content"))))
    return m.groupBy("user_id", "room_id", "content").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("date_added").alias("first_at"),
        F.max("date_added").alias("last_at")).filter(F.col("posts") >= min_posts)


def search_messages(messages: DataFrame, term: str = "pel") -> DataFrame:
    """Messages whose lower-cased content contains the lower-cased term."""
    hit = F.lower(F.col("content")).contains(F.lower(F.lit(term)))
    return distinct_messages(messages.filter(hit)).select(*MESSAGE_COLUMNS)


def user_messages(messages: DataFrame, rooms: DataFrame, user_id: int = 1) -> DataFrame:
    """Every message of one user, with the slug of its room (NULL for an unknown room)."""
    mine = distinct_messages(messages.filter(F.col("user_id") == F.lit(user_id)))
    slugs = rooms.select(F.col("id").alias("room_id"), "slug")
    return mine.join(slugs, "room_id", "left").select("id", "room_id", "slug", "content", "date_added")


def username_collisions(users: DataFrame) -> DataFrame:
    """Users whose names are equal ignoring case, with the size of each such group."""
    folded = users.withColumn("folded", F.lower(F.col("username")))
    sizes = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") > 1)
    return folded.join(sizes, "folded", "inner").select(
        F.col("id").alias("user_id"), "username", "folded", "group_size")
