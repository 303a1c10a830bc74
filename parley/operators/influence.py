"""Who carries the conversations: scores that pass from each user on to those whom they answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.times import utc_hour
from parley.operators.history import distinct_messages
from parley.session import shared_dir

ANSWER_WITHIN = 30 * 60 * 1_000_000  # Microseconds; at most an hour, as messages are compared by the hour.
DAMPING = 0.85
#: Rounds end when no score changes by more than this share of it.
STEADY = 1e-6
#: Scores are checkpointed after so many rounds: the plan of a round holds those before it, and a lost executor would cost them all.
CUT_EVERY = 4


def answers(messages: DataFrame) -> DataFrame:
    """One row for each message that answers the one before it in its room: who answered (`by`) and whom (`to`).

    A room's messages are put in order hour by hour, so that a busy room isn't one task;
    the last message of each hour also stands at the head of the next.
    """
    posts = distinct_messages(messages.select("id", "room_id", "user_id", "date_added")).select(
        "room_id", F.unix_micros(utc_hour(F.col("date_added"))).alias("hour"), F.struct("date_added", "id", "user_id").alias("post"))
    last = posts.groupBy("room_id", "hour").agg(F.max("post").alias("post"))
    heads = last.select("room_id", (F.col("hour") + 3_600_000_000).alias("hour"), "post", F.lit(True).alias("head"))
    before = F.lag("post").over(Window.partitionBy("room_id", "hour").orderBy("post"))
    pairs = posts.withColumn("head", F.lit(False)).unionByName(heads).withColumn("before", before).filter("not head and before is not null")
    gap = F.unix_micros("post.date_added") - F.unix_micros("before.date_added")
    return pairs.filter((gap <= ANSWER_WITHIN) & (F.col("post.user_id") != F.col("before.user_id"))).select(
        F.col("post.user_id").alias("by"), F.col("before.user_id").alias("to"))


def dealt(rows: DataFrame, key: str) -> DataFrame:
    """Keep ``rows`` in executors, dealt out and sorted by ``key``, so that joins on it move none of them again."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, key).sortWithinPartitions(key).persist()


def passed_on(links: DataFrame, scores: DataFrame) -> DataFrame:
    """What each user gets from those who answered them."""
    return links.join(scores.select(F.col("user_id").alias("by"), "score"), "by").groupBy(F.col("to").alias("user_id")).agg(
        F.sum(F.col("score") * F.col("share")).alias("passed"))


def user_influence(messages: DataFrame) -> DataFrame:
    """Each author with the number of answers they got and their score; all scores sum to 1.

    A user's score goes to those whom they answered, in proportion to their answers.  Users
    who answered nobody spread theirs evenly.  Links and users stay where they are, so
    a round moves only the sums that users pass on.  Two sums a round come to the driver.
    """
    shared_dir(messages.sparkSession)
    counts = answers(messages).groupBy("by", "to").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    given = counts.groupBy("by").agg(F.sum("n").alias("given"))
    links = dealt(counts.join(given, "by").select("by", "to", (F.col("n") / F.col("given")).alias("share")), "by")
    got = counts.groupBy(F.col("to").alias("user_id")).agg(F.sum("n").alias("answers"))
    users = dealt(messages.select("user_id").distinct().join(got, "user_id", "left")
                   .join(given.select(F.col("by").alias("user_id"), F.lit(False).alias("silent")), "user_id", "left")
                   .select("user_id", F.coalesce("answers", F.lit(0)).alias("answers"), F.coalesce("silent", F.lit(True)).alias("silent")), "user_id")
    n = users.count()
    scores = users.withColumn("score", F.lit(1 / max(n, 1)))
    silent = F.coalesce(F.sum(F.when(F.col("silent"), F.col("score"))), F.lit(0.0))
    idle, change, rounds = scores.agg(silent).first()[0], 1.0, 0
    while n and change > STEADY:
        new = F.lit((1 - DAMPING + DAMPING * idle) / n) + DAMPING * F.coalesce("passed", F.lit(0.0))
        old, scores = scores, users.join(passed_on(links, scores), "user_id", "left").select(*users.columns, new.alias("score")).persist()
        both = scores.join(old.select("user_id", F.col("score").alias("old")), "user_id", "left")
        idle, change = both.agg(silent, F.max(F.abs(F.col("score") / F.col("old") - 1))).first()
        old.unpersist()
        rounds += 1
        if rounds % CUT_EVERY == 0:
            old, scores = scores, dealt(scores.checkpoint(), "user_id")
            scores.count()
            old.unpersist()
    result = scores.select("user_id", "answers", "score").checkpoint()
    for kept in (links, users, scores):
        kept.unpersist()
    return result
