"""Approximate answers in bounded memory: distinct counts, quantiles, heavy hitters, samples.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``); at small
cardinalities the sketch keeps a list of hashed coupons, which is exact in
practice, and the estimate is rounded.  Quantiles use Spark's
``percentile_approx`` (Greenwald-Khanna) with a rank error far below the
1% the reports need.  Heavy hitters use Spark's frequent-item sketch
(``approx_top_k``), whose counts are off by a few rows in 10,000 at most.
Samples rank rows by a hash of (id, seed), so the same seed gives the same
sample on any cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.times import utc_date
from parley.functions.text import code_points
from parley.operators.history import MESSAGE_COLUMNS, distinct_messages

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
HEAVY_TRACKED = 10_000
HEAVY_MIN_SHARE = 0.01
HEAVY_MAX_MISS = 0.005


def approx_distinct(col: str) -> F.Column:
    """Rounded HyperLogLog estimate of the distinct values of ``col``."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))).cast("double")


def approx_active_users_daily(messages: DataFrame) -> DataFrame:
    """Per UTC day, the estimated number of distinct posters."""
    return messages.groupBy(utc_date(F.col("date_added")).alias("day")).agg(approx_distinct("user_id").alias("active_users"))


def approx_distinct_authors(messages: DataFrame) -> DataFrame:
    """Per room, the estimated number of distinct authors."""
    return messages.groupBy("room_id").agg(approx_distinct("user_id").alias("authors"))


def approx_length_quantiles(messages: DataFrame) -> DataFrame:
    """Per room: exact message count and approximate median, 90th and 99th percentile length."""
    m = distinct_messages(messages.select("id", "room_id", code_points(F.col("content")).alias("_len")))
    q = F.percentile_approx("_len", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = m.groupBy("room_id").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    return agg.select("room_id", "messages", F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99"))


def approx_fanout_quantiles(pairs: DataFrame) -> DataFrame:
    """Per group: delivered frames, and approximate median and 99th percentile recipients per frame."""
    per_frame = pairs.groupBy("group", "frame_id").agg(F.count(F.lit(1)).alias("_recipients"))
    q = F.percentile_approx("_recipients", [0.5, 0.99], QUANTILE_ACCURACY)
    agg = per_frame.groupBy("group").agg(F.count(F.lit(1)).alias("frames"), q.alias("_q"))
    return agg.select("group", "frames", F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p99"))


def heavy_hitters(keys: DataFrame, key_col: str, min_share: float = HEAVY_MIN_SHARE,
                  max_miss: float = HEAVY_MAX_MISS) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, none under ``max_miss``, with estimated shares.

    Rows without a key don't count.  One pass: only a summary per task is shuffled.
    """
    threshold = (min_share + max_miss) / 2
    most = math.ceil(2 / threshold)  # no more than half as many keys can reach the threshold
    found = keys.filter(F.col(key_col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{key_col}`, {most}, {HEAVY_TRACKED})").alias("_top"), F.count(F.lit(1)).alias("_rows"))
    return found.select(F.explode("_top").alias("_key"), "_rows").select(
        F.col("_key.item").alias(key_col), (F.col("_key.count") / F.col("_rows")).alias("share")).filter(
        F.col("share") >= threshold)


def sample_messages_per_room(messages: DataFrame, k: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``k`` messages per room, a uniform sample fixed by ``seed``."""
    w = Window.partitionBy("room_id").orderBy("_h", "id")
    # Copies share a dense rank, so each task can cut to ``k`` before they are collapsed.
    ranked = messages.withColumn("_h", F.xxhash64(F.col("id"), F.lit(seed))).withColumn("_r", F.dense_rank().over(w))
    return distinct_messages(ranked.filter(F.col("_r") <= k)).select(*MESSAGE_COLUMNS)
