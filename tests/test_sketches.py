"""Approximate statistics stay within their stated error of the exact values, and numbering is exact."""

from __future__ import annotations

from pyspark.sql import functions as F

from parley.operators import ranking, resolve, sketches
from parley.sources.tables import scan_table
from tests.rows import at, table


def test_positions_across_many_ranges(spark):
    rows = [(i, 1, 1, "x", at(10, (i * 7) % 60, day=1 + (i % 5))) for i in range(1, 301)]
    messages = table(spark, "messages", rows)
    got = ranking.global_positions(messages, ["date_added", "id"], "pos", start=1, ranges=5000)
    got = {r["id"]: r["pos"] for r in got.collect()}
    ordered = sorted(rows, key=lambda r: (r[4], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(ordered)}


def test_distinct_estimates(spark, sf001):
    messages = scan_table(spark, sf001, "messages")
    exact = {r["room_id"]: r["n"] for r in messages.groupBy("room_id").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    approx = {r["room_id"]: r["authors"] for r in sketches.approx_distinct_authors(messages).collect()}
    assert set(exact) == set(approx)
    for room, n in exact.items():
        if n < 100:
            assert approx[room] == n
        else:
            assert abs(approx[room] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, sf001):
    t = {n: scan_table(spark, sf001, n) for n in ["frames", "users", "rooms"]}
    stored = resolve.accepted_messages(t["frames"], t["users"], t["rooms"])
    total = stored.count()
    exact = {r["room_id"]: r["count"] / total for r in stored.groupBy("room_id").count().collect()}
    got = {r["room_id"]: r["share"] for r in sketches.heavy_hitters(stored, "room_id").collect()}
    for room, share in exact.items():
        if share >= 0.01:
            assert room in got and abs(got[room] - share) <= 0.1 * share
        if share < 0.005:
            assert room not in got


def test_length_quantiles_rank_error(spark, sf001):
    messages = scan_table(spark, sf001, "messages").dropDuplicates(["id"])
    q = {r["room_id"]: r for r in sketches.approx_length_quantiles(messages).collect()}
    lengths = {}
    for r in messages.select("room_id", F.char_length("content").alias("n")).collect():
        lengths.setdefault(r["room_id"], []).append(r["n"])
    for room, values in lengths.items():
        n = len(values)
        assert q[room]["messages"] == n
        for p, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = q[room][col]
            assert sum(x <= v for x in values) >= (p - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - p - 0.01) * n


def test_sample_is_fixed_by_seed_and_sized(spark, sf001):
    messages = scan_table(spark, sf001, "messages")
    a = sketches.sample_messages_per_room(messages, 10, seed=3)
    b = sketches.sample_messages_per_room(messages, 10, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = {r["room_id"]: r["count"] for r in a.groupBy("room_id").count().collect()}
    totals = {r["room_id"]: r["n"] for r in messages.groupBy("room_id").agg(F.count_distinct("id").alias("n")).collect()}
    assert sizes == {room: min(10, n) for room, n in totals.items()}


def test_days_are_utc_days_in_any_session_time_zone(spark, sf001):
    from parley.operators import analytics
    messages = scan_table(spark, sf001, "messages")
    utc = sorted(analytics.active_users_daily(messages).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = sorted(analytics.active_users_daily(messages).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
