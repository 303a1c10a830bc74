"""Words of rooms and posts without a login against plain-Python models; what follows a point in time."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
import regex

from parley.operators import engagement
from parley.plans import activity, ingest
from parley.sources.tables import scan_table
from tests.rows import at, table


def plain_keywords(messages):
    counts, rooms = defaultdict(Counter), defaultdict(set)
    for room, content in messages:
        for run in regex.findall(r"[\p{L}\p{N}\p{M}]+", content or ""):
            assert run
        words = {regex.sub(r"^\p{M}+", "", run).lower() for run in regex.findall(r"[\p{L}\p{N}\p{M}]+", content or "")} - {""}
        counts[room].update(words)
        for word in words:
            rooms[word].add(room)
    every = len({room for room, _ in messages})
    found = set()
    for room, own in counts.items():
        scored = [(-round(n * math.log(every / len(rooms[word])), 6), word.encode(), n) for word, n in own.items()]
        found |= {(room, rank, word.decode(), n, -score) for rank, (score, word, n) in enumerate(sorted(s for s in scored if s[0] < 0)[:10], 1)}
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_room_keywords(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    messages = {r.id: (r.room_id, r.content) for r in scan_table(spark, root, "messages").collect()}
    got = activity.room_keywords(spark, root).collect()
    assert {tuple(r) for r in got} == plain_keywords(list(messages.values())) and len(got) == len(set(got))


def test_words_of_any_script(spark):
    # Made-up messages: marks at the start, capitals with special forms, digits of other scripts.
    texts = ["́abc café CAFÉ", "ΟΔΟΣ οδος", "İstanbul ١٢٣ x²", "snake_case it's \U0001d400", "ß SS"]
    rows = [(i, i, 1, text, at(9)) for i, text in enumerate(texts)]
    got = engagement.room_keywords(table(spark, "messages", rows)).collect()
    assert {tuple(r) for r in got} == plain_keywords(list(enumerate(texts)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_posts_without_a_live_session(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    sessions = defaultdict(list)
    for r in activity.login_sessions(spark, root).collect():
        sessions[r.user_id].append((r.start, r.end))
    frames = {r.frame_id: r for r in scan_table(spark, root, "frames").collect()}
    want = {(r.frame_id, frames[r.frame_id].conn_id, r.user_id, r.room_id, r.date_added) for r in ingest.ingest_frames(spark, root).collect()
            if r.accepted and not any(start <= r.date_added < end for start, end in sessions[r.user_id])}
    got = activity.unauthenticated_posts(spark, root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_sessions_cover_their_first_moment_and_not_their_last(spark):
    events = [(1, 1, "login", at(23)), (1, 1, "logout", at(2, day=3)), (2, 1, "login", at(1, day=3)), (2, 1, "logout", at(4, day=3)), (3, 2, "login", at(5)), (3, 2, "logout", at(5))]
    live = engagement.logged_in_times(engagement.login_sessions(table(spark, "auth_events", events)))
    naive = lambda *when, **day: at(*when, **day).replace(tzinfo=None)
    assert sorted((r.user_id, r.start, r.end) for r in live.collect()) == [
        (1, naive(23), naive(0, day=3)), (1, naive(0, day=3), naive(4, day=3))]
    times = [at(22, 59), at(23), at(0, day=3), at(3, 59, day=3), at(4, day=3)]
    posts = spark.createDataFrame([(i, 0, 1, 1, t) for i, t in enumerate(times)], "frame_id long, conn_id long, user_id long, room_id long, received_at timestamp")
    assert sorted(r.frame_id for r in engagement.unauthenticated_posts(posts, table(spark, "auth_events", events)).collect()) == [0, 4]


def test_what_follows_a_point_in_time(spark):
    times = [at(9), at(9), at(10), at(9, day=5)]
    events = spark.createDataFrame([("a", t) for t in times] + [("b", at(1))], "key string, ts timestamp")
    points = [("a", t) for t in [at(8), at(9), at(9, 1), at(11), at(9, day=5), at(10, day=5), at(1, day=1)]] + [("b", at(2)), ("c", at(2))]
    frame = spark.createDataFrame(points, "key string, at timestamp")
    own = lambda key: times if key == "a" else [at(1)] if key == "b" else []
    naive = lambda t: t and t.replace(tzinfo=None)
    got = engagement.next_event(frame, events, "key", "at", "next").collect()
    assert Counter((r.key, r["at"], r["next"]) for r in got) == Counter((k, naive(p), naive(min((t for t in own(k) if t >= p), default=None))) for k, p in points)
    got = engagement.events_after(frame, events, "key", "at", "n").collect()
    assert Counter((r.key, r["at"], r.n) for r in got) == Counter((k, naive(p), sum(t > p for t in own(k))) for k, p in points)


def test_events_are_counted_in_one_pass(spark):
    events = spark.createDataFrame([("a", at(9))], "key string, ts timestamp")
    plan = engagement.events_after(events.withColumnRenamed("ts", "at"), events, "key", "at", "n")._jdf.queryExecution().optimizedPlan().toString()
    # Spark adds up frames that end with the last row anew for each row.
    assert "Window" in plan and "unboundedfollowing" not in plan
