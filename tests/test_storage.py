"""Archive, compaction and erasure keep what they must; server plans and influence equal plain models."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from parley.functions.frames import decode_frames
from parley.operators import accounts, history, influence, servers
from parley.plans import storage
from parley.session import run_dir
from parley.sources.sinks import with_day
from parley.sources.tables import scan_table
from tests.rows import UTC, at, table


def rows(frame):
    return Counter(map(tuple, frame.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_keeps_history_pages(spark, data_dir, folder):
    root, out = os.path.join(data_dir, folder), run_dir(spark, "test-archive")
    messages, rooms, users = (scan_table(spark, root, name) for name in ("messages", "rooms", "users"))
    pages = history.room_histories(messages, rooms, users)
    shown = {r.message_id for r in pages.collect()}
    cutoff = dt.datetime(2026, 3, 16, tzinfo=UTC).timestamp()
    got = storage.archive_messages(spark, root, out=out).collect()
    assert Counter(r[:5] for r in got) == rows(messages.distinct())
    assert all(r.archived == (r.date_added.timestamp() < cutoff and r.id not in shown) for r in got)
    live = spark.read.parquet(f"{out}/messages")
    assert rows(history.room_histories(live, rooms, users)) == rows(pages)
    # Repeated, on the old store or on the new one, and with an earlier cutoff: nothing moves.
    again = run_dir(spark, "test-archive")
    rooms.write.parquet(f"{out}/rooms")
    users.write.parquet(f"{out}/users")
    assert sorted(storage.archive_messages(spark, root, out=out).collect()) == sorted(got)
    assert sorted(storage.archive_messages(spark, out, out=again, archive=f"{out}/archive").collect()) == sorted(got)
    assert sorted(storage.archive_messages(spark, root, "2026-03-05 00:00:00+00:00", out).collect()) == sorted(got)


def test_compaction_changes_files_and_no_row(spark, sf0001):
    messages, store = scan_table(spark, sf0001, "messages"), run_dir(spark, "test-store")
    with_day(messages, "date_added").repartition(5).write.partitionBy("day").parquet(store)
    read = lambda: spark.read.parquet(store)
    latest = max(r.day for r in read().select("day").distinct().collect())
    files = lambda: {f for f in read().inputFiles() if f"day={latest}" not in f}
    untouched, size = set(read().inputFiles()) - files(), dict(map(tuple, read().groupBy("day").count().collect()))
    got = storage.compact_messages(spark, store).collect()
    assert {r.day: r.rows for r in got} | {latest: size[latest]} == size and len(got) == len(size) - 1
    assert all(r.files_after == 1 for r in got) and max(r.files_before for r in got) == 5
    assert rows(read().select(*messages.columns)) == rows(messages) and untouched <= set(read().inputFiles())
    before = files()
    storage.compact_messages(spark, store)
    assert files() == before
    # A target below the size of a day leaves several files, and later runs take them as they are.
    with_day(messages, "date_added").repartition(9).write.mode("overwrite").partitionBy("day").parquet(store)
    target = 3000
    storage.compact_messages(spark, store, target)
    sizes = storage._files_by_day(spark, store).filter(f"day < '{latest}'").collect()
    assert all(r.files <= 1 + 2 * r.bytes / target for r in sizes)
    before = files()
    storage.compact_messages(spark, store, target)
    assert files() == before and rows(read().select(*messages.columns)) == rows(messages)


def test_compaction_takes_up_a_day_that_a_stopped_run_left(spark):
    store = run_dir(spark, "test-store")
    held = with_day(table(spark, "messages", [(i, 1, 1, "x", at(9, day=day)) for i, day in enumerate([2, 2, 3, 4])]), "date_added")
    held.filter("day <> '2026-03-02'").write.partitionBy("day").parquet(store)
    held.filter("day < '2026-03-04'").write.partitionBy("day").parquet(f"{store}/_merged")
    for _ in range(2):
        storage.compact_messages(spark, store)
        assert sorted(r.id for r in spark.read.parquet(store).collect()) == [0, 1, 2, 3]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erased_users_leave_every_table(spark, data_dir, folder):
    root, out = os.path.join(data_dir, folder), run_dir(spark, "test-erase")
    tables = {name: scan_table(spark, root, name) for name in ("users", "messages", "frames", "auth_events", "requests", "signups")}
    held = {name: frame.collect() for name, frame in tables.items()}
    ids = {r.id for r in held["users"] if r.id % 5 == 0}
    names = {r.username for r in held["users"] if r.id in ids}
    sessions = {r.session_id for r in held["auth_events"] if r.user_id in ids}
    said = {r.frame_id: r for r in decode_frames(tables["frames"]).collect()}
    cleaned = {r.request_id: r.username for r in accounts.validate_usernames(tables["signups"], tables["users"]).collect()}
    gone = {
        "users": lambda r: r.id in ids,
        "messages": lambda r: r.user_id in ids,
        "frames": lambda r: said[r.frame_id].username is not None and said[r.frame_id].username in names,
        "auth_events": lambda r: r.user_id in ids,
        "requests": lambda r: r.session_id in sessions,
        "signups": lambda r: r.username is not None and bool({r.username, cleaned[r.request_id]} & names),
    }
    key = {"frames": "frame_id", "auth_events": "session_id", "requests": "request_id", "signups": "request_id"}
    want = Counter((name, r[key.get(name, "id")]) for name in held for r in held[name] if gone[name](r))
    got = storage.erase_users(spark, root, out=out)
    assert {(r.table, r.id): r.rows for r in got.collect()} == want and {name for name, _ in want} >= {"users", "messages", "frames", "requests"}
    for name in held:
        assert rows(scan_table(spark, out, name)) == Counter(tuple(r) for r in held[name] if not gone[name](r))
    assert {r.frame_id for r in spark.read.parquet(f"{out}/frames_to_review").collect()} == {i for i, r in said.items() if r.status == "malformed_json"}
    assert storage.erase_users(spark, out).isEmpty()


def test_groups_dealt_in_runs_equal_one_by_one():
    rng = np.random.default_rng(3)
    for _ in range(300):
        loads, weight, count = rng.integers(0, 40, rng.integers(1, 6)), int(rng.integers(1, 9)), int(rng.integers(1, 30))
        want = loads.copy()
        for _ in range(count):
            want[want.argmin()] += weight
        given = servers.shares(loads, weight, count)
        assert given.sum() == count and sorted(loads + given * weight) == sorted(want)


def test_no_single_move_improves_a_server_plan(spark):
    # Made-up loads: one very busy group, many equal ones, and groups without deliveries.
    loads = {"busy": 90, **{f"g{i}": 7 for i in range(20)}, **{f"h{i}": i for i in range(12)}}
    subs = spark.createDataFrame([(g,) for g in [*loads, *loads, None]], "group string")
    sent = spark.createDataFrame([(g,) for g, n in loads.items() for _ in range(n)], "group string")
    plan = servers.plan_servers(subs, sent, 5).collect()
    assert {r.group: r.load for r in plan} == loads and len(plan) == len(loads)
    total = defaultdict(int, {s: 0 for s in range(1, 6)})
    for r in plan:
        total[r.server] += r.load
    assert len(total) == 5
    assert all(total[other] + r.load >= total[r.server] for r in plan if r.load for other in total if other != r.server)
    assert servers.plan_servers(subs.limit(0), sent.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_influence_solves_its_equations(spark, data_dir, folder):
    messages = scan_table(spark, os.path.join(data_dir, folder), "messages")
    held = sorted({r.id: r for r in messages.collect()}.values(), key=lambda r: (r.room_id, r.date_added, r.id))
    place = {user: i for i, user in enumerate(sorted({r.user_id for r in held}))}
    n = len(place)
    given = np.zeros((n, n))
    for a, b in zip(held, held[1:]):
        if a.room_id == b.room_id and a.user_id != b.user_id and b.date_added - a.date_added <= dt.timedelta(minutes=30):
            given[place[a.user_id], place[b.user_id]] += 1
    by = given.sum(axis=0)
    passed = np.where(by > 0, given / np.maximum(by, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    got = influence.user_influence(messages).collect()
    assert len(got) == n and abs(sum(r.score for r in got) - 1) < 1e-3
    for r in got:
        assert r.answers == given[place[r.user_id]].sum() and r.score == pytest.approx(want[place[r.user_id]], rel=1e-3)
    assert influence.user_influence(messages.limit(0)).collect() == []


def test_a_round_of_influence_moves_only_what_users_pass_on(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = influence.dealt(spark.createDataFrame([(1, 2, 1.0), (2, 1, 0.5), (2, 3, 0.5)], "by bigint, to bigint, share double"), "by")
        scores = influence.dealt(spark.createDataFrame([(1, 0.2), (2, 0.6), (3, 0.2)], "user_id bigint, score double"), "user_id")
        assert links.count() == scores.count() == 3
        passed = scores.join(influence.passed_on(links, scores), "user_id", "left")
        assert {r.user_id: r.passed for r in passed.collect()} == {1: 0.3, 2: 0.2, 3: 0.3}
        plan = passed._jdf.queryExecution().executedPlan().toString()
        assert set(re.findall(r"Exchange hashpartitioning\((\w+)#.*ENSURE_REQUIREMENTS", plan)) == {"to"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        links.unpersist()
        scores.unpersist()
