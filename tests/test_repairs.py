"""Jobs that mend stored tables: each frame in one table only, merged names, sign-ups that log in, and text logs."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parley import schemas
from parley.functions.frames import decode_frames
from parley.operators import access, maintenance
from parley.plans import ingest, upkeep
from parley.plans.inputs import Tables
from parley.session import run_dir
from parley.sources.sinks import replace_partitions
from parley.sources.tables import read_frames, scan_table
from tests.rows import at, table
from tests.test_ingest_model import model


def ids_by(frame, name):
    found = {}
    for r in frame.collect():
        found.setdefault(r[name], []).append(r["id"])
    return found


def copy_tables(spark, source, target, **changed):
    for name in ("frames", "users", "rooms"):
        changed.get(name, scan_table(spark, source, name)).write.parquet(os.path.join(target, name))
    return target


def stored_once(spark, out, frames):
    """Ids in the message table and reasons in quarantine, which share no frame and together have all."""
    messages = [r.id for r in spark.read.parquet(f"{out}/messages").select("id").collect()]
    quarantine = {r.frame_id: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert Counter(messages + [*quarantine]) == Counter({r.frame_id: 1 for r in frames.select("frame_id").distinct().collect()})
    return set(messages), quarantine


def test_a_frame_leaves_quarantine_when_a_rerun_accepts_it(spark, sf0001):
    users, out = scan_table(spark, sf0001, "users"), run_dir(spark, "test-out")
    half = copy_tables(spark, sf0001, run_dir(spark, "test-tables"), users=users.filter("xxhash64(username) % 2 = 0"))
    frames = scan_table(spark, sf0001, "frames")
    ingest.ingest_frames(spark, half, out)
    few, _ = stored_once(spark, out, frames)
    got = sorted(ingest.ingest_frames(spark, sf0001, out).collect())
    assert got == sorted(ingest.ingest_frames(spark, sf0001).collect())
    more, _ = stored_once(spark, out, frames)
    assert few < more
    # A stored message stays stored when its author is gone later.
    ingest.ingest_frames(spark, half, out)
    assert stored_once(spark, out, frames)[0] == more


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejects_are_judged_again_after_a_repair(spark, data_dir, folder):
    root, out = os.path.join(data_dir, folder), run_dir(spark, "test-out")
    frames, users, rooms = (scan_table(spark, root, name) for name in ("frames", "users", "rooms"))
    merged = [{key: [min(ids)] for key, ids in found.items()} for found in (ids_by(users, "username"), ids_by(rooms, "slug"))]
    want = {}
    stored = ids_by(users, "username"), ids_by(rooms, "slug")
    for r in frames.collect():
        first = model(r.payload, *stored)[0]
        if first:
            reason, user, room, content = model(r.payload, *merged)
            want[r.frame_id] = (first, reason, room, user, content, None if reason else r.received_at)
    for _ in range(2):
        got = {r.frame_id: tuple(r)[1:] for r in ingest.replay_rejects(spark, root, out=out).collect()}
        assert got == want
        messages, quarantine = stored_once(spark, out, frames)
        assert quarantine == {i: w[1] for i, w in want.items() if w[1]}
    same = ingest.replay_rejects(spark, root, users, rooms).collect()
    assert {r.frame_id: r.reason for r in same} == {i: w[0] for i, w in want.items()}


def test_merged_tables_pass_the_audit_and_merge_to_themselves(spark, sf001):
    out, again = run_dir(spark, "test-out"), run_dir(spark, "test-again")
    moved = upkeep.merge_duplicates(spark, sf001, out)
    assert moved.filter("moved").count() > 0

    def audit(root):
        return {r.check: r.violations for r in upkeep.audit_integrity(spark, root).collect()}

    before, after = audit(sf001), audit(out)
    assert before["rooms_slug_duplicate"] and before["users_username_duplicate"] and before["messages_id_duplicate"]
    assert not any(n for name, n in after.items() if name.endswith("duplicate"))
    assert all(after[name] == n for name, n in before.items() if "orphan" in name)
    assert upkeep.merge_duplicates(spark, out, again).filter("moved").count() == 0
    for name in ("rooms", "users", "messages"):
        assert scan_table(spark, out, name).exceptAll(scan_table(spark, again, name)).count() == 0


def test_created_users_are_logged_in_once(spark, sf001):
    out = run_dir(spark, "test-out")
    log = scan_table(spark, sf001, "auth_events")
    earlier = access.login_sessions(log).collect()
    for _ in range(2):
        got = upkeep.signup_logins(spark, sf001, out=out).collect()
        added = spark.read.schema(schemas.AUTH_EVENTS).parquet(f"{out}/auth_events")
        both = access.login_sessions(log.unionByName(added)).collect()
        assert Counter(both) - Counter(earlier) == Counter((r.session_id, r.user_id, r.start, r.end) for r in got)
        assert len(both) == len(earlier) + len(got)
    created = upkeep.register_users(spark, sf001).filter("outcome = 'created'").collect()
    assert {(r.request_id, r.user_id, r.username) for r in got} == {(r.request_id, r.user_id, r.username) for r in created} and got
    assert {(r.start, r.end) for r in got} == {(dt.datetime(2026, 3, 31), dt.datetime(2026, 4, 14))}
    assert not {r.session_id for r in got} & {r.session_id for r in log.collect()}


def test_text_logs_give_their_frames_and_set_broken_lines_aside(spark, tmp_path):
    # Made-up frames with characters that text formats treat apart.
    texts = ['{"a":1}', "", "two\nlines\r\n \u0085", 'quote " back \\ slash \\n', "\U0001f600 é שלום", "not json {", "\t\x01"]
    frames = [{"frame_id": i, "conn_id": -i, "path": text, "payload": text, "received_at": f"2026-03-02T09:00:00.{i:06}Z"} for i, text in enumerate(texts)]
    good = [json.dumps(f, ensure_ascii=i % 2 == 0) for i, f in enumerate(frames)]
    good += [good[0], json.dumps({"more": {"x": [1]}, **dict(reversed(frames[1].items()))}, indent=None, separators=(" ,  ", " : "))]
    lacking = [json.dumps({k: v for k, v in frames[0].items() if k != key}) for key in frames[0]]
    wrong = [json.dumps({**frames[0], **change}) for change in (
        {"payload": 5}, {"payload": None}, {"path": {"x": 1}}, {"frame_id": "1"}, {"frame_id": 1.5}, {"received_at": "yesterday"}, {"received_at": 5})]
    broken = [good[2][:50], f"[{good[0]}]", "5", "null", "not json", good[0] + "}", good[0] + good[0], good[0] + ',{"_end":1}', *lacking, *wrong]
    lines = [line for pair in zip(broken, (good * 3)) for line in pair]
    want = Counter((f["frame_id"], f["conn_id"], f["path"], f["payload"], dt.datetime(2026, 3, 2, 9, 0, 0, f["frame_id"]))
                   for line in lines[1::2] for f in [json.loads(line)])
    log = tmp_path / "log"
    log.mkdir()
    (log / "a.txt").write_bytes("\n".join(lines[:14]).encode())
    for stream in (False, True):
        out = str(tmp_path / f"out{stream}")
        ingest.import_frame_log(spark, str(log), out, stream)
        if not (log / "b.txt").exists():
            (log / "b.txt").write_bytes(("\n".join(lines[14:]) + "\n\n").encode())
        for _ in range(2):
            got = ingest.import_frame_log(spark, str(log), out, stream)
            assert Counter(map(tuple, got.collect())) == want
        assert Counter(r.value for r in spark.read.parquet(f"{out}/broken_lines").collect()) == Counter(broken)
        assert read_frames(spark, out).count() == sum(want.values())


def test_numbers_that_no_double_holds_keep_their_digits(spark):
    payloads = ['{"message": 1e400, "username": "u", "room": "r"}', '{"message":-2.5E999 ,"username":"u","room":"r"}', '{"message":"Infinity","username":"u","room":"r"}']
    frames = table(spark, "frames", [(i, 1, "/ws/a/", p, at(9)) for i, p in enumerate(payloads)])
    assert [r.message for r in sorted(decode_frames(frames).collect())] == ["1e400", "-2.5E999", "Infinity"]


def test_replaced_partitions_may_end_up_empty(spark, tmp_path):
    path, ddl = str(tmp_path / "t"), "id BIGINT"
    rows = spark.range(6).withColumn("part", F.concat(F.lit("p"), (F.col("id") % 3).cast("string")))
    replace_partitions(spark, rows, path, "part", ["p0", "p1", "p2"], ddl)
    stored = spark.read.parquet(path)
    replace_partitions(spark, stored.filter("id = 1"), path, "part", ["p0", "p1"], ddl)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "p1"), (2, "p2"), (5, "p2")]


def test_merging_keeps_unknown_and_unnamed_rows(spark):
    rooms = table(spark, "rooms", [(3, "B", "s"), (1, "A", "s"), (4, "C", None), (5, "D", None), (6, "E", "S")])
    assert sorted(map(tuple, maintenance.merged_ids(rooms, "slug").select("old_id", "new_id").collect())) == [(3, 1)]
    assert sorted(r.id for r in maintenance.without_duplicates(rooms, "slug").collect()) == [1, 4, 5, 6]


def test_texts_are_not_moved_to_find_orphans(spark):
    # Made-up messages: some of a room or a user that doesn't exist, one written twice.
    rows = [(1, 1, 1, "a", at(9)), (2, 9, 1, "b", at(9)), (3, 1, 9, "c", at(9)), (4, 9, 9, "d", at(9)), (1, 1, 1, "a", at(9))]
    messages, root = table(spark, "messages", rows), run_dir(spark, "test-lost")
    many = [(i, f"n{i}") for i in range(1, 2000) if i != 9]
    table(spark, "users", many).write.parquet(os.path.join(root, "users"))
    table(spark, "rooms", [(i, name, name) for i, name in many]).write.parquet(os.path.join(root, "rooms"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4000")
    try:
        judged = maintenance.repair_messages(messages, *ingest.lost_parents(spark, messages, Tables(spark, root)))
        assert {r.id: r.problem for r in judged.collect()} == {1: None, 2: "orphan_room", 3: "orphan_user", 4: "orphan_room"}
        plan = judged._jdf.queryExecution().executedPlan().toString()
        assert set(re.findall(r"Exchange hashpartitioning\((\w+)#", plan)) == {"id"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
