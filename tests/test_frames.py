"""Strict frame decoding and the ingest decision, on hand-written payloads."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from parley.functions.frames import decode_frames
from parley.operators import resolve
from tests.rows import at, one_user_two_rooms, table

# Payload, expected reason (None = accepted), expected stored room, expected content.
CASES = [
    ('{"message":"hi","username":"ann","room":"a"}', None, 1, "hi"),
    ('{"message":"hi","username":"ann","room":"b"}', None, 2, "hi"),
    ('{"message":"","username":"ann","room":"a"}', None, 1, ""),
    ('{"message":" ","username":"ann","room":"a"}', None, 1, " "),
    ('{"message":"hi","username":"ann","room":"a","x":1}', None, 1, "hi"),
    ('{"message":"x","message":"y","username":"ann","room":"a"}', None, 1, "y"),
    ('{"message":true,"username":"ann","room":"a"}', None, 1, "true"),
    ('{"message":"hi"', "malformed_json", None, None),
    ("{'message':'hi','username':'ann','room':'a'}", "malformed_json", None, None),
    ('{"message":"hi","username":"ann","room":"a"} x', "malformed_json", None, None),
    ('[{"message":"hi","username":"ann","room":"a"}]', "malformed_json", None, None),
    ('{"username":"ann","room":"a"}', "missing_key", None, None),
    ('{"message":"hi","username":"Ann","room":"a"}', "unknown_user", None, None),
    ('{"message":null,"username":"bob","room":"z"}', "unknown_user", None, None),
    ('{"message":"hi","username":"ann","room":"z"}', "unknown_room", None, None),
    ('{"message":null,"username":"ann","room":"a"}', "null_message", None, None),
    ('', "malformed_json", None, None),
    ('null', "malformed_json", None, None),
    ('{"message":NaN,"username":"ann","room":"a"}', "malformed_json", None, None),
    ('{"message":{"b":1,"a":[1,2.5]},"username":"ann","room":"a"}', None, 1, '{"b":1,"a":[1,2.5]}'),
    ('{"message":"hi","username":5,"room":"a"}', "unknown_user", None, None),
]


@pytest.fixture(scope="module")
def outcome(spark):
    users, rooms = one_user_two_rooms(spark)
    frames = table(spark, "frames", [(i, 7, "/ws/a/", p, at(10, i)) for i, (p, *_) in enumerate(CASES)])
    return {r["frame_id"]: r for r in resolve.ingest_frames(frames, users, rooms).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_ingest_decision(outcome, i):
    payload, reason, room_id, content = CASES[i]
    row = outcome[i]
    assert row["reason"] == reason, payload
    assert row["accepted"] == (reason is None)
    assert row["room_id"] == room_id
    assert row["content"] == content
    if reason is None:
        assert row["id"] == i and row["user_id"] == 1


def test_copies_count_once(spark):
    users, rooms = one_user_two_rooms(spark)
    row = (1, 7, "/ws/a/", '{"message":"hi","username":"ann","room":"a"}', at(10))
    frames = table(spark, "frames", [row, row])
    assert resolve.ingest_frames(frames, users, rooms).count() == 1


def test_decode_marks_json_null_only_when_present(spark):
    frames = table(spark, "frames", [
        (1, 7, "/ws/a/", '{"message":null,"username":"ann","room":"a"}', at(10)),
        (2, 7, "/ws/a/", '{"username":"ann","room":"a"}', at(10)),
    ])
    rows = {r["frame_id"]: r for r in decode_frames(frames).collect()}
    assert rows[1]["message_is_null"] and rows[1]["status"] == "ok"
    assert not rows[2]["message_is_null"] and rows[2]["status"] == "missing_key"


def test_encode_then_decode_round_trips(spark):
    users, rooms = one_user_two_rooms(spark)
    payloads = [p for p, reason, *_ in CASES if reason is None]
    frames = table(spark, "frames", [(i, 7, "/ws/a/", p, at(10)) for i, p in enumerate(payloads)])
    encoded = resolve.encode_frames(frames, users, rooms)
    for row in encoded.collect():
        out = json.loads(row["payload"])
        assert list(out) == ["message", "username", "room"]
        assert out == {k: json.loads(payloads[row["frame_id"]])[k] for k in ["message", "username", "room"]}
    again = encoded.selectExpr("frame_id", "7 AS conn_id", "'/ws/a/' AS path", "payload",
                               "timestamp'2026-03-02 10:00:00' AS received_at")
    first = {r["frame_id"]: r for r in decode_frames(frames).collect()}
    for r in decode_frames(again).collect():
        assert (r["message"], r["username"], r["room"]) == (
            first[r["frame_id"]]["message"], first[r["frame_id"]]["username"], first[r["frame_id"]]["room"])


def test_room_mismatch_flag(spark):
    users, rooms = one_user_two_rooms(spark)
    frames = table(spark, "frames", [
        (1, 7, "/ws/a/", '{"message":"hi","username":"ann","room":"a"}', at(10)),
        (2, 7, "/ws/a/", '{"message":"hi","username":"ann","room":"b"}', at(10)),
        (3, 7, "/ws/a", '{"message":"hi","username":"ann","room":"a"}', at(10)),
        (4, 7, "/ws/a/", '{"message":"hi","username":"zed","room":"a"}', at(10)),
    ])
    got = {r["frame_id"]: r["room_mismatch"] for r in resolve.resolve_frames(frames, users, rooms).collect()}
    assert got == {1: False, 2: True, 3: True, 4: None}


def test_decoding_is_strict_about_the_whole_payload(spark):
    # Made-up payloads: a forged end, a repeated nested key, key order beside an emoji.
    rows = [(1, '{"message":"a","username":"b","room":"c"},{"_end":1}] junk'),
            (2, '{"message":{"a":1,"a":2},"username":"b","room":"c"}'),
            (3, '{"message":{"b":"\U0001f600","a":"\\\\\\\\ud83d"},"username":"b","room":"c"}')]
    got = {r["frame_id"]: r for r in decode_frames(spark.createDataFrame(rows, "frame_id LONG, payload STRING")).collect()}
    assert got[1]["status"] == "malformed_json"
    assert got[2]["status"] == "ok"
    assert got[3]["message"] == '{"b":"\U0001f600","a":"\\\\\\\\ud83d"}'


def test_texts_stay_out_of_the_joins_with_users_and_rooms(spark):
    users, rooms = one_user_two_rooms(spark)
    payload = '{"message":"hi","username":"ann","room":"%s"}'
    rows = [(1, 1, "/ws/a/", payload % "a", at(9)), (1, 1, "/ws/a/", payload % "a", at(9)), (2, 1, "/ws/a/", payload % "c", at(9))]
    resolved = resolve.resolve(table(spark, "frames", rows), users, rooms)
    assert {(r.frame_id, r.room_id, r.reason) for r in resolved.collect()} == {(1, 1, None), (2, None, "unknown_room")} and resolved.count() == 2
    plan = resolved._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join")


def test_frames_are_stored_with_their_text_once(spark):
    users, rooms = one_user_two_rooms(spark)
    payload = '{"message":"hi","username":"ann","room":"%s"}'
    rows = [(1, 1, "/ws/a/", payload % "a", at(9)), (2, 1, "/ws/a/", payload % "c", at(9))]
    got = {r.frame_id: r.asDict() for r in resolve.to_store(table(spark, "frames", rows), users, rooms).collect()}
    assert [got[1][c] for c in ("conn_id", "path", "payload", "room_id", "content")] == [None, None, None, 1, "hi"]
    assert [got[2][c] for c in ("conn_id", "path", "payload", "room_id", "content")] == [1, "/ws/a/", payload % "c", None, None]
    assert set(got[1]) == {"frame_id", "conn_id", "path", "payload", "received_at", "reason", "accepted", "user_id", "room_id", "content"}


def test_more_text_makes_more_tasks_not_larger_ones(spark, monkeypatch):
    users, rooms = one_user_two_rooms(spark)
    payload = '{"message":"%s","username":"ann","room":"a"}'
    rows = [(i, 1, "/ws/a/", payload % ("x" * 1000), at(9)) for i in range(400)]
    frames = table(spark, "frames", rows + rows[:50])
    monkeypatch.setattr(resolve, "TASK_BYTES", 20_000)
    stored = resolve.to_store(frames, users, rooms)
    per_task = stored.groupBy(F.spark_partition_id()).agg(F.sum(F.length("content")).alias("text")).collect()
    assert sum(r.text for r in per_task) == 400_000
    assert max(r.text for r in per_task) <= 3 * resolve.TASK_BYTES
