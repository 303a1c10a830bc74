"""Properties over generated inputs (all rows are made up by the generators).

Each example runs Spark jobs, so example counts are small.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parley.functions.frames import decode_frames
from parley.operators import history, maintenance, resolve
from tests.rows import table

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.floats(allow_nan=False, allow_infinity=False, width=32)
    | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=4), inner, max_size=3),
    max_leaves=6)
names = st.sampled_from(["ann", "bob", "Ann", "zoë", "ghost"])
slugs = st.sampled_from(["a", "b", "z"])


@st.composite
def payloads(draw):
    kind = draw(st.integers(0, 5))
    obj = {"message": draw(json_values), "username": draw(names), "room": draw(slugs)}
    if kind == 0:
        obj.pop(draw(st.sampled_from(list(obj))))
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    if kind == 1:
        text = text[: draw(st.integers(0, max(0, len(text) - 1)))]
    if kind == 2:
        text = text + draw(st.sampled_from([" x", "}", ",1", "  \n"]))
    if kind == 3:
        text = "[" + text + "]"
    return text


def _dims(spark):
    users = table(spark, "users", [(1, "ann"), (2, "zoë"), (3, "Ann"), (4, "Ann")])
    rooms = table(spark, "rooms", [(1, "A", "a"), (2, "B", "b")])
    return users, rooms


@SETTINGS
@given(st.lists(payloads(), min_size=1, max_size=12))
def test_every_frame_is_accepted_or_rejected_once(spark, texts):
    users, rooms = _dims(spark)
    frames = table(spark, "frames", [(i % 7, 1, "/ws/a/", t, BASE) for i, t in enumerate(texts)])
    out = resolve.ingest_frames(frames, users, rooms).collect()
    ids = {r["frame_id"] for r in out}
    assert len(out) == len(ids) == len({i % 7 for i in range(len(texts))})
    for r in out:
        assert r["accepted"] == (r["reason"] is None)
        assert (r["id"] is not None) == r["accepted"]


@SETTINGS
@given(st.lists(json_values.filter(lambda v: v is not None), min_size=1, max_size=8))
def test_decoding_an_encoded_frame_gives_back_its_values(spark, messages):
    users, rooms = _dims(spark)
    texts = [json.dumps({"room": "a", "message": m, "username": "ann", "extra": 1}) for m in messages]
    frames = table(spark, "frames", [(i, 1, "/ws/a/", t, BASE) for i, t in enumerate(texts)])
    encoded = {r["frame_id"]: r["payload"] for r in resolve.encode_frames(frames, users, rooms).collect()}
    assert set(encoded) == set(range(len(texts)))
    for i, m in enumerate(messages):
        back = json.loads(encoded[i])
        assert list(back) == ["message", "username", "room"]
        assert back == {"message": m, "username": "ann", "room": "a"}
    again = table(spark, "frames", [(i, 1, "/ws/a/", p, BASE) for i, p in encoded.items()])
    first = {r["frame_id"]: tuple(r)[1:] for r in decode_frames(frames).collect()}
    second = {r["frame_id"]: tuple(r)[1:] for r in decode_frames(again).collect()}
    assert first == second


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40)), min_size=0, max_size=60), st.integers(1, 30))
def test_one_room_history_equals_the_bulk_pages(spark, posts, n):
    rooms = table(spark, "rooms", [(1, "A", "a"), (2, "B", "b"), (3, "C", "c")])
    users = table(spark, "users", [(1, "ann")])
    rows = [(i, room, 1, f"m{i}", BASE + dt.timedelta(minutes=minute)) for i, (room, minute) in enumerate(posts)]
    messages = table(spark, "messages", rows + rows[:3])
    pages = history.room_histories(messages, rooms, users, n)
    for slug, room in [("a", 1), ("b", 2), ("c", 3)]:
        one = [(r["pos"], r["message_id"]) for r in history.room_history(messages, rooms, slug, n).collect()]
        bulk = [(r["pos"], r["message_id"]) for r in pages.filter(f"room_id = {room}").collect()]
        expected = sorted((r[4], r[0]) for r in rows if r[1] == room)[:n]
        assert sorted(one) == sorted(bulk) == [(k + 1, mid) for k, (_, mid) in enumerate(expected)]


@SETTINGS
@given(st.sets(st.integers(1, 6)), st.sets(st.integers(1, 4)))
def test_audit_stays_clean_after_deletes(spark, gone_rooms, gone_users):
    rooms = table(spark, "rooms", [(i, f"R{i}", f"r{i}") for i in range(1, 7)])
    users = table(spark, "users", [(i, f"u{i}") for i in range(1, 5)])
    messages = table(spark, "messages", [(k, 1 + k % 6, 1 + k % 4, "x", BASE) for k in range(40)])
    room_ids = spark.createDataFrame([(i,) for i in gone_rooms], "id BIGINT")
    user_ids = spark.createDataFrame([(i,) for i in gone_users], "id BIGINT")
    rooms2, messages2 = maintenance.delete_rooms(rooms, messages, room_ids)
    users2, messages3 = maintenance.delete_users(users, messages2, user_ids)
    audit = {r["check"]: r["violations"] for r in maintenance.audit_integrity(rooms2, users2, messages3).collect()}
    assert set(audit.values()) == {0}
    left = {r["id"] for r in messages3.collect()}
    assert left == {k for k in range(40) if 1 + k % 6 not in gone_rooms and 1 + k % 4 not in gone_users}
