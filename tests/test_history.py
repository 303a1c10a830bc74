"""History pages, ordering and lookups on hand-built rooms and messages."""

from __future__ import annotations

from pyspark.sql import functions as F

from parley.functions.paths import with_group
from parley.operators import history, lookup
from tests.rows import at, table


def _messages(spark, counts: dict[int, int]):
    rows, mid = [], 0
    for room, n in counts.items():
        for k in range(n):
            mid += 1
            rows.append((mid, room, 1, f"m{mid}", at(0, k % 60, day=1 + k // 60)))
    return table(spark, "messages", rows)


def test_history_sizes_and_oldest_first(spark):
    rooms = table(spark, "rooms", [(1, "A", "a"), (2, "B", "b"), (3, "C", "c"), (4, "D", "d")])
    users = table(spark, "users", [(1, "ann")])
    messages = _messages(spark, {1: 0, 2: 24, 3: 25, 4: 26})
    pages = history.room_histories(messages, rooms, users)
    counts = {r["room_id"]: r["count"] for r in pages.groupBy("room_id").count().collect()}
    assert counts == {2: 24, 3: 25, 4: 25}
    newest_of_26 = messages.filter("room_id = 4").agg(F.max("id")).first()[0]
    assert pages.filter(F.col("message_id") == newest_of_26).count() == 0
    one = history.room_history(messages, rooms, "d").orderBy("pos").collect()
    many = pages.filter("room_id = 4").orderBy("pos").collect()
    assert [r["message_id"] for r in one] == [r["message_id"] for r in many]


def test_ties_are_broken_by_id(spark):
    messages = table(spark, "messages", [(1, 1, 1, "x", at(10, 5)), (2, 1, 1, "y", at(10)), (3, 1, 1, "z", at(10))])
    got = [r["id"] for r in history.ordered_messages(messages).orderBy("pos").collect()]
    assert got == [2, 3, 1]


def test_copies_and_unknown_authors_do_not_take_a_place(spark):
    rooms = table(spark, "rooms", [(1, "A", "a")])
    users = table(spark, "users", [(1, "ann")])
    row = (1, 1, 1, "x", at(9))
    messages = table(spark, "messages", [row, row, (2, 1, 99, "ghost", at(9, 30)), (3, 1, 1, "y", at(10))])
    pages = history.room_histories(messages, rooms, users).orderBy("pos").collect()
    assert [(r["pos"], r["message_id"]) for r in pages] == [(1, 1), (2, 3)]


def test_lookups_tell_missing_and_ambiguous_apart(spark):
    rooms = table(spark, "rooms", [(1, "A", "a"), (2, "B", "b"), (3, "B2", "b")])
    keys = spark.createDataFrame([("a",), ("b",), ("zz",), (None,)], "key string")
    got = {r["key"]: (r["status"], r["matches"], r["room_id"]) for r in lookup.lookup_rooms(keys, rooms).collect()}
    assert got == {"a": ("found", 1, 1), "b": ("ambiguous", 2, None), "zz": ("not_found", 0, None)}


def test_socket_paths(spark):
    paths = ["/ws/lobby/", "/ws/lobby", "/ws/a/b/", "/WS/a/", "/ws/lobby/\n", "/ws/café/", "/ws/a b/",
             "/ws/" + "x" * 95 + "/", "/ws/" + "x" * 94 + "/"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r["path"]: (r["room_name"], r["group"]) for r in with_group(df).collect()}
    assert got["/ws/lobby/"] == ("lobby", "chat_lobby")
    assert got["/ws/lobby"] == (None, None)
    assert got["/ws/a/b/"] == (None, None)
    assert got["/WS/a/"] == (None, None)
    assert got["/ws/lobby/\n"] == (None, None)
    assert got["/ws/café/"] == ("café", None)
    assert got["/ws/a b/"] == ("a b", None)
    assert got["/ws/" + "x" * 95 + "/"][1] is None
    assert got["/ws/" + "x" * 94 + "/"][1] == "chat_" + "x" * 94
