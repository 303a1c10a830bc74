"""What comes from the running site: dumps of its database, and messages that the log has too."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np

from parley.operators.matching import match_messages
from parley.plans import ingest
from parley.session import run_dir
from parley.sources.tables import scan_table
from tests.rows import at, one_user_two_rooms, table


def test_a_dump_fills_the_tables_without_account_secrets(spark):
    # Made-up records; the password and address are none.
    user = {"model": "auth.user", "pk": 1, "fields": {"password": "hash$secret", "email": "ann@example.org", "username": "änn \U0001f600"}}
    room = {"fields": {"slug": "a", "name": " A \n", "extra": [1]}, "pk": 3, "model": "room.room"}
    message = {"model": "room.message", "pk": 7, "fields": {"room": 99, "user": 1, "content": '"\\ \t', "date_added": "2026-03-02T09:00:00.123456Z"}}
    good = [json.dumps(user), json.dumps(room, ensure_ascii=False), json.dumps(message, indent=None, separators=(" ,", " : "))]
    other = [json.dumps(user | {"model": "admin.logentry"}), ""]
    broken = [json.dumps(user)[:60], json.dumps(user)[40:], json.dumps([room]), "7", json.dumps(room | {"pk": "3"}), json.dumps(room)[:-1],
              json.dumps(message | {"fields": {"room": 1}}), good[0] + good[1], "null"]
    path, out = run_dir(spark, "test-dump"), run_dir(spark, "test-out")
    spark.createDataFrame([(line,) for line in good + other + broken], "value string").write.text(path)
    got = {r.kind: r for r in ingest.import_site_dump(spark, path, out).collect()}
    assert len(got) == 3 and got["user"].username == user["fields"]["username"] and got["room"].name == room["fields"]["name"]
    assert scan_table(spark, out, "rooms").collect() == [(3, room["fields"]["name"], "a")]
    assert scan_table(spark, out, "users").collect() == [(1, user["fields"]["username"])]
    assert [tuple(r)[:4] for r in scan_table(spark, out, "messages").collect()] == [(7, 99, 1, '"\\ \t')]
    assert got["message"].date_added.timestamp() == dt.datetime(2026, 3, 2, 9, 0, 0, 123456, dt.timezone.utc).timestamp()
    set_aside = spark.read.parquet(f"{out}/broken_lines").collect()
    assert len(set_aside) == len(broken) and {len(x) for x in broken} == {r.length for r in set_aside}
    kept = [r.value for r in set_aside if r.value]
    assert json.dumps(message | {"fields": {"room": 1}}) in kept and not any("secret" in x or "example.org" in x for x in kept)


def test_messages_take_the_earliest_free_frame(spark):
    rng, frames, stored = np.random.default_rng(5), [], []
    for i in range(400):  # Few authors and texts, so that most repeat within seconds.
        when = at(9) + dt.timedelta(milliseconds=int(rng.integers(0, 300_000)))
        frames.append((i, 1, int(rng.integers(1, 3)), "ab"[rng.integers(2)], when))
        if rng.random() < 0.8:
            stored.append((int(rng.permutation(10**6)[0]) * 1000 + i, *frames[-1][1:4], when + dt.timedelta(milliseconds=int(rng.integers(0, 7000)))))
    free, want = sorted(frames, key=lambda r: (r[4], r[0])), {}
    for message in sorted(stored, key=lambda r: (r[4], r[0])):
        fit = [f for f in free if f[1:4] == message[1:4] and message[4] - dt.timedelta(seconds=5) <= f[4] <= message[4]]
        if fit:
            want[fit[0][0]] = message[0]
            free.remove(fit[0])
    got = match_messages(table(spark, "messages", frames), table(spark, "messages", stored)).collect()
    assert {r.frame_id: r.message_id for r in got if r.message_id is not None} == want and len(got) == len(frames)
    empty = table(spark, "messages", [])
    assert match_messages(empty, table(spark, "messages", stored)).collect() == []
    assert all(r.message_id is None for r in match_messages(table(spark, "messages", frames), empty).collect())


def test_accepted_frames_are_resolved_once_for_matching(spark, tmp_path):
    users, rooms = one_user_two_rooms(spark)
    frames = table(spark, "frames", [(i, 1, "/ws/a/", '{"message":"hi","username":"ann","room":"a"}', at(9 + i)) for i in range(3)])
    site = table(spark, "messages", [(7, 1, 1, "hi", at(9))])
    got = ingest.match_site_messages(spark, site, frames, users, rooms, str(tmp_path))
    assert {(r.frame_id, r.message_id) for r in got.collect()} == {(0, 7), (1, None), (2, None)}
    assert scan_table(spark, str(tmp_path), "messages").count() == 3
    assert spark.read.parquet(f"{tmp_path}/accepted").count() == 3
