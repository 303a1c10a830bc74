"""The ingest decision on every frame of the test tables equals a plain-Python model of the rules."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from parley.operators import resolve
from parley.sources.tables import scan_table


def _reject_constant(name):
    raise ValueError(name)


def model(payload: str, user_ids: dict, room_ids: dict):
    """(reason, user_id, room_id, content) for one payload, following the ingest rules."""
    try:
        data = json.loads(payload, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return ("malformed_json", None, None, None)
    if not isinstance(data, dict):
        return ("malformed_json", None, None, None)
    if any(k not in data for k in ("message", "username", "room")):
        return ("missing_key", None, None, None)
    user, room, message = data["username"], data["room"], data["message"]
    if not isinstance(user, str) or len(user_ids.get(user, ())) != 1:
        return ("unknown_user", None, None, None)
    if not isinstance(room, str) or len(room_ids.get(room, ())) != 1:
        return ("unknown_room", None, None, None)
    if message is None:
        return ("null_message", None, None, None)
    content = message if isinstance(message, str) else json.dumps(message, separators=(",", ":"), ensure_ascii=False)
    return (None, user_ids[user][0], room_ids[room][0], content)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_model(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    frames = scan_table(spark, root, "frames")
    users = scan_table(spark, root, "users")
    rooms = scan_table(spark, root, "rooms")
    user_ids, room_ids = {}, {}
    for r in users.collect():
        user_ids.setdefault(r["username"], []).append(r["id"])
    for r in rooms.collect():
        room_ids.setdefault(r["slug"], []).append(r["id"])
    expected = {r["frame_id"]: model(r["payload"], user_ids, room_ids) for r in frames.collect()}
    got = {r["frame_id"]: (r["reason"], r["user_id"], r["room_id"], r["content"])
           for r in resolve.ingest_frames(frames, users, rooms).collect()}
    assert set(got) == set(expected)
    wrong = {k: (got[k], expected[k]) for k in got if got[k] != expected[k]}
    assert not wrong, (len(wrong), Counter(v[1][0] for v in wrong.values()), list(wrong.items())[:5])
