"""Maintenance, account and text queries on the test tables equal plain-Python models."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from parley.operators import accounts, analytics, graph, maintenance, reports, access
from parley.sources.tables import scan_table
from tests.test_signup_model import name_errors, password_errors

SLUG = __import__("re").compile(r"[A-Za-z0-9_-]*\Z")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    names = ["rooms", "users", "messages", "frames", "signups", "room_changes", "common_passwords", "auth_events"]
    return {"root": root, **{n: scan_table(spark, root, n) for n in names}}


def _blank(text):
    return text.strip() == "" if text is not None else False


def test_register_users(tables):
    users = tables["users"].collect()
    taken = {u["username"].lower() for u in users}
    common = {r["password"] for r in tables["common_passwords"].collect()}
    last = max(u["id"] for u in users)
    reqs = {r["request_id"]: r for r in tables["signups"].collect()}
    judged = {}
    for rid, r in reqs.items():
        name, errs = name_errors(r["username"], taken)
        pw = password_errors(r["password1"], r["password2"], name, not errs, common)
        judged[rid] = (name, sorted(set(errs + pw)))
    winners, seen = [], set()
    for rid in sorted(judged):
        name, errs = judged[rid]
        if errs:
            continue
        if name.lower() in seen:
            judged[rid] = (name, ["username_taken"])
        else:
            seen.add(name.lower())
            winners.append(rid)
    ids = {rid: last + i + 1 for i, rid in enumerate(winners)}
    want = {rid: ("created", [], ids[rid], name) if rid in ids else ("rejected", errs, None, name)
            for rid, (name, errs) in judged.items()}
    got = {r["request_id"]: (r["outcome"], r["errors"], r["user_id"], r["username"])
           for r in accounts.register_users(tables["signups"], tables["users"], tables["common_passwords"]).collect()}
    assert got == want


def test_upsert_rooms(tables):
    rooms = {r["id"]: r for r in tables["rooms"].collect()}
    changes = sorted(tables["room_changes"].collect(), key=lambda r: r["change_id"])
    out, survivors = {}, {}
    for c in changes:
        name, slug = (c["name"] or "").strip(), (c["slug"] or "").strip()
        errs = []
        if not name:
            errs.append("name_required")
        if len(name) > 255:
            errs.append("name_too_long")
        if not slug:
            errs.append("slug_required")
        else:
            if not SLUG.match(slug):
                errs.append("slug_invalid")
            if len(slug) > 50:
                errs.append("slug_too_long")
        if not errs and c["id"] is not None and c["id"] not in rooms:
            errs = ["unknown_id"]
        out[c["change_id"]] = ["rejected", sorted(errs), None]
        if not errs:
            survivors[c["id"] if c["id"] is not None else ("new", c["change_id"])] = c
    for c in changes:
        if out[c["change_id"]][1]:
            continue
        target = c["id"] if c["id"] is not None else ("new", c["change_id"])
        if survivors[target]["change_id"] != c["change_id"]:
            out[c["change_id"]] = ["superseded", [], None]
    asked = set()
    last = max(rooms)
    for c in changes:
        o = out[c["change_id"]]
        if o[0] == "superseded" or o[1]:
            continue
        slug = (c["slug"] or "").strip()
        held = any(r["slug"] == slug and r["id"] != c["id"] for r in rooms.values())
        if held or slug in asked:
            out[c["change_id"]] = ["rejected", ["slug_taken"], None]
        else:
            out[c["change_id"]] = ["applied", [], c["id"]]
        asked.add(slug)
    for c in changes:
        o = out[c["change_id"]]
        if o[0] == "applied" and o[2] is None:
            last += 1
            o[2] = last
    _, outcomes = maintenance.upsert_rooms(tables["rooms"], tables["room_changes"])
    got = {r["change_id"]: [r["outcome"], r["errors"], r["room_id"]] for r in outcomes.collect()}
    assert got == out


def test_concurrent_sessions(tables):
    logins, logouts = {}, defaultdict(set)
    for e in tables["auth_events"].collect():
        if e["kind"] == "login":
            if e["session_id"] not in logins or e["ts"] < logins[e["session_id"]][0]:
                logins[e["session_id"]] = (e["ts"], e["user_id"])
        else:
            logouts[e["session_id"]].add(e["ts"])
    per_user = defaultdict(list)
    for sid, (start, uid) in logins.items():
        cap = start + dt.timedelta(days=14)
        after = [t for t in logouts[sid] if t >= start]
        per_user[uid].append((start, min(min(after), cap) if after else cap))
    want = {}
    for uid, iv in per_user.items():
        points = sorted([(s, 1) for s, e in iv if s < e] + [(e, -1) for s, e in iv if s < e])
        best = cur = 0
        for _, d in points:
            cur += d
            best = max(best, cur)
        want[uid] = (len(iv), best)
    got = {r["user_id"]: (r["sessions"], r["max_concurrent"]) for r in
           access.concurrent_sessions(tables["auth_events"]).collect()}
    assert got == want


def test_duplicate_frames(tables):
    rows = defaultdict(list)
    for r in tables["frames"].collect():
        rows[r["frame_id"]].append(tuple(r))
    want = {}
    for fid, rs in rows.items():
        if len(rs) > 1:
            first = min(rs, key=lambda x: x[4])
            want[fid] = (len(rs), len(set(rs)) == 1, first[1], first[4])
    got = {r["frame_id"]: (r["copies"], r["identical"], r["conn_id"], r["received_at"])
           for r in reports.duplicate_frames(tables["frames"]).collect()}
    assert got == want


def test_text_statistics(tables):
    messages = {m["id"]: m for m in tables["messages"].collect()}
    per_room = defaultdict(list)
    for m in messages.values():
        per_room[m["room_id"]].append(m)
    want = {room: (len(ms), sum(len(m["content"]) for m in ms), max(len(m["content"]) for m in ms),
                   round(sum(len(m["content"]) for m in ms) / len(ms), 9), sum(_blank(m["content"]) for m in ms))
            for room, ms in per_room.items()}
    got = {r["room_id"]: (r["messages"], r["total_chars"], r["max_chars"], round(r["mean_chars"], 9), r["blank"])
           for r in analytics.message_length_stats(tables["messages"]).collect()}
    assert got == want
    posts = defaultdict(list)
    for m in messages.values():
        if not _blank(m["content"]):
            posts[(m["user_id"], m["room_id"], m["content"])].append(m["date_added"])
    want_flood = {k: (len(v), min(v), max(v)) for k, v in posts.items() if len(v) >= 3}
    got_flood = {(r["user_id"], r["room_id"], r["content"]): (r["posts"], r["first_at"], r["last_at"])
                 for r in analytics.flood_candidates(tables["messages"]).collect()}
    assert got_flood == want_flood
    hits = {i for i, m in messages.items() if "pel" in m["content"].lower()}
    assert {r["id"] for r in analytics.search_messages(tables["messages"], "PeL").collect()} == hits


def test_components(spark, tables):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m in tables["messages"].select("user_id", "room_id").distinct().collect():
        a, b = find(("user", m["user_id"])), find(("room", m["room_id"]))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        label = min(n[1] for n in nodes if n[0] == "room")
        for n in nodes:
            want[n] = (label, len(nodes))
    got = {(r["kind"], r["node_id"]): (r["component"], r["size"])
           for r in graph.room_user_components(spark, tables["messages"]).collect()}
    assert got == want


def test_recommendations(spark, tables):
    from parley.operators import recommend
    room_ids = {r["id"] for r in tables["rooms"].collect()}
    edges = {(m["user_id"], m["room_id"]) for m in tables["messages"].select("user_id", "room_id").distinct().collect()
             if m["room_id"] in room_ids}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, r in edges:
        a, b = find(("user", u)), find(("room", r))
        if a != b:
            parent[a] = b
    score = defaultdict(int)
    for _, r in edges:
        score[r] += 1
    rooms_of = defaultdict(list)
    for r in score:
        rooms_of[find(("room", r))].append(r)
    posted = defaultdict(set)
    for u, r in edges:
        posted[u].add(r)
    want = set()
    for u, mine in posted.items():
        ranked = sorted(rooms_of[find(("user", u))], key=lambda r: (-score[r], r))
        picks = [r for r in ranked if r not in mine][:5]
        want |= {(u, i + 1, r, score[r]) for i, r in enumerate(picks)}
    got = {(r["user_id"], r["rank"], r["room_id"], r["score"])
           for r in recommend.room_recommendations(spark, tables["messages"], tables["rooms"]).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    import datetime as dt
    from tests.rows import table
    # A made-up chain: user k posts in rooms k and k + 1, so the graph is one path of 121 nodes.
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(2 * k + j, k + j, k, "x", at) for k in range(60) for j in range(2)]
    got = graph.room_user_components(spark, table(spark, "messages", rows)).collect()
    assert {(r["component"], r["size"]) for r in got} == {(0, 121)}


def test_daily_refresh_pages(spark, tables, tmp_path):
    from parley.operators import resolve
    from parley.plans import ingest
    rooms = {r["id"]: r["slug"] for r in tables["rooms"].collect()}
    users = {r["id"]: r["username"] for r in tables["users"].collect()}
    snapshot = {m["id"]: m for m in tables["messages"].collect()}
    for r in resolve.ingest_frames(tables["frames"], tables["users"], tables["rooms"]).collect():
        if r["accepted"] and r["id"] not in snapshot:
            snapshot[r["id"]] = r
    per_room = defaultdict(list)
    for m in snapshot.values():
        if m["room_id"] in rooms and m["user_id"] in users:
            per_room[m["room_id"]].append((m["date_added"], m["id"], users[m["user_id"]], m["content"]))
    want = {(room, rooms[room], pos + 1, mid, name, content, at)
            for room, ms in per_room.items() for pos, (at, mid, name, content) in enumerate(sorted(ms)[:25])}
    got = {tuple(r) for r in ingest.daily_refresh(spark, tables["root"], str(tmp_path / "refresh")).collect()}
    assert got == want
