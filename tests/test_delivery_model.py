"""Delivery queries on the test tables equal plain-Python models of their rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pytest

from parley.operators import reports, resolve
from parley.sources.tables import scan_table

DAY = dt.timedelta(hours=24)
SOCKET = re.compile(r"/ws/([^/]+)/\Z")
GROUP = re.compile(r"[A-Za-z0-9._-]{1,99}\Z")


def group_of(path):
    m = SOCKET.match(path)
    if not m:
        return None
    name = "chat_" + m.group(1)
    return name if GROUP.match(name) else None


def model_subscriptions(events):
    starts, ends, paths = {}, defaultdict(set), {}
    for e in events:
        if e["kind"] == "connect":
            if e["conn_id"] not in starts or e["ts"] < starts[e["conn_id"]]:
                starts[e["conn_id"]], paths[e["conn_id"]] = e["ts"], e["path"]
        else:
            ends[e["conn_id"]].add(e["ts"])
    subs = {}
    for c, s in starts.items():
        after = [t for t in ends[c] if t >= s]
        subs[c] = (paths[c], group_of(paths[c]), s, min(min(after), s + DAY) if after else s + DAY)
    return subs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    t = {n: scan_table(spark, root, n) for n in ["frames", "users", "rooms", "messages", "connection_events"]}
    accepted = resolve.accepted_frames(t["frames"], t["users"], t["rooms"])
    events = t["connection_events"].collect()
    return t, accepted, events, model_subscriptions(events)


def _model_fan_out(accepted_rows, subs):
    by_group = defaultdict(list)
    for c, (_, g, s, e) in subs.items():
        if g is not None:
            by_group[g].append((c, s, e))
    pairs = set()
    for f in accepted_rows:
        for c, s, e in by_group.get(f["group"], []):
            if s <= f["received_at"] < e:
                pairs.add((f["frame_id"], c))
    return pairs


def _truthy(payload):
    m = json.loads(payload)["message"]
    if isinstance(m, bool):
        return m
    if isinstance(m, (int, float)):
        return m != 0
    return m != ""


def test_connection_anomalies(world):
    t, _, events, _ = world
    rows = defaultdict(list)
    for e in events:
        rows[e["conn_id"]].append(e)
    want = {}
    for c, evs in rows.items():
        connects = [e["ts"] for e in evs if e["kind"] == "connect"]
        ends = [e["ts"] for e in evs if e["kind"] == "disconnect"]
        codes = set()
        if not connects and ends:
            codes.add("no_connect")
        if connects:
            start = min(connects)
            after = [x for x in ends if x >= start]
            if not after:
                codes.add("no_disconnect")
            elif min(after) > start + DAY:
                codes.add("capped")
        if any(group_of(e["path"]) is None for e in evs):
            codes.add("bad_group")
        keys = [(e["conn_id"], e["path"], e["kind"], e["ts"]) for e in evs]
        if len(keys) != len(set(keys)):
            codes.add("repeated")
        if codes:
            want[c] = sorted(codes)
    got = {r["conn_id"]: r["anomalies"] for r in reports.connection_anomalies(t["connection_events"]).collect()}
    assert got == want
