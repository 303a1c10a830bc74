"""Login sessions and access to the site's pages.

A session opens at its login and closes at its logout, or after 14 days.
The room list and the room pages need a live session; the front page and
the account pages are public; admin and unknown paths are outside the
gate.  Gating is a left join of requests to sessions on ``session_id``
with the time range in the join condition; there is at most one session
per id, so the join never multiplies requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.times import utc_date
from parley.functions.paths import LOGIN_ROUTES, PUBLIC_ROUTES, room_slug, route_of
from parley.operators.intervals import fold_intervals, open_counts

SESSION_CAP = 14 * 24 * 3600
PUBLIC, ALLOWED, LOGIN_REDIRECT = "public", "allowed", "login_redirect"


def login_sessions(auth_events: DataFrame) -> DataFrame:
    """One interval ``[start, end)`` per session with a login."""
    folded = fold_intervals(auth_events, "session_id", "login", "logout", SESSION_CAP, {"user_id": "user_id"})
    return folded.select("session_id", "user_id", "start", "end")


def gate(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Requests with route, slug, access and whether a live session matched."""
    routed = requests.withColumn("route", route_of(F.col("path"))).withColumn("slug", room_slug(F.col("path")))
    s = sessions.select(F.col("session_id").alias("_sid"), F.col("start").alias("_start"), F.col("end").alias("_end"))
    cond = (routed["session_id"] == s["_sid"]) & (s["_start"] <= routed["ts"]) & (routed["ts"] < s["_end"])
    joined = routed.join(s, cond, "left")
    live = F.col("_sid").isNotNull()
    access = (F.when(F.col("route").isin(*PUBLIC_ROUTES), F.lit(PUBLIC))
              .when(F.col("route").isin(*LOGIN_ROUTES), F.when(live, F.lit(ALLOWED)).otherwise(F.lit(LOGIN_REDIRECT))))
    return joined.withColumn("access", access).withColumn("live_session", live).drop("_sid", "_start", "_end")


def gate_requests(requests: DataFrame, auth_events: DataFrame) -> DataFrame:
    """Per request: route, slug and public, allowed or login_redirect (NULL outside the gate)."""
    return gate(requests, login_sessions(auth_events)).select("request_id", "route", "slug", "access")


def page_views_by_route(requests: DataFrame, auth_events: DataFrame) -> DataFrame:
    """Daily requests per route, with anonymous ones and login redirects."""
    gated = gate(requests, login_sessions(auth_events))
    return gated.groupBy(utc_date(F.col("ts")).alias("day"), "route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("session_id").isNull()).alias("anonymous"),
        F.count_if(F.col("access") == F.lit(LOGIN_REDIRECT)).alias("redirected"))


def session_activity(auth_events: DataFrame, requests: DataFrame) -> DataFrame:
    """Per session: requests made while live, room page views, distinct rooms and the last request."""
    sessions = login_sessions(auth_events)
    r = requests.select(F.col("session_id").alias("_sid"), "ts", "path")
    cond = (sessions["session_id"] == r["_sid"]) & (sessions["start"] <= r["ts"]) & (r["ts"] < sessions["end"])
    joined = sessions.join(r, cond, "left").withColumn("_route", route_of(F.col("path")))
    is_room = F.col("_route") == F.lit("room")
    return joined.groupBy("session_id", "user_id").agg(
        F.count("_sid").alias("requests"),
        F.count_if(F.col("_sid").isNotNull() & is_room).alias("room_views"),
        F.count_distinct(F.when(F.col("_sid").isNotNull() & is_room, room_slug(F.col("path")))).alias("rooms_visited"),
        F.max("ts").alias("last_request"))


def concurrent_sessions(auth_events: DataFrame) -> DataFrame:
    """Per user: sessions, and the most live at one instant (an end meeting a start is no overlap)."""
    sessions = login_sessions(auth_events)
    counts = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    peaks = open_counts(sessions, "user_id").groupBy("user_id").agg(F.max("open").alias("max_concurrent"))
    return counts.join(peaks, "user_id", "left").select(
        "user_id", "sessions", F.coalesce(F.col("max_concurrent"), F.lit(0)).cast("bigint").alias("max_concurrent"))


def room_page_views(requests: DataFrame, auth_events: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per requested room slug: views, allowed views, distinct allowed sessions, and whether it names one room."""
    gated = gate(requests, login_sessions(auth_events)).filter(F.col("route") == F.lit("room"))
    allowed = F.col("access") == F.lit(ALLOWED)
    per_slug = gated.groupBy("slug").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(allowed).alias("allowed"),
        F.count_distinct(F.when(allowed, F.col("session_id"))).alias("sessions"))
    slug_counts = rooms.groupBy("slug").agg(F.count(F.lit(1)).alias("_n"))
    return per_slug.join(slug_counts, "slug", "left").select(
        "slug", "views", "allowed", "sessions", F.coalesce(F.col("_n") == 1, F.lit(False)).alias("known"))
