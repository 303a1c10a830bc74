"""Socket paths and page paths: which room, which broadcast group, which route.

A socket opens ``/ws/<room>/``; its broadcast group is ``chat_<room>``.  A
group name is only usable when it is under 100 characters of ASCII letters,
digits, ``-``, ``_`` or ``.``, otherwise the socket belongs to no group.
Page requests resolve against the site's fixed routes.  All patterns are
anchored with ``\\z`` because Java's ``$`` would accept a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SOCKET_PATH = r"^/ws/([^/]+)/\z"
GROUP_NAME = r"^[A-Za-z0-9._-]{1,99}\z"
GROUP_PREFIX = "chat_"
ROOM_PAGE = r"^/rooms/([A-Za-z0-9_-]+)/\z"

# Fixed page routes: exact path and route name.
FIXED_ROUTES = [
    ("/", "frontpage"),
    ("/signup/", "signup"),
    ("/login/", "login"),
    ("/logout/", "logout"),
    ("/rooms/", "rooms"),
]
ADMIN_PREFIX = "/admin/"
PUBLIC_ROUTES = ["frontpage", "signup", "login", "logout"]
LOGIN_ROUTES = ["rooms", "room"]


def room_name(path: Column) -> Column:
    """R for a path that is exactly ``/ws/R/`` with R non-empty and free of '/', else NULL."""
    return F.when(path.rlike(SOCKET_PATH), F.regexp_extract(path, SOCKET_PATH, 1))


def group_of(room: Column) -> Column:
    """``chat_<room>`` when that is a valid group name, else NULL."""
    name = F.concat(F.lit(GROUP_PREFIX), room)
    return F.when(room.isNotNull() & name.rlike(GROUP_NAME), name)


def with_group(df, path_col: str = "path"):
    """Add ``room_name`` and ``group`` derived from a socket path column."""
    return df.withColumn("room_name", room_name(F.col(path_col))).withColumn("group", group_of(F.col("room_name")))


def route_of(path: Column) -> Column:
    """The route a page path resolves to; the whole path must match, case-sensitively."""
    expr = F.when(path.rlike(ROOM_PAGE), F.lit("room"))
    for exact, name in FIXED_ROUTES:
        expr = expr.when(path == F.lit(exact), F.lit(name))
    return expr.when(path.startswith(ADMIN_PREFIX), F.lit("admin")).otherwise(F.lit("unmatched"))


def room_slug(path: Column) -> Column:
    """The slug of a room page path, NULL for every other path."""
    return F.when(path.rlike(ROOM_PAGE), F.regexp_extract(path, ROOM_PAGE, 1))


def classify_requests(requests):
    """Label each request with its route and, for room pages, the slug."""
    return requests.select(
        "request_id",
        route_of(F.col("path")).alias("route"),
        room_slug(F.col("path")).alias("slug"),
    )
