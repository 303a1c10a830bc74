"""Declared schemas of every table the library reads or writes.

Schemas are always declared, never inferred: a file whose columns or types
differ from these is refused by ``parley.sources.tables.scan_table``.
"""

from __future__ import annotations

ROOMS = "id BIGINT, name STRING, slug STRING"
USERS = "id BIGINT, username STRING"
MESSAGES = "id BIGINT, room_id BIGINT, user_id BIGINT, content STRING, date_added TIMESTAMP"
FRAMES = "frame_id BIGINT, conn_id BIGINT, path STRING, payload STRING, received_at TIMESTAMP"
CONNECTION_EVENTS = "conn_id BIGINT, path STRING, kind STRING, ts TIMESTAMP"
AUTH_EVENTS = "session_id BIGINT, user_id BIGINT, kind STRING, ts TIMESTAMP"
REQUESTS = "request_id BIGINT, session_id BIGINT, path STRING, ts TIMESTAMP"
SIGNUPS = "request_id BIGINT, username STRING, password1 STRING, password2 STRING"
ROOM_CHANGES = "change_id BIGINT, id BIGINT, name STRING, slug STRING"
COMMON_PASSWORDS = "password STRING"

TABLES: dict[str, str] = {
    "rooms": ROOMS,
    "users": USERS,
    "messages": MESSAGES,
    "frames": FRAMES,
    "connection_events": CONNECTION_EVENTS,
    "auth_events": AUTH_EVENTS,
    "requests": REQUESTS,
    "signups": SIGNUPS,
    "room_changes": ROOM_CHANGES,
    "common_passwords": COMMON_PASSWORDS,
}

