"""Room, username and password rules on hand-written values (made up for the tests)."""

from __future__ import annotations

from parley.operators import accounts, maintenance
from tests.rows import table


def test_slug_rules(spark):
    changes = table(spark, "room_changes", [(1, None, "A", "a_B-1"), (2, None, "A", "a b"), (3, None, "A", "é"),
                                            (4, None, "A", "x" * 51), (5, None, " ", "ok"), (6, None, "A", None)])
    got = {r["change_id"]: r["errors"] for r in maintenance.validate_rooms(changes).collect()}
    assert got == {1: [], 2: ["slug_invalid"], 3: ["slug_invalid"], 4: ["slug_too_long"], 5: ["name_required"],
                   6: ["slug_required"]}


def test_username_rules(spark):
    users = table(spark, "users", [(1, "ann")])
    signups = table(spark, "signups", [(1, "zoë", "Zq!vK-wxJ~ghp", "Zq!vK-wxJ~ghp"),
                                       (2, "a@b.c", "Zq!vK-wxJ~ghp", "Zq!vK-wxJ~ghp"),
                                       (3, "a#b", "Zq!vK-wxJ~ghp", "Zq!vK-wxJ~ghp"),
                                       (4, "ANN", "Zq!vK-wxJ~ghp", "Zq!vK-wxJ~ghp"),
                                       (5, "  ", "Zq!vK-wxJ~ghp", "Zq!vK-wxJ~ghp")])
    got = {r["request_id"]: r["errors"] for r in accounts.validate_usernames(signups, users).collect()}
    assert got == {1: [], 2: [], 3: ["username_invalid"], 4: ["username_taken"], 5: ["username_required"]}


def test_password_rules(spark):
    users = table(spark, "users", [(1, "ann")])
    common = table(spark, "common_passwords", [("password",), ("qwertyuiop",)])
    signups = table(spark, "signups", [(1, "member1", "1234567", "1234567"),
                                       (2, "member2", "QwertyUiop", "QwertyUiop"),
                                       (3, "member3", "member3!x", "member3!x"),
                                       (4, "member4", "abc", "abd"),
                                       (5, "member5", "", "x"),
                                       (6, "member6", "Zq!vK-wxJ~ghp", "Zq!vK-wxJ~ghp")])
    got = {r["request_id"]: r["errors"] for r in accounts.validate_passwords(signups, users, common).collect()}
    assert got == {1: ["password_numeric", "password_too_short"], 2: ["password_common"], 3: ["password_similar"],
                   4: ["password_mismatch"], 5: ["password_required"], 6: []}


def test_register_users_first_request_wins(spark):
    users = table(spark, "users", [(10, "ann")])
    common = table(spark, "common_passwords", [("password",)])
    pw = "Zq!vK-wxJ~ghp"
    signups = table(spark, "signups", [(3, "Bob", pw, pw), (1, "bob", pw, pw), (2, "cy", pw, pw), (4, "ann", pw, pw)])
    got = {r["request_id"]: (r["outcome"], r["errors"], r["user_id"])
           for r in accounts.register_users(signups, users, common).collect()}
    assert got == {1: ("created", [], 11), 2: ("created", [], 12), 3: ("rejected", ["username_taken"], None),
                   4: ("rejected", ["username_taken"], None)}


def test_upsert_rooms_outcomes(spark):
    rooms = table(spark, "rooms", [(3, "N3", "nation-3"), (4, "N4", "nation-4"), (24, "N24", "nation-24")])
    changes = table(spark, "room_changes", [
        (1, None, "Lobby", "lobby"), (2, 3, "Renamed", "nation-3"), (3, None, "Clash", "nation-4"),
        (4, None, "Bad", "has space"), (5, None, "", "no-name"), (6, 999, "Gone", "gone"),
        (7, None, "Lobby again", "lobby"), (8, 3, "Renamed twice", "nation-3")])
    snapshot, outcomes = maintenance.upsert_rooms(rooms, changes)
    got = {r["change_id"]: (r["outcome"], r["errors"], r["room_id"]) for r in outcomes.collect()}
    assert got == {1: ("applied", [], 25), 2: ("superseded", [], None), 3: ("rejected", ["slug_taken"], None),
                   4: ("rejected", ["slug_invalid"], None), 5: ("rejected", ["name_required"], None),
                   6: ("rejected", ["unknown_id"], None), 7: ("rejected", ["slug_taken"], None),
                   8: ("applied", [], 3)}
    names = {r["id"]: r["name"] for r in snapshot.collect()}
    assert names == {3: "Renamed twice", 4: "N4", 24: "N24", 25: "Lobby"}
