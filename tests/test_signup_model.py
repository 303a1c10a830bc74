"""Sign-up validation on every test sign-up equals a plain-Python model of the rules."""

from __future__ import annotations

import os
import re
import unicodedata
from difflib import SequenceMatcher

import pytest

from parley.operators import accounts
from parley.sources.tables import scan_table

NAME_OK = re.compile(r"^[\w.@+-]+\Z")


def name_errors(raw, taken: set) -> tuple[str, list]:
    name = unicodedata.normalize("NFKC", (raw or "").strip())
    if not name:
        return name, ["username_required"]
    errors = []
    if len(name) > 150:
        errors.append("username_too_long")
    if not NAME_OK.match(name):
        errors.append("username_invalid")
    if not errors and name.lower() in taken:
        errors.append("username_taken")
    return name, sorted(errors)


def password_errors(p1, p2, name, name_ok, common: set) -> list:
    if not p1 or not p2:
        return ["password_required"]
    if p1 != p2:
        return ["password_mismatch"]
    errors = []
    if len(p1) < 8:
        errors.append("password_too_short")
    if p1.isdigit():
        errors.append("password_numeric")
    if p1.lower().strip() in common:
        errors.append("password_common")
    if name_ok:
        pw = p1.lower()
        value = name.lower()
        for part in re.split(r"\W+", value) + [value]:
            if len(pw) >= 10 * len(part) and len(part) < 0.35 * len(pw):
                continue
            if SequenceMatcher(a=pw, b=part).quick_ratio() >= 0.7:
                errors.append("password_similar")
                break
    return sorted(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_model(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    signups = scan_table(spark, root, "signups")
    users = scan_table(spark, root, "users")
    common_df = scan_table(spark, root, "common_passwords")
    taken = {r["username"].lower() for r in users.collect() if r["username"] is not None}
    common = {r["password"] for r in common_df.collect()}
    expected = {}
    for r in signups.collect():
        name, errors = name_errors(r["username"], taken)
        expected[r["request_id"]] = (name, errors, password_errors(r["password1"], r["password2"], name, not errors,
                                                                  common))
    names = {r["request_id"]: (r["username"], r["errors"]) for r in accounts.validate_usernames(signups, users).collect()}
    pws = {r["request_id"]: r["errors"] for r in accounts.validate_passwords(signups, users, common_df).collect()}
    got = {k: (names[k][0], names[k][1], pws[k]) for k in names}
    wrong = {k: (got[k], expected[k]) for k in expected if got.get(k) != expected[k]}
    assert not wrong, (len(wrong), list(wrong.items())[:5])
