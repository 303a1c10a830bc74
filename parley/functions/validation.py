"""Field rules for room edits and sign-ups, as column expressions.

Every validator returns the list of error codes, sorted, empty when the
value is valid.  The rules are those of the site's forms: room names of 1
to 255 characters; slugs of 1 to 50 ASCII letters, digits, ``-`` or ``_``;
usernames of 1 to 150 Unicode letters, numbers or ``@.+-_``, stripped and
NFKC-normalised; and the password policy (similarity to the username,
minimum length, common passwords, all digits).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from parley.functions.text import code_points, strip_unicode

NAME_MAX = 255
SLUG_MAX = 50
SLUG_CHARS = r"^[A-Za-z0-9_-]*\z"
USERNAME_MAX = 150
USERNAME_CHARS = r"^[\p{L}\p{N}_.@+-]*\z"
NON_WORD = r"[^\p{L}\p{N}_]+"
PASSWORD_MIN = 8
MAX_SIMILARITY = 0.7


def error_list(*codes: tuple[Column, str]) -> Column:
    """Sorted array of the codes whose condition holds."""
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in codes])))


def clean_field(col: Column) -> Column:
    """NULL as empty, then Unicode white space stripped at both ends."""
    return strip_unicode(F.coalesce(col, F.lit("")))


def room_errors(name: Column, slug: Column) -> Column:
    """Errors of a room edit, on already stripped name and slug."""
    slug_empty = slug == F.lit("")
    return error_list(
        (name == F.lit(""), "name_required"),
        (code_points(name) > NAME_MAX, "name_too_long"),
        (slug_empty, "slug_required"),
        (~slug_empty & ~slug.rlike(SLUG_CHARS), "slug_invalid"),
        (~slug_empty & (code_points(slug) > SLUG_MAX), "slug_too_long"),
    )


def nfkc(col: Column) -> Column:
    """Unicode NFKC normal form, as an Arrow-batched pandas UDF: Spark has no built-in for it."""
    def normalise(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))
    return F.pandas_udf(normalise, "string")(col)


def username_shape_errors(username: Column) -> Column:
    """Errors that depend on the cleaned name alone."""
    empty = username == F.lit("")
    return error_list(
        (empty, "username_required"),
        (~empty & (code_points(username) > USERNAME_MAX), "username_too_long"),
        (~empty & ~username.rlike(USERNAME_CHARS), "username_invalid"),
    )


def _chars(text: Column) -> Column:
    return F.split(text, "")


def shared_characters(a: Column, b: Column) -> Column:
    """Characters common to both strings, counted with repeats."""
    ca, cb = _chars(a), _chars(b)
    return F.aggregate(
        F.array_distinct(ca), F.lit(0),
        lambda acc, c: acc + F.least(F.size(F.filter(ca, lambda x: x == c)), F.size(F.filter(cb, lambda x: x == c))))


def too_similar(password: Column, username: Column) -> Column:
    """Whether the lower-cased password is too close to the name or any word of it."""
    p = F.lower(password)
    u = F.lower(username)
    pieces = F.concat(F.split(u, NON_WORD, -1), F.array(u))
    lp = code_points(p)

    def similar(piece: Column) -> Column:
        lu = code_points(piece)
        skipped = (lp >= lu * 10) & (lu < lp * F.lit(MAX_SIMILARITY / 2))
        ratio = F.lit(2.0) * shared_characters(p, piece) / (lp + lu)
        return ~skipped & (ratio >= F.lit(MAX_SIMILARITY))

    return F.exists(pieces, similar)


def password_errors(p1: Column, p2: Column, username: Column, username_ok: Column, common_hit: Column) -> Column:
    """Password policy errors; ``common_hit`` says whether the password is a common one."""
    required = p1.isNull() | p2.isNull() | (p1 == F.lit("")) | (p2 == F.lit(""))
    mismatch = ~required & (p1 != p2)
    checked = ~required & ~mismatch
    return error_list(
        (required, "password_required"),
        (mismatch, "password_mismatch"),
        (checked & (code_points(p1) < PASSWORD_MIN), "password_too_short"),
        (checked & p1.rlike(r"^\p{Nd}+\z"), "password_numeric"),
        (checked & common_hit, "password_common"),
        (checked & username_ok & F.coalesce(too_similar(p1, username), F.lit(False)), "password_similar"),
    )
