"""Text rules shared by the validators and the message statistics.

Spark's ``trim`` strips only the ASCII space and its ``\\s`` is ASCII-only,
so Unicode white space is spelled out as a Java regex class.  The class is
Python's ``str.isspace`` set: the Unicode White_Space property plus the
four ASCII separators U+001C to U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping and when testing for blank text.
WHITE_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def is_blank(col: Column) -> Column:
    """True for empty text or text made only of Unicode white space."""
    return col.rlike(rf"^{WHITE_SPACE}*\z")


def is_empty(col: Column) -> Column:
    """True only for the empty string; a lone space or tab is not empty."""
    return col == F.lit("")


def code_points(col: Column) -> Column:
    """Length in Unicode code points (Spark counts characters, not bytes)."""
    return F.char_length(col)
