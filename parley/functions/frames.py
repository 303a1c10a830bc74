"""Strict decoding and encoding of chat frames.

An inbound frame is JSON text meant to be one object with the keys
``message``, ``username`` and ``room``.  Spark's JSON reader is lenient
about trailing text, so the payload is wrapped as ``[payload,{"_end":1}]``
and parsed as an array: a strict object followed only by white space gives
exactly two elements with the marker last, anything else fails to parse or
gives another shape.  A sender could write the marker too, so the payload
alone must also be one element.  Field values are parsed as VARIANT, which keeps the
JSON type: a JSON null is a variant null (key present), a missing key is a
SQL NULL, and a repeated key keeps its last value.  Non-string messages
keep their original key order by being re-read as JSON text, and only
those rows pay for the second parse.  Encoded output is compact UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
END_MARKER = '{"_end":1}'
_VALUES = "array<struct<message: variant, username: variant, room: variant, _end: int>>"
_MESSAGE_TEXT = "array<struct<message: string>>"

MALFORMED = "malformed_json"
MISSING_KEY = "missing_key"
OK = "ok"


def _wrapped(payload: Column) -> Column:
    return F.concat(F.lit("["), payload, F.lit("," + END_MARKER + "]"))


#: The two escapes of a character outside the BMP, where the backslash isn't itself escaped.
_PAIR = r"(?<=(?<!\\)(?:\\\\){0,50})\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"


def _plain_characters(text: Column) -> Column:
    """JSON text with characters outside the BMP as themselves; re-read text has them as escapes."""
    found = F.transform(F.regexp_extract_all(text, F.lit(_PAIR), F.lit(0)),
                        lambda pair: F.from_json(F.concat(F.lit('["'), pair, F.lit('"]')), "array<string>")[0])
    parts = F.zip_with(F.split(text, _PAIR), found, lambda gap, char: F.concat(gap, F.coalesce(char, F.lit(""))))
    return F.when(text.rlike(_PAIR), F.array_join(parts, "")).otherwise(text)


#: A number given as message; its own characters count where no double can hold it.
_NUMBER = r'"message"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)'
_TOO_LARGE = ('"Infinity"', '"-Infinity"')


def _large_number(payload: Column) -> Column:
    found = F.filter(F.regexp_extract_all(payload, F.lit(_NUMBER), F.lit(1)), lambda x: F.abs(x.cast("double")) == float("inf"))
    return F.element_at(found, -1)


def decode_columns(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the decoded frame columns to ``df``.

    Adds ``status`` (ok, malformed_json or missing_key), ``message`` (the
    string, or the compact JSON text of a non-string value), ``message_is_null``,
    ``message_type`` (the variant type name, e.g. STRING, BOOLEAN, BIGINT),
    ``message_json`` (the message as JSON text, quoted when a string),
    ``username`` and ``room`` (string values only).
    """
    wrapped = _wrapped(F.col(payload_col))
    # One parse per row: the parsed array is its own column, referenced below.
    out = df.withColumn("_p", F.from_json(wrapped, _VALUES, STRICT_JSON))
    parsed = F.col("_p")
    single = F.json_array_length(F.concat(F.lit("["), F.col(payload_col), F.lit("]"))) == 1
    ok = F.coalesce((F.size(parsed) == 2) & (parsed[1]["_end"] == 1) & parsed[0].isNotNull() & single, F.lit(False))
    obj = parsed[0]
    m, u, r = obj["message"], obj["username"], obj["room"]
    out = out.withColumn("_ok", ok).select(
        *[c for c in out.columns], "_ok",
        F.when(F.col("_ok"), m).alias("_m"), F.when(F.col("_ok"), u).alias("_u"), F.when(F.col("_ok"), r).alias("_r"))
    # VARIANT refuses objects that repeat a key at any depth; such values are there all the same.
    missing = F.col("_ok") & (F.col("_m").isNull() | F.col("_u").isNull() | F.col("_r").isNull())
    out = out.withColumn("_keys", F.when(missing, F.json_object_keys(F.col(payload_col))))

    def has(column: str, key: str) -> Column:
        return F.col(column).isNotNull() | F.coalesce(F.array_contains("_keys", key), F.lit(False))

    m_type = F.when(F.col("_m").isNull(), "OBJECT").otherwise(F.expr("schema_of_variant(_m)"))
    is_string = m_type == F.lit("STRING")
    is_json_null = F.coalesce(F.expr("is_variant_null(_m)") & F.col("_m").isNotNull(), F.lit(False))
    # Only rows with a non-string, non-null message pay for the second parse.
    out = out.withColumn("_raw", F.when(has("_m", "message") & ~is_string & ~is_json_null,
                                        F.from_json(wrapped, _MESSAGE_TEXT, STRICT_JSON)[0]["message"]))
    message = (F.when(~has("_m", "message") | is_json_null, F.lit(None).cast("string"))
               .when(is_string, F.col("_m").cast("string"))
               .when(F.col("_raw").isin(*_TOO_LARGE), _large_number(F.col(payload_col)))
               .otherwise(_plain_characters(F.col("_raw"))))

    def as_string(v: str) -> Column:
        return F.when(F.expr(f"schema_of_variant({v})") == F.lit("STRING"), F.col(v).cast("string"))

    status = (F.when(~F.col("_ok"), F.lit(MALFORMED))
              .when(~(has("_m", "message") & has("_u", "username") & has("_r", "room")), F.lit(MISSING_KEY))
              .otherwise(F.lit(OK)))
    out = (out.withColumn("status", status)
           .withColumn("message_type", F.when(has("_m", "message"), m_type))
           .withColumn("message", message)
           .withColumn("message_is_null", F.coalesce(F.col("_m").isNotNull() & is_json_null, F.lit(False)))
           .withColumn("username", as_string("_u"))
           .withColumn("room", as_string("_r")))
    quoted = F.to_json(F.struct(F.col("message").alias("m")))
    out = out.withColumn("_q", quoted).withColumn(
        "message_json",
        F.when(F.col("message_type") == F.lit("STRING"), F.expr("substring(_q, 6, char_length(_q) - 6)"))
        .otherwise(F.col("message")),
    )
    return out.drop("_p", "_ok", "_m", "_u", "_r", "_q", "_raw", "_keys")


def decode_frames(frames: DataFrame) -> DataFrame:
    """One row per distinct frame_id with its strictly decoded payload."""
    distinct = frames.dropDuplicates(["frame_id"])
    return decode_columns(distinct).select(
        "frame_id", "status", "message", "message_is_null", "username", "room"
    )


NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def is_truthy(message_type: Column, message: Column) -> Column:
    """Whether a page would display a live message.

    The empty string, ``false`` and any number equal to zero are hidden; all
    other values, including blank text and the string "0", are shown.
    """
    numeric = F.lit(False)
    for name in NUMERIC_TYPES:
        numeric = numeric | message_type.startswith(name)
    zero = numeric & (message.try_cast("double") == 0)
    hidden = ((message_type == "STRING") & (message == "")) | \
        ((message_type == "BOOLEAN") & (message == "false")) | zero
    return F.coalesce(~hidden, F.lit(True))


def encode_payload(message_json: Column, username: Column, room: Column) -> Column:
    """Outbound frame text: an object with message, username and room, in that order.

    ``message_json`` is the message as JSON text, so its JSON type travels
    unchanged; username and room are JSON-escaped strings.
    """
    rest = F.to_json(F.struct(username.alias("username"), room.alias("room")))
    return F.concat(F.lit('{"message":'), message_json, F.lit(","), rest.substr(F.lit(2), F.lit(1 << 30)))
