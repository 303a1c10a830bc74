"""Text dumps of the site's database: one JSON object a line, with model, pk and fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.frames import END_MARKER, STRICT_JSON
from parley.sources.frame_logs import ISO_TIME

#: The models that are loaded, with the kind of their rows.
KINDS = {"room.room": "room", "auth.user": "user", "room.message": "message"}
_LINE = "array<struct<model: variant, pk: variant, fields: variant, _end: int>>"


def _value(source: Column, kind: str, path: str = "$") -> Column:
    """The value at a path if the dump has it in this very type, STRING or BIGINT."""
    found = F.try_variant_get(source, path, "variant")
    return F.when(F.schema_of_variant(found) == kind, F.try_variant_get(source, path, kind.lower()))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each line with its file, its `record` if it is one of the three kinds, and whether it is `broken`.

    Records of other models are neither.  A record is broken if a field is missing or has another type.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file")).filter("trim(value) <> ''")
    parsed = lines.withColumn("_p", F.from_json(F.concat(F.lit("["), "value", F.lit(f",{END_MARKER}]")), _LINE, STRICT_JSON))
    single = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1
    whole = F.coalesce(single & (F.size("_p") == 2) & (F.col("_p")[1]["_end"] == 1), F.lit(False))
    row, model = F.col("_p")[0], F.col("_model")
    parsed = parsed.withColumn("_model", F.when(whole, _value(row["model"], "STRING")))
    kind = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])[model]
    text = lambda name: _value(row["fields"], "STRING", f"$.{name}")
    number = lambda name: _value(row["fields"], "BIGINT", f"$.{name}")
    time = F.when(text("date_added").rlike(ISO_TIME), text("date_added").try_cast("timestamp"))
    of = lambda name, value: F.when(model == name, value)
    record = F.struct(
        kind.alias("kind"), _value(row["pk"], "BIGINT").alias("id"), of("room.room", text("name")).alias("name"),
        of("room.room", text("slug")).alias("slug"), of("auth.user", text("username")).alias("username"),
        of("room.message", number("room")).alias("room_id"), of("room.message", number("user")).alias("user_id"),
        of("room.message", text("content")).alias("content"), of("room.message", time).alias("date_added"))
    read = parsed.withColumn("_r", F.when(model.isin(*KINDS), record))
    r = F.col("_r")
    needed = {"room": ("name", "slug"), "user": ("username",), "message": ("room_id", "user_id", "content", "date_added")}
    complete = F.lit(False)
    for name, fields in needed.items():
        has_all = (r["kind"] == name) & r["id"].isNotNull()
        for field in fields:
            has_all = has_all & r[field].isNotNull()
        complete = complete | has_all
    complete = F.coalesce(complete, F.lit(False))
    return read.select("value", "file", F.when(complete, r).alias("record"), (model.isNull() | (model.isin(*KINDS) & ~complete)).alias("broken"))


def records(lines: DataFrame) -> DataFrame:
    """One row for each room, user and message; columns of other kinds are null."""
    return lines.filter("record is not null").select("record.*")


def broken_lines(lines: DataFrame) -> DataFrame:
    """Where to find each broken line: its file, length and digest, and its text only if that can't hold account data.

    A piece of a user's record may be a password or an address without a name before
    it, so only lines that name a model of the chat and no account keep their text.
    """
    value = F.col("value")
    harmless = value.rlike(r'"room\.(room|message)"') & ~value.rlike(r'(?i)auth\.|password|e-?mail|@|\\u')
    return lines.filter("broken").select("file", F.length("value").alias("length"), F.sha2("value", 256).alias("digest"), F.when(harmless, value).alias("value"))
