"""Frame logs kept as text: one JSON object a line.

Text has no schema, so every line is held against the declared one.  A line that isn't
one JSON object with all fields in their types is set aside as it stands, and
doesn't touch the lines around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.frames import END_MARKER, STRICT_JSON

#: The text fields are read as VARIANT, which tells a string from other values.
_LINE = "array<struct<frame_id: bigint, conn_id: bigint, path: variant, payload: variant, received_at: string, _end: int>>"
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """The lines of a text log, as a batch or as a stream, with what each says in `frame` (null if it is broken)."""
    reader = spark.readStream if stream else spark.read
    # JSON text escapes line breaks within strings, so only a real one ends a line.
    lines = reader.option("lineSep", "\n").text(path)
    parsed = lines.withColumn("_p", F.from_json(F.concat(F.lit("["), "value", F.lit(f",{END_MARKER}]")), _LINE, STRICT_JSON))
    row = F.col("_p")[0]
    single = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1
    text = lambda name: F.when(F.schema_of_variant(row[name]) == "STRING", row[name].cast("string"))
    time = F.when(row["received_at"].rlike(ISO_TIME), row["received_at"].try_cast("timestamp"))
    fields: list[Column] = [row["frame_id"], row["conn_id"], text("path"), text("payload"), time]
    whole = single & (F.size("_p") == 2) & (F.col("_p")[1]["_end"] == 1)
    for field in fields:
        whole = whole & field.isNotNull()
    names = ["frame_id", "conn_id", "path", "payload", "received_at"]
    return parsed.select("value", F.when(whole, F.struct(*[field.alias(name) for field, name in zip(fields, names)])).alias("frame"))


def frames_of(lines: DataFrame) -> DataFrame:
    """The frames of the lines that could be read, as often as they are there."""
    return lines.filter("frame is not null").select("frame.*")


def broken_lines(lines: DataFrame) -> DataFrame:
    """The full text of the others; empty lines are no rows of a log and are left out."""
    return lines.filter("frame is null and trim(value) <> ''").select("value")
