"""Lines that several documents share stay in the first of them only.

Every line becomes a hash.  Hashes are dealt out in ranges and sorted by line,
document and place, so one pass over a range meets each line's first document
first and drops the line from all others.  A line that a third of all documents
hold spreads over many ranges: what a range can't know, whether its first line
began in an earlier one, is settled afterwards from one row for each range.

No text is moved for this.  The result is a bitmap for each document that loses
lines, one bit a line, which is then applied to the text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.session import run_dir

SPACES = " \t\n\x0b\f\r"
#: Shorter lines, without outer spaces, may repeat.
SHORTEST = 10


def _text_hash() -> Column:
    """Tells apart rows that share a doc_id; equal rows may share a bitmap."""
    return F.xxhash64("text")


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, rows, places = [], [], []
        for row, text in enumerate(batch.column(2).to_pylist()):
            for place, line in enumerate((text or "").split("\n")):
                line = line.strip(SPACES)
                if len(line) >= SHORTEST:
                    # Bytes turn only A-Z into lower case.
                    hashes.append(hashlib.md5(line.encode().lower(), usedforsecurity=False).digest())
                    rows.append(row)
                    places.append(place)
        owner = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes, pa.binary()), batch.column(0).take(owner), batch.column(1).take(owner), pa.array(places, pa.int32())],
            names=["line", "doc_id", "text_hash", "place"])


def _first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of a sorted range that an earlier document holds.

    Those of the range's first line and its first document have `line` set: another
    range decides on them.  The last row has no place and names the first document
    of the range's last line.
    """
    line = first = kind = None
    opening = True
    for batch in batches:
        found = []
        kind = batch.schema.field("doc_id").type
        for at in zip(*(column.to_pylist() for column in batch.columns)):
            if at[0] != line:
                opening = line is None
                line, first = at[0], at[1]
            if at[1] != first:
                found.append((None, *at[1:]))
            elif opening:
                found.append(at)
        yield _rows(found, kind)
    if line is not None:
        yield _rows([(line, first, None, None)], kind)


def _rows(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = zip(*found) if found else ([], [], [], [])
    kinds = [pa.binary(), kind, pa.int64(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], names=["line", "doc_id", "text_hash", "place"])


def _pack(places: pd.Series) -> pd.Series:
    def bitmap(dropped) -> bytes:
        keep = np.ones(max(dropped) // 8 * 8 + 8, bool)
        keep[dropped] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return places.map(bitmap)


def keep_bitmaps(documents: DataFrame) -> DataFrame:
    """Which lines stay, for each document that loses some: doc_id, text_hash, n_dropped and keep.

    `keep` is a zlib-compressed bitmap, a bit for each line; lines after its end stay.  Lines are compared without outer white space and with A-Z as a-z; those
    of fewer than ten characters always stay.  A line that is in documents with
    different ids stays in the one with the smallest id, there as often as it
    occurs.  Rows that share an id are one document, and so are rows without an id,
    which come last.  Null texts have one empty line.
    """
    spark = documents.sparkSession
    path = f"{run_dir(spark, 'lines')}/dropped"
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"line binary, doc_id {kind}, text_hash long, place int"
    order = ["line", F.col("doc_id").asc_nulls_last(), "text_hash", "place"]
    hashes = documents.select("doc_id", _text_hash(), "text").mapInArrow(_line_hashes, schema)
    hashes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_first_occurrences, schema).write.parquet(path)

    found = spark.read.parquet(path)
    # At most one row for each range; a document without an id is nobody's predecessor.
    before = found.filter("place is null and doc_id is not null").groupBy("line").agg(F.min("doc_id").alias("first"))
    open_ = found.filter("place is not null and line is not null").join(before, "line").filter("doc_id is null or first < doc_id")
    dropped = found.filter("line is null").unionByName(open_.drop("first"))
    pack = F.pandas_udf(_pack, "binary")
    return dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places")).select(
        "doc_id", "text_hash", F.size("places").cast("long").alias("n_dropped"), pack("places").alias("keep"))


def _keep(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    def kept(text: str | None, bitmap: bytes | None) -> str | None:
        if bitmap is None:
            return text
        lines = text.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).tolist()
        return "\n".join([line for line, bit in zip(lines, keep) if bit] + lines[len(keep):])

    return pd.Series([kept(*x) for x in zip(texts, bitmaps)], dtype=object)


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without lines that an earlier document holds, with `n_dropped`; `n_chars`, if any, follows the text."""
    bitmaps = keep_bitmaps(documents).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("n_dropped").alias("_n_dropped"), F.col("keep").alias("_keep"))
    joined = documents.join(bitmaps, documents["doc_id"].eqNullSafe(F.col("_doc_id")) & (_text_hash() == F.col("_text_hash")), "left")
    kept = joined.withColumn("text", F.pandas_udf(_keep, "string")("text", "_keep"))
    columns = [F.length("text").cast(f.dataType).alias("n_chars") if f.name == "n_chars" else F.col(f.name)
               for f in documents.schema if f.name != "n_dropped"]
    return kept.select(*columns, F.coalesce("_n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
