"""Writing tables: idempotent appends, snapshots and JSON-lines outputs.

Parquet has no upsert, so an append is made idempotent by anti-joining the
new rows against the keys already stored (reading only the key and the
partition columns), and a snapshot is always written to a new location.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.times import utc_date


MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Lines that repeat a payload for each recipient take a small part of their size when compressed.  One task reads
#: a compressed file, so files are kept short.
JSON_LINES = {"ignoreNullFields": "false", "timestampFormat": MICROSECONDS, "compression": "gzip", "maxRecordsPerFile": "2000000"}


def read_if_exists(spark: SparkSession, path: str, ddl: str, form: str = "parquet", **options: str) -> DataFrame | None:
    """The dataset at ``path`` with schema ``ddl``, or None when nothing is stored there."""
    try:
        df = spark.read.schema(ddl).options(**options).format(form).load(path)
        df.limit(0).collect()
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, ddl: str, form: str = "parquet", **options: str) -> DataFrame:
    """As ``read_if_exists``, but an empty table when nothing is stored there."""
    stored = read_if_exists(spark, path, ddl, form, **options)
    return spark.createDataFrame([], ddl) if stored is None else stored


def only_partitions_of(rows: DataFrame, stored: DataFrame, partition_by: list[str]) -> DataFrame:
    """``stored`` restricted to the ``day`` partitions that ``rows`` touch.

    A copy of a stored row shares its day, so the anti join of an append only
    needs those partitions; the distinct days of a log are few (bounded by
    its time span, not its size) and, as literals, prune the scan.
    """
    if "day" not in partition_by:
        return stored
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    return stored.filter(F.col("day").isin(days)) if days else stored.limit(0)


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: str, ddl: str,
               partition_by: list[str] | None = None) -> DataFrame:
    """Append the rows whose ``key`` is not stored at ``path`` yet; returns what was written."""
    stored = read_if_exists(spark, path, ddl)
    fresh = rows.dropDuplicates([key])
    if stored is not None:
        join_cols = [key] + [c for c in (partition_by or []) if c in rows.columns]
        stored = only_partitions_of(fresh, stored, partition_by or [])
        fresh = fresh.join(stored.select(*join_cols), join_cols, "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(ddl).parquet(path)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   sort_by: list[str] | None = None) -> None:
    """Write a complete table to ``path`` (a location no other snapshot uses).

    ``sort_by`` orders rows within each task before writing, so Parquet
    row-group statistics on those columns let later filters skip data.  Texts take a
    third less room than with Spark's default compression.
    """
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _partitions(df: DataFrame | None, column: str) -> set[tuple[str, str]]:
    """Each stored file with its value of a partition column."""
    marked = f"/{column}="
    return {(file, file.rpartition(marked)[2].partition("/")[0]) for file in (df.inputFiles() if df is not None else []) if marked in file}


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, column: str, values: list[str], ddl: str,
                       form: str = "parquet", **options: str) -> None:
    """Make ``rows`` all that the partitions ``values`` of ``column`` hold; other partitions stay as they are.

    ``rows`` may be read from the same table: files are exchanged after the last row is
    written.  Spark leaves a partition without new rows alone, so such partitions get an
    empty file in place of the old ones.  ``ddl`` has the columns without ``column``,
    whose values are made of letters, digits and hyphens.
    """
    before = _partitions(read_if_exists(spark, path, ddl, form), column)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column)
     .format(form).options(**options).save(path))
    untouched = before & _partitions(read_if_exists(spark, path, ddl, form), column)
    for value in {value for _, value in untouched} & set(values):
        spark.createDataFrame([], ddl).coalesce(1).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").format(form).save(os.path.join(path, f"{column}={value}"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines with timestamps to the microsecond, replacing what a previous run left at ``path``."""
    df.write.mode("overwrite").options(**JSON_LINES).json(path)


def with_day(df: DataFrame, ts_col: str) -> DataFrame:
    """Add ``day``, the UTC calendar date of ``ts_col``."""
    return df.withColumn("day", utc_date(F.col(ts_col)))
