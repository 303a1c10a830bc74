"""Reading the stored tables and logs under their declared schemas.

Each table is one Parquet dataset (a file or a folder) named after the
table under a root folder.  Reads are lazy: Catalyst pushes filters and
column selections of later operators down into the Parquet scan.  Paths are
looked up by Spark alone, so every store that Spark reads will do.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parley import schemas

#: Files whose footers are read at the same time.
FOOTERS = 16

#: The files that had the declared schema when this process looked, by schema.
_checked: dict[str, set[str]] = {}


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``: ``<name>.parquet`` if that exists, else ``<name>``."""
    single = os.path.join(root, f"{name}.parquet")
    try:
        spark.read.schema(schemas.TABLES[name]).parquet(single)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return os.path.join(root, name)
    return single


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return sorted((f.name, f.dataType.simpleString()) for f in schema.fields)


def check_schema(spark: SparkSession, path: str, ddl: str) -> list[str]:
    """Refuse a dataset in which any file's columns or types differ from ``ddl``; returns its files.

    Spark would fill a column that a file lacks with nulls.  Only footers are
    read, a few at a time: one small metadata read per file, not a scan.  Files
    are taken as written once: one that passed isn't read again by this process,
    so later queries and micro-batches look at new files only.
    """
    declared = spark.read.schema(ddl).parquet(path)
    want = _columns(declared.schema)
    files = [unquote(file) for file in declared.inputFiles()]
    # Partition columns are part of a folder's schema, and Spark finds them below its base path.
    reader = spark.read if is_file(path, files) else spark.read.option("basePath", path)
    passed = _checked.setdefault(ddl, set())
    new = [file for file in files if file not in passed]
    with ThreadPoolExecutor(FOOTERS) as pool:
        for file, got in zip(new, pool.map(lambda file: _columns(reader.parquet(file).schema), new)):
            if got != want:
                raise SchemaMismatch(f"{file}: expected columns {want}, found {got}")
            passed.add(file)
    return files


def is_file(path: str, files: list[str]) -> bool:
    """Whether the dataset at ``path`` with these files is a file itself, not a folder."""
    return len(files) == 1 and files[0].endswith(os.path.basename(path))


def scan_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    ddl = schemas.TABLES[name]
    path = table_path(spark, root, name)
    if check:
        check_schema(spark, path, ddl)
    return spark.read.schema(ddl).parquet(path)


def read_frames(spark: SparkSession, root: str, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw frame log, as a batch DataFrame or as a stream.

    Payloads are returned byte for byte; nothing is parsed here.
    """
    return read_log(spark, root, "frames", stream=stream, max_files_per_trigger=max_files_per_trigger)


def read_log(spark: SparkSession, root: str, name: str, stream: bool = False,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Read any table as a batch or as a file stream under its declared schema."""
    if not stream:
        return scan_table(spark, root, name)
    ddl = schemas.TABLES[name]
    path = table_path(spark, root, name)
    reader = spark.readStream.schema(ddl)
    if is_file(path, check_schema(spark, path, ddl)):
        # The file stream source lists folders; a one-file table is read through a glob naming just that file.
        path = f"{path[:-1]}[{path[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
