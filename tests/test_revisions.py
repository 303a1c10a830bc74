"""Streams end like their batch queries, in whatever pieces the logs arrive."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from parley.plans import ingest
from parley.sources.tables import scan_table
from tests.rows import at, table

def arrive(spark, root, log_root, log, part, parts):
    rows = scan_table(spark, root, log)
    rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == part).write.mode("append").parquet(os.path.join(log_root, log))


def test_delivery_files_are_compressed(spark, sf0001, tmp_path):
    sent = ingest.deliver_messages(spark, sf0001, str(tmp_path))
    assert sent.count() and all(file.endswith(".json.gz") for file in sent.inputFiles())
