"""Comparing DataFrames as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        return round(float(v), 9)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of(rows) -> Counter:
    return Counter(tuple(_cell(v) for v in row) for row in rows)


def spark_rows(df) -> Counter:
    return Counter(tuple(_cell(v) for v in row) for row in df.collect())


def assert_same(spark_df, columns: list[str], expected_rows) -> None:
    """``spark_df`` holds exactly ``expected_rows`` (a list of tuples), in any order."""
    got = spark_rows(spark_df)
    want = rows_of(expected_rows)
    assert list(spark_df.columns) == list(columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
