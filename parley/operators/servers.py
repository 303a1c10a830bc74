"""Spreading broadcast groups over socket servers with even load.

Heaviest groups first, each on the server with the least load so far: then no group can
be moved for a better balance.  Groups of equal load are alike, so a whole run of them is
dealt out in one step, and the plan is made from counts of loads, not from groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators.ranking import global_positions


def shares(loads: np.ndarray, weight: int, count: int) -> np.ndarray:
    """How many of `count` groups of one weight each server gets, if each goes to the one with the least load."""
    places = lambda level: np.where(loads <= level, (level - loads) // weight + 1, 0)
    low, high = int(loads.min()), int(loads.min()) + weight * count
    while low < high:  # The lowest level of load below which there is a place for each group.
        level = (low + high) // 2
        low, high = (low, level) if places(level).sum() >= count else (level + 1, high)
    given = places(low - 1)
    level_with = np.flatnonzero(places(low) > given)[: count - given.sum()]
    given[level_with] += 1
    return given


def plan_servers(subscriptions: DataFrame, fanned_out: DataFrame, n: int = 16) -> DataFrame:
    """Each group with its load, the deliveries made to it, and its server from 1 to `n`.

    Only the number of groups of each load comes to the driver.  Different loads are
    few: d of them need d * d / 2 deliveries at least.
    """
    spark = subscriptions.sparkSession
    sent = fanned_out.groupBy("group").agg(F.count(F.lit(1)).alias("load"))
    groups = subscriptions.filter("group is not null").select("group").distinct().join(sent, "group", "left").select(
        "group", F.coalesce("load", F.lit(0)).alias("load"), (-F.coalesce("load", F.lit(0))).alias("_order"))
    placed = global_positions(groups, ["_order", "group"], "_pos").drop("_order").checkpoint()
    loads, begin, runs = np.zeros(n, np.int64), 1, []
    for weight, count in placed.groupBy("load").count().orderBy(F.desc("load")).collect():
        given = shares(loads, max(weight, 1), count)
        ends = begin + np.cumsum(given)
        runs += [(weight, int(end - k), int(end), server + 1) for server, (k, end) in enumerate(zip(given, ends)) if k]
        loads, begin = loads + given * weight, begin + count
    runs = spark.createDataFrame(runs, "_load long, _from long, _to long, server long")
    # A group meets the servers that have groups of its load, so `n` at most.
    return placed.join(runs, (F.col("load") == F.col("_load")) & (F.col("_pos") >= F.col("_from")) & (F.col("_pos") < F.col("_to"))).select(
        "group", "load", "server")
