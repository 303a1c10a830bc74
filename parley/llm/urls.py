"""Allow and block rules for web addresses, matched by a distributed sorted sweep.

A rule names a host and a path prefix.  It fits the host and its subdomains
where the path starts with the rule's; the longest fitting rule decides.

Hosts are compared label by label from the right: `blog.example.net` becomes the
key `net.example.blog.`, so that a host and all its subdomains are one interval
of the sorted keys, and so are all paths below a prefix.  Intervals of prefixes
nest.  One sweep over the sorted keys therefore needs no more than a stack: at
each key, the last rule seen and the rules around it are the only ones that can
still be open.  The first sweep finds the rule hosts around every host, the
second the rule paths around every path below such a host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.session import shared_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The host in lower case; empty for null and for text without `://`."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty for null and for text without `://`."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from right to left, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _stacks(prefixes: DataFrame) -> DataFrame:
    """Each prefix (`key`) with all given prefixes around it, itself included, shortest first."""
    begun = prefixes.select("key", F.explode(F.expr("transform(sequence(1, length(key)), i -> left(key, i))")).alias("outer"))
    return (begun.join(prefixes.select(F.col("key").alias("outer")), "outer")
            .groupBy("key").agg(F.sort_array(F.collect_list("outer")).alias("stack")))


def open_prefixes(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """For each distinct `key`, the array `stack` of all `prefixes` that it starts with, shortest first.

    Keys and prefixes are sorted together over all partitions; each partition
    begins with the stack that the ones before it leave behind.  Keys that start
    with no prefix get an empty stack.
    """
    shared_dir(keys.sparkSession)
    events = _stacks(prefixes).withColumn("asked", F.lit(False)).unionByName(
        keys.select("key", F.lit(None).cast("array<string>").alias("stack"), F.lit(True).alias("asked")))
    placed = events.repartitionByRange("key").withColumn("part", F.spark_partition_id()).checkpoint()
    left = placed.groupBy("part").agg(F.max_by("stack", F.when(~F.col("asked"), F.col("key"))).alias("stack"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select("part", F.last("stack", True).over(before).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", "asked").rowsBetween(Window.unboundedPreceding, 0)
    # One row per partition, so the broadcast is bounded by their number.
    return (placed.withColumn("last", F.last("stack", True).over(sweep))
            .filter("asked").join(F.broadcast(carried), "part")
            .withColumn("last", F.coalesce("last", "carried", F.array().cast("array<string>")))
            .select("key", F.expr("filter(last, p -> startswith(key, p))").alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to rows with a `url`.

    `rules` has `host`, `path` and `verdict`; for repeated rules the smallest
    verdict holds.  The longest fitting rule decides, among equally long ones
    that with the longer host; without one, `rule` is null and `verdict` the
    default.  All rows and other columns stay, but columns of those four names
    are replaced.  An empty rule table leaves every page to the default.
    """
    pages = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).drop("rule", "verdict")
    rules = (rules.filter("host is not null and path is not null and verdict is not null")
             .groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
             .select(host_key(F.col("host")).alias("level"), F.concat("host", "path").alias("rule"), "path", "verdict")
             .withColumn("key", F.concat("level", "path")))
    addresses = pages.select("host", "path").distinct().withColumn("site", host_key(F.col("host")))
    levels = open_prefixes(addresses.select(F.col("site").alias("key")).distinct(),
                           rules.select(F.col("level").alias("key")).distinct())
    asked = (addresses.join(levels.filter(F.size("stack") > 0).withColumnRenamed("key", "site"), "site")
             .select("host", "path", F.explode("stack").alias("level"))
             .withColumn("key", F.concat("level", "path")))
    found = (open_prefixes(asked.select("key").distinct(), rules.select("key"))
             .filter(F.size("stack") > 0).select("key", F.try_element_at("stack", F.lit(-1)).alias("inner")))
    best = (asked.join(found, "key")
            .join(rules.select(F.col("key").alias("inner"), "rule", "verdict", F.length("level").alias("depth")), "inner")
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("size"), "depth", "rule", "verdict")).alias("best")))
    return (pages.join(best, ["host", "path"], "left")
            .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))})
            .drop("best"))
