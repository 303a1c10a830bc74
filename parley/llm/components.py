"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.session import shared_dir

#: Spark drops the shuffle files of a query when it ends, not when the driver happens to collect its garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked `node` with `root`, the smallest node that it reaches.

    `links` has the long columns `a` and `b`, in any order and number.  Every round
    first ties each node's larger neighbours to the smallest one, then its smaller
    ones, until only stars remain.  The minima are aggregated before the shuffle
    and joins split busy nodes, so no node's neighbours meet in one task.  Each
    round is checkpointed.
    """
    shared_dir(links.sparkSession)
    conf = links.sparkSession.conf
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        return _stars(links)
    finally:
        conf.set(_CLEANUP, before)


def _stars(links: DataFrame) -> DataFrame:
    """The components, after rounds that each leave many small shuffle files."""
    order = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges = links.filter("a <> b").select(order).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.filter("a > m")).filter("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = large.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least).distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(edges.select("b", "b").distinct())
