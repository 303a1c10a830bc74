"""Positions in a global order without funnelling the data through one task.

A window with an ORDER BY and no PARTITION BY runs on a single task.  Here the
rows are dealt out in ranges of the order key and stored, each range is numbered
by itself, and the sizes of the ranges before it are added.  The plan is the same
for any number of rows, and the positions don't depend on where ranges begin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.session import shared_dir


def global_positions(df: DataFrame, order_cols: list[str], out_col: str = "pos", start: int = 1,
                     ranges: int | None = None) -> DataFrame:
    """Add ``out_col`` numbering all rows from ``start`` in ``order_cols`` order.

    The order key must be unique (add a tie-breaking column if needed).  Without
    ``ranges``, Spark's number of shuffle partitions is used.
    """
    shared_dir(df.sparkSession)
    dealt = df.repartitionByRange(ranges, *order_cols) if ranges else df.repartitionByRange(*order_cols)
    # Stored, so that the sizes and the numbering see the same ranges.
    dealt = dealt.withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols))
    # One row per range, so the broadcast is bounded by the number of partitions.
    return (dealt.join(F.broadcast(offsets), "_range")
            .withColumn(out_col, (F.col("_offset") + within + F.lit(start - 1)).cast("bigint"))
            .drop("_range", "_offset"))
