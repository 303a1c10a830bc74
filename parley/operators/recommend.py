"""Room suggestions: rooms a user has not posted in, popular in the user's community.

Each room's score is the number of distinct users who posted in it; a user
is offered the best-scored rooms of their own connected component (see
``parley.operators.graph``) that they have not posted in.  The best ``k``
rooms outside a user's set S lie within the component's first ``k + |S|``
ranks, so each user is joined to exactly that many ranked rooms, by an
equi-join on (component, rank): the work grows with the output and the
edges, never with users times rooms.  Ranks come from one global numbering
of (component, score, room), so the largest component is not ranked by a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.operators.graph import edges_of, room_user_components
from parley.operators.ranking import global_positions

TOP_K = 5


def room_recommendations(spark, messages: DataFrame, rooms: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per user: up to ``k`` (rank, room_id, score) suggestions."""
    known = messages.join(rooms.select(F.col("id").alias("room_id")), "room_id", "left_semi")
    edges = edges_of(known)
    comps = room_user_components(spark, known)
    room_comp = comps.filter(F.col("kind") == "room").select(F.col("node_id").alias("room_id"), "component")
    user_comp = comps.filter(F.col("kind") == "user").select(F.col("node_id").alias("user_id"), "component")
    scores = edges.groupBy("room_id").agg(F.count(F.lit(1)).alias("score")).join(room_comp, "room_id")
    # Ranks within each component from one global numbering, so the largest component is not one task.
    numbered = global_positions(scores.withColumn("_neg", -F.col("score")), ["component", "_neg", "room_id"], "_p")
    firsts = numbered.groupBy("component").agg(F.min("_p").alias("_first"))
    ranked = numbered.join(firsts, "component").withColumn("_rank", F.col("_p") - F.col("_first") + 1)
    posted = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("_posted"))
    wants = user_comp.join(posted, "user_id").withColumn(
        "_rank", F.explode(F.sequence(F.lit(1), F.col("_posted") + F.lit(k))))
    candidates = wants.join(ranked, ["component", "_rank"]).join(edges, ["user_id", "room_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy("_rank")
    return candidates.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "user_id", F.col("rank").cast("bigint").alias("rank"), "room_id", F.col("score").cast("bigint").alias("score"))
