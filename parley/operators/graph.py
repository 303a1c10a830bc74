"""Communities of users and rooms: connected components of who posts where.

The graph links each user to every room they posted in.  Components are
found by label propagation on the edge table: every room starts with its
own id as label, users take the smallest label of their rooms, rooms take
the smallest label of their users, and then the label of the room their
label names (pointer jumping, which halves the rounds needed along long
chains), until no label changes.  Each round is a few joins and
aggregations over the distinct edges and the room labels; the labels are
checkpointed to the shared checkpoint folder each round so the lineage
stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.session import shared_dir



def edges_of(messages: DataFrame) -> DataFrame:
    """Distinct (user_id, room_id) pairs with at least one message."""
    return messages.select("user_id", "room_id").distinct()


def room_user_components(spark, messages: DataFrame) -> DataFrame:
    """Per node (user or room): its component, named by the smallest room id in it, and the component size.

    Rounds run until no label changes; labels only decrease, so this ends.
    """
    shared_dir(spark)
    edges = edges_of(messages).checkpoint()
    labels = edges.select("room_id").distinct().withColumn("label", F.col("room_id")).checkpoint()
    while True:
        users = edges.join(labels, "room_id").groupBy("user_id").agg(F.min("label").alias("label"))
        proposed = edges.join(users, "user_id").groupBy("room_id").agg(F.min("label").alias("_new"))
        stepped = labels.join(proposed, "room_id", "left").select(
            "room_id", F.least(F.col("label"), F.coalesce(F.col("_new"), F.col("label"))).alias("label"))
        # Pointer jumping: a room's label is itself a room; take that room's label too.
        target = stepped.select(F.col("room_id").alias("label"), F.col("label").alias("_via"))
        updated = stepped.join(target, "label", "left").select(
            "room_id", F.least(F.col("label"), F.coalesce(F.col("_via"), F.col("label"))).alias("label")).checkpoint()
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "room_id").filter(
            F.col("label") < F.col("_old")).count()
        labels = updated
        if changed == 0:
            break
    users = edges.join(labels, "room_id").groupBy("user_id").agg(F.min("label").alias("label"))
    nodes = users.select(F.lit("user").alias("kind"), F.col("user_id").alias("node_id"), "label").unionByName(
        labels.select(F.lit("room").alias("kind"), F.col("room_id").alias("node_id"), "label"))
    sizes = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return nodes.join(sizes, "label").select("kind", "node_id", F.col("label").alias("component"), "size")
