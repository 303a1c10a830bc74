"""Which logged frame each stored message came from, when only author, room, text and time tell."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A message is stored this long after its frame came in, at most.
DELAY = 5_000_000
#: Longer than the delay: events with an empty slot between them can't belong together.
SLOT = 10_000_000


def _pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk through the events of each stretch in order; a message takes the earliest frame that still waits."""
    stretch, waiting = None, deque()
    for batch in batches:
        pairs = []
        for now, at, is_message, number in zip(batch["stretch"], batch["at"], batch["is_message"], batch["number"]):
            if now != stretch:
                stretch, waiting = now, deque()
            if not is_message:
                waiting.append((at, number))
                continue
            while waiting and waiting[0][0] < at - DELAY:
                waiting.popleft()
            if waiting:
                pairs.append((waiting.popleft()[1], number, at))
        yield pd.DataFrame(pairs, columns=["frame_id", "message_id", "at"]).astype("int64")


def match_messages(accepted: DataFrame, site: DataFrame) -> DataFrame:
    """Each accepted frame, given as a message row, with `message_id` and `date_added` of the site's message.

    A message takes the earliest frame that is free, of the same author, room and exact text,
    received up to five seconds before.  Someone who repeats a text all day would be
    one long sequence; it is cut wherever nothing happened for long enough.
    """
    key = F.sha2(F.concat_ws(" ", "user_id", "room_id", "content"), 256).alias("key")
    events = lambda rows, is_message: rows.select(
        key, F.unix_micros("date_added").alias("at"), F.lit(is_message).alias("is_message"), F.col("id").alias("number"))
    both = events(accepted, False).unionByName(events(site.dropDuplicates(["id"]), True)).withColumn("slot", F.floor(F.col("at") / SLOT))
    order = Window.partitionBy("key").orderBy("slot")
    starts = F.when(F.col("slot") - F.lag("slot").over(order) == 1, None).otherwise(F.col("slot"))
    slots = both.select("key", "slot").distinct().withColumn("start", starts).withColumn("start", F.last("start", ignorenulls=True).over(order))
    dealt = both.join(slots, ["key", "slot"]).select(F.concat_ws(" ", "key", "start").alias("stretch"), "at", "is_message", "number")
    pairs = dealt.repartition("stretch").sortWithinPartitions("stretch", "at", "is_message", "number").mapInPandas(
        _pair, "frame_id long, message_id long, at long")
    return accepted.select(F.col("id").alias("frame_id")).join(pairs, "frame_id", "left").select(
        "frame_id", "message_id", F.timestamp_micros("at").alias("date_added"))
