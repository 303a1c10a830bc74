"""Conversations rebuilt from event logs and rendered as training text.

A chat service logs a message as a start of streamed pieces, which later edits
and regenerations replace.  `fold_events` plays the log back to the messages as
they stand at its end; `render` writes each conversation as one text with turn
markers and says which of its characters a model should learn to predict.
Control strings inside messages are escaped, so a message can't open or close a
turn, and `turns` reads the exact messages back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Openings of the control strings of common chat templates, cut after the bracket.
#: Escaping puts one backslash more behind the bracket, unescaping takes it away.
_CONTROL = r"(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _CONTROL, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of an event log: (conv_id, message, role, text).

    `events` has conv_id, seq (its order), message (the message's place in the
    conversation), action, role and text.  A `delta` appends to the message, an
    `edit` replaces its text, and a `regenerate` begins it anew and drops the later
    messages written so far, since they answered the old one.  Null texts are
    empty; the last role that isn't null holds; events of equal seq are taken by
    action, then text.  Repeated events count as often as they are logged.
    """
    step = F.struct("seq", "action", F.coalesce("text", F.lit("")).alias("text"), "role")
    messages = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(step)).alias("steps"),
        F.max(F.when(F.col("action") == "regenerate", F.col("seq"))).alias("restarted"))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.expr("array_max(transform(steps, (e, i) -> if(e.action = 'delta', 1, i + 1)))")
    return (messages.withColumn("fork", F.max("restarted").over(earlier))
            .withColumn("steps", F.expr("if(fork is null, steps, filter(steps, e -> e.seq > fork))"))
            .filter(F.size("steps") > 0)
            .withColumn("begin", begin)
            .select("conv_id", "message", F.expr("try_element_at(filter(steps.role, r -> r is not null), -1)").alias("role"),
                    F.expr("array_join(slice(steps, begin, size(steps)).text, '')").alias("text")))


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: `formatted` text and `loss_spans`.

    Each span (start, end in characters) covers the text of one message of the
    role to learn.  Null roles and texts are empty.  Messages come in the order of
    `message`, equal ones by role and text.  A conversation must fit into a row.
    """
    parts = (messages.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                             F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("head", F.concat(F.lit(START), escape(F.col("role")), F.lit(SEP)))
             .withColumn("body", escape(F.col("text"))))
    size = F.length("head") + F.length("body") + len(END)
    so_far = Window.partitionBy("conv_id").orderBy("message", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("stop", F.sum(size.cast("long")).over(so_far)).withColumn(
        "end", F.col("stop") - len(END))
    span = F.when(F.col("role") == learn, F.struct((F.col("end") - F.length("body")).alias("start"), "end"))
    return placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("stop", F.concat("head", "body", F.lit(END)).alias("part")))).alias("parts"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    ).select("conv_id", F.array_join("parts.part", "").alias("formatted"), "loss_spans")


def turns(formatted: Column) -> Column:
    """The messages of a rendered conversation: an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, SEP, 1).substr(F.lit(len(START) + 1), F.length(p))).alias("role"),
        unescape(F.substring_index(p, SEP, -1)).alias("text")))


def rendering_digests(conversations: DataFrame) -> DataFrame:
    """Render stored conversations and digest what can be read back from the result.

    `conversations` has conv_id, turn, role and text, a row per message.  The digests
    show a downstream job that the rendered texts still hold every message, and
    that the loss covers each assistant text once.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    events = conversations.select("conv_id", place.alias("seq"), place.alias("message"), F.lit("delta").alias("action"), "role", "text")
    read = render(fold_events(events)).withColumns({
        "turns": turns(F.col("formatted")),
        "learned": F.array_join(F.transform("loss_spans", lambda s: unescape(
            F.col("formatted").substr((s.start + 1).cast("int"), (s.end - s.start).cast("int")))), "")})
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
