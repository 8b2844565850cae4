"""Conversations rebuilt from quotations, with the quoted text taken out.

A line that begins with one or more ``>`` is quoted; their number is its level. Each
line is normalised (lower case, letters and digits only) and hashed. A line's origin
is the earliest message of the conversation that has it unquoted. A message replies to
the earlier message from which it quotes the most characters on the lowest level it
quotes; equal ones go to the later message. A message that quotes nothing known begins
a thread of its own.

The reply links are followed to the thread's first message by doubling: each round
replaces a message's link by the link of the message it leads to, so a chain of a
million replies takes twenty rounds. Messages that have arrived take no further part. Sorting by
``thread``, ``thread_message``, ``depth`` and ``turn`` puts every message after the one it answers.

Rows equal in conversation, turn, role and text are one message. A turn may hold several
different messages, so ``message``, a hash of role and text, tells them apart; none of
them is earlier than the others. Messages without a conversation or turn can't be placed
among others and are threads of their own. A null text is an empty message. Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymesh.session import Scratch

QUOTE = r"^\s*(>[>\s]*)"
#: ``id`` is a struct of ``turn`` and ``message``, so ids are in the order of turns.
MESSAGE = ["conv_id", "id"]


def quoted_lines(messages: DataFrame) -> DataFrame:
    """A row for each line: the message, the line's place ``n``, its ``level`` (0: not quoted) and its ``line`` without marks."""
    lines = messages.select(*MESSAGE, F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n", "raw"))
    marks = F.regexp_extract("raw", QUOTE, 1)
    return lines.select(*MESSAGE, "n", F.length(F.regexp_replace(marks, r"\s", "")).alias("level"), F.regexp_replace("raw", QUOTE, "").alias("line"))


def reply_links(lines: DataFrame) -> DataFrame:
    """``parent``: the ``id`` of the message that each message with known quotations replies to."""
    plain = F.regexp_replace(F.lower("line"), r"[^\p{L}\p{N}]+", "")
    passages = lines.select(*MESSAGE, "level", F.length(plain).alias("size"), F.sha2(plain, 256).alias("passage")).where("size > 0")
    origins = passages.where("level = 0").groupBy("conv_id", "passage").agg(F.min("id").alias("parent"))
    quoted = passages.where("level > 0").join(origins, ["conv_id", "passage"]).where("parent.turn < id.turn")
    shares = quoted.groupBy(*MESSAGE, "level", "parent").agg(F.sum("size").alias("size"))
    best = F.max(F.struct(-F.col("level"), F.col("size"), F.col("parent"))).alias("best")
    return shares.groupBy(*MESSAGE).agg(best).select(*MESSAGE, F.col("best.parent").alias("parent"))


def thread_places(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``thread`` (the ``id`` of its first message) and ``depth`` of each message, from ``parent`` (null: it begins a thread)."""
    now = links.select(*MESSAGE, F.coalesce("parent", "id").alias("thread"), F.col("parent").isNotNull().cast("long").alias("depth"))
    now = scratch.save(now, "places")
    placed, open_ = now.where("depth = 0"), now.where("depth > 0")
    while not open_.isEmpty():
        ahead = placed.withColumn("placed", F.lit(True)).unionByName(open_.withColumn("placed", F.lit(False)))
        ahead = ahead.select("conv_id", F.col("id").alias("thread"), F.col("thread").alias("_thread"), F.col("depth").alias("_depth"), "placed")
        further = open_.join(ahead, ["conv_id", "thread"])
        further = further.select(*MESSAGE, F.col("_thread").alias("thread"), (F.col("depth") + F.col("_depth")).alias("depth"), "placed")
        further = scratch.save(further, "places")
        placed, open_ = placed.unionByName(further.where("placed").drop("placed")), further.where("not placed").drop("placed")
    return placed


def linked_conversations(conversations: DataFrame, scratch: Scratch) -> DataFrame:
    """``conv_id``, ``thread``, ``depth``, ``turn``, ``parent``, ``role`` and the ``text`` without quotations.

    ``thread`` and ``parent`` are turns; ``message``, ``thread_message`` and ``parent_message`` name the message within the turn.
    """
    message = F.xxhash64(F.col("role").isNull(), "role", "text").alias("message")
    messages = conversations.select("conv_id", "turn", "role", "text").distinct()
    messages = scratch.save(messages.select("conv_id", F.struct("turn", message).alias("id"), "role", "text"), "messages")
    placed = messages.where("conv_id is not null and id.turn is not null")
    links = placed.select(*MESSAGE).join(reply_links(quoted_lines(placed)), MESSAGE, "left")
    links = scratch.save(links, "links")
    own = F.filter(F.split("text", "\n"), lambda line: ~line.rlike(QUOTE))
    unquoted = messages.withColumn("text", F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", ""))
    places = links.join(thread_places(links, scratch), MESSAGE)
    found = unquoted.join(places, MESSAGE, "left").withColumns({"thread": F.coalesce("thread", "id"), "depth": F.coalesce("depth", F.lit(0).cast("long"))})
    return found.select(
        *("conv_id", F.col("thread.turn").alias("thread"), "depth", "id.turn", F.col("parent.turn").alias("parent"), "role", "text"),
        *("id.message", F.col("thread.message").alias("thread_message"), F.col("parent.message").alias("parent_message")),
    )
