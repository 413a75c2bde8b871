r"""Conversations rebuilt from event logs and rendered as training text.

A log holds what happened to each message: pieces streamed in, edits that
replace the text, regenerations that start it again, deletions.  Folding the log
gives the final messages.  They are rendered as

    ### role: text</turn>

with one line end after each turn.  Control strings inside a text get a
backslash after their first character (``<\/turn>``, ``#\## ``), and those that
have backslashes there get one more, so that reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, COLON, TAIL = "### ", ": ", "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)/turn>", r"<\\$1/turn>"), r"#(\\*)## ", r"#\\$1## ")


def unescape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"#\\(\\*)## ", r"#$1## "), r"<\\(\\*)/turn>", r"<$1/turn>")


def escape_role(role: Column) -> Column:
    """A role is read up to the first colon with a blank, so it may not hold one as it is."""
    return F.regexp_replace(escape(role), r":(\\*) ", r":\\$1 ")


def unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r":\\(\\*) ", r":$1 "))


def fold(events: DataFrame) -> DataFrame:
    """Final messages ``(conv_id, message, role, text)`` of an event log.

    ``events``: ``conv_id``, ``message`` (its place in the conversation),
    ``seq`` (order of events), ``kind``, ``role``, ``text``.  ``delta`` appends;
    ``edit`` and ``regenerate`` put their text in place of what was there;
    ``delete`` removes the message unless later events restore it.  An event
    delivered twice counts once.  Null texts and roles are empty.
    """
    restart = F.max(F.when(F.col("kind").isin("edit", "regenerate", "delete"), F.col("seq")))
    folded = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_set(F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))).alias("pieces"),
        restart.alias("restart"), F.max_by("kind", "seq").alias("last"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"))
    current = F.filter("pieces", lambda p: F.col("restart").isNull() | (p["seq"] >= F.col("restart")))
    return folded.where("last is distinct from 'delete'").select(
        "conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(current, lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted``, and ``loss``, the ``[start, end)`` code points to learn from.

    The loss mask holds the text of every assistant message and nothing else.
    """
    head = F.concat(F.lit(HEAD), escape_role(F.col("role")), F.lit(COLON))
    turns = messages.select("conv_id", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    up_to = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("head") + F.length("body") + len(TAIL)).over(up_to) - len(TAIL)
    span = F.struct((F.col("end") - F.length("body")).alias("start"), F.col("end").alias("end"))
    placed = F.sort_array(F.collect_list(F.struct("message", F.concat("head", "body", F.lit(TAIL)).alias("turn"))))
    return turns.withColumn("end", end).groupBy("conv_id").agg(
        F.array_join(F.transform(placed, lambda t: t["turn"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss"))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of role and text."""
    turns = F.split(formatted, TAIL)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape_role(F.substring_index(F.substr(t, F.lit(len(HEAD) + 1)), COLON, 1)).alias("role"),
        unescape(F.substr(t, F.locate(COLON, t) + F.lit(len(COLON)))).alias("text")))


def learned(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def digests(events: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of each conversation's turns and learned text, read back from its rendering."""
    read = render(fold(events)).select(
        "conv_id", parse(F.col("formatted")).alias("turns"),
        learned(F.col("formatted"), F.col("loss")).alias("learned"), F.length("formatted").alias("chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"))
