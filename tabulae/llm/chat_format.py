"""Conversations as one marked-up text each, with a mask of what to learn from.

A conversation's turns are collected, sorted and joined by Spark's array
functions.  Neighbouring turns of one role share a block::

    <turn role="user">first<next>second</turn>
    <turn role="assistant">answer</turn>

``&``, ``<`` and ``"`` inside texts and roles are written ``&amp;``, ``&lt;`` and
``&quot;``, so no text can pass for a mark, and everything can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNT_ROLE = "assistant"


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    return F.replace(F.replace(text, F.lit("<"), F.lit("&lt;")), F.lit('"'), F.lit("&quot;"))


def unescaped(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("&quot;"), F.lit('"')), F.lit("&lt;"), F.lit("<"))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame, learnt_role: str = LEARNT_ROLE) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, formatted, segments.

    ``segments`` (text, learn) are the formatted text in pieces; only texts of
    ``learnt_role`` are to be learnt.  Turns stand by ``turn``, ties by role and
    text, a NULL ``turn`` first.  NULL roles and texts count as empty; repeated rows
    are turns like others; rows with NULL conv_id are one conversation.
    """
    role, text = escaped(F.coalesce("role", F.lit(""))), escaped(F.coalesce("text", F.lit("")))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))

    places = F.sequence(F.lit(0), F.size("turns") - 1)

    def role_at(k: Column) -> Column:
        return F.col("turns")[k]["role"]

    starts = F.filter(places, lambda k: F.when(k == 0, True).otherwise(role_at(k) != role_at(k - 1)))
    placed = collected.withColumn("starts", starts)
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("turns")))
    blocks = F.zip_with("starts", ends, lambda a, b: F.struct(role_at(a).alias("role"), F.slice("turns", a + 1, b - a)["text"].alias("texts")))

    def segment(text: Column, learn: Column | bool) -> Column:
        return F.struct(text.alias("text"), (F.lit(learn) if isinstance(learn, bool) else learn).alias("learn"))

    def segments(block: Column) -> Column:
        opening = segment(F.concat(F.lit('<turn role="'), block["role"], F.lit('">')), False)
        learnt = block["role"] == escaped(F.lit(learnt_role))
        inner = F.flatten(F.transform(block["texts"], lambda t: F.array(segment(F.lit("<next>"), False), segment(t, learnt))))
        return F.concat(F.array(opening), F.slice(inner, 2, F.size(inner)), F.array(segment(F.lit("</turn>\n"), False)))

    return placed.select("conv_id", F.flatten(F.transform(blocks, segments)).alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""

    def of_block(block: Column) -> Column:
        role = F.substring_index(F.substring_index(block, '">', 1), '="', -1)
        texts = F.split(F.substring(block, F.length(role) + 15, F.length(block)), "<next>", -1)
        return F.transform(texts, lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    blocks = F.split(formatted, "</turn>\n", -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), of_block))


def read_learnt_text(segments: Column) -> Column:
    """All text under the mask, as the conversation had it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescaped(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` and describes what can be read back: counts and SHA-256 digests per conversation."""
    read = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learnt_text(F.col("segments")).alias("learnt"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
