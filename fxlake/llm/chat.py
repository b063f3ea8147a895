"""Render multi-party dialogues from each participant's point of view.

For every participant a dialogue is written once with that speaker as the
assistant and all others as named users.  Character spans mark what the
assistant says, which is what a model should learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
NAMELESS = "unknown"

# Turns in one row; a longer dialogue goes on in further parts.
PART_TURNS = 512


def _plain(text: Column) -> Column:
    """Text in which a space breaks the marks, so that it can't begin or end a turn."""
    return F.regexp_replace(text, r"<\|(?=im_(?:start|end)\|>)", "<| ")


def _name(role: Column) -> Column:
    """A speaker's name, in one line; null and blank roles have none."""
    name = F.trim(F.regexp_replace(_plain(role.cast("string")), r"\s+", " "))
    return F.when(name != "", name)


def _header(speaker: Column, view: Column) -> Column:
    return F.concat(F.lit(START), F.when(speaker == view, "assistant").when(speaker == SYSTEM, SYSTEM).otherwise(
        F.concat(F.lit("user name="), F.coalesce(speaker, F.lit(NAMELESS)))), F.lit("\n"))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                        text: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each conversation, participant and part of ``part_turns`` turns.

    Returns the conversation, participant, part (from 0; a null turn number
    falls in part -1), n_turns, rendered text and assistant_spans, an array of
    (start, stop) in characters, stop exclusive, that cover the participant's
    words and the mark that ends them.  Parts of a conversation, joined in
    order, are its whole dialogue.

    Messages follow their turn number; ties follow role and text.  Exact repeats of
    a message with a turn number count once; without one they are messages of
    their own.  Marks of turns inside a text are broken by a space.  The system and speakers without a name
    take no perspective, so a conversation with nobody else gives no row.  A
    null text is an empty message.
    """
    messages = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), _name(F.col(role)).alias("speaker"),
        F.coalesce(_plain(F.col(text)), F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col(turn) / part_turns), F.lit(-1)).cast("long").alias("part"))
    message, numbered = F.struct("turn", "speaker", "text"), F.col("turn").isNotNull()
    parts = messages.groupBy("conversation", "part").agg(F.sort_array(F.concat(
        F.collect_set(F.when(numbered, message)), F.collect_list(F.when(~numbered, message)))).alias("messages"))
    speakers = messages.filter(F.col("speaker") != SYSTEM).select(
        F.col("conversation").alias("of"), F.col("speaker").alias("participant")).distinct()
    views = parts.join(speakers, parts["conversation"].eqNullSafe(speakers["of"]))

    view = F.col("participant")
    blocks = F.transform("messages", lambda m: F.struct(
        (m["speaker"].eqNullSafe(view)).alias("own"), _header(m["speaker"], view).alias("header"),
        F.concat(m["text"], F.lit(END)).alias("body")))
    nothing = F.array().cast("array<struct<start:int,stop:int>>")

    def add(state: Column, block: Column) -> Column:
        start = state["length"] + F.length(block["header"])
        stop = start + F.length(block["body"])
        spans = F.when(block["own"], F.array_append(state["spans"], F.struct(start.alias("start"), stop.alias("stop"))))
        return F.struct((stop + 1).alias("length"), spans.otherwise(state["spans"]).alias("spans"))

    return views.withColumn("blocks", blocks).select(
        F.col("conversation").alias(conversation), "participant", "part", F.size("messages").alias("n_turns"),
        F.concat(F.array_join(F.transform("blocks", lambda b: F.concat(b["header"], b["body"])), "\n"),
                 F.lit("\n")).alias("rendered"),
        F.aggregate("blocks", F.struct(F.lit(0).alias("length"), nothing.alias("spans")), add,
                    lambda state: state["spans"]).alias("assistant_spans"))
