"""Render multi-party dialogues from every speaker's point of view.

A dialogue between several people gives one training example per speaker: that speaker's turns become the
assistant's, to be learned, and everybody else appears as a named user, to be read only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sequence import CHUNK, with_position

START, END = "<|im_start|>", "<|im_end|>"
TURNS_PER_BLOCK = 64
SYSTEM_ROLE = "system"
UNNAMED = "unknown"


def _header_name(name: Column) -> Column:
    """A name on one header line, without control marks; different names stay different."""
    for old, new in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("<|", "<\\|")):
        name = F.replace(name, F.lit(old), F.lit(new))
    return name


def _defused(text: Column) -> Column:
    """Control marks inside a turn lose their meaning: a space splits their first two characters."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """``(conversation, assistant, block, n_turns, text, learned)``: every dialogue once per speaker, who is the
    ``assistant`` there.

    ``text`` holds the turns in order, each as a header line with the role (``assistant``, ``user name=...``
    or ``system``), its text and an end mark. ``learned`` lists the parts of ``text`` to learn, as
    ``(start, end)`` code point offsets: the assistant's texts with their end marks. Every 64 turns of a dialogue
    form a block, so that no dialogue, however long, has to fit in one task; blocks follow one another by number.

    System turns set the scene and are nobody's perspective. A speaker without a name is called ``unknown``;
    spaces around a name don't count. A null text is an empty turn. Turns without a number come last, ordered by
    speaker and text, and all of them count; a row that repeats a numbered turn exactly is a copy and counts
    once. Rows without a conversation id are left out."""
    name = F.coalesce(F.nullif(F.trim(F.col(speaker_column)), F.lit("")), F.lit(UNNAMED))
    copies = (
        turns.where(F.col(conversation_column).isNotNull())
        .groupBy(
            F.col(conversation_column).alias("_conversation"),
            F.col(turn_column).alias("_turn"),
            name.alias("_speaker"),
            F.coalesce(F.col(text_column), F.lit("")).alias("_text"),
        )
        .agg(F.count("*").alias("_n"))
    )
    each = F.explode(F.sequence(F.lit(1), F.when(F.col("_turn").isNull(), F.col("_n")).otherwise(1)))
    # Numbered turns are ordered in pieces of equal turn ranges, the others in pieces of equal first letters.
    piece = F.struct(
        F.col("_turn").isNull().alias("last"),
        F.floor(F.col("_turn") / turns_per_block).alias("range"),
        F.when(F.col("_turn").isNull(), F.struct("_speaker", F.substring("_text", 1, 2).alias("begin"))).alias("words"),
    )
    rows = with_position(
        copies.select("*", each.alias("_copy")).withColumn(CHUNK, piece), ["_conversation"], ["_turn", "_speaker", "_text", "_copy"], "_at"
    )
    speakers = rows.where(F.col("_speaker") != SYSTEM_ROLE).select("_conversation", F.col("_speaker").alias("_assistant")).distinct()
    own = F.col("_speaker") == F.col("_assistant")
    role = F.when(own, "assistant").when(F.col("_speaker") == SYSTEM_ROLE, SYSTEM_ROLE).otherwise(F.concat(F.lit("user name="), _header_name(F.col("_speaker"))))
    turn = F.struct(
        "_at",
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        F.concat(_defused(F.col("_text")), F.lit(END)).alias("body"),
        own.alias("own"),
    )
    block = F.floor((F.col("_at") - 1) / turns_per_block)
    blocks = rows.join(speakers, "_conversation").groupBy("_conversation", "_assistant", block.alias("block")).agg(
        F.sort_array(F.collect_list(turn)).alias("_turns")
    )
    begin = F.aggregate(
        "_turns",
        F.array(F.lit(0)),
        lambda ends, t: F.concat(ends, F.array(F.element_at(ends, -1) + F.length(t["head"]) + F.length(t["body"]) + 1)),
    )
    learned = F.transform(
        F.filter(F.arrays_zip(F.col("_turns").alias("t"), F.slice("_begin", 1, F.size("_turns")).alias("at")), lambda x: x["t"]["own"]),
        lambda x: F.struct(
            (x["at"] + F.length(x["t"]["head"])).alias("start"),
            (x["at"] + F.length(x["t"]["head"]) + F.length(x["t"]["body"])).alias("end"),
        ),
    )
    return blocks.withColumn("_begin", begin).select(
        F.col("_conversation").alias(conversation_column),
        F.col("_assistant").alias("assistant"),
        "block",
        F.size("_turns").alias("n_turns"),
        F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
        learned.alias("learned"),
    )
