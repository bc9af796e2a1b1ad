"""Dialogues rendered from the view of each participant.

For every participant of a conversation, the dialogue is written with that
speaker as the assistant and all others as named users, with a mask for the
assistant's own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import running_sum
from ledgerloom.plans.versions import write_version
from ledgerloom.session import run_folder

TURNS_PER_PART = 64


def _name(role: Column) -> Column:
    """A speaker's name as it may stand in a header line."""
    return F.coalesce(F.nullif(F.regexp_replace(role, r"[\s<>|:]+", "_"), F.lit("")), F.lit("unknown"))


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render each conversation once per participant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a role is a
    participant, but for ``system``, whose turns open as instructions in
    every view. Each turn is ``<|speaker|>\\ntext<|end|>\\n`` with the speaker
    ``assistant`` for the participant in view, ``system``, or ``user:name``.

    Returns ``conv_id``, ``assistant`` (the participant in view), ``part``,
    ``n_turns``, ``text`` and ``spans``: start and length, in code points of
    ``text``, of the assistant's words with their end mark, which are the
    ones to learn. Parts hold at most ``turns_per_part`` turns; joined in
    order they are the whole dialogue, so no conversation is too long for a
    task. A null or blank role is the participant ``unknown``, a null text is
    empty, and turns without a number come first; equal numbers are ordered by
    role and text, and repeated rows stay. A null ``conv_id`` is one
    conversation. An empty table gives an empty result.
    """
    said = turns.select(
        "conv_id",
        "turn",
        _name(F.col("role")).alias("name"),
        F.coalesce("text", F.lit("")).alias("said"),
        F.lit(1).alias("_one"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("name").asc(), F.col("said").asc()]
    placed = running_sum(said, "_one", "_place", ["conv_id"], order).withColumn(
        "part", F.floor((F.col("_place") - 1) / turns_per_part).cast("int")
    )
    parts = placed.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("_place", "name", "said"))).alias("turns")
    )
    parts = write_version(parts, run_folder(turns.sparkSession, "chat_rotation"), "parts")
    # one row per participant, however many turns they have
    speakers = parts.select("conv_id", F.explode(F.array_distinct("turns.name")).alias("assistant")).distinct()
    views = parts.alias("p").join(
        speakers.where("assistant <> 'system'").alias("s"), F.expr("p.conv_id <=> s.conv_id")
    ).select("p.*", "assistant")

    own = lambda t: t["name"] == F.col("assistant")
    speaker = lambda t: F.when(own(t), "assistant").when(t["name"] == "system", "system").otherwise(
        F.concat(F.lit("user:"), t["name"])
    )
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            own(t).alias("own"),
            F.concat(F.lit("<|"), speaker(t), F.lit("|>\n")).alias("head"),
            F.concat(t["said"], F.lit("<|end|>")).alias("body"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def place(state: Column, t: Column) -> Column:
        begin, size = state["at"] + F.length(t["head"]), F.length(t["body"])
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct(
            (begin + size + 1).alias("at"),
            F.when(t["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return views.withColumn("_pieces", pieces).select(
        "conv_id",
        "assistant",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("_pieces", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("_pieces", start, place, lambda state: state["spans"]).alias("spans"),
    )
