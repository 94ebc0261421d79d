"""Dialogues rendered from each participant's point of view.

A model can learn every side of a conversation: for each speaker, the dialogue is
written once with that speaker as the assistant and all others as named users,
and only what the assistant says is marked for the loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Turn numbers that are rendered together before a dialogue is joined.
TURNS_PER_PART = 64
# Roles that give instructions and take no side.
INSTRUCTION_ROLES = ("system",)


def rotate_perspectives(
    turns: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    instruction_roles: tuple[str, ...] = INSTRUCTION_ROLES,
) -> DataFrame:
    """One row per conversation and speaker, with the whole dialogue.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``.
    Returns ``conv_id``; ``assistant``, the speaker whose side is taken; ``text``,
    the rendered dialogue; ``mask``, the (start, end) character ranges that the
    assistant says, end marks included; and ``n_turns``.

    A null role is the speaker ``unknown``, a null text is empty. Turns without a
    number come first. Exact copies of a row are one turn; different rows with one
    number follow each other by speaker and text. A conversation without any
    speaker has no rows. Where a text or role holds ``<|``, it is written ``<||`` (and
    ``|>`` in a role ``||>``), so that nobody can say a mark of the format.

    ``turns_per_part`` turn numbers are rendered at a time; it changes nothing in the result.
    """
    roles = ", ".join("'" + role.replace("'", "\\'") + "'" for role in instruction_roles) or "''"
    clean = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("speaker"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("<||")).alias("said"),
        F.floor(F.col("turn") / turns_per_part).alias("part"),
    )
    speakers = (
        clean.filter(f"speaker not in ({roles})")
        .select(F.col("conv_id").alias("conversation"), F.col("speaker").alias("assistant"))
        .distinct()
    )
    parts = clean.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(F.struct("turn", "speaker", "said"))).alias("turns")
    )
    name = "replace(replace(t.speaker, '<|', '<||'), '|>', '||>')"
    head = f"""case when t.speaker = assistant then '<|assistant|>\\n'
        when t.speaker in ({roles}) then concat('<|', {name}, '|>\\n')
        else concat('<|user name=', {name}, '|>\\n') end"""
    segments = f"""transform(turns, t -> named_struct(
        'head', {head}, 'body', concat(t.said, '<|end|>\\n'), 'own', t.speaker = assistant))"""
    # Each segment begins where the texts before it end.
    mask = """aggregate(segments,
        named_struct('at', 0L, 'ranges', cast(array() as array<struct<start: bigint, end: bigint>>)),
        (done, s) -> named_struct(
            'at', done.at + length(s.head) + length(s.body),
            'ranges', if(s.own,
                array_append(done.ranges, named_struct(
                    'start', done.at + length(s.head),
                    'end', done.at + length(s.head) + length(s.body))),
                done.ranges)),
        done -> done.ranges)"""
    rendered = (
        parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("conversation")))
        .withColumn("segments", F.expr(segments))
        .select(
            "conv_id",
            "assistant",
            "part",
            F.expr("array_join(transform(segments, s -> concat(s.head, s.body)), '')").alias("text"),
            F.expr(mask).alias("mask"),
            F.size("turns").alias("n_turns"),
        )
    )
    # And each part begins where the parts before it end.
    earlier = Window.partitionBy("conv_id", "assistant").orderBy("part")
    before = F.sum(F.length("text")).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    moved = "transform(mask, m -> named_struct('start', m.start + before, 'end', m.end + before))"
    joined = F.sort_array(F.collect_list(F.struct("part", "text", "mask")))
    return (
        rendered.withColumn("before", F.coalesce(before, F.lit(0)))
        .withColumn("mask", F.expr(moved))
        .groupBy("conv_id", "assistant")
        .agg(joined.alias("parts"), F.sum("n_turns").alias("n_turns"))
        .select(
            "conv_id",
            "assistant",
            F.array_join("parts.text", "").alias("text"),
            F.flatten("parts.mask").alias("mask"),
            "n_turns",
        )
    )
