"""Converts multi-speaker conversations into training examples, one from each speaker's perspective."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode_outer,
    expr,
    floor,
    length,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from forkprint.llm.frames import WHITE_SPACE, null_to_empty, stage
from forkprint.llm.spans import total_length
from forkprint.operators.ordering import with_exclusive_prefix_sum

SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"

_TURN_ORDER = ("unnumbered", "turn", "speaker", "said")


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a turn. Defaults to ChatML."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space after their first character, to prevent turn injection."""
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in (self.begin, self.end)
        )
        return regexp_replace(text, "|".join(marker_patterns), "$0 ")

    def header(self, speaker: Column, perspective: Column) -> Column:
        """Build the header line for a turn by ``speaker``, with ``perspective`` in the assistant role."""
        name = regexp_replace(self.defused(speaker), f"[{WHITE_SPACE}]+", "_")
        role = when(speaker == SYSTEM, SYSTEM).when(speaker == perspective, "assistant")
        return concat(
            lit(self.begin), role.otherwise(concat(lit("user name="), name)), lit("\n")
        )


def render_per_participant(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int | None = None,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the others as named users.

    ``turns`` must have the columns ``conv_id``, ``turn``, ``text`` and the one named by ``speaker_col``; others are
    ignored. The result has ``conv_id``, ``part``, ``perspective``, ``n_turns``, ``text``, ``loss_spans`` and
    ``n_loss_chars``. The spans define the loss mask in code points and cover only the assistant's messages, including
    their end markers.

    By default, each participant gets the whole conversation as part 0. With ``part_chars``, it is split at turn
    boundaries into parts of about that size, so it need not fit in a single row or task. Each participant then gets
    every part, including those in which they have no turns, and concatenating their parts in order gives the full
    text. The system is not a participant; a system-only conversation is rendered once, with a null perspective and
    no spans.

    Duplicate rows are dropped. Ties on turn number are broken by speaker and text, and null turn numbers sort last.
    A null speaker becomes ``unknown``, null text becomes empty, and turns with a null ``conv_id`` form one conversation.
    """
    speaker, content = col("speaker"), col("said")
    normalized_turns = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce(speaker_col, lit(UNKNOWN_SPEAKER)).alias("speaker"),
        concat(template.defused(null_to_empty("text")), lit(template.end)).alias(
            "said"
        ),
    )
    turn_length = length(template.header(speaker, lit(None))) + length(content) + 1
    turns_agg = sort_array(collect_set(struct(*_TURN_ORDER))).alias("turns")
    if part_chars is None:
        participants = array_remove(array_distinct("turns.speaker"), SYSTEM)
        perspectives = _with_single_part(
            normalized_turns.groupBy("conv_id").agg(turns_agg)
        ).withColumn("perspective", explode_outer(participants))
    else:
        parts = (
            _with_part(normalized_turns, turn_length, part_chars)
            .groupBy("conv_id", "part")
            .agg(turns_agg)
        )
        conv_participants = normalized_turns.filter(speaker != SYSTEM).select(
            col("conv_id").alias("cast_id"), speaker.alias("perspective")
        )
        perspectives = parts.join(
            conv_participants.distinct(), expr("conv_id <=> cast_id"), "left"
        )
    rendered_turns = (
        perspectives.select(
            "conv_id",
            "part",
            "perspective",
            posexplode("turns").alias("position", "turn"),
        )
        .select(
            "conv_id", "part", "perspective", "position", "turn.speaker", "turn.said"
        )
        .withColumn(
            "rendered",
            concat(template.header(speaker, col("perspective")), content, lit("\n")),
        )
    )

    example_keys = ("conv_id", "part", "perspective")
    stop = (
        F.sum(length("rendered")).over(
            Window.partitionBy(*example_keys).orderBy("position")
        )
        - 1
    )
    span = struct((stop - length(content)).alias("start"), stop.alias("stop"))
    sorted_turns = sort_array(collect_list(struct("position", "rendered")))
    return (
        rendered_turns.withColumn("span", when(speaker == col("perspective"), span))
        .groupBy(*example_keys)
        .agg(
            count("*").alias("n_turns"),
            concat_ws("", sorted_turns["rendered"]).alias("text"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
        .withColumn("n_loss_chars", total_length("loss_spans"))
    )


def _with_single_part(turns: DataFrame) -> DataFrame:
    return turns.withColumn("part", lit(0).cast("long"))


def _with_part(turns: DataFrame, turn_length: Column, part_chars: int) -> DataFrame:
    """Add the ``part`` in which each turn starts. Only conversations longer than ``part_chars`` need a sort."""
    conv_lengths = turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(turn_length).alias("n_chars")
    )
    long_convs = stage(conv_lengths.filter(col("n_chars") > part_chars))
    join_condition = expr("conv_id <=> long_id")
    single_part_turns = _with_single_part(
        turns.join(long_convs, join_condition, "left_anti")
    )
    if long_convs.isEmpty():
        return single_part_turns
    multi_part_turns = turns.join(long_convs, join_condition, "left_semi").distinct()
    turns_with_offsets = with_exclusive_prefix_sum(
        multi_part_turns, _TURN_ORDER, turn_length, "chars_before", ["conv_id"]
    )
    return single_part_turns.union(
        turns_with_offsets.select(
            *turns.columns, floor(col("chars_before") / part_chars)
        )
    )
