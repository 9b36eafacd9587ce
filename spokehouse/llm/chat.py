"""Render each conversation once per participant, with that participant as the assistant.

Uses only DataFrame expressions; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    format_string,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from spokehouse.llm.tables import CONVERSATIONS
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.ordered import with_running_total
from spokehouse.sources.snapshot import read_input

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
PART_CHARS = 1 << 18
# Estimated per-turn overhead, excluding the text. This also bounds the number of turns per part.
_MARKUP_CHARS = 64
_TURN_ORDER = ("turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``begin``, role, newline, text, ``end``, newline."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant: str = "assistant"
    named_user: str = "user name=%s"

    def defused(self, text: Column) -> Column:
        """Escape markers in the text by inserting a space, so a speaker cannot inject a turn."""
        for marker in (self.begin, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render the turns of each ``conv_id`` from the ``perspective`` of each of its speakers.

    That speaker becomes the assistant and the others become named users; ``system`` turns are
    unchanged and have no perspective. ``loss_mask`` lists the spans of ``text`` to train on: the
    assistant's text and end marker, as zero-based ``start`` and exclusive ``end`` code point
    offsets. ``turn_mask`` flags the corresponding turns.

    A conversation longer than ``part_chars`` is split at turn boundaries into several rows, so no
    task holds more than a part of any conversation. Concatenating their texts in ``part`` order
    gives the full conversation.

    Turns are ordered by ``turn``, nulls first, then by speaker and text; duplicate rows are kept.
    Null text is treated as empty. A null speaker becomes a user named ``unknown`` and has no
    perspective, so a conversation with only null speakers and system turns produces no rows. Rows
    with a null ``conv_id`` form one conversation. A single turn is never split or truncated, empty
    input produces no rows, and other columns are ignored.
    """
    clean_turns = turns.select(
        "conv_id",
        "turn",
        col(speaker_col).alias("speaker"),
        template.defused(coalesce("text", lit(""))).alias("text"),
    )
    clean_turns = clean_turns.withColumn("size", length("text") + _MARKUP_CHARS)
    conv_sizes = clean_turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum("size").alias("total")
    )
    long_ids = broadcast_if_small(
        conv_sizes.filter(col("total") > part_chars).select("long_id")
    )
    if long_ids.isEmpty():
        return _render(_build_single_part_views(clean_turns), template)
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    short_convs, long_convs = (
        clean_turns.join(long_ids, is_long, how) for how in ("left_anti", "left_semi")
    )
    return _render(
        _build_single_part_views(short_convs).unionByName(
            _build_multipart_views(long_convs, part_chars)
        ),
        template,
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns")


def _build_single_part_views(turns: DataFrame) -> DataFrame:
    """Build per-speaker views of conversations that fit in one part, using a single shuffle."""
    speakers = F.filter(
        array_distinct("turns.speaker"), lambda speaker: speaker != SYSTEM
    )
    conversations = turns.groupBy("conv_id").agg(
        _collect_sorted_turns(), lit(0).cast("long").alias("part")
    )
    return conversations.withColumn("perspective", explode(speakers))


def _build_multipart_views(turns: DataFrame, part_chars: int) -> DataFrame:
    """Split long conversations by cumulative size and join each part to all participants."""
    # Rows that tie on the sort key are identical, so their relative order does not matter.
    parts = (
        with_running_total(turns, ["conv_id"], _TURN_ORDER, "size")
        .withColumn("part", expr(f"(running_total - size) div {int(part_chars)}"))
        .groupBy("conv_id", "part")
        .agg(_collect_sorted_turns())
    )
    participants = (
        turns.filter(col("speaker") != SYSTEM)
        .select(col("conv_id").alias("joined"), col("speaker").alias("perspective"))
        .distinct()
    )
    return parts.join(participants, col("conv_id").eqNullSafe(col("joined"))).drop(
        "joined"
    )


def _render(views: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_turn(turn: Column) -> Column:
        is_assistant = turn["speaker"].eqNullSafe(col("perspective"))
        name = regexp_replace(
            coalesce(turn["speaker"], lit(UNKNOWN_SPEAKER)), r"\s", "_"
        )
        role = (
            when(is_assistant, template.assistant)
            .when(turn["speaker"] == SYSTEM, SYSTEM)
            .otherwise(format_string(template.named_user, template.defused(name)))
        )
        return struct(
            concat(lit(template.begin), role, lit("\n")).alias("header"),
            concat(turn["text"], lit(template.end)).alias("body"),
            is_assistant.alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["header"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    initial_acc = struct(lit(0), array()).cast(
        "struct<length: bigint, spans: array<struct<start: bigint, end: bigint>>>"
    )
    lines = transform(
        "turns", lambda turn: concat(turn["header"], turn["body"], lit("\n"))
    )
    return views.withColumn("turns", transform("turns", format_turn)).select(
        "conv_id",
        "perspective",
        "part",
        array_join(lines, "").alias("text"),
        aggregate("turns", initial_acc, accumulate_spans)["spans"].alias("loss_mask"),
        col("turns.trained").alias("turn_mask"),
    )


def rotated_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one loss-masked training example per conversation and participant."""
    return rotate_perspectives(read_input(spark, data_dir, CONVERSATIONS))
