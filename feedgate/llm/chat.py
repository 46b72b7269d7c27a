"""Deduplicate chat logs and render them for training.

Services often log a full snapshot of the conversation after every turn. Training on all snapshots
would repeat the early turns, so conversations that are a prefix of another are dropped.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    length,
    lit,
    max_by,
    md5,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedgate.llm.expressions import prefix_scan
from feedgate.llm.joins import pin_and_coalesce
from feedgate.operators.frames import union_all
from feedgate.operators.joins import lookup_join, null_safe_join

TURNS_PER_PART = 1000
UNKNOWN_ROLE = "unknown"

# A segment is a range of turn numbers. It limits how much of a conversation one task processes.
_SEGMENT_KEYS = ["conv_id", "segment"]
_TURN_ORDER = ["turn", "role", "content"]
_PREFIX_KEYS = ["n_turns", "low", "high"]
_NULL_TURN_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening` + role + `after_role` + text + `closing` + `separator`."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation in `turns` (conv_id, turn, role, text) unless it prefixes another.

    Returns conv_id, part, n_turns, n_copies, text and trained_spans. The spans are the (start, end)
    code point offsets of each message from the trained role, including its closing marker.
    Identical conversations are deduplicated to the smallest conv_id and counted in `n_copies`.
    Each conversation produces one row (part 0) unless it exceeds `turns_per_part` turns, in which
    case it is split into consecutive parts of about that size to bound task memory.

    Duplicate rows count once. Ties on turn number are broken by role, then by content hash, and
    null turn numbers sort last. A null role becomes `unknown`, null text becomes an empty string,
    and all rows with a null conv_id form one conversation. Other columns are ignored, and empty
    input produces an empty result.
    """
    clean_df = _clean_turns(turns, turns_per_part)
    prefixes = pin_and_coalesce(_prefix_hashes(clean_df)).frame
    part = floor((F.min("n_turns") - 1) / turns_per_part)
    parts = prefixes.groupBy(*_SEGMENT_KEYS).agg(part.alias("part"))
    overflow_parts = pin_and_coalesce(parts.where("part > 0"))
    turns_with_part = lookup_join(
        clean_df, overflow_parts, _SEGMENT_KEYS, "left"
    ).fillna(0, "part")
    turn_texts = turns_with_part.select(
        "conv_id", "part", struct(*_TURN_ORDER, "text").alias("turn")
    )
    deduped_parts = null_safe_join(
        parts.drop("segment"),
        _find_maximal_conversations(prefixes),
        ["conv_id"],
        "inner",
    )
    # Union and group the deduplication results with the turns to avoid shuffling the text twice.
    return (
        union_all([turn_texts, deduped_parts])
        .groupBy("conv_id", "part")
        .agg(
            expr("sort_array(collect_set(turn)) AS turns"),
            expr("max(n_copies) AS n_copies"),
        )
        .where(col("n_copies").isNotNull())
        .withColumn(
            "rendered", transform("turns", lambda turn: _render_turn(turn, template))
        )
        .select(
            "conv_id",
            "part",
            size("turns").cast("long").alias("n_turns"),
            "n_copies",
            array_join("rendered", "").alias("text"),
            _trained_spans(col("turns"), col("rendered"), template).alias(
                "trained_spans"
            ),
        )
    )


def _clean_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    filled_df = turns.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_NULL_TURN_SENTINEL)).alias("turn"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    content_hash = md5(concat_ws(":", length("role"), "role", "text"))
    segment = floor(col("turn") / turns_per_part)
    return filled_df.withColumns({"segment": segment, "content": content_hash})


def _prefix_hashes(clean_df: DataFrame) -> DataFrame:
    """Return the length and 128-bit hash of the conversation prefix ending at each turn.

    The hash is a running XOR of `step_low` and `step_high`, which hash a turn and its position.
    """
    turns = clean_df.select(*_SEGMENT_KEYS, *_TURN_ORDER).distinct()
    numbered_df = _add_running_aggregates(
        turns, {"n_turns": lit(1)}, F.sum, operator.add
    )
    halves = ("low", "high")
    hashed_df = numbered_df.withColumns(
        {f"step_{half}": xxhash64(lit(half), "n_turns", "content") for half in halves}
    )
    turn_hashes = {half: col(f"step_{half}") for half in halves}
    return _add_running_aggregates(
        pin_and_coalesce(hashed_df).frame, turn_hashes, bit_xor, _xor
    ).drop(*_TURN_ORDER)


def _add_running_aggregates(
    turns: DataFrame,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add running aggregates per conversation, first within segments and then across them."""
    segment_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy(*_TURN_ORDER)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("segment")
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    totals_df = turns.groupBy(*_SEGMENT_KEYS).agg(
        *[aggregate(v).alias(name) for name, v in values.items()]
    )
    offset_cols = [
        coalesce(aggregate(col(n)).over(preceding_window), lit(0)).alias(n)
        for n in values
    ]
    offsets_df = totals_df.select(*_SEGMENT_KEYS, struct(*offset_cols).alias("carried"))
    partial_df = turns.withColumns(
        {name: aggregate(v).over(running_window) for name, v in values.items()}
    )
    combined_cols = {name: combine(col(name), col("carried")[name]) for name in values}
    return (
        null_safe_join(partial_df, offsets_df, _SEGMENT_KEYS, "inner")
        .withColumns(combined_cols)
        .drop("carried")
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return conv_id and n_copies for each distinct conversation that is not a prefix of another.

    Both sides of the anti-join are deduplicated by hash first, so a greeting shared by millions of
    conversations does not become a hot key.
    """
    proper_prefixes = prefixes.select(
        (col("n_turns") - 1).alias("n_turns"),
        _xor(col("low"), col("step_low")).alias("low"),
        _xor(col("high"), col("step_high")).alias("high"),
    )
    return (
        prefixes.groupBy("conv_id")
        .agg(*[max_by(name, "n_turns").alias(name) for name in _PREFIX_KEYS])
        .groupBy(*_PREFIX_KEYS)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(proper_prefixes.distinct(), _PREFIX_KEYS, "left_anti")
        .select("conv_id", "n_copies")
    )


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    header = [lit(template.opening), turn["role"], lit(template.after_role)]
    return concat(*header, turn["text"], lit(template.closing + template.separator))


def _trained_spans(turns: Column, rendered: Column, template: ChatTemplate) -> Column:
    def build_span(turn: Column, end_offset: Column) -> Column:
        end = end_offset - len(template.separator)
        start = end - len(template.closing) - length(turn["text"])
        span = struct(start.alias("start"), end.alias("end"))
        return when(turn["role"] == template.trained_role, span)

    end_offsets = prefix_scan(transform(rendered, length), operator.add)
    return array_compact(zip_with(turns, end_offsets, build_span))
