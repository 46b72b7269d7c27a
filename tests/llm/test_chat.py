"""Tests for chat snapshot deduplication and rendering. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

from feedgate.llm.chat import ChatTemplate, format_chats
from feedgate.operators.frames import local_frame
from tests.llm.support import uses_python_udf

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate(
    opening="<", after_role=">", closing=".", separator=" ", trained_role="a"
)


def test_dedup_matches_brute_force_regardless_of_turn_numbering_and_splitting(spark):
    rng = random.Random(3)
    chats = {
        conv_id: tuple(
            ("ua"[i % 2], rng.choice("xy")) for i in range(rng.randint(1, 7))
        )
        for conv_id in range(150)
    }
    rows = [
        (conv_id, i * (1 + conv_id % 3) - conv_id % 5, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    conv_ids_by_text = defaultdict(list)
    for conv_id, turns in chats.items():
        if not any(
            other != turns and other[: len(turns)] == turns for other in chats.values()
        ):
            conv_ids_by_text[
                "".join(f"<{role}>{text}. " for role, text in turns)
            ].append(conv_id)

    result = format_chats(
        local_frame(spark, rows, TURN_SCHEMA), MINIMAL_TEMPLATE, turns_per_part=4
    )
    actual = defaultdict(str)
    for row in sorted(result.collect()):
        assert row.n_turns < 8
        actual[row.conv_id, row.n_copies] += row.text
    assert actual == {
        (ids[0], len(ids)): text for text, ids in conv_ids_by_text.items()
    }
    assert not uses_python_udf(result)


def test_edge_case_rows_and_reply_spans(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 0, "u", "😀?"),
        (1, 0, "u", "😀?"),
        (1, 10**12, "a", "yes"),
        (1, None, "a", None),
        (2, 0, "u", "tie"),
        (2, 0, "a", "tie"),
        (3, 0, "u", "😀?"),
        (4, 0, "a", long_text),
        (None, 0, None, "lost"),
    ]
    turns_df = local_frame(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "7 AS part", "'x' AS content"
    )
    actual = {
        (conv_id, part): (n_turns, text, [text[start:end] for start, end in spans])
        for conv_id, part, n_turns, _, text, spans in format_chats(
            turns_df, MINIMAL_TEMPLATE
        ).collect()
    }
    assert actual == {
        (1, 0): (3, "<u>😀?. <a>yes. <a>. ", ["yes.", "."]),
        (2, 0): (2, "<a>tie. <u>tie. ", ["tie."]),
        (4, 0): (1, f"<a>{long_text}. ", [f"{long_text}."]),
        (None, 0): (1, "<unknown>lost. ", []),
    }


def test_empty_table(spark):
    assert format_chats(local_frame(spark, [], TURN_SCHEMA)).collect() == []
