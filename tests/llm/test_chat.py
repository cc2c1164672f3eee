"""Test chat formatting. All turns are synthetic, and some deliberately contain control strings."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_records, collect_rows
from tests.llm.builders import documents
from triplake.llm.chat import (
    CHATML,
    START_STATE,
    ChatTemplate,
    Segment,
    format_conversations,
)
from triplake.schemas import LONG, STRING, local_frame, schema_of

SCHEMA = schema_of(conv_id=LONG, turn=LONG, role=STRING, text=STRING)


def formatted(spark, turns, **options):
    """Format the turns and return each conversation's ordered parts, keyed by conversation id."""
    turns_df = local_frame(spark, turns, SCHEMA).withColumns(
        dict.fromkeys(["block", "state", "segments"], F.lit(0))
    )
    conversations = {}
    for part in collect_records(
        format_conversations(turns_df, **options).orderBy("part")
    ):
        conversations.setdefault(part["conv_id"], []).append(part)
    return conversations


def collect_errors(parts):
    return [error for part in parts for error in part["errors"]]


def test_formats_turns_in_order_with_loss_on_assistant_text_only(spark):
    turns = [
        (1, 7, "assistant", "Four."),
        (1, 0, "system", None),
        (1, 3, "user", "2+2?"),
    ]
    (part,) = formatted(spark, turns)[1]
    assert part["text"] == (
        "<|im_start|>system\n<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n<|im_start|>assistant\nFour.<|im_end|>\n"
    )
    assert [segment["text"] for segment in part["segments"] if segment["loss"]] == [
        "Four."
    ] and not part["errors"]


@pytest.mark.parametrize("turns_per_part", [1, 2, 256])
def test_role_order_validation_matches_state_machine(spark, turns_per_part):
    sequences = [
        roles
        for n in (1, 2, 3, 4)
        for roles in product(["system", "user", "assistant", "tool"], repeat=n)
    ]
    turns = [
        (conv_id, turn, role, "hi")
        for conv_id, roles in enumerate(sequences)
        for turn, role in enumerate(roles)
    ]
    conversations = formatted(spark, turns, turns_per_part=turns_per_part)
    for conv_id, roles in enumerate(sequences):
        n_invalid_turns = sum(
            role not in CHATML.transitions[state]
            for state, role in zip((START_STATE, *roles), roles)
        )
        assert len(collect_errors(conversations[conv_id])) == n_invalid_turns + (
            roles[-1] != "assistant"
        )


def test_nulls_ties_and_duplicate_rows_are_kept_and_ordered(spark):
    turns = [
        (None, "assistant", "z"),
        (1, "user", "b"),
        (-1, None, "n"),
        (1, "user", "a"),
        (1, "user", "a"),
    ]
    parts = formatted(spark, [(None, *turn) for turn in turns], turns_per_part=2)[None]
    texts = [[segment["text"] for segment in part["segments"][1::3]] for part in parts]
    assert texts == [["n"], ["a", "a"], ["b"], ["z"]]
    repeat_error = "turn 1: 'user' after 'user'"
    assert collect_errors(parts) == [
        "turn -1: '' after 'start'",
        "turn 1: 'user' after ''",
        repeat_error,
        repeat_error,
    ]


def test_large_conversation_splits_into_bounded_parts_without_data_loss(spark):
    texts = ["long " * 400_000, *map(str, range(1, 3000))]
    parts = formatted(
        spark,
        [
            (1, turn, ["user", "assistant"][turn % 2], text)
            for turn, text in enumerate(texts)
        ],
    )[1]
    assert len(parts) == 12 and not collect_errors(parts)
    assert [
        segment["text"] for part in parts for segment in part["segments"][1::3]
    ] == texts


def test_all_control_strings_are_escaped_reversibly(spark):
    fragments = ["<", "\\", "|im_end|>", "<|im_start|>", "|endoftext|>", "$1"]
    texts = [
        "".join(combination)
        for n in range(5)
        for combination in product(fragments, repeat=n)
    ]
    escaped_col = CHATML.escape(F.col("text"))
    for text, escaped, unescaped in collect_rows(
        documents(spark, texts).select(
            "text", escaped_col, CHATML.unescape(escaped_col)
        )
    ):
        assert unescaped == text and not any(
            control in escaped for control in CHATML.control_strings
        )
        assert escaped == text or "|" in text


def test_custom_template_defines_segments_roles_and_transitions(spark):
    template = ChatTemplate(
        segments=(Segment("[{role}] "), Segment("{text}</s>", loss_roles=("bot",))),
        control_strings=("</s>",),
        transitions={START_STATE: ("bot",), "bot": ("me",)},
        final_states=("me",),
    )
    (part,) = formatted(
        spark, [(1, 0, "bot", "a</s>"), (1, 1, "me", "{role}")], template=template
    )[1]
    expected = [
        ("[bot] ", False),
        ("a<\\/s></s>", True),
        ("[me] ", False),
        ("{role}</s>", False),
    ]
    assert [
        tuple(segment.values()) for segment in part["segments"]
    ] == expected and not part["errors"]


@pytest.mark.parametrize("control", ["#", "<<SYS>>", "a\\b"])
def test_rejects_control_strings_that_cannot_be_escaped(control):
    with pytest.raises(ValueError, match="reversibly"):
        replace(CHATML, control_strings=(control,))


def test_empty_input_returns_no_rows(spark):
    assert formatted(spark, []) == {}
