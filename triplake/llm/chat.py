"""Formatting conversations for training: checked turn order, marked turns and a loss mask.

A template declares the segments of a turn and a finite-state machine over roles. The machine's state is the role
that spoke last, so it carries on after a wrong turn and reports every one. It is all built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.corpus import text_or_empty

TURNS_PER_PART = 256

# The state before a conversation's first turn.
START_STATE = None


class Segment(NamedTuple):
    """Text in which ``{role}`` and ``{text}`` stand for the turn's own. The model learns it for ``loss_roles``."""

    pattern: str
    loss_roles: Sequence[str] = ()


@dataclass(frozen=True)
class ChatTemplate:
    segments: Sequence[Segment]
    control_strings: Sequence[str]
    transitions: Mapping[
        str | None, Sequence[str]
    ]  # from a state to the roles that may speak next
    final_states: Sequence[str]

    def __post_init__(self) -> None:
        reserved = {"\\", *(control[:1] for control in self.control_strings)}
        for control in self.control_strings:
            if (
                len(control) < 2
                or control[0] == "\\"
                or reserved.intersection(control[1:])
            ):
                raise ValueError(
                    f"The control string {control!r} can't be escaped reversibly."
                )

    def escape(self, text: Column) -> Column:
        """Put a backslash after the first character of every control string, and of every escaped one."""
        return F.regexp_replace(text, self._inside_control(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside_control(r"\\"), "")

    def _inside_control(self, found: str) -> str:
        sides = [
            (re.escape(control[0]), re.escape(control[1:]))
            for control in self.control_strings
        ]
        return (
            "|".join(rf"(?<={first}){found}(?=\\*+{rest})" for first, rest in sides)
            or "(?!)"
        )


CHATML = ChatTemplate(
    segments=(
        Segment("<|im_start|>{role}\n"),
        Segment("{text}", loss_roles=("assistant",)),
        Segment("<|im_end|>\n"),
    ),
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    final_states=("assistant",),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``segments`` (each a ``text`` and its ``loss`` flag), their joined ``text``, and
    ``errors``, one for each turn out of order and for a wrong ending. Such conversations are still formatted.

    A conversation comes in parts of at most ``turns_per_part`` turns, ordered by ``part``, so that no task or row
    must hold a huge one. Turns are ordered by number (null last), then role and text, and repeated rows are all
    kept. A null role or text is empty, texts are never cut, and the rows without ``conv_id`` form one conversation.
    An empty table gives no rows.
    """
    role = template.escape(F.col("role"))
    text = template.escape(F.col("text"))
    segments = F.array(
        *[_render_segment(segment, role, text) for segment in template.segments]
    )
    formatted = F.struct(
        "position",
        segments.alias("segments"),
        _validation_errors(template).alias("errors"),
    )
    parts = (
        _with_states(turns, turns_per_part)
        .groupBy(
            "block", F.floor((F.col("position") - 1) / turns_per_part).alias("overflow")
        )
        .agg(F.sort_array(F.collect_list(formatted)).alias("turns"))
        .withColumn("segments", F.flatten("turns.segments"))
    )
    return parts.select(
        "block.conv_id",
        F.struct("block.number", "overflow").alias("part"),
        "segments",
        F.array_join("segments.text", "").alias("text"),
        F.flatten("turns.errors").alias("errors"),
    )


def _with_states(turns: DataFrame, turns_per_block: int) -> DataFrame:
    """Add the state before each turn, and whether it is the last. Only one row per block sees a whole conversation."""
    number = F.coalesce(F.floor(F.col("turn") / turns_per_block), F.lit(2**63 - 1))
    rows = turns.select(
        F.struct("conv_id", number.alias("number")).alias("block"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    blocks = Window.partitionBy("block.conv_id").orderBy("block.number")
    carried = rows.groupBy("block").agg(
        F.max(F.struct("turn", "role"))["role"].alias("exit_state")
    )
    carried = carried.select(
        "block",
        F.lag("exit_state").over(blocks).alias("entry_state"),
        F.lead("exit_state").over(blocks).isNull().alias("last_block"),
    )
    within = Window.partitionBy("block").orderBy("turn", "role", "text")
    return rows.join(carried, "block").withColumns(
        {
            "position": F.row_number().over(within),
            "state": F.coalesce(F.lag("role").over(within), "entry_state"),
            "is_last": F.col("last_block") & F.lead("role").over(within).isNull(),
        }
    )


def _render_segment(segment: Segment, role: Column, text: Column) -> Column:
    fields = {"{role}": role, "{text}": text}
    pieces = [
        fields.get(piece, F.lit(piece))
        for piece in re.split(r"(\{role\}|\{text\})", segment.pattern)
    ]
    return F.struct(
        F.concat(*pieces).alias("text"),
        F.col("role").isin(list(segment.loss_roles)).alias("loss"),
    )


def _validation_errors(template: ChatTemplate) -> Column:
    role, allowed = F.col("role"), F.lit(False)
    for state, roles in template.transitions.items():
        allowed |= F.col("state").eqNullSafe(state) & role.isin(list(roles))
    out_of_order = F.format_string(
        "turn %s: '%s' after '%s'", "turn", role, F.coalesce("state", F.lit("start"))
    )
    wrong_ending = F.col("is_last") & ~role.isin(list(template.final_states))
    return F.array_compact(
        F.array(
            F.when(~allowed, out_of_order),
            F.when(wrong_ending, F.format_string("ends after '%s'", role)),
        )
    )
