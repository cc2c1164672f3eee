r"""Pre-tokenize texts for byte-level BPE using vectorized array operations instead of a regular expression.

The resulting pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to a character class, and each class to a transition function of a small finite automaton.
Function composition is associative, so a parallel prefix scan computes the state before every code point at once.
The state and character class then determine whether a piece starts at that code point.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triplake.llm.batches import to_binary_array

# The code points with the Unicode property White_Space.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


class _CharClass(IntEnum):
    LETTER = 0
    NUMBER = 1
    OTHER = 2
    WHITE = 3
    LEADING_SPACE = 4  # A space followed by non-whitespace
    LAST_WHITE = 5  # Any other whitespace followed by non-whitespace
    SHORT_CONTRACTION = 6  # The apostrophe in 's, 't, 'm or 'd
    LONG_CONTRACTION = 7  # The apostrophe in 're, 've or 'll


class _State(IntEnum):
    IN_LETTERS = 0
    IN_NUMBERS = 1
    IN_OTHERS = 2
    IN_WHITE = 3
    AFTER_SPACE = 4
    BETWEEN_PIECES = 5
    ONE_LETTER_DUE = 6
    TWO_LETTERS_DUE = 7


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the next state and whether the code point starts a new piece."""
    match state, char_class:
        case _State.TWO_LETTERS_DUE, _CharClass.LETTER:
            return _State.ONE_LETTER_DUE, False
        case _State.ONE_LETTER_DUE, _CharClass.LETTER:
            return _State.BETWEEN_PIECES, False
        case (
            _State.IN_OTHERS | _State.AFTER_SPACE,
            _CharClass.SHORT_CONTRACTION | _CharClass.LONG_CONTRACTION,
        ):
            return _State.IN_OTHERS, False
        case _, _CharClass.SHORT_CONTRACTION:
            return _State.ONE_LETTER_DUE, True
        case _, _CharClass.LONG_CONTRACTION:
            return _State.TWO_LETTERS_DUE, True
        case _, _CharClass.LEADING_SPACE:
            return _State.AFTER_SPACE, True
        case _, _CharClass.LAST_WHITE:
            return _State.BETWEEN_PIECES, True
    next_state = _State(char_class.value)
    return next_state, state not in (next_state, _State.AFTER_SPACE)


class _Automaton(NamedTuple):
    """Lookup tables for the automaton.

    Transition function ids cover each state's constant function first, then those of character class sequences.
    """

    of_class: np.ndarray
    composed: np.ndarray  # Indexed by [first function id, second function id]
    begins_piece: np.ndarray  # Indexed by [state, character class]


@cache
def _build_automaton() -> _Automaton:
    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    class_functions = [
        tuple(_transition(state, char_class)[0] for state in _State)
        for char_class in _CharClass
    ]
    functions = list(
        dict.fromkeys([(state,) * len(_State) for state in _State] + class_functions)
    )
    while new_functions := {
        compose(*pair) for pair in product(functions, class_functions)
    }.difference(functions):
        functions += sorted(new_functions)
    get_function_id = functions.index
    return _Automaton(
        np.array([get_function_id(function) for function in class_functions], np.uint8),
        np.array(
            [
                [get_function_id(compose(first, second)) for second in functions]
                for first in functions
            ],
            np.uint8,
        ),
        np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CharClass]
                for state in _State
            ]
        ),
    )


@cache
def _build_class_table() -> np.ndarray:
    """Build the lookup table from code point to character class, before any lookahead is applied."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(data, _character_bounds(data)).cast(pa.large_string())
    table = np.full(sys.maxunicode + 1, _CharClass.OTHER, np.uint8)
    table[code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]] = (
        _CharClass.LETTER
    )
    table[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = _CharClass.NUMBER
    table[_WHITE_SPACE] = _CharClass.WHITE
    return table


def piece_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all piece boundaries in a batch of UTF-8 texts. Pieces never span two texts."""
    if not len(data):
        return np.zeros(1, np.int64)
    char_offsets = _character_bounds(data)
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
    classes = _classify_code_points(
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4"), is_text_start
    )
    is_piece_start = _look_up(
        _build_automaton().begins_piece,
        _scan_states(classes, is_text_start[:-1]),
        classes,
    )
    return char_offsets[np.flatnonzero(np.append(is_piece_start, True))]


def _character_bounds(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    classes = _build_class_table().take(code_points)
    is_whitespace = classes == np.uint8(_CharClass.WHITE)
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "),
        _CharClass.LEADING_SPACE,
        _CharClass.LAST_WHITE,
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & ~is_text_start[1:])
    first_char = code_points[apostrophes + 1]
    second_char = np.where(
        is_text_start[apostrophes + 2],
        0,
        code_points.take(apostrophes + 2, mode="clip"),
    )
    classes[apostrophes[np.isin(first_char, list(b"stmd"))]] = (
        _CharClass.SHORT_CONTRACTION
    )
    for suffix in (b"re", b"ve", b"ll"):
        classes[apostrophes[(first_char == suffix[0]) & (second_char == suffix[1])]] = (
            _CharClass.LONG_CONTRACTION
        )
    return classes


def _scan_states(classes: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return the state before each code point, using a prefix scan over the transition functions.

    The scan stops once every composed function is constant, since a constant function's id equals its state.
    """
    automaton = _build_automaton()
    function_ids = np.roll(automaton.of_class.take(classes), 1)
    function_ids[is_text_start] = _State.BETWEEN_PIECES
    stride = 1
    while function_ids.max() >= len(_State):
        function_ids[stride:] = _look_up(
            automaton.composed, function_ids[:-stride], function_ids[stride:]
        )
        stride *= 2
    return function_ids


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * np.uint16(table.shape[1]) + columns)
