"""Text statistics shared by the quality rules and the quality classifier."""

from __future__ import annotations

import string
from functools import reduce
from itertools import pairwise

import numpy as np

from triplake.llm.batches import segment_sums
from triplake.llm.words import HASH_MULTIPLIER, Words, rolling_hashes

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

BASIC_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def basic_counts(words: Words) -> dict[str, np.ndarray]:
    """Compute the ``BASIC_COUNTS`` for each text.

    These count words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an earlier line, and words
    covered by repeated n-grams of length ``REPEAT_WINDOW``, including each n-gram's first occurrence.
    """
    word_bytes = segment_sums(words.ends - words.starts, words.bounds)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": word_bytes
        - _count_flagged_bytes(words, words.data & 0xC0 == 0x80),
        "n_symbols": _count_ascii_characters(words, SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def style_counts(words: Words) -> dict[str, np.ndarray]:
    """Compute style counts for each text. Short words have at most three bytes and are mostly function words."""
    return {
        "n_lines": np.diff(np.searchsorted(words.line_bounds, words.bounds)),
        "n_capitals": _count_ascii_characters(words, string.ascii_uppercase),
        "n_digits": _count_ascii_characters(words, string.digits),
        "n_stops": _count_ascii_characters(words, ".?"),
        "n_exclamations": _count_ascii_characters(words, "!"),
        "n_short_words": segment_sums(words.ends - words.starts <= 3, words.bounds),
        **_word_frequency_stats(words),
    }


def _count_flagged_bytes(words: Words, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_bounds))


def _count_ascii_characters(words: Words, ascii_characters: str) -> np.ndarray:
    return _count_flagged_bytes(
        words,
        reduce(
            np.logical_or, (words.data == byte for byte in ascii_characters.encode())
        ),
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    def count_duplicates(start: int, end: int) -> int:
        lines = [
            line
            for line in words.data[start:end].tobytes().split(b"\n")
            if line and not line.isspace()
        ]
        return len(lines) - len(set(lines))

    return np.array(
        [
            count_duplicates(start, end)
            for start, end in pairwise(words.byte_bounds.tolist())
        ]
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.run_starts(REPEAT_WINDOW)
    window_hashes = rolling_hashes(words.hashes, REPEAT_WINDOW)[starts] * np.uint64(
        HASH_MULTIPLIER
    )
    window_hashes += words.owners[starts].astype(np.uint64)
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.bounds)


def _word_frequency_stats(words: Words) -> dict[str, np.ndarray]:
    _, codes = words.dictionary
    text_word_keys, counts = np.unique(words.owners << 32 | codes, return_counts=True)
    text_indices = text_word_keys >> 32
    max_counts = np.zeros(len(words.bounds) - 1, np.int64)
    np.maximum.at(max_counts, text_indices, counts)
    return {
        "n_distinct_words": np.bincount(text_indices, minlength=len(max_counts)),
        "n_top_word": max_counts,
    }
