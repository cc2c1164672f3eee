"""Split a batch of texts into words stored as flat arrays, and compute rolling hashes over them."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from triplake.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    parent_indices,
)

# 2**64 divided by the golden ratio: an odd number whose multiples are evenly distributed.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words:
    """The words in a batch of texts, split on ASCII whitespace and indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten_bytes(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.bounds)

    @cached_property
    def dictionary(self) -> tuple[np.ndarray, np.ndarray]:
        """The dictionary encoding: the distinct words as bytes, and each word's index into them."""
        encoded = to_binary_array(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False),
            encoded.indices.to_numpy(),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        unique_words, codes = self.dictionary
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[codes]

    @cached_property
    def line_bounds(self) -> np.ndarray:
        """The boundaries of non-blank lines, as word offsets."""
        line_starts = np.searchsorted(
            self.starts, np.flatnonzero(self.data == ord("\n"))
        )
        return np.union1d(self.bounds, line_starts)

    def run_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that lies within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each window of ``width`` values by recursively combining its halves."""
    if width == 1:
        return hashes
    half = width // 2
    half_hashes = rolling_hashes(hashes, half)
    window_hashes = (
        half_hashes[:-half] * np.uint64(pow(HASH_MULTIPLIER, half, 2**64))
        + half_hashes[half:]
    )
    return (
        window_hashes[:-1] * np.uint64(HASH_MULTIPLIER) + hashes[width - 1 :]
        if width % 2
        else window_hashes
    )
