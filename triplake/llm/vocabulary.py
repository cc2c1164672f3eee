"""Load the vocabulary files of public tokenizers and cache the token IDs of short strings."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from triplake.llm.batches import flatten_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20

_CACHE_BYTES = 64 << 20
_BYTES_PER_ENTRY = 130


def read_vocabulary(filename: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file. Its content is serialized with the tasks, so executors don't need the directory."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    path = Path(directory, filename)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_FILE_BYTES} bytes, which is too large for a vocabulary."
        )
    return path.read_bytes()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    entries = filter(None, map(bytes.split, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class TokenCache:
    """A cache of token IDs keyed by byte string, cleared once it exceeds ``max_bytes``.

    ``tokenize`` takes an array of strings and returns the token IDs of each, packed as 32-bit integers.
    """

    def __init__(
        self,
        tokenize: Callable[[np.ndarray], Sequence[bytes]],
        max_bytes: int = _CACHE_BYTES,
    ):
        self._tokenize = tokenize
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def ids_of(
        self, unique_strings: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of ``unique_strings[codes]`` and each string's offsets into them."""
        ids = np.fromiter(
            map(self._known.get, unique_strings), object, len(unique_strings)
        )
        cache_misses = np.flatnonzero(~ids.astype(bool))
        ids[cache_misses] = np.fromiter(
            self._tokenize(unique_strings[cache_misses]), object, len(cache_misses)
        )
        self._remember(unique_strings[cache_misses], ids[cache_misses])
        data, byte_offsets = flatten_bytes(pa.array(ids, pa.large_binary()).take(codes))
        return data.view(np.int32), byte_offsets // 4

    def _remember(self, strings: np.ndarray, ids: np.ndarray) -> None:
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        self._known.update(zip(strings, ids))
        self._bytes += (
            sum(map(len, strings)) + sum(map(len, ids)) + _BYTES_PER_ENTRY * len(ids)
        )
