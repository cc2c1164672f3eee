"""BPE merge step: merge the lowest-ranked adjacent pair, leftmost on ties, until no pair forms a token."""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from triplake.llm.batches import flatten_bytes

# Pieces of up to this many bytes use the vectorized merge, whose cost is quadratic in the piece length.
SHORT_PIECE_BYTES = 32

_NO_TOKEN = np.iinfo(np.int32).max


class PairMerger:
    """Encodes pre-tokenized pieces as tokens. A token's rank is also its id, and every byte value must have a rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        rank_by_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(rank_by_pair, np.int64))
        self._pair_ranks = np.array([*rank_by_pair.values(), _NO_TOKEN])

    def merge(self, pieces: np.ndarray) -> np.ndarray:
        """Return the token ids of each piece as packed 32-bit integers."""
        data, offsets = flatten_bytes(pa.array(pieces, pa.large_binary()))
        in_vocabulary = np.fromiter(
            map(self._ranks.__contains__, pieces), bool, len(pieces)
        )
        lengths = np.where(in_vocabulary, 0, np.diff(offsets))
        merged = self._merge_short(data, offsets[:-1], lengths)
        for index in np.flatnonzero(in_vocabulary | (lengths > SHORT_PIECE_BYTES)):
            merged[index] = np.array(self._merge_one(pieces[index]), np.int32).tobytes()
        return merged

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge short pieces in bulk. Pieces with equal token counts share a matrix that loses one column per merge."""
        merged = np.empty(len(starts), object)
        piece_indices = np.empty(0, np.int64)
        token_ids = np.empty((0, SHORT_PIECE_BYTES), np.int64)
        for width in range(SHORT_PIECE_BYTES, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            piece_indices = np.concatenate([piece_indices, new_indices])
            token_ids = np.concatenate(
                [
                    token_ids,
                    self._byte_ranks[
                        data[starts[new_indices, None] + np.arange(width)]
                    ],
                ]
            )
            ranks = np.full(token_ids.shape, _NO_TOKEN)
            pairs = token_ids[:, :-1] << 32 | token_ids[:, 1:]
            ranks[:, :-1] = self._pair_ranks[
                self._pairs.get_indexer(pairs.ravel())
            ].reshape(pairs.shape)
            rows = np.arange(len(token_ids))
            best_cols = ranks.argmin(axis=1)
            done = ranks[rows, best_cols] == _NO_TOKEN
            merged[piece_indices[done]] = (
                token_ids[done]
                .astype(np.int32)
                .view(f"V{4 * width}")
                .ravel()
                .astype(object)
            )
            token_ids[rows, best_cols] = ranks[rows, best_cols]
            keep_mask = ~done[:, None] & (np.arange(width) != best_cols[:, None] + 1)
            piece_indices = piece_indices[~done]
            token_ids = token_ids[keep_mask].reshape(len(piece_indices), width - 1)
        return merged

    def _merge_one(self, piece: bytes) -> list[int]:
        """Merge one piece using a heap of candidate pairs. Runs in near-linear time, even for megabyte-sized pieces."""
        get_rank, size = self._ranks.get, len(piece)
        if piece in self._ranks:
            return [get_rank(piece)]
        end_by_start = list(
            range(1, size + 1)
        )  # Indexed by token start offset; 0 once no token starts there
        start_by_end = list(range(-1, size))  # Indexed by token end offset
        byte_pairs = (
            (get_rank(piece[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)
        )
        merge_heap = [merge for merge in byte_pairs if merge[0] is not None]
        heapify(merge_heap)
        while merge_heap:
            _, start, middle, end = heappop(merge_heap)
            if end_by_start[start] != middle or end_by_start[middle] != end:
                continue
            end_by_start[start], end_by_start[middle], start_by_end[end] = end, 0, start
            if (
                start
                and (rank := get_rank(piece[start_by_end[start] : end])) is not None
            ):
                heappush(merge_heap, (rank, start_by_end[start], start, end))
            if (
                end < size
                and (rank := get_rank(piece[start : end_by_start[end]])) is not None
            ):
                heappush(merge_heap, (rank, start, end, end_by_start[end]))
        return [
            get_rank(piece[start:end]) for start, end in enumerate(end_by_start) if end
        ]
