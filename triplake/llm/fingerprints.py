"""Content-defined chunking fingerprints for measuring containment between texts.

A rolling gear hash selects chunk boundaries, so an insertion changes only nearby chunks. Chunking is normalised as
in FastCDC (Xia et al., 2016): a boundary is less likely before the normal size and more likely after it, which
narrows the size distribution. A fingerprint is the set of a text's chunks, each a 48-bit digest plus its length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.llm import batches

_LENGTH_MASK = 0xFFFF
_HASH_BITS = 16
_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> _HASH_BITS for byte in range(256)],
    np.uint16,
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Sizes in UTF-8 bytes. ``normalisation`` scales boundary probability down before the normal size and up after."""

    min_bytes: int = 16
    normal_bytes: int = 40
    max_bytes: int = 160
    normalisation: float = 2.0

    def __post_init__(self) -> None:
        if (
            not 0
            < self.min_bytes
            <= self.normal_bytes
            <= self.max_bytes
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"Chunk sizes must rise from at least 1 to at most {_LENGTH_MASK}."
            )


def fingerprint(
    text: Column | str = "text", chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return the distinct chunks of the full text as a sorted array, which is empty for null or empty text.

    The result depends only on the text: duplicate rows get identical fingerprints and other columns are ignored.
    Empty input produces empty output. A chunk repeated within a text counts once.
    """
    return batches.apply_text_udf(
        partial(_fingerprint_texts, chunking), "array<bigint>", text
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the byte-weighted fraction of the chunks in ``query`` that also occur in ``reference``, from 0 to 1.

    An empty text scores 1 against another empty text and 0 against any other.
    """

    def total_bytes(chunks: Column | str) -> Column:
        return F.aggregate(
            chunks,
            F.lit(0).cast("long"),
            lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK),
        )

    ratio = F.try_divide(
        total_bytes(F.array_intersect(query, reference)), total_bytes(query)
    )
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def format_fingerprint(chunks: Column | str) -> Column:
    """Format a fingerprint as a string of space-separated hexadecimal chunks."""
    return F.array_join(F.transform(chunks, lambda chunk: F.hex(chunk)), " ")


def _fingerprint_texts(chunking: ChunkingConfig, texts: pa.Array) -> pa.Array:
    data, text_offsets = batches.flatten_bytes(texts)
    chunk_offsets = chunk_bounds(data, text_offsets, chunking)
    chunks = batches.to_binary_array(data, chunk_offsets).to_numpy(zero_copy_only=False)
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
    ).view(np.int64)
    entries = digests & ~_LENGTH_MASK | np.diff(chunk_offsets)
    chunk_sets = [
        batches.sorted_unique(entries[start:end])
        for start, end in pairwise(np.searchsorted(chunk_offsets, text_offsets))
    ]
    return batches.to_list_array(
        np.concatenate(chunk_sets),
        batches.lengths_to_offsets([len(chunk_set) for chunk_set in chunk_sets]),
    )


def chunk_bounds(
    data: np.ndarray, text_offsets: np.ndarray, chunking: ChunkingConfig
) -> np.ndarray:
    """Return the byte offsets of the chunk boundaries for a batch of texts."""
    hashes = _gear_hashes(data, text_offsets)
    threshold = 2**_HASH_BITS / chunking.normal_bytes
    # Position p in each mask indicates whether a chunk may end before byte p.
    find_strict_boundary = (
        b"\0" + (hashes < int(threshold / chunking.normalisation)).tobytes()
    ).find
    find_loose_boundary = (
        b"\0" + (hashes < int(threshold * chunking.normalisation)).tobytes()
    ).find
    min_bytes = chunking.min_bytes
    normal_bytes = chunking.normal_bytes
    max_bytes = chunking.max_bytes
    chunk_offsets, start = [0], 0
    for text_end in text_offsets[1:].tolist():
        while start < text_end:
            end = find_strict_boundary(1, start + min_bytes, start + normal_bytes)
            if end < 0:
                end = find_loose_boundary(1, start + normal_bytes, start + max_bytes)
            start = min(start + max_bytes if end < 0 else end, text_end)
            chunk_offsets.append(start)
    return np.array(chunk_offsets)


def _gear_hashes(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte by window doubling, resetting to 0 for each text."""
    hashes, width = _GEAR.take(data), 1
    while width < _HASH_BITS:
        shifted = np.concatenate([np.zeros(width, np.uint16), hashes << width])
        shifted[text_offsets[:, None] + np.arange(width)] = 0
        hashes += shifted[: len(hashes)]
        width *= 2
    return hashes
