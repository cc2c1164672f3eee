"""Word shingling, circulant MinHash signatures (Li and Li, 2022) and LSH banding.

An initial permutation shuffles the positions of a set within the hash universe. A second permutation, circularly
shifted by one position per coordinate, then yields the whole signature. The values for a shingle are therefore a
contiguous slice of the second permutation, so no additional hashing is needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from triplake.llm import batches
from triplake.llm.words import Words, rolling_hashes

SKETCH_FIELDS = "size: bigint, digest: binary, buckets: array<bigint>"
UNIVERSE_BITS = 20

_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Two texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    Banding is tuned so that the false negative probability is at most ``miss_chance`` at the threshold, and drops
    steeply above it. Each band has as many rows, and is therefore as selective, as ``max_bands`` allows.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-6
    max_bands: int = 48

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent < 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                "Shingles need a word, the percentage must be 1 to 99, and the chance between 0 and 1."
            )
        if self._bands_needed(1) > self.max_bands:
            raise ValueError(
                f"This threshold and chance need at least {self._bands_needed(1)} bands."
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The number of LSH bands and the number of rows (signature coordinates) per band."""
        rows_per_band = 1
        while self._bands_needed(rows_per_band + 1) <= self.max_bands:
            rows_per_band += 1
        return self._bands_needed(rows_per_band), rows_per_band

    def _bands_needed(self, rows_per_band: int) -> int:
        return math.ceil(
            math.log(self.miss_chance)
            / math.log1p(-((self.percent / 100) ** rows_per_band))
        )


def sketch(similarity: SimilarityConfig, text_col: Column | str = "text") -> Column:
    """Return a struct with the ``size``, ``digest`` and LSH ``buckets`` (one per band) of a text's shingle set."""
    return batches.apply_text_udf(
        partial(_sketch_texts, similarity), f"struct<{SKETCH_FIELDS}>", text_col
    )


def shingles(similarity: SimilarityConfig, text_col: Column | str = "text") -> Column:
    """Return a text's distinct shingles as 64-bit hashes, after ASCII lowercasing.

    A text shorter than the shingle width yields a single shingle.
    """
    return batches.apply_text_udf(
        partial(_shingle_texts, similarity), "array<bigint>", text_col
    )


def lower_case_words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts))


def shingle_sets(
    words: Words, starts: np.ndarray, ends: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes for each word range."""
    ngram_hashes = rolling_hashes(words.hashes, width)

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return batches.sorted_unique(ngram_hashes[start : end - width + 1])
        return rolling_hashes(words.hashes[start:end], max(end - start, 1))

    return list(map(build_shingle_set, starts.tolist(), ends.tolist()))


def sketch_sets(
    hash_sets: list[np.ndarray], similarity: SimilarityConfig
) -> dict[str, pa.Array]:
    """Compute the ``SKETCH_FIELDS`` for each shingle set."""
    num_bands, rows_per_band = similarity.banding
    multipliers = np.random.RandomState(0).randint(
        0, 2**64, (num_bands, rows_per_band), np.uint64
    ) | np.uint64(1)
    buckets = (
        (
            compute_signatures(hash_sets, num_bands * rows_per_band).reshape(
                -1, num_bands, rows_per_band
            )
            + 1
        )
        * multipliers
    ).sum(axis=2)
    return {
        "size": pa.array(list(map(len, hash_sets)), pa.int64()),
        "digest": pa.array(list(map(xxhash.xxh3_128_digest, hash_sets)), pa.binary()),
        "buckets": batches.to_list_array(
            buckets.ravel().view(np.int64), num_bands * np.arange(len(hash_sets) + 1)
        ),
    }


def compute_signatures(hash_sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Compute the circulant MinHash signature of each shingle set.

    Coordinate ``k`` is the minimum of ``circulant_perm[initial_perm[position] + k]`` over the set's shingle positions.
    """
    initial_perm, shifted_perms = batches.kept_in_worker(_permutations, coordinates)
    signatures = np.full((len(hash_sets), coordinates), 2**UNIVERSE_BITS, np.uint32)
    for signature, hashes in zip(signatures, hash_sets):
        positions = initial_perm[hashes >> np.uint64(64 - UNIVERSE_BITS)]
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                shifted_perms[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=signature,
            )
    return signatures


def _permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and a wraparound view of the second, where row ``p`` starts at index ``p``."""
    rng = np.random.RandomState(
        1
    )  # Unlike the newer generators, RandomState is reproducible across NumPy versions
    initial_perm, circulant_perm = (
        rng.permutation(2**UNIVERSE_BITS).astype(np.uint32) for _ in range(2)
    )
    return initial_perm, sliding_window_view(
        np.concatenate([circulant_perm, circulant_perm[: coordinates - 1]]), coordinates
    )


def _texts_to_shingle_sets(
    similarity: SimilarityConfig, texts: pa.Array
) -> list[np.ndarray]:
    words = lower_case_words(texts)
    return shingle_sets(
        words, words.bounds[:-1], words.bounds[1:], similarity.shingle_words
    )


def _sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    return batches.to_struct_array(
        **sketch_sets(_texts_to_shingle_sets(similarity, texts), similarity)
    )


def _shingle_texts(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    hash_sets = _texts_to_shingle_sets(similarity, texts)
    return batches.to_list_array(
        np.concatenate(hash_sets).view(np.int64),
        batches.lengths_to_offsets(list(map(len, hash_sets))),
    )
