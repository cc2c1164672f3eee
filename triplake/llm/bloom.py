"""A blocked Bloom filter, built and probed with built-in functions.

A value picks one block of eight 64-bit words and one bit in each word. The filter is a table with a row per
block, so building it is an aggregate, and a probe is one lookup in a broadcast join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.scratch import stored_copy

# This bounds the broadcast to 64 MB of bits, enough for 33 million values at one false positive in a thousand.
MAX_BLOCKS = 1 << 20
BITS_PER_VALUE = 16

_WORD_COLUMNS = [f"bloom_word_{number}" for number in range(8)]


@dataclass(frozen=True)
class BloomFilter:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, rows: DataFrame, column: str, max_blocks: int = MAX_BLOCKS
    ) -> BloomFilter:
        """Hold a column's values. More than fit ``max_blocks`` only make false positives commoner."""
        n_blocks = max(
            1,
            min(
                max_blocks,
                math.ceil(rows.count() * BITS_PER_VALUE / (64 * len(_WORD_COLUMNS))),
            ),
        )
        words = [F.bit_or(bit).alias(word) for word, bit in _bit_masks(column).items()]
        return cls(
            stored_copy(
                rows.groupBy(_block_index(column, n_blocks).alias("bloom_block")).agg(
                    *words
                )
            ),
            n_blocks,
        )

    def probe(self, rows: DataFrame, column: str) -> DataFrame:
        """Add ``possible_hit``, which is true for every value that the filter holds and false for null."""
        all_set = reduce(
            and_,
            (
                F.zeroifnull(word).bitwiseAND(bit) != 0
                for word, bit in _bit_masks(column).items()
            ),
        )
        return (
            rows.join(
                F.broadcast(self.blocks),
                _block_index(column, self.n_blocks) == F.col("bloom_block"),
                "left",
            )
            .withColumn("possible_hit", F.col(column).isNotNull() & all_set)
            .drop("bloom_block", *_WORD_COLUMNS)
        )


def _block_index(column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_blocks))


def _bit_masks(column: str) -> dict[str, Column]:
    """The value's bit in each word, from six bits each of a second hash."""
    hashed = F.xxhash64(F.lit("bits"), column)
    one = F.lit(1).cast("long")
    places = [
        F.shiftright(hashed, 6 * number).bitwiseAND(63).cast("int")
        for number in range(len(_WORD_COLUMNS))
    ]
    return {
        word: F.call_function("shiftleft", one, place)
        for word, place in zip(_WORD_COLUMNS, places)
    }
