"""Byte-level BPE encoding and decoding.

``pretokenize`` splits a slice of texts into pieces using vectorised operations. Each distinct piece is merged once
and then served from a cache that persists across a Python worker's tasks. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import batches
from triplake.llm.corpus import pack_row, read_table, unpack_row
from triplake.llm.pair_merging import PairMerger
from triplake.llm.pretokenize import piece_bounds
from triplake.llm.vocabulary import TokenCache, parse_ranks, read_vocabulary

RANK_FILE = "byte_bpe_50k.tiktoken"

_TOKEN_FIELDS = {"token_ids": "array<int>", "token_offsets": "array<int>"}


def encode(
    docs: DataFrame, rank_file: str = RANK_FILE, folder: str | None = None
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the UTF-8 byte offset in ``text`` at which each token starts.

    Special token strings are treated as ordinary text. Null or empty text yields no tokens, and text is never
    truncated. Merges of equal rank are applied leftmost first. All rows, including duplicates, and all columns not
    overwritten by the results are preserved. Empty input produces empty output.
    """
    return _with_udf_columns(
        docs, partial(_encode_texts, read_vocabulary(rank_file, folder)), _TOKEN_FIELDS
    )


def encode_and_decode(
    docs: DataFrame, rank_file: str = RANK_FILE, folder: str | None = None
) -> DataFrame:
    """Run ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    kernel = partial(_encode_and_decode_texts, read_vocabulary(rank_file, folder))
    return _with_udf_columns(docs, kernel, _TOKEN_FIELDS | {"decoded": "binary"})


def decode(
    df: DataFrame, rank_file: str = RANK_FILE, folder: str | None = None
) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``. A token sequence may end mid-character.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    content = read_vocabulary(rank_file, folder)
    batches.ship_library(df.sparkSession)

    def decode_batches(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in id_batches:
            for batch_slice in batches.iter_slices(
                batch, 4 * batch.offsets.to_numpy().astype(np.int64)
            ):
                yield _decode_id_lists(content, batch_slice)

    return df.withColumn("decoded", F.arrow_udf(decode_batches, "binary")("token_ids"))


def _with_udf_columns(
    docs: DataFrame, kernel: Callable[[pa.Array], pa.Array], columns: dict[str, str]
) -> DataFrame:
    return_type = ", ".join(
        f"{name} {data_type}" for name, data_type in columns.items()
    )
    packed_df = pack_row(
        docs, results=batches.apply_text_udf(kernel, return_type, bulky=True)
    )
    return unpack_row(packed_df, **{name: F.col("results")[name] for name in columns})


def _get_token_cache(content: bytes) -> TokenCache:
    return TokenCache(PairMerger(parse_ranks(content)).merge)


@lru_cache(maxsize=1)
def _get_decode_table(content: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return token bytes and lengths, indexed by id. Unused ids and a trailing sentinel map to empty bytes."""
    tokens = {rank: token for token, rank in parse_ranks(content).items()}
    tokens_by_id = pa.array(
        [tokens.get(rank, b"") for rank in range(max(tokens) + 2)], pa.large_binary()
    )
    return tokens_by_id, pc.binary_length(tokens_by_id).to_numpy()


def _encode_texts(content: bytes, texts: pa.Array) -> pa.Array:
    data, text_offsets = batches.flatten_bytes(texts)
    piece_offsets = piece_bounds(data, text_offsets)
    pieces = batches.to_binary_array(data, piece_offsets).dictionary_encode()
    cache = batches.kept_in_worker(_get_token_cache, content)
    ids, id_offsets = cache.ids_of(
        pieces.dictionary.to_numpy(zero_copy_only=False), pieces.indices
    )
    row_offsets = id_offsets[np.searchsorted(piece_offsets, text_offsets)]
    _, lengths = _get_decode_table(content)
    token_offsets = batches.lengths_to_offsets(lengths[ids])[:-1] - np.repeat(
        text_offsets[:-1], np.diff(row_offsets)
    )
    return batches.to_struct_array(
        token_ids=batches.to_list_array(ids, row_offsets),
        token_offsets=batches.to_list_array(
            token_offsets.astype(np.int32), row_offsets
        ),
    )


def _encode_and_decode_texts(content: bytes, texts: pa.Array) -> pa.Array:
    ids, offsets = _encode_texts(content, texts).flatten()
    return batches.to_struct_array(
        token_ids=ids, token_offsets=offsets, decoded=_decode_id_lists(content, ids)
    )


def _decode_id_lists(content: bytes, id_lists: pa.Array) -> pa.Array:
    tokens, lengths = _get_decode_table(content)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1)
    row_offsets = batches.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    data, token_offsets = batches.flatten_bytes(tokens.take(ids))
    is_valid = pc.and_(
        id_lists.is_valid(), batches.segment_sums(lengths[ids] == 0, row_offsets) == 0
    )
    return pc.if_else(
        is_valid, batches.to_binary_array(data, token_offsets[row_offsets]), None
    ).cast(pa.binary())


def token_digests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return the token count and digests of the ids and decoded bytes."""
    return encode_and_decode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
