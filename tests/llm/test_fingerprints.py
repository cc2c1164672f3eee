from __future__ import annotations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_text_array,
)
from triplake.llm.batches import flatten_bytes
from triplake.llm.fingerprints import (
    ChunkingConfig,
    chunk_bounds,
    containment,
    fingerprint,
    format_fingerprint,
)


def get_chunk_sizes(texts, config):
    return np.diff(
        chunk_bounds(*flatten_bytes(make_text_array(texts)), config)
    ).tolist()


def reference_chunk_sizes(text, config):
    sizes, size, rolling_hash = [], 0, 0
    for byte in text.encode():
        rolling_hash = (
            2 * rolling_hash + (xxhash.xxh32_intdigest(bytes([byte])) >> 16)
        ) % 2**16
        size = size + 1
        factor = config.normalisation ** (1 if size >= config.normal_bytes else -1)
        at_boundary = size >= config.min_bytes and rolling_hash < int(
            2**16 / config.normal_bytes * factor
        )
        if at_boundary or size == config.max_bytes:
            sizes, size = [*sizes, size], 0
    return sizes + [size] * (size > 0)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text(max_size=80) | st.just("a" * 400), max_size=4),
    st.sampled_from([ChunkingConfig(), ChunkingConfig(1, 4, 9)]),
)
def test_chunks_match_reference_rolling_hash_regardless_of_adjacent_texts(
    texts, config
):
    assert get_chunk_sizes(texts, config) == [
        size for text in texts for size in reference_chunk_sizes(text, config)
    ]


def test_normalisation_reduces_chunk_size_variance():
    texts = [generate_text(20_000)]
    assert np.std(get_chunk_sizes(texts, ChunkingConfig())) < 0.75 * np.std(
        get_chunk_sizes(texts, ChunkingConfig(normalisation=1))
    )


def test_containment_measures_overlap_regardless_of_position(spark):
    text = generate_text(3000)
    other_text = generate_text(3000, "other")
    long_text = generate_text(400_000, "huge")
    cases = [
        (text, text, 1, 1),
        (text, "x" + text, 0.98, 1),
        (text, other_text + text + other_text, 0.98, 1),
        (text, text[len(text) // 2 :] + text[: len(text) // 2], 0.97, 1),
        (text, text[: len(text) // 3], 0.31, 0.34),
        (text, other_text, 0, 0),
        (long_text[-5000:], long_text, 0.95, 1),
        ("", None, 1, 1),
        (None, text, 0, 0),
        (text, "", 0, 0),
    ]
    docs = documents(
        spark, [case[0] for case in cases], other=[case[1] for case in cases]
    )
    fingerprints_df = docs.select(
        fingerprint().alias("part"), fingerprint("other").alias("whole")
    )
    for (score,), (*_, min_score, max_score) in zip(
        collect_rows(fingerprints_df.select(containment("part", "whole"))),
        cases,
        strict=True,
    ):
        assert min_score <= score <= max_score


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(500)]
    rows = collect_rows(
        documents(spark, texts + texts[::-1])
        .coalesce(3)
        .select("text", format_fingerprint(fingerprint()))
    )
    assert (
        len({(text or "", fingerprint_str) for text, fingerprint_str in rows})
        == len({row[1] for row in rows})
        == len(texts) - 1
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(documents(spark, []).select(fingerprint())) == []


def test_rejects_min_bytes_above_normal_bytes():
    with pytest.raises(ValueError, match="must rise"):
        ChunkingConfig(min_bytes=64, normal_bytes=32)
