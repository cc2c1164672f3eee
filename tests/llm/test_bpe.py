"""Test byte-level BPE against tiktoken and the pre-tokenisation regex."""

from __future__ import annotations

import hashlib
import sys
from itertools import accumulate, pairwise

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import (
    assert_same_rows,
    get_query_plan,
    collect_records,
    collect_rows,
)
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_text_array,
)
from triplake.llm import bpe
from triplake.llm.batches import flatten_bytes
from triplake.llm.corpus import read_table
from triplake.llm.fertility import SPLIT_PATTERN
from triplake.llm.pair_merging import SHORT_PIECE_BYTES, PairMerger
from triplake.llm.pretokenize import piece_bounds
from triplake.llm.vocabulary import (
    TOKENIZER_DIR_ENV_VAR,
    TokenCache,
    parse_ranks,
    read_vocabulary,
)


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(read_vocabulary(bpe.RANK_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def merger(ranks):
    return PairMerger(ranks)


def pretokenize_texts(texts):
    data, offsets = flatten_bytes(make_text_array(texts))
    return [
        data[start:end].tobytes()
        for start, end in pairwise(piece_bounds(data, offsets))
    ]


def ids_of(merger, pieces):
    return np.frombuffer(
        b"".join(merger.merge(np.array(pieces, object))), np.int32
    ).tolist()


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.text("'''  \n\t\x1c\x85　strevlmdS1½!é茶😀", max_size=12), max_size=4)
)
def test_pretokenizer_matches_split_pattern(texts):
    assert pretokenize_texts(texts) == [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=pattern + "+", mergeable_ranks=byte_ranks, special_tokens={}
    )
    assert (
        len(pretokenize_texts([bytes(matcher.encode_ordinary(all_chars)).decode()]))
        == 1
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text("aaeinsté", min_size=1, max_size=2 * SHORT_PIECE_BYTES)
        | st.text("\x00!.-", min_size=1)
    )
)
def test_merges_match_tiktoken_for_short_and_long_pieces(merger, library, pieces):
    expected = [token for piece in pieces for token in library.encode_ordinary(piece)]
    assert ids_of(merger, [piece.encode() for piece in pieces]) == expected


def test_token_cache_reuses_merges_and_clears_when_full(merger):
    cache_misses = []
    cache = TokenCache(
        lambda pieces: cache_misses.extend(pieces) or merger.merge(pieces),
        max_bytes=350,
    )
    for pieces in ([b"a", b"bcd"], [b"bcd", b"e"], [b"f"], [b"a"]):
        token_ids, _ = cache.ids_of(np.array(pieces, object), np.arange(len(pieces)))
        assert token_ids.tolist() == ids_of(merger, pieces)
    assert cache_misses == [b"a", b"bcd", b"e", b"f", b"a"]


def test_edge_case_and_long_texts_round_trip_without_truncation(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "<|endoftext|> they'll  go",
        "ab" * 20_000,
        generate_text(2000) * 200,
    ]
    docs = documents(spark, texts, results=texts, token_ids=texts, row=texts)
    result_df = bpe.decode(bpe.encode(docs))
    assert result_df.columns == [
        *docs.columns,
        "token_offsets",
        "decoded",
    ] and "Exchange" not in get_query_plan(result_df)
    for row, text in zip(collect_records(result_df), texts, strict=True):
        assert row["text"] == row["results"] == row["row"] == text
        assert (
            row["token_ids"] == library.encode_ordinary(text or "")
            and row["decoded"] == (text or "").encode()
        )
        token_lengths = map(len, library.decode_tokens_bytes(row["token_ids"]))
        assert row["token_offsets"] == list(accumulate(token_lengths, initial=0))[:-1]


def test_invalid_utf8_becomes_replacement_character(spark):
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_rows(bpe.decode(bpe.encode(docs)).select("decoded")) == [
        ("a�b".encode(),)
    ]


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = spark.sql(
        "VALUES (array(64, 65)), (NULL), (array(64, NULL)), (array(-1)), (array(50256)) AS ids(token_ids)"
    )
    assert (
        collect_rows(bpe.decode(ids_df.coalesce(1)).select("decoded"))
        == [(b"ab",)] + [(None,)] * 4
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(bpe.decode(bpe.encode(documents(spark, [])))) == []


def test_unset_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ValueError, match=TOKENIZER_DIR_ENV_VAR):
        read_vocabulary(bpe.RANK_FILE)


def test_corpus_token_digests_match_tiktoken(spark, sample_data, library):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(s.encode()).hexdigest()
                for s in (" ".join(map(str, ids)), text)
            ),
        )

    rows = collect_rows(
        read_table(spark, sample_data, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        bpe.token_digests_query(spark, sample_data),
        [build_expected_row(*row) for row in rows],
    )
