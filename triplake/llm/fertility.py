"""Coverage metrics for public tokenizer vocabularies: characters per token, byte fallback rate and token entropy."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken

from triplake.llm.batches import lengths_to_offsets, kept_in_worker, parent_indices
from triplake.llm.vocabulary import TokenCache, parse_ranks
from triplake.llm.words import Words

# The file name and content of each vocabulary: a SentencePiece ``.model`` or a BPE rank file.
VocabularyFiles = tuple[tuple[str, bytes], ...]

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of each script's letters. "indic" includes Thai, and "han" includes kana.
_LEAD_BYTES = {
    "other": [0xD5, *range(0xDC, 0xE0), 0xE1],
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD5)],
    "hebrew": [0xD6, 0xD7],
    "arabic": [*range(0xD8, 0xDC)],
    "indic": [0xE0],
    "han": [*range(0xE3, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
}


class _Vocabulary(NamedTuple):
    encode_word: Callable[[bytes], list[int]]
    is_fallback: list[
        bool
    ]  # indexed by token id: whether the token is a raw byte or a partial character


def detect_dominant_scripts(words: Words) -> np.ndarray:
    """Return each text's most common word-initial script, or "other" if no word starts with a letter."""
    first_bytes = words.data[words.starts]
    n_texts = len(words.bounds) - 1
    byte_counts = np.bincount(
        words.owners * 256 + first_bytes, minlength=n_texts * 256
    ).reshape(n_texts, 256)
    script_counts = [
        byte_counts[:, lead_bytes].sum(axis=1) for lead_bytes in _LEAD_BYTES.values()
    ]
    return np.array(list(_LEAD_BYTES))[np.argmax(script_counts, axis=0)]


def compute_token_metrics(
    words: Words, files: VocabularyFiles
) -> dict[str, np.ndarray]:
    """Compute ``n_tokens``, ``n_fallbacks`` and ``entropy`` (in bits) per text, averaged over the vocabularies.

    Each word is tokenised as if preceded by a space, so whitespace layout doesn't affect the result.
    """
    cache, vocab_indices, is_fallback = kept_in_worker(_load, files)
    ids, id_offsets = cache.ids_of(*words.dictionary)
    pairs, counts = np.unique(
        parent_indices(id_offsets[words.bounds]) << 32 | ids, return_counts=True
    )
    text_indices = pairs >> 32
    ids = pairs & 0xFFFFFFFF
    groups = text_indices * len(files) + vocab_indices[ids]
    probs = counts / np.bincount(groups, counts)[groups]
    metric_terms = {
        "n_tokens": counts,
        "n_fallbacks": counts * is_fallback[ids],
        "entropy": -probs * np.log2(probs),
    }
    return {
        name: np.bincount(text_indices, terms, len(words.bounds) - 1) / len(files)
        for name, terms in metric_terms.items()
    }


def _load(files: VocabularyFiles) -> tuple[TokenCache, np.ndarray, np.ndarray]:
    """Return one token cache over the concatenated id ranges, plus each id's vocabulary index and fallback flag."""
    vocabs = [
        _pieces(content) if name.endswith(".model") else _load_bpe_vocabulary(content)
        for name, content in files
    ]
    offsets = lengths_to_offsets([len(vocab.is_fallback) for vocab in vocabs])
    encoders = [
        (vocab.encode_word, offset) for vocab, offset in zip(vocabs, offsets.tolist())
    ]

    def tokenize(words: np.ndarray) -> Iterator[bytes]:
        for word in words:
            yield array(
                "i",
                [
                    offset + token
                    for encode, offset in encoders
                    for token in encode(word)
                ],
            ).tobytes()

    return (
        TokenCache(tokenize),
        parent_indices(offsets),
        np.concatenate([vocab.is_fallback for vocab in vocabs]),
    )


def _pieces(content: bytes) -> _Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return _Vocabulary(
        model.encode,
        [
            model.is_byte(token) or model.is_unknown(token)
            for token in range(len(model))
        ],
    )


def _load_bpe_vocabulary(content: bytes) -> _Vocabulary:
    ranks = parse_ranks(content)
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    fallback_ids = {
        rank for token, rank in ranks.items() if "�" in token.decode(errors="replace")
    }
    return _Vocabulary(
        lambda word: encoding.encode_ordinary(" " + word.decode()),
        [rank in fallback_ids for rank in range(max(ranks.values()) + 1)],
    )
