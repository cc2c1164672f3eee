"""Detect passages duplicated verbatim across documents, regardless of paragraph boundaries.

A passage consists of fixed-size word windows. Shuffling every window would cost one row per word in the corpus, so
windows are winnowed first (Schleimer et al., 2003): a window's anchor (fingerprint) is the minimum hash of the shorter
n-grams it contains. Adjacent windows tend to share an anchor and identical windows always do, so only windows whose
anchor occurs in at least two documents need to be compared, with no false negatives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm import batches
from triplake.llm.corpus import with_texts
from triplake.llm.minhash import lower_case_words
from triplake.llm.relational import bind_once, aggregate_by_key
from triplake.llm.words import Words, rolling_hashes
from triplake.scratch import Store


def compute_anchors(words: Words, window_words: int) -> pa.Array:
    """Return the anchors of each text. A 50-word window yields about one anchor per 16 words."""
    starts, anchors = _anchored_windows(words, window_words)
    is_new_anchor = np.ones(len(starts), bool)
    is_new_anchor[1:] = (anchors[1:] != anchors[:-1]) | (
        np.diff(words.owners[starts]) != 0
    )
    return batches.to_list_array(
        anchors[is_new_anchor], np.searchsorted(starts[is_new_anchor], words.bounds)
    )


def find_repeated_passages(
    texts: DataFrame, docs_df: DataFrame, window_words: int, store: Store
) -> DataFrame:
    """Return ``passages`` per ``text_id``: word ranges whose windows also occur in a document with a smaller id.

    ``texts`` must have ``text_id``, ``doc`` (a document key into ``docs_df``) and that document's ``anchors``.
    """
    anchors_df = texts.select("text_id", "doc.rank", F.explode("anchors").alias("hash"))
    candidates_df = (
        _filter_shared_hashes(anchors_df)
        .groupBy("text_id")
        .agg(F.collect_set("hash").alias("anchors"))
    )
    candidates_df = with_texts(
        candidates_df.join(texts.select("text_id", "doc"), "text_id"), docs_df
    )
    kernel = partial(_windows_for_anchors, window_words)
    candidate_windows = batches.apply_text_udf(
        kernel, "array<struct<hash: bigint, start: int>>", "text", "anchors", bulky=True
    )
    windows_df = store(
        candidates_df.select("text_id", "doc.rank", candidate_windows.alias("found"))
    )
    duplicates_df = _filter_shared_hashes(
        windows_df.select("text_id", "rank", F.inline("found"))
    ).filter(F.col("rank") > F.col("first"))
    starts_df = duplicates_df.groupBy("text_id").agg(
        F.sort_array(F.collect_list("start")).alias("starts")
    )
    return starts_df.select(
        "text_id",
        bind_once(F.col("starts"), partial(_merge_windows, window_words)).alias(
            "passages"
        ),
    )


def _merge_windows(window_words: int, starts: Column) -> Column:
    """Merge overlapping or adjacent windows into passages."""

    def find_boundary_windows(direction: int) -> Column:
        def is_boundary(start: Column, index: Column) -> Column:
            return ~(
                F.abs(F.get(starts, index + direction) - start) <= window_words
            ).eqNullSafe(True)

        return F.filter(starts, is_boundary)

    def build_passage(first_start: Column, last_start: Column) -> Column:
        return F.struct(
            first_start.alias("first_word"),
            (last_start + window_words).alias("end_word"),
        )

    return F.zip_with(
        find_boundary_windows(-1), find_boundary_windows(1), build_passage
    )


def _filter_shared_hashes(hashes_df: DataFrame) -> DataFrame:
    """Keep rows whose ``hash`` occurs in multiple documents, and add the lowest of their ranks as ``first``."""
    rank_bounds_df = aggregate_by_key(
        hashes_df, "hash", first=F.min("rank"), last=F.max("rank")
    )
    return hashes_df.join(
        rank_bounds_df.filter(F.col("first") < F.col("last"))
        .drop("last")
        .hint("shuffle_hash"),
        "hash",
    )


def _anchored_windows(words: Words, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and anchor of each window, using a sliding minimum whose span doubles at each step."""
    ngram_size = max(1, window_words * 2 // 5)
    ngrams_per_window = window_words - ngram_size + 1
    min_hashes = rolling_hashes(words.hashes, ngram_size).view(np.int64)
    span = 1
    while step := min(span, ngrams_per_window - span):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    starts = words.run_starts(window_words)
    return starts, min_hashes[starts]


def _windows_for_anchors(
    window_words: int, texts: pa.Array, shared_anchors: pa.Array
) -> pa.Array:
    words = lower_case_words(texts)
    starts, anchors = _anchored_windows(words, window_words)
    starts = starts[
        pc.is_in(anchors, shared_anchors.flatten()).to_numpy(zero_copy_only=False)
    ]
    windows = batches.to_struct_array(
        hash=rolling_hashes(words.hashes, window_words)[starts].view(np.int64),
        start=(starts - words.bounds[words.owners[starts]]).astype(np.int32),
    )
    return batches.to_list_array(windows, np.searchsorted(starts, words.bounds))
