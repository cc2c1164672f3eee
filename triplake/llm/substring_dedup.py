"""Remove duplicate paragraphs and passages from documents, keeping only the first occurrence of each.

Paragraphs are matched by MinHash banding, verified by exact Jaccard similarity and clustered into components, of
which the first member is kept. This also finds near-duplicates. Paragraph similarity misses passages embedded in
otherwise different text, so an exact match on shared word windows (``passages``) runs afterwards.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.parsing import with_pushdown_barrier
from triplake.llm import batches, minhash
from triplake.llm.corpus import (
    document_key,
    pack_row,
    read_table,
    text_or_empty,
    unpack_row,
    with_texts,
)
from triplake.llm.passages import compute_anchors, find_repeated_passages
from triplake.llm.similar_sets import find_group_representatives
from triplake.llm.words import Words
from triplake.scratch import Store, stored_copy, temporary_copies

MIN_WORDS = 50
# Unrelated paragraphs share almost no shingles, so short bands suffice and fewer are needed for high recall.
PARAGRAPH_SIMILARITY = minhash.SimilarityConfig(miss_chance=1e-4, max_bands=18)

_EXTENT = "struct<first_word: int, end_word: int, first_byte: int, n_bytes: int>"
_PARAGRAPH = f"struct<extent: {_EXTENT}, {minhash.SKETCH_FIELDS}>"
_TEXT_FEATURES = (
    f"struct<n_words: int, anchors: array<bigint>, paragraphs: array<{_PARAGRAPH}>>"
)
_REMOVAL_RESULT = (
    "struct<text: string, spans: array<struct<start: int, end: int>>, words: bigint>"
)
_REMOVAL_RESULT_ARROW = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "words": pa.int64(),
    }
)


def remove_duplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: minhash.SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_words`` and ``removed_spans``.

    Spans are zero-based code point offsets into the original text.

    A paragraph is a line of at least ``min_words`` words. It is removed if its cluster has an earlier one, ordered by
    ``doc_id`` and then position. Any ``min_words`` consecutive words are removed if they also occur in a document with
    a smaller ID. Matching ignores ASCII case and whitespace type. Shorter duplicates, such as stock phrases, are kept.

    Texts are searched in full, and those without duplicates, including null and empty ones, are returned unchanged.
    Null IDs sort last, and duplicate rows count as one document and get the same result. All rows and columns are
    preserved, except for columns that the results overwrite. Empty input produces empty output.
    """
    packed_docs = _with_removal_results(docs, min_words, similarity)
    removal = F.col("cut")
    text = F.coalesce(removal["text"], "row.text")
    return unpack_row(
        packed_docs,
        text=text,
        removed_words=removal["words"],
        removed_spans=removal["spans"],
    )


def deduplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: minhash.SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Like ``remove_duplicate_passages``, but keep the input columns, update ``n_chars`` and drop emptied documents."""
    packed_docs = _with_removal_results(docs, min_words, similarity).withColumn(
        "rest", with_pushdown_barrier(F.col("cut.text"))
    )
    updates = {"text": F.col("rest"), "n_chars": F.length("rest")}
    return unpack_row(
        packed_docs.filter(~F.col("rest").eqNullSafe("")),
        **{
            name: F.coalesce(value, F.col("row")[name])
            for name, value in updates.items()
            if name in docs.columns
        },
    )


def _with_removal_results(
    docs: DataFrame, min_words: int, similarity: minhash.SimilarityConfig
) -> DataFrame:
    """Return packed rows with the removal result in ``cut``. Only texts with duplicates are sent to the removal UDF."""
    is_duplicate = F.col("doc") != F.col("first_doc")
    n_words = F.col("n_words")
    packed_docs = (
        pack_row(docs, doc=document_key(), content=_content_hash())
        .join(_find_duplicate_ranges(docs, min_words, similarity), "content", "left")
        .withColumn(
            "firsts", F.when(is_duplicate, F.array(F.lit(0))).otherwise(F.col("firsts"))
        )
        .withColumn(
            "ends", F.when(is_duplicate, F.array(n_words)).otherwise(F.col("ends"))
        )
    )
    affected_text = F.when(F.size("firsts") > 0, F.col("row.text"))
    return packed_docs.withColumn(
        "cut",
        batches.apply_text_udf(
            _remove_word_ranges,
            _REMOVAL_RESULT,
            affected_text,
            "firsts",
            "ends",
            bulky=True,
        ),
    )


def _content_hash() -> Column:
    return F.unhex(F.sha2("text", 256))


def _find_duplicate_ranges(
    docs: DataFrame, min_words: int, similarity: minhash.SimilarityConfig
) -> DataFrame:
    """Return the first document and its word ranges to remove for each distinct text with at least ``min_words``."""
    features = batches.apply_text_udf(
        partial(_extract_text_features, min_words, similarity), _TEXT_FEATURES
    )
    doc_features = docs.select(_content_hash(), document_key(), features).toDF(
        "content", "doc", "outline"
    )
    unique_texts = doc_features.groupBy("content").agg(
        F.min("doc").alias("doc"), F.first("outline").alias("outline")
    )
    with temporary_copies(docs.sparkSession) as store:
        texts = unique_texts.select("content", "doc", "outline.*").filter(
            F.col("n_words") >= min_words
        )
        texts = store(texts.withColumn("text_id", F.monotonically_increasing_id()))
        with temporary_copies(docs.sparkSession) as paragraph_store:
            extents = store(
                _find_duplicate_paragraphs(texts, docs, similarity, paragraph_store)
            )
        passages = find_repeated_passages(texts, docs, min_words, store)
        ranges = texts.join(extents, "text_id", "left").join(
            passages, "text_id", "left"
        )
        ranges = ranges.withColumns(
            {name: F.coalesce(name, F.array()) for name in ("extents", "passages")}
        )
        firsts, ends = (
            F.concat(f"extents.{field}", f"passages.{field}")
            for field in ("first_word", "end_word")
        )
        first_doc = F.col("doc").alias("first_doc")
        return stored_copy(
            ranges.select(
                "content",
                first_doc,
                "n_words",
                firsts.alias("firsts"),
                ends.alias("ends"),
            )
        )


def _find_duplicate_paragraphs(
    texts: DataFrame,
    docs: DataFrame,
    similarity: minhash.SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Return, for each ``text_id``, the ``extents`` of paragraphs that are not the first in their cluster."""

    def add_shingles(df: DataFrame) -> DataFrame:
        extent = F.col("place.extent")
        paragraph = (
            text_or_empty()
            .cast("binary")
            .substr(extent["first_byte"] + 1, extent["n_bytes"])
        )
        text_df = with_texts(df.withColumn("doc", F.col("place.doc")), docs)
        text_df = text_df.withColumn("text", paragraph.cast("string"))
        return text_df.withColumn("shingles", minhash.shingles(similarity))

    paragraphs = texts.select("text_id", "doc", F.inline("paragraphs")).withColumn(
        "place", F.struct("doc", "extent")
    )
    clustered = paragraphs.join(
        find_group_representatives(paragraphs, add_shingles, similarity.percent, store),
        "digest",
    )
    duplicates = clustered.filter(F.col("place") != F.col("first"))
    return duplicates.groupBy("text_id").agg(F.collect_list("extent").alias("extents"))


def _extract_text_features(
    min_words: int, similarity: minhash.SimilarityConfig, texts: pa.Array
) -> pa.Array:
    """Extract each text's word count, anchors, and paragraphs with their MinHash sketches in a single pass."""
    words = minhash.lower_case_words(texts)
    long_lines = np.flatnonzero(np.diff(words.line_bounds) >= min_words)
    firsts = words.line_bounds[long_lines]
    ends = words.line_bounds[long_lines + 1]
    text_indices = words.owners[firsts]
    extent = {
        "first_word": firsts - words.bounds[text_indices],
        "end_word": ends - words.bounds[text_indices],
        "first_byte": words.starts[firsts] - words.byte_bounds[text_indices],
        "n_bytes": words.ends[ends - 1] - words.starts[firsts],
    }
    paragraphs = batches.to_struct_array(
        extent=batches.to_struct_array(
            **{name: values.astype(np.int32) for name, values in extent.items()}
        ),
        **minhash.sketch_sets(
            minhash.shingle_sets(words, firsts, ends, similarity.shingle_words),
            similarity,
        ),
    )
    return batches.to_struct_array(
        n_words=np.diff(words.bounds).astype(np.int32),
        anchors=compute_anchors(words, min_words),
        paragraphs=batches.to_list_array(
            paragraphs, np.searchsorted(firsts, words.bounds)
        ),
    )


def _remove_word_ranges(texts: pa.Array, firsts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove ranges of words, which may overlap. The new text is null where nothing is removed."""
    words = Words(texts)
    text_starts = np.repeat(words.bounds[:-1], firsts.value_lengths().fill_null(0))
    start_counts, end_counts = (
        np.bincount(text_starts + offsets.flatten(), minlength=len(words) + 1)
        for offsets in (firsts, ends)
    )
    removal_mask = np.cumsum(start_counts - end_counts) > 0
    results = [{"text": None, "spans": [], "words": 0}] * len(texts)
    for index in np.flatnonzero(np.diff(words.bounds)):
        word_slice, (start, end) = (
            slice(*words.bounds[index : index + 2]),
            words.byte_bounds[index : index + 2],
        )
        text = words.data[start:end].tobytes()
        results[index] = _remove_words_from_text(
            text,
            words.starts[word_slice] - start,
            words.ends[word_slice] - start,
            removal_mask[word_slice],
        )
    return pa.array(results, _REMOVAL_RESULT_ARROW)


def _remove_words_from_text(
    text: bytes, starts: np.ndarray, ends: np.ndarray, removal_mask: np.ndarray
) -> dict:
    """Remove each run of flagged words and the whitespace on one side, keeping the side with more line breaks."""
    kept_parts = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for first, end in np.flatnonzero(
        np.diff(removal_mask, prepend=False, append=False)
    ).reshape(-1, 2):
        start = ends[first - 1] if first else 0
        stop = starts[end] if end < len(starts) else len(text)
        if first and end < len(starts):
            if text.count(b"\n", start, starts[first]) >= text.count(
                b"\n", ends[end - 1], stop
            ):
                start = starts[first]
            else:
                stop = ends[end - 1]
        kept_parts.append(text[byte_offset:start].decode())
        span_start = char_offset + len(kept_parts[-1])
        byte_offset = stop
        char_offset = span_start + len(text[start:stop].decode())
        spans.append({"start": span_start, "end": char_offset})
    return {
        "text": "".join(kept_parts) + text[byte_offset:].decode(),
        "spans": spans,
        "words": int(removal_mask.sum()),
    }


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document without the paragraphs and passages that occur earlier in the corpus."""
    cleaned = remove_duplicate_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_words", "removed_spans")
