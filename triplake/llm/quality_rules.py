"""Rule-based filters for documents that are too short, repetitive, or tokenize unlike prose in their language.

Tables, markup and random strings split into short tokens or byte fallbacks; menus and spam have low token entropy.
Normal ranges vary by script and language, so each has its own thresholds. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.batches import apply_text_udf, to_struct_array
from triplake.llm.corpus import pack_row, read_table, unpack_row
from triplake.llm.fertility import (
    VocabularyFiles,
    detect_dominant_scripts,
    compute_token_metrics,
)
from triplake.llm.text_stats import BASIC_COUNTS, basic_counts
from triplake.llm.vocabulary import read_vocabulary
from triplake.llm.words import Words

# Entropy grows with length, so it is normalized by that of an equally long sample from this many distinct tokens.
_REFERENCE_TOKEN_COUNT = 128


class QualityThresholds(NamedTuple):
    """Accepted metric ranges for prose. Only characters in words count; an entropy ratio of 1 or more is typical."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy_ratio: float


# Keyed by script, or by "language-script" for languages that the default vocabularies cover well.
DEFAULT_THRESHOLDS = {
    "en-latin": QualityThresholds(1.6, 6.5, 0.05, 0.88),
    "de-latin": QualityThresholds(1.6, 6.0, 0.05, 0.88),
    "es-latin": QualityThresholds(1.5, 6.0, 0.05, 0.87),
    "fr-latin": QualityThresholds(1.5, 6.0, 0.05, 0.87),
    "latin": QualityThresholds(1.2, 6.5, 0.20, 0.86),
    "cyrillic": QualityThresholds(1.2, 5.0, 0.15, 0.84),
    "greek": QualityThresholds(0.8, 3.0, 0.15, 0.70),
    "hebrew": QualityThresholds(0.7, 3.0, 0.20, 0.70),
    "arabic": QualityThresholds(0.7, 3.0, 0.20, 0.70),
    "indic": QualityThresholds(0.3, 3.0, 0.95, 0.50),
    "han": QualityThresholds(0.5, 3.0, 0.60, 0.80),
    "hangul": QualityThresholds(0.5, 3.0, 0.50, 0.75),
    "other": QualityThresholds(0.25, 3.0, 1.00, 0.50),
}


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    max_repeat_percent: int = 30
    bands: Mapping[str, QualityThresholds] = field(
        default_factory=DEFAULT_THRESHOLDS.copy
    )
    vocabularies: Sequence[str] = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
    folder: str | None = None


def evaluate_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``measures``, a struct of text metrics, and ``rejection``, the first failed rule or null.

    Null and empty texts are rejected as ``too_short``; other texts are measured in full. If ``lang`` is missing, null
    or has no thresholds, the script's thresholds apply. If the script has none either, only length and repetition are
    checked. Thresholds are inclusive. All rows, including duplicates, are preserved and evaluated independently.
    Input columns are preserved unless the output columns overwrite them, and empty input produces no rows.
    """
    return unpack_row(
        _apply_quality_rules(docs_df, rules),
        measures=F.col("measures"),
        rejection=F.col("rejection"),
    )


def drop_rejected(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    return unpack_row(
        _apply_quality_rules(docs_df, rules).filter(F.col("rejection").isNull())
    )


def _apply_quality_rules(docs_df: DataFrame, rules: QualityRules) -> DataFrame:
    files = tuple(
        (name, read_vocabulary(name, rules.folder)) for name in rules.vocabularies
    )
    count_fields = ", ".join(f"{name}: bigint" for name in BASIC_COUNTS)
    return_type = f"struct<{count_fields}, script: string, n_tokens: double, n_fallbacks: double, entropy: double>"
    language = (
        F.col("lang") if "lang" in docs_df.columns else F.lit(None).cast("string")
    )
    return (
        pack_row(
            docs_df,
            measures=apply_text_udf(partial(_measure, files), return_type),
            language=language,
        )
        .withColumn("measures", _with_ratios(F.col("measures")))
        .withColumn(
            "band",
            _lookup_thresholds(
                rules.bands, F.col("language"), F.col("measures.script")
            ),
        )
        .withColumn(
            "rejection", _rejection_reason(rules, F.col("measures"), F.col("band"))
        )
    )


def _measure(files: VocabularyFiles, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    return to_struct_array(
        **basic_counts(words),
        script=detect_dominant_scripts(words),
        **compute_token_metrics(words, files),
    )


def _with_ratios(metrics: Column) -> Column:
    num_tokens = metrics["n_tokens"]
    reference_entropy = F.log2(
        num_tokens * _REFERENCE_TOKEN_COUNT / (num_tokens + _REFERENCE_TOKEN_COUNT)
    )
    return (
        metrics.withField(
            "chars_per_token", F.try_divide(metrics["word_chars"], num_tokens)
        )
        .withField("fallback_share", F.try_divide(metrics["n_fallbacks"], num_tokens))
        .withField("entropy_ratio", F.try_divide(metrics["entropy"], reference_entropy))
    )


def _lookup_thresholds(
    thresholds: Mapping[str, QualityThresholds], language: Column, script: Column
) -> Column:
    """Return the thresholds that apply to a row, as an array in ``QualityThresholds`` field order."""
    entries = [
        F.lit(entry)
        for name, limits in thresholds.items()
        for entry in (name, [float(limit) for limit in limits])
    ]
    threshold_map = F.create_map(*entries).cast("map<string, array<double>>")
    return F.coalesce(
        threshold_map[F.concat(language, F.lit("-"), script)], threshold_map[script]
    )


def _rejection_reason(
    rules: QualityRules, metrics: Column, threshold_array: Column
) -> Column:
    thresholds = QualityThresholds(
        *(threshold_array[index] for index in range(len(QualityThresholds._fields)))
    )
    return (
        F.when(metrics["n_words"] < rules.min_words, "too_short")
        .when(
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"],
            "repetitive",
        )
        .when(
            metrics["fallback_share"] > thresholds.max_fallback_share, "byte_fallback"
        )
        .when(
            metrics["chars_per_token"] < thresholds.min_chars_per_token, "short_tokens"
        )
        .when(
            metrics["chars_per_token"] > thresholds.max_chars_per_token, "long_tokens"
        )
        .when(metrics["entropy_ratio"] < thresholds.min_entropy_ratio, "low_entropy")
    )


def quality_verdicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and tokenizer fertility metrics, and whether it passes the default rules."""
    rejection = F.col("rejection")
    fertility_fields = ("script", "chars_per_token", "fallback_share", "entropy_ratio")
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[f"measures.{name}" for name in BASIC_COUNTS],
        (rejection.isNotNull() & rejection.isin("too_short", "repetitive")).alias(
            "base_failed"
        ),
        rejection.isNull().alias("kept"),
        rejection,
        *[f"measures.{name}" for name in fertility_fields],
    )
