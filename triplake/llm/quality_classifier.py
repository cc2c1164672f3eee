"""Score document quality with regularized quadratic discriminant analysis (QDA) over text statistics.

High-quality prose forms a tight cluster in feature space, while low-quality text deviates in many directions. One
Gaussian per class, each with its own covariance, captures this and is fitted in a single aggregation over all
labeled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import batches
from triplake.llm.corpus import read_table
from triplake.llm.relational import aggregate_by_key
from triplake.llm.text_stats import basic_counts, style_counts
from triplake.llm.words import Words
from triplake.scratch import stored_copy

MIN_QUALITY_SCORE = 0.3

# The first feature is the log word count. The rest are sqrt(numerator / denominator) for these pairs of counts.
_RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
)
N_FEATURES = 1 + len(_RATIO_FEATURES)

_VARIANCE_FLOOR = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal. Stores the covariance's inverse Cholesky factor so that scoring needs no linear solve."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to an additive constant that depends only on the dimension."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, to the output of ``with_features``."""
        batches.ship_library(features_df.sparkSession)

        def predict_proba(feature_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in feature_batches:
                features = batch.flatten().to_numpy().reshape(-1, N_FEATURES)
                log_odds = (
                    self.prior_log_odds
                    + self.good.log_density(features)
                    - self.bad.log_density(features)
                )
                yield pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return features_df.withColumn(
            "score", F.arrow_udf(predict_proba, "double")("features")
        )


def with_features(docs_df: DataFrame) -> DataFrame:
    """Add ``features``, an array of finite values computed only from the full ``text``. Null text is treated as empty.

    All rows, including duplicates, and all other columns are preserved. An existing ``features`` column is
    overwritten, and empty input produces no rows.
    """
    return docs_df.withColumn(
        "features", batches.apply_text_udf(_extract_features, "array<double>")
    )


def fit_quality_model(train_df: DataFrame, shrinkage: float = 0.05) -> QualityModel:
    """Fit the model on the ``features`` of all rows whose ``label`` is 0 or 1. Duplicate rows count separately.

    Each class covariance is shrunk toward the overall feature variances by ``shrinkage``, or more for small classes.
    If either label is missing, every text gets the smoothed prior of label 1 as its score (0.5 for empty input).
    """
    moments = _class_moments(train_df.filter(F.col("label").isin(0, 1)))
    counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        standard_normal = Gaussian.of(np.zeros(N_FEATURES), np.eye(N_FEATURES))
        return QualityModel(standard_normal, standard_normal, prior_log_odds)
    _, overall_covariance = _mean_and_covariance(moments.sum(axis=0))
    shrinkage_target = np.diag(np.diag(overall_covariance) + _VARIANCE_FLOOR)

    def fit_class_gaussian(label: int) -> Gaussian:
        mean, covariance = _mean_and_covariance(moments[label])
        weight = max(shrinkage, N_FEATURES / (N_FEATURES + counts[label]))
        return Gaussian.of(mean, (1 - weight) * covariance + weight * shrinkage_target)

    return QualityModel(fit_class_gaussian(0), fit_class_gaussian(1), prior_log_odds)


def _extract_features(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    counts = basic_counts(words) | style_counts(words)
    ratios = [
        np.sqrt(counts[numerator] / np.maximum(counts[denominator], 1))
        for numerator, denominator in _RATIO_FEATURES
    ]
    features = np.column_stack([np.log1p(counts["n_words"]), *ratios])
    return batches.to_list_array(
        features.ravel(), N_FEATURES * np.arange(len(texts) + 1)
    )


def _class_moments(train_df: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, features) per label, giving the count, feature sums and sums of products."""
    rows, columns = np.triu_indices(N_FEATURES + 1)
    sum_exprs = ", ".join(
        f"sum(point[{row}] * point[{column}])" for row, column in zip(rows, columns)
    )
    vectors_df = train_df.select(
        F.col("label").cast("int"), F.array_prepend("features", 1.0).alias("point")
    )
    moments = np.zeros((2, N_FEATURES + 1, N_FEATURES + 1))
    for label, values in (
        vectors_df.groupBy("label").agg(F.expr(f"array({sum_exprs})")).collect()
    ):
        moments[label, rows, columns] = moments[label, columns, rows] = values
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def quality_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with a 20% holdout set, then score every document.

    Multiple labels for a document are resolved by majority vote, with ties going to 1. Documents with a null id are
    never held out.
    """
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    features_df = stored_copy(
        with_features(read_table(spark, data_dir, "documents")).select(
            "doc_id", "features"
        )
    )
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    labels_df = aggregate_by_key(labels_df, "doc_id", label=F.round(F.avg("quality")))
    scored_df = fit_quality_model(features_df.join(labels_df, "doc_id")).score(
        features_df
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
