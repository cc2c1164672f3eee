"""Tests for the quality rules and the quality classifier. All sample texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_pandas_utc,
    get_query_plan,
    collect_records,
    collect_rows,
)
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_text_array,
    split_words,
)
from triplake.expected_sql import expected_sql
from triplake.llm.corpus import read_table
from triplake.llm.quality_classifier import (
    N_FEATURES,
    fit_quality_model,
    quality_scores_query,
    with_features,
)
from triplake.llm.quality_rules import (
    QualityThresholds,
    QualityRules,
    drop_rejected,
    evaluate_quality,
    quality_verdicts_query,
)
from triplake.llm.text_stats import BASIC_COUNTS, basic_counts
from triplake.llm.vocabulary import read_vocabulary
from triplake.llm.words import Words

ENGLISH = (
    "The town lies on the bank of a wide river, and for centuries its people have lived from trading grain and "
    "timber. Every spring the water rises, so the oldest houses stand on a hill above the harbour."
)
RUSSIAN = (
    "Город стоит на берегу широкой реки, и его жители веками торговали зерном и лесом. Каждую весну вода "
    "поднимается, поэтому самые старые дома стоят на холме над гаванью."
)


def counts_word_by_word(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a a a ", "A", "é#", "\n", "\r", "\x1c "]), max_size=20
        ),
        min_size=1,
    )
)
def test_basic_counts_match_brute_force(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    counts = basic_counts(Words(make_text_array(texts)))
    assert list(zip(*(counts[name].tolist() for name in BASIC_COUNTS))) == list(
        map(counts_word_by_word, texts)
    )


def test_fertility_metrics_match_full_text_tokenisation(spark):
    vocab_name = "piece_bpe_32k.model"
    texts = [ENGLISH, RUSSIAN, "ᚠᚢᚦ runes 🦉"]
    tokeniser = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(vocab_name)
    )
    for row in collect_records(
        evaluate_quality(
            documents(spark, texts).coalesce(1), QualityRules(vocabularies=[vocab_name])
        )
    ):
        token_ids, measures = tokeniser.encode(row["text"]), row["measures"]
        entropy = -sum(
            count / len(token_ids) * math.log2(count / len(token_ids))
            for count in Counter(token_ids).values()
        )
        assert measures["chars_per_token"] == pytest.approx(
            len(row["text"].replace(" ", "")) / len(token_ids)
        )
        assert measures["fallback_share"] == pytest.approx(
            sum(map(tokeniser.is_byte, token_ids)) / len(token_ids)
        )
        assert measures["entropy"] == pytest.approx(entropy)


def test_rejects_low_quality_text_with_expected_reason_and_keeps_prose(spark):
    rng = random.Random(0)
    keywords = ["international", "responsibility", "particularly", "administration"]
    cases = [
        (ENGLISH, "en", None),
        (ENGLISH, None, None),
        (RUSSIAN, "en", None),
        (generate_text(350_000), "xx", None),
        *[(text, None, "too_short") for text in EDGE_CASE_TEXTS],
        (f"{ENGLISH} {ENGLISH}", "en", "repetitive"),
        (
            " ".join(word + "\U00013000" for word in ENGLISH.split()),
            "en",
            "byte_fallback",
        ),
        (
            " ".join(f"a{rng.getrandbits(64):x}" for _ in range(40)),
            "en",
            "short_tokens",
        ),
        (" ".join(rng.choices(keywords, k=20)), "en", "long_tokens"),
        (ENGLISH.replace(" ", " | "), "en", "low_entropy"),
    ]
    texts, languages, reasons = zip(*cases)
    docs = documents(
        spark, texts, lang=languages, band=texts, rejection=languages
    ).coalesce(2)
    assert collect_rows(evaluate_quality(docs).select("band", "rejection")) == list(
        zip(texts, reasons)
    )
    accepted_df = drop_rejected(docs)
    assert (
        collect_rows(accepted_df) == collect_rows(docs)[:4]
        and get_query_plan(accepted_df).count(") ArrowEvalPython") == 1
    )


def test_language_thresholds_override_script_thresholds(spark):
    rules = QualityRules(
        bands={
            "latin": QualityThresholds(0, 9, 1, 0),
            "de-latin": QualityThresholds(8, 9, 1, 0),
        }
    )
    docs = documents(
        spark, [ENGLISH, ENGLISH, RUSSIAN], lang=["de", "en", "de"]
    ).coalesce(1)
    assert collect_rows(evaluate_quality(docs, rules).select("rejection")) == [
        ("short_tokens",),
        (None,),
        (None,),
    ]
    assert drop_rejected(docs.select("text"), rules).count() == 3


def test_rules_keep_high_quality_and_reject_most_low_quality_documents(
    spark, sample_data
):
    verdicts = quality_verdicts_query(spark, sample_data)
    counts = verdicts.select("doc_id", *BASIC_COUNTS, "base_failed")
    assert_matches_sql(counts, expected_sql("basic_text_counts"), sample_data)
    labelled = to_pandas_utc(
        verdicts.join(read_table(spark, sample_data, "labels"), "doc_id")
    )
    pass_rates = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert (
        pass_rates[1] >= 0.99
        and pass_rates[0] <= 0.2
        and not labelled[labelled.base_failed].kept.any()
    )


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng, shrinkage = np.random.default_rng(0), 0.2
    samples_by_class = [
        rng.normal(0.2, 1.2, (150, N_FEATURES)),
        rng.normal(0, 1, (250, N_FEATURES)),
    ]
    all_samples = np.concatenate(samples_by_class)

    def compute_weighted_density(class_samples):
        covariance = (1 - shrinkage) * np.cov(
            class_samples.T, bias=True
        ) + shrinkage * np.diag(all_samples.var(axis=0))
        offsets = all_samples - class_samples.mean(axis=0)
        squared_distances = (offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1)
        return (
            (len(class_samples) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    rows = [
        (features, label)
        for label, class_samples in enumerate(samples_by_class)
        for features in class_samples.tolist()
    ]
    examples = spark.createDataFrame(
        [*rows, (rows[0][0], None), (rows[0][0], 7)],
        "features array<double>, label int",
    )
    negative_density, positive_density = map(compute_weighted_density, samples_by_class)
    scores = to_pandas_utc(fit_quality_model(examples, shrinkage).score(examples)).score
    assert scores[:-2].to_numpy() == pytest.approx(
        positive_density / (positive_density + negative_density), abs=1e-5
    )


@pytest.mark.parametrize(
    ("label", "score"),
    [("NULL", 0.5), ("if(doc_id < 2, 1, NULL)", 0.75), ("doc_id % 2", None)],
)
def test_scores_edge_case_texts_with_few_or_no_labels(spark, label, score):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1000) * 400]
    docs = with_features(
        documents(spark, texts, features=texts, score=texts).coalesce(1)
    )
    scores = to_pandas_utc(
        fit_quality_model(docs.withColumn("label", F.expr(label))).score(docs)
    ).score
    assert len(scores) == len(texts) and scores.between(0, 1).all()
    assert score is None or scores.to_numpy() == pytest.approx(score)


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, sample_data, tmp_path
):
    scores = quality_scores_query(spark, sample_data)
    labels = read_table(spark, sample_data, "labels")
    held_out = to_pandas_utc(scores.join(labels, "doc_id").where("held_out"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9

    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels.union(labels).withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, sample_data, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(quality_scores_query(spark, str(tmp_path)), scores)


def test_empty_input_returns_empty_output(spark):
    docs = with_features(documents(spark, [])).withColumn("label", F.lit(1))
    assert (
        collect_rows(evaluate_quality(docs))
        == collect_rows(fit_quality_model(docs).score(docs))
        == []
    )
