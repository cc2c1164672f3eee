"""End-to-end tests for the corpus pipeline stages."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.compare import collect_records, collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    split_words,
)
from triplake.scratch import stored_copy

PASSAGE = generate_text(60, "passage")


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = [generate_text(100, seed) for seed in range(30)]
    # Synthetic defects: an exact duplicate, a near-duplicate, repeated words, a shared passage, and that passage alone.
    repetitive_text = " ".join(
        word for word in generate_text(12, "stutter").split() for _ in range(7)
    )
    dirty_texts = [
        clean_texts[0],
        replace_words(clean_texts[1], [50]),
        repetitive_text,
        f"{generate_text(70, 'a')} {PASSAGE}",
    ]
    dirty_texts += [f"{PASSAGE} {generate_text(70, 'b')}", PASSAGE]
    texts = [*clean_texts, *dirty_texts, *EDGE_CASE_TEXTS]
    sources = ["hot"] * 20 + [None] * 10 + ["rare"] * (len(texts) - 30)
    docs = documents(
        spark, texts, source=sources, lang=[None] * len(texts), row=sources, cut=sources
    )
    docs = docs.union(docs.filter("doc_id = 3")).coalesce(2)
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes, name
        docs = stored_copy(stage(spark, docs, ""))
        stage_outputs.append(collect_records(docs))
    filtered, doc_deduped, passage_deduped, mixed, tokenised = stage_outputs

    def get_sorted_ids(rows):
        return sorted(row["doc_id"] for row in rows)

    assert get_sorted_ids(filtered) == sorted([*range(32), 3, 33, 34, 35])
    assert get_sorted_ids(doc_deduped) == [*range(30), 33, 34, 35]
    expected_texts = dict(enumerate(clean_texts)) | {
        33: dirty_texts[3],
        34: generate_text(70, "b"),
    }
    assert sorted((row["doc_id"], row["text"]) for row in passage_deduped) == list(
        expected_texts.items()
    )
    assert all(row["n_chars"] == len(row["text"]) for row in passage_deduped)
    word_counts = Counter()
    for row in mixed:
        assert row in passage_deduped
        word_counts[row["source"]] += len(split_words(row["text"]))
    target_counts = {"hot": 650, "rare": 600, None: 1950}
    assert all(
        abs(word_counts[source] - target) <= 130
        for source, target in target_counts.items()
    )
    assert get_sorted_ids(tokenised) == get_sorted_ids(mixed) and all(
        row["round_trip"] and row["n_tokens"] for row in tokenised
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_rows(corpus_pipeline.run_pipeline(spark, str(tmp_path))) == []
