"""Tests for paragraph and passage deduplication against a brute-force reference."""

from __future__ import annotations

import pytest

from tests.compare import collect_records, collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    brute_force_components,
    generate_text,
    make_shingles,
    split_words,
)
from triplake.llm.corpus import read_table
from triplake.llm.substring_dedup import (
    MIN_WORDS,
    remove_duplicate_passages,
    repeated_passages_query,
)

PASSAGE = generate_text(MIN_WORDS, "passage")
PARAGRAPH = generate_text(98, "paragraph")
PHRASE = generate_text(MIN_WORDS - 1, "phrase")
UNIQUE_TEXTS = [f"own{seed} {generate_text(70, seed)} own{seed}" for seed in range(20)]
HUGE_TEXT = generate_text(350_000, "huge")

# Maps doc_id to (input text, expected text). An expected text of None means the input is unchanged.
CASES = {
    1: (
        f"{UNIQUE_TEXTS[0]} {PASSAGE} {UNIQUE_TEXTS[1]}\n{PARAGRAPH}\n{UNIQUE_TEXTS[2]} {PHRASE}",
        None,
    ),
    2: (
        f"é茶 {UNIQUE_TEXTS[3]} {PASSAGE} {UNIQUE_TEXTS[4]}",
        f"é茶 {UNIQUE_TEXTS[3]} {UNIQUE_TEXTS[4]}",
    ),
    3: (
        f"{UNIQUE_TEXTS[5]} {PASSAGE.upper().replace(' ', chr(10), 3)}\n\n{UNIQUE_TEXTS[6]}",
        f"{UNIQUE_TEXTS[5]}\n\n{UNIQUE_TEXTS[6]}",
    ),
    4: (
        f"{UNIQUE_TEXTS[7]}\n{replace_words(PARAGRAPH, [49])}\n{UNIQUE_TEXTS[8]}",
        f"{UNIQUE_TEXTS[7]}\n{UNIQUE_TEXTS[8]}",
    ),
    5: (f"{UNIQUE_TEXTS[9]}\n{replace_words(PARAGRAPH, [20, 45, 70], 'y')}", None),
    6: (f"{PHRASE} {UNIQUE_TEXTS[10]}", None),
    7: (
        f"{UNIQUE_TEXTS[11]}\nshort line\n{UNIQUE_TEXTS[11]}\nshort line",
        f"{UNIQUE_TEXTS[11]}\nshort line\nshort line",
    ),
    8: (f" {PASSAGE}\n", ""),
    9: (f"{HUGE_TEXT} {PASSAGE}", HUGE_TEXT),
    10: (UNIQUE_TEXTS[12], None),
    11: (UNIQUE_TEXTS[12], ""),
    None: (f"{PASSAGE} {UNIQUE_TEXTS[13]}", UNIQUE_TEXTS[13]),
    **{100 + index: (text, None) for index, text in enumerate(EDGE_CASE_TEXTS * 2)},
}


def remove_spans(text, spans):
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text


@pytest.fixture(scope="module")
def cleaned(spark):
    ids = [*reversed(CASES), 10, 2]
    conflicting_columns = dict.fromkeys(
        ["doc", "cut", "content", "n_words", "removed_words"], ["mine"] * len(ids)
    )
    return collect_records(
        remove_duplicate_passages(
            documents(
                spark,
                [CASES[doc_id][0] for doc_id in ids],
                doc_id=ids,
                **conflicting_columns,
            )
        )
    )


@pytest.mark.parametrize("doc_id", CASES)
def test_keeps_only_first_occurrence_of_duplicate_passage(cleaned, doc_id):
    text, expected_text = CASES[doc_id]
    rows = [row for row in cleaned if row["doc_id"] == doc_id]
    assert len(rows) == 1 + (doc_id in (10, 2))
    for row in rows:
        assert (
            row["text"]
            == (text if expected_text is None else expected_text)
            == remove_spans(text, row["removed_spans"])
        )
        assert row["removed_words"] == len(split_words(text)) - len(
            split_words(row["text"])
        )
        assert row["doc"] == row["cut"] == row["content"] == row["n_words"] == "mine"


def reference_dedup_words(texts):
    """Return each text's remaining words after brute-force deduplication of all paragraphs and sliding windows.

    The texts must be sorted by document ID.
    """
    removed_positions = set()
    paragraphs = []
    first_seen = {}
    for doc_index, text in enumerate(texts):
        words, start = split_words(text, lower=True), 0
        for line in text.split("\n"):
            positions = range(start, start := start + len(split_words(line)))
            if len(positions) >= MIN_WORDS:
                paragraphs.append(
                    (
                        make_shingles(words[positions.start : positions.stop], 5),
                        doc_index,
                        positions,
                    )
                )
        for start in range(len(words) - MIN_WORDS + 1):
            if (
                first_seen.setdefault(
                    " ".join(words[start : start + MIN_WORDS]), doc_index
                )
                < doc_index
            ):
                removed_positions.update(
                    (doc_index, position)
                    for position in range(start, start + MIN_WORDS)
                )
    component_roots = brute_force_components(
        [shingles for shingles, _, _ in paragraphs]
    )
    for paragraph_index, (root_index, (_, doc_index, positions)) in enumerate(
        zip(component_roots, paragraphs)
    ):
        if root_index < paragraph_index:
            removed_positions.update((doc_index, position) for position in positions)
    return [
        [
            word
            for position, word in enumerate(split_words(text))
            if (doc_index, position) not in removed_positions
        ]
        for doc_index, text in enumerate(texts)
    ]


def test_corpus_deduplication_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        text
        for _, text in sorted(
            collect_rows(
                read_table(spark, data_dir, "documents").select("doc_id", "text")
            )
        )
    ]
    result = sorted(
        collect_records(repeated_passages_query(spark, data_dir)),
        key=lambda row: row["doc_id"],
    )
    assert any(row["removed_words"] for row in result)
    assert [split_words(row["text"]) for row in result] == reference_dedup_words(texts)
    assert [row["text"] for row in result] == [
        remove_spans(text, row["removed_spans"]) for text, row in zip(texts, result)
    ]


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_input_without_long_texts_is_unchanged(spark, texts):
    assert {
        text
        for (text,) in collect_rows(
            remove_duplicate_passages(documents(spark, texts)).select("text")
        )
    } == set(texts)
