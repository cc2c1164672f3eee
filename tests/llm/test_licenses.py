"""Test licence detection. The notices here are synthetic test data and grant no rights."""

from __future__ import annotations

import random
import re

from tests.compare import (
    assert_matches_sql,
    get_query_plan,
    collect_records,
    collect_rows,
)
from tests.llm.builders import EDGE_CASE_TEXTS, documents, generate_text
from triplake.expected_sql import expected_sql
from triplake.llm.license_rules import RULES, parse_rules
from triplake.llm.licenses import license_scan_query, scan_licenses


def generate_matching_text(pattern, rng):
    """Generate text that should match ``pattern`` by randomly resolving its alternatives and optional parts."""

    def choose_alternative(match):
        return rng.choice(match[1].split("|") + [""] * len(match[2]))

    text = re.sub(r"\(\?![^)]*\)", "", pattern)
    text = re.sub(
        r"\[([^]]*)\]", lambda match: rng.choice(match[1].replace("-", "")), text
    )
    text = re.sub(r"([\w ])(\?)", choose_alternative, text)
    while "(" in text:
        text = re.sub(r"\(\?:([^()]*)\)(\??)", choose_alternative, text)
    return text


def brute_force_detections(text):
    """Apply every rule without the prefilter and resolve overlaps by comparing all pairs of detections."""
    normalised_text = " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text))
    matches = sorted(
        (
            normalised_text.count(" ", 0, match.start()),
            normalised_text.count(" ", 0, match.end()),
            rule_id,
        )
        for rule_id, rule in enumerate(RULES)
        for match in re.finditer(
            f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalised_text
        )
    )
    outermost = [
        a
        for a in matches
        if not any(b[0] <= a[0] and a[1] <= b[1] and a[:2] != b[:2] for b in matches)
    ]

    def is_selected(match):
        overlapping = [
            other
            for other in outermost
            if other[0] <= match[1] and match[0] <= other[1]
        ]
        return match == max(
            overlapping,
            key=lambda candidate: (RULES[candidate[2]].priority, -candidate[2]),
        )

    return [
        (
            *match,
            RULES[match[2]].label,
            RULES[match[2]].priority,
            not is_selected(match),
        )
        for match in matches
    ]


def test_prefilter_misses_no_rules_and_overlap_resolution_matches_brute_force(spark):
    rng = random.Random(0)
    examples = [
        (rule_id, generate_matching_text(rule.pattern, rng))
        for rule_id, rule in enumerate(RULES)
        for _ in range(5)
    ]
    combined_texts = [
        ", ".join(text for _, text in rng.choices(examples, k=12)) for _ in range(60)
    ]
    rows = collect_records(
        scan_licenses(documents(spark, [text for _, text in examples] + combined_texts))
    )
    assert len(RULES) > 250
    for (rule_id, text), row in zip(examples, rows):
        assert rule_id in [detection["rule"] for detection in row["detections"]], text
    for row in rows:
        assert [
            tuple(detection.values()) for detection in row["detections"]
        ] == brute_force_detections(row["text"])


def test_reports_most_specific_license(spark):
    cases = [
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"], 0.7),
        ("// SPDX-License-Identifier: MIT-0", ["mit-0"], 1.0),
        ("GNU Lesser General\nPublic License, version 2.1", ["lgpl-2.1"], 0.7),
        (
            "MIT License or Apache License. All rights reserved.",
            ["all-rights-reserved", "apache", "mit"],
            0.5,
        ),
        (
            "Submit license plates; émit license; MİT license; the acc by the door",
            [],
            0.0,
        ),
        (generate_text(300_000) + " cc-by", ["cc-by"], 0.5),
        ("cc by nc " * 20_000, ["cc-by-nc"], 0.7),
        *[(text, [], 0.0) for text in EDGE_CASE_TEXTS * 2],
    ]
    texts = [case[0] for case in cases]
    result_df = scan_licenses(
        documents(spark, texts, words=texts, rules=texts, licenses=texts)
    )
    assert collect_rows(result_df.select("words", "licenses", "license_score")) == cases


def test_priority_resolves_overlaps_but_does_not_override_enclosing_match(spark):
    rules = parse_rules(
        "[priority 10]\nwide a a b c\nleft d d e\ntwin d d e\n[priority 20]\ninner b b\nright f e f"
    )
    result_df = scan_licenses(documents(spark, ["a b c", "d e f", "d e, e f"]), rules)
    assert collect_rows(result_df.select("licenses")) == [
        (["wide"],),
        (["right"],),
        (["left", "right"],),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_licenses(documents(spark, []))) == []


def test_corpus_scan_locates_all_base_phrases_without_python_udfs_or_shuffle(
    spark, sample_data
):
    result_df = license_scan_query(spark, sample_data)
    assert not re.search(
        r"^\(\d+\) \w*(Python|Arrow|Exchange)", get_query_plan(result_df), re.MULTILINE
    )
    assert_matches_sql(
        result_df.drop("labels", "score"), expected_sql("license_phrases"), sample_data
    )
    for row in collect_records(result_df.filter("n_base > 0")):
        assert (
            set(row["base_labels"].split(",")) <= set(row["labels"].split(","))
            and 0 < row["score"] <= 1
        )
