"""Detect licences in text with ordered signature rules, using only built-in Spark functions and no shuffle.

Each text is split into words, and a keyword prefilter selects the few rules that could match, so most texts are
never tested against a rule's regex. When detections overlap, those nested inside another are suppressed first,
followed by those with lower priority.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.corpus import (
    ascii_lower,
    pack_row,
    read_table,
    text_or_empty,
    unpack_row,
)
from triplake.llm.license_rules import BASE_RULES, RULES, LicenseRule
from triplake.llm.relational import bind_once

# Every ASCII character except digits and lowercase letters is a word separator.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TYPE = "struct<number: int, label: string, pattern: string, priority: int>"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Scan the ``text`` column and add ``n_words``, ``detections``, ``licenses`` and ``license_score``.

    Each detection has a zero-based ``first_word`` and ``last_word``, its ``rule`` index, that rule's ``label`` and
    ``priority``, and a ``suppressed`` flag; priority ties go to the earlier rule. ``licenses`` holds the sorted labels
    of unsuppressed detections, and the score is their highest priority divided by 100. Text is scanned in full; null
    or empty text has no words, no detections and a score of 0. All rows, including duplicates, and all columns not
    overwritten by the results are preserved. Empty input produces empty output.
    """
    text, words = F.col("text"), F.col("words")
    scanned = (
        pack_row(docs, text=text_or_empty())
        .withColumn("words", F.array_remove(F.split(F.lower(text), _SEPARATORS), ""))
        .withColumns(
            {
                "n_words": F.size(words).cast("long"),
                "rules": _prefilter_rules(words, rules),
            }
        )
        .withColumn(
            "detections",
            bind_once(_detect_licenses(text, F.col("rules")), _suppress_detections),
        )
        .withColumn(
            "standing",
            F.filter("detections", lambda detection: ~detection["suppressed"]),
        )
    )
    return unpack_row(
        scanned,
        n_words=F.col("n_words"),
        detections=F.col("detections"),
        licenses=F.sort_array(F.array_distinct("standing.label")),
        license_score=F.zeroifnull(F.array_max("standing.priority")) / 100,
    )


def _prefilter_rules(words: Column, rules: Sequence[LicenseRule]) -> Column:
    rules_by_keyword = defaultdict(list)
    for index, rule in enumerate(rules):
        whole_word_pattern = f"(?<![^ ])(?:{rule.pattern})(?![^ ])"
        for keyword in rule.keywords:
            rules_by_keyword[keyword].append(
                {**rule._asdict(), "number": index, "pattern": whole_word_pattern}
            )
    rule_lookup = F.from_json(
        F.lit(json.dumps(rules_by_keyword)), f"map<string, array<{_RULE_TYPE}>>"
    )
    keywords = F.array_intersect(words, F.map_keys(rule_lookup))
    return F.array_distinct(
        F.flatten(F.transform(keywords, lambda keyword: rule_lookup[keyword]))
    )


def _detect_licenses(text: Column, rules: Column) -> Column:
    """Return all matches of ``rules``, ordered by start position."""

    def find_matches(normalised_text: Column) -> Column:
        matched_rules = F.filter(
            rules, lambda rule: F.regexp_like(normalised_text, rule["pattern"])
        )
        return F.sort_array(
            F.flatten(
                F.transform(
                    matched_rules,
                    lambda rule: _find_rule_matches(normalised_text, rule),
                )
            )
        )

    normalised = F.trim(F.regexp_replace(ascii_lower(text), _SEPARATORS, " "))
    return bind_once(F.when(F.size(rules) > 0, normalised), find_matches)


def _find_rule_matches(normalised_text: Column, rule: Column) -> Column:
    """Find each match's word span by wrapping it in angle brackets, which never occur in normalised text."""

    def find_positions(words: Column, bracket: str) -> Column:
        return F.array_compact(
            F.transform(
                words, lambda word, index: F.when(word.contains(bracket), index)
            )
        )

    def build_detection(first: Column, last: Column) -> Column:
        rule_fields = [
            rule["number"].alias("rule"),
            rule["label"].alias("label"),
            rule["priority"].alias("priority"),
        ]
        return F.struct(
            first.alias("first_word"), last.alias("last_word"), *rule_fields
        )

    marked_words = F.split(
        F.regexp_replace(normalised_text, rule["pattern"], F.lit("<$0>")), " "
    )
    return bind_once(
        marked_words,
        lambda words: F.zip_with(
            find_positions(words, "<"), find_positions(words, ">"), build_detection
        ),
    )


def _suppress_detections(detections: Column) -> Column:
    def span_length(detection: Column) -> Column:
        return detection["last_word"] - detection["first_word"] + 1

    def strictly_contains(other: Column, detection: Column) -> Column:
        covers = (other["first_word"] <= detection["first_word"]) & (
            other["last_word"] >= detection["last_word"]
        )
        return covers & (span_length(other) > span_length(detection))

    def takes_precedence(other: Column, detection: Column) -> Column:
        overlaps = (other["first_word"] <= detection["last_word"]) & (
            other["last_word"] >= detection["first_word"]
        )
        has_priority = F.array(other["priority"], -other["rule"]) > F.array(
            detection["priority"], -detection["rule"]
        )
        return detection["suppressed"] | (
            overlaps & has_priority & ~other["suppressed"]
        )

    def mark_suppressed(
        candidates: Column,
        radius: Column,
        suppresses: Callable[[Column, Column], Column],
    ) -> Column:
        def mark_detection(detection: Column, index: Column) -> Column:
            neighbours = F.slice(
                candidates, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            return detection.withField(
                "suppressed",
                F.exists(neighbours, lambda other: suppresses(other, detection)),
            )

        return F.transform(candidates, mark_detection)

    def resolve_overlaps(radius: Column) -> Column:
        return bind_once(
            mark_suppressed(detections, radius, strictly_contains),
            lambda marked: mark_suppressed(marked, radius, takes_precedence),
        )

    # Each rule starts at most one match per word, which bounds the index distance between overlapping detections.
    max_distance = F.array_max(F.transform(detections, span_length)) * F.size(
        F.array_distinct(detections["rule"])
    )
    return bind_once(max_distance, resolve_overlaps)


def license_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and the positions of its base rule matches, including suppressed ones."""
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"] < len(BASE_RULES)
    )
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", base_detections
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").cast("long").alias("first_word"),
        F.array_max("base.first_word").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(F.array_union("base.label", "licenses")), ",").alias(
            "labels"
        ),
        F.col("license_score").alias("score"),
    )
