"""Tests for URL rules, the Bloom filter and the exact join that verifies its matches. All URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_query_plan, collect_rows
from triplake.llm.bloom import MAX_BLOCKS, BloomFilter
from triplake.llm.url_filter import UrlRule, canonical_url, classify_urls
from triplake.schemas import STRING, local_frame, schema_of

RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
]


def make_urls_df(spark, urls):
    return local_frame(spark, [(url,) for url in urls], schema_of(url=STRING))


def make_numbered_urls_df(spark, *range_args):
    return spark.range(*range_args).selectExpr(
        "id", "'https://example.org/' || id AS url"
    )


def test_normalises_urls_to_canonical_form(spark):
    cases = {
        "HTTPS://me:secret@WWW.Example.ORG.:443/a/B/?z=1&utm_source=x&a=2&#top": "example.org/a/B?a=2&z=1",
        "http://example.org:8080/?ref=x": "example.org:8080",
        "http://example.org?refund=1": "example.org?refund=1",
        "http:///path": None,
        "example.org/a": None,
    }
    assert_same_rows(
        make_urls_df(spark, cases).select("url", canonical_url(F.col("url"))),
        cases.items(),
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/" + "a" * 1_000_000
    cases = [
        (
            "https://Shop.EXAMPLE.com/en/1?a=/b",
            "shop.example.com",
            "/en/1",
            "example.com/en/",
            False,
            "block",
        ),
        (
            "https://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            False,
            "allow",
        ),
        (
            "https://badexample.com/en/",
            "badexample.com",
            "/en/",
            "com/",
            False,
            "allow",
        ),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", True, "allow"),
        ("https://example.com#/en/", "example.com", "", None, False, "allow"),
        ("http://www.example.org/x/#y", "www.example.org", "/x/", None, True, "block"),
        (
            "http://example.org/x?to=ftp://example.com/",
            "example.org",
            "/x",
            None,
            False,
            "allow",
        ),
        ("://É.org" + long_path, "É.org", long_path, None, False, "allow"),
        *[(url, "", "", None, False, "allow") for url in (None, "", "example.org/x")],
    ] * 2
    blocklist_df = make_urls_df(
        spark,
        [
            "https://example.org/x",
            "http://example.org/x/",
            "http://example.com/EN",
            None,
            "",
        ],
    )
    conflicting_columns = dict.fromkeys(
        ["canonical", "possible_hit", "bloom_block", "host"], F.lit("mine")
    )
    classified_df = classify_urls(
        make_urls_df(spark, [case[0] for case in cases]).withColumns(
            conflicting_columns
        ),
        blocklist_df,
        RULES,
    )
    assert_same_rows(
        classified_df,
        [(url, "mine", "mine", "mine", *expected) for url, *expected in cases],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probed_df = BloomFilter.of(make_numbered_urls_df(spark, 20_000), "url").probe(
        make_numbered_urls_df(spark, 120_000), "url"
    )
    true_positives, false_positives = (
        probed_df.filter("possible_hit")
        .selectExpr("count_if(id < 20000)", "count_if(id >= 20000)")
        .first()
    )
    assert true_positives == 20_000 and 0 < false_positives < 200


@pytest.mark.parametrize("max_blocks", [1, MAX_BLOCKS])
def test_exact_join_removes_false_positives_even_with_saturated_filter(
    spark, max_blocks
):
    classified_df = classify_urls(
        make_numbered_urls_df(spark, 9000),
        make_numbered_urls_df(spark, 0, 9000, 3),
        max_blocks=max_blocks,
    )
    assert "ShuffledHashJoin" in get_query_plan(classified_df)
    assert_same_rows(
        classified_df.select("id", "verdict"),
        [(n, "allow" if n % 3 else "block") for n in range(9000)],
    )


def test_handles_empty_blocklist_and_empty_input(spark):
    urls_df = make_numbered_urls_df(spark, 1)
    empty_df = make_urls_df(spark, [])
    assert collect_rows(classify_urls(urls_df, empty_df).select("verdict")) == [
        ("allow",)
    ]
    assert collect_rows(classify_urls(empty_df, urls_df, RULES)) == []
