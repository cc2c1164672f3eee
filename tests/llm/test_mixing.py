from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_pandas_utc, collect_records, collect_rows
from tests.llm.builders import EDGE_CASE_TEXTS, documents, split_words
from triplake.llm.mixing import MixSettings, plan_mix, source_mix_query
from triplake.llm.relational import with_prefix_sums
from triplake.schemas import DOUBLE, STRING, local_frame, schema_of
from triplake.session import using_settings

MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_weights_df(spark, **weights):
    return local_frame(spark, weights.items(), schema_of(source=STRING, weight=DOUBLE))


def reference_targets(sizes):
    """Cap each source's target at three times its size, redistributing the excess until none exceeds its cap."""
    weights, targets = (
        dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle([1, 2, 3]),
            )
        ),
        {},
    )
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(uncapped.values())
        capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if scale * weight > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in uncapped.items()
            }
        targets |= capped


def test_prefix_sums_carry_across_range_partitions(spark):
    with using_settings(spark, MULTI_PARTITION_CONF):
        prefix_sums = collect_rows(
            with_prefix_sums(
                spark.range(500), [F.desc("id")], total=F.col("id"), rank=F.lit(1)
            )
        )
    descending_ids = range(499, -1, -1)
    assert_same_rows(
        prefix_sums,
        zip(descending_ids, accumulate(descending_ids, initial=0), range(500)),
    )


def test_sources_meet_capped_targets_regardless_of_partitioning(spark, tmp_path):
    rng = random.Random(0)
    sources = (
        ["hot"] * 400
        + ["Z"] * 60
        + ["é"] * 25
        + ["😀"] * 90
        + ["￿"] * 2
        + [None] * 40
        + [""] * 5
    )
    rows = [
        (rng.choice([None, n, 7]), "w " * rng.randint(0, 30), source)
        for n, source in enumerate(sources)
    ]
    rows += [(1, text, "odd") for text in EDGE_CASE_TEXTS * 2] + [
        (2, None, "silent"),
        (3, "w " * 3000, "Z"),
    ]
    doc_ids, texts, sources = zip(*rows)
    docs = documents(
        spark,
        texts,
        doc_id=doc_ids,
        source=sources,
        size=texts,
        key=texts,
        weight=texts,
    )
    docs.write.parquet(f"{tmp_path}/one/documents.parquet")
    docs.repartition(5).write.parquet(f"{tmp_path}/other/documents.parquet")
    mix_rows = collect_records(source_mix_query(spark, f"{tmp_path}/one"))
    with using_settings(spark, MULTI_PARTITION_CONF):
        assert_same_rows(
            source_mix_query(spark, f"{tmp_path}/other"),
            [row.values() for row in mix_rows],
        )

    expected = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    ]
    assert_same_rows(
        [(row["doc_id"], row["size"], row["source"]) for row in mix_rows], expected
    )
    sizes, sampled_words = Counter(), Counter()
    for row in mix_rows:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = reference_targets(sizes)
    for row in mix_rows:
        assert row["source_size"] == sizes[row["source"]] and row[
            "target"
        ] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
    assert (
        sampled_words == pytest.approx(targets, abs=3)
        and sampled_words.total() <= sizes.total()
    )


def test_interleaves_whole_documents_at_target_proportions_in_every_window(spark):
    sources = ["big"] * 600 + ["small"] * 150 + ["unwanted", "unlisted"] * 25
    docs = documents(
        spark, ["w " * 10] * len(sources), source=sources, key=sources, row=sources
    )
    weights_df = make_weights_df(spark, big=1.0, small=3.0, unwanted=0.0, absent=9.0)
    plan = plan_mix(docs, weights_df, MixSettings(budget_share=0.5))
    assert plan.documents(docs).columns == docs.columns
    mixed_pdf = to_pandas_utc(plan.documents(docs, position="at")).sort_values(
        "at", ignore_index=True
    )
    assert list(mixed_pdf["at"]) == list(range(0, 4000, 10))
    assert (
        (mixed_pdf.source == "small").rolling(20).sum().dropna().between(14, 16).all()
    )
    n_copies = mixed_pdf.groupby(["source", "doc_id"]).size()
    assert (
        set(n_copies["big"]) == {1}
        and set(n_copies["small"]) == {2}
        and set(mixed_pdf.key) == {"big", "small"}
    )
    assert not mixed_pdf[mixed_pdf.source == "big"].doc_id.is_monotonic_increasing


def test_null_and_blank_texts_contribute_no_words(spark):
    plan = plan_mix(documents(spark, [None, " "]), make_weights_df(spark, web=1.0))
    assert_same_rows(
        plan.words_taken(), [(0, 0, 0, 0.0, 0, "web"), (1, 0, 0, 0.0, 0, "web")]
    )


def test_empty_input_returns_empty_plan(spark):
    assert (
        collect_rows(
            plan_mix(documents(spark, []), make_weights_df(spark)).words_taken()
        )
        == []
    )
