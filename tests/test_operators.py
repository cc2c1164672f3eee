"""Test the relational operators against brute-force results, using synthetic data skewed towards one hot key."""

from __future__ import annotations

import math
import random
from collections import Counter
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import (
    assert_same_rows,
    get_query_plan,
    collect_records,
    collect_rows,
)
from triplake.operators.dedupe import (
    deduplicate_by_key,
    collapse_hot_rows,
    latest_per_key,
)
from triplake.operators.frames import (
    broadcast_if_small,
    collect_bounded,
    join_null_safe,
)
from triplake.operators.ordered import scan_in_blocks, scan_in_order
from triplake.operators.ranks import (
    exact_percentile,
    interpolated_percentile,
    with_cumulative_counts,
)
from triplake.operators.sampling import stratified_sample
from triplake.schemas import DOUBLE, LONG, schema_of
from triplake.session import using_settings

SCHEMA = schema_of(key=LONG, place=LONG, value=DOUBLE)


def table(spark, rows):
    return make_df(
        spark, [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )


def make_skewed_rows(other_keys):
    rng = random.Random(5)
    values = [0.0, -3.5, 1e300, 5e-324, 10.0, 10.000001, 10.000002]
    return [
        (
            rng.choice([7, rng.choice(other_keys)]),
            position,
            rng.choice([*values, rng.uniform(-50, 50)]),
        )
        for position in rng.sample([*range(-200, 200), *range(2**62, 2**62 + 200)], 500)
    ]


def test_deduplicate_by_key_keeps_one_intact_row_and_drops_null_keys(spark):
    rows = [(1, None, 1.0), (1, 2, None), (None, 3, 3.0)]
    assert collect_rows(deduplicate_by_key(table(spark, rows), ["key"])) in (
        [rows[0]],
        [rows[1]],
    )


def test_latest_per_key_treats_null_as_oldest(spark):
    rows = [(1, None, 9.0), (1, 2, None), (1, 1, 5.0), (2, None, 1.0)]
    assert_same_rows(
        latest_per_key(table(spark, rows), ["key"], ["place"]), [rows[1], rows[3]]
    )


def test_collapses_only_hot_rows_and_preserves_total_count(spark):
    df = spark.range(100_004).selectExpr("if(id < 4, id DIV 2, NULL) AS key")
    assert_same_rows(
        collapse_hot_rows(df), [(0, 1), (0, 1), (1, 1), (1, 1), (None, 100_000)]
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "ids", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 ids"):
        collect_bounded(spark.range(4), "ids", limit=3)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_lookup_is_broadcast_only_within_row_limit(spark, max_rows, is_broadcast):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert ("Broadcast" in get_query_plan(joined)) == is_broadcast
        assert joined.count() == 10


@pytest.mark.parametrize("block_length", [1, 7, 1000])
def test_scan_in_blocks_matches_full_scan_per_key(spark, block_length):
    rng = random.Random(4)
    positions = rng.sample(range(-99, 99), 80)
    rows = [
        (rng.choice([1, 1, None]), position, rng.choice([None, rng.random()]))
        for position in positions
    ]

    def compute_expected_row(key, position, value):
        group = [
            (other_pos, other_value)
            for other_key, other_pos, other_value in rows
            if other_key == key and other_value
        ]
        before, after = (
            [v for pos, v in group if direction * (pos - position) > 0]
            for direction in (-1, 1)
        )
        return key, position, value, sum(before, 0.0), min(after, default=None)

    df = table(spark, rows).selectExpr("*", "value AS copy")
    result = scan_in_blocks(
        df, ["key"], "place", block_length, sums_before=["value"], minima_after=["copy"]
    )
    assert_same_rows(result.drop("copy"), [compute_expected_row(*row) for row in rows])


def test_scan_in_blocks_excludes_ties_across_many_blocks(spark):
    df = spark.range(6000).selectExpr(
        "1 AS key", "id DIV 2 * 50 AS place", "1 AS one", "id DIV 2 AS step"
    )
    result = scan_in_blocks(
        df, ["key"], "place", 10, sums_before=["one"], minima_after=["step"]
    )
    expected = [
        (1, step * 50, 1, step, 2 * step, step + 1 if step < 2999 else None)
        for step in range(3000)
    ]
    assert_same_rows(result, 2 * expected)


def test_null_keys_match_in_a_null_safe_join(spark):
    df = table(spark, [(None, 1, 1.0), (2, 2, 2.0)])
    assert_same_rows(join_null_safe(df.drop("value"), df.drop("place"), ["key"]), df)


@pytest.mark.parametrize("rows_per_slice", [None, 20, 1])
def test_scan_in_order_is_independent_of_slice_size(spark, rows_per_slice):
    rows = make_skewed_rows(range(40))
    result = scan_in_order(
        table(spark, rows),
        "key",
        "place",
        {"before": F.lit(1)},
        {"least": F.col("value")},
        rows_per_slice,
    )
    expected = [
        (
            *row,
            sum(key == row[0] and position < row[1] for key, position, _ in rows),
            min(
                (
                    value
                    for key, position, value in rows
                    if key == row[0] and position > row[1]
                ),
                default=None,
            ),
        )
        for row in rows
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("percent", [1, 50, 90, 100])
def test_percentiles_from_histograms_are_exact(spark, percent):
    rows = make_skewed_rows([None, *range(60)])
    groups = {
        group: sorted(value for key, _, value in rows if key == group)
        for group, _, _ in rows
    }
    histogram = table(spark, rows).groupBy("key", "value").count()

    nearest_rank = {
        (key, group[math.ceil(len(group) * percent / 100) - 1], len(group))
        for key, group in groups.items()
    }
    assert (
        set(collect_rows(exact_percentile(histogram, ["key"], "value", percent)))
        == nearest_rank
    )

    cumulative = with_cumulative_counts(histogram, ["key"], "value")
    interpolated = [
        (key, float(np.percentile(group, percent))) for key, group in groups.items()
    ]
    assert_same_rows(
        cumulative.groupBy("key").agg(interpolated_percentile("value", percent)),
        interpolated,
    )


def test_exact_percentile_splits_high_cardinality_buckets_to_fit_sort_limit(spark):
    groups = {
        None: [10.0, 10.001, *(10.0005 + step * 1e-13 for step in range(200))],
        1: [step * 5e-324 for step in range(1, 40)],
        2: [1.7e308 + step * 1e300 for step in range(40)],
        3: [1.0, 2.0, 3.0],
    }
    histogram = table(
        spark, [(key, 0, v) for key, group in groups.items() for v in group * 2]
    ).groupBy("key", "value")
    medians = exact_percentile(histogram.count(), ["key"], "value", 50, max_sorted=5)
    assert set(collect_rows(medians)) == {
        (key, median_low(group), 2 * len(group)) for key, group in groups.items()
    }


def test_sample_has_exact_size_and_weight_per_stratum(spark):
    rows = make_skewed_rows([None, *range(30)]) + [(7, 1, None)] * 300
    sample = collect_rows(stratified_sample(table(spark, rows), ["key"], one_in=7))
    stratum_sizes = Counter(row[0] for row in rows)
    sample_sizes = Counter(row[0] for row in sample)
    assert sample_sizes == {
        key: math.ceil(size / 7) for key, size in stratum_sizes.items()
    }
    assert all(
        weight == stratum_sizes[key] / sample_sizes[key] for key, *_, weight in sample
    )
    assert Counter(row[:3] for row in sample) <= Counter(rows)


def test_sample_depends_on_seed_but_not_on_order_partitioning_or_margin(spark):
    rows = make_skewed_rows(range(5))
    sample = set(
        collect_rows(stratified_sample(table(spark, rows), ["key"], 3, seed=1))
    )
    reordered = table(spark, rows[::-1]).repartition(3)
    assert (
        set(collect_rows(stratified_sample(reordered, ["key"], 3, seed=1, margin=0.3)))
        == sample
    )
    assert set(collect_rows(stratified_sample(reordered, ["key"], 3, seed=2))) != sample


def test_duplicates_of_hot_row_are_sampled_independently(spark):
    df = spark.range(180_000).selectExpr("0 AS key", "if(id % 3 = 0, -1, id) AS value")
    (counts,) = collect_records(
        stratified_sample(df, ["key"], 20).selectExpr(
            "count(*) n", "count_if(value < 0) copies"
        )
    )
    assert counts["n"] == 9000
    assert counts["copies"] == pytest.approx(3000, abs=200)
