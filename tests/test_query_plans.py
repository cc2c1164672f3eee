"""Test the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pytest

from tests.builders import silver, make_trip
from tests.compare import get_query_plan
from triplake.analytics.fleet import (
    dropoff_to_next_pickup,
    peak_concurrent_trips,
    poolable_trips,
)
from triplake.analytics.revenue import top_zones_per_day_query
from triplake.functions.times import day_pushdown_filter
from triplake.models.trip_models import picked_up_since
from triplake.plans.gold import dataset_hourly
from triplake.plans.silver import ROUTE, dataset_trips, trips_table
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import YELLOW
from triplake.streaming.layers import read_overlapping_trips


def test_cleaning_avoids_shuffle_and_pushes_filters_down_to_every_scan(
    spark, sample_data
):
    plan = get_query_plan(dataset_trips(spark, sample_data))
    assert "Exchange" not in plan
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert len(pushed_filters) == 3 and all(
        re.search(r"LessThanOrEqual\(trip_\w+,200.0\)", filters)
        for filters in pushed_filters
    )


def test_service_filter_prunes_scans_of_other_feeds(spark, sample_data):
    assert (
        get_query_plan(
            dataset_trips(spark, sample_data).filter("service_type = 'green'")
        ).count("ReadSchema")
        == 1
    )


def test_hourly_demand_uses_partial_aggregation_and_column_pruning(spark, sample_data):
    plan = get_query_plan(dataset_hourly(spark, sample_data))
    assert "partial_count" in plan
    assert [
        len(schema.split(",")) for schema in re.findall(r"ReadSchema: (.*)", plan)
    ] == [4, 4, 4]


def test_time_proximity_reports_partition_by_time_block_without_joins(
    spark, sample_data
):
    for report in (dropoff_to_next_pickup, poolable_trips):
        plan = get_query_plan(report(dataset_trips(spark, sample_data)))
        assert "Join" not in plan and re.search(r"hashpartitioning\([^)]*block", plan)


@pytest.mark.parametrize("report", [dropoff_to_next_pickup, poolable_trips])
def test_partition_count_scales_with_input_regardless_of_shuffle_partitions_setting(
    spark, report
):
    num_trips = 1_500_000
    trips = spark.range(num_trips).selectExpr(
        "timestamp_seconds(id * 10) AS pickup_datetime",
        "timestamp_seconds(id * 10 + 65) AS dropoff_datetime",
        "'yellow' AS service_type",
        *[f"1 AS {zone}" for zone in ROUTE],
        *[
            f"2D AS {name}"
            for name in ("trip_distance", "fare_amount", "tip_amount", "total_amount")
        ],
    )
    num_partitions = re.findall(
        r"hashpartitioning\([^)]*block#\w+, (\d+)\)", get_query_plan(report(trips))
    )[-1]
    assert 2 * num_trips / int(num_partitions) <= 250_000


def test_peak_concurrency_filters_out_low_traffic_blocks_before_shuffle(
    spark, sample_data
):
    plan = get_query_plan(peak_concurrent_trips(dataset_trips(spark, sample_data)))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert [name for name in operators if "Join" in name] == [
        "BroadcastHashJoin"
    ] and plan.count("ReadSchema") == 3
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")
    assert re.search(r"hashpartitioning\([^)]*block", plan)


def test_top_zones_ranking_uses_window_group_limit(spark, sample_data):
    assert "WindowGroupLimit" in get_query_plan(
        top_zones_per_day_query(spark, sample_data)
    )


def test_scoring_recent_trips_prunes_older_partitions(spark, lake):
    table = trips_table(spark, lake.silver)
    table.overwrite(silver(spark, [make_trip()]))
    assert re.search(
        r"PartitionFilters: .*2024-08-01",
        get_query_plan(table.read().filter(picked_up_since("2024-08-01"))),
    )


def test_non_contiguous_days_are_pushed_down_as_merged_time_ranges(spark, sample_data):
    df = (
        Dataset(spark, sample_data)
        .read(YELLOW)
        .filter(day_pushdown_filter(YELLOW.pickup, [19905, -1, 19907], ranges=2))
    )
    (pushed_filters,) = re.findall(r"PushedFilters: .*", get_query_plan(df))
    assert re.findall(r"([\d-]+)T00:00\)", pushed_filters) == [
        "1969-12-31",
        "1970-01-01",
        "2024-07-01",
        "2024-07-04",
    ]


def test_duplicate_lookup_prunes_partitions_and_pushes_down_time_range(spark, lake):
    table = trips_table(spark, lake.silver)
    table.overwrite(
        silver(
            spark,
            [
                make_trip("2024-06-03 08:00"),
                make_trip("2024-06-03 09:00"),
                make_trip("2024-06-04"),
            ],
        )
    )
    overlapping = read_overlapping_trips(
        table, silver(spark, [make_trip("2024-06-03 09:00")])
    )
    assert len(overlapping.inputFiles()) == overlapping.count() == 1
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(pickup_datetime.*LessThan\(",
        get_query_plan(overlapping),
    )


@pytest.mark.parametrize(
    "day", ["1582-10-04", "1582-10-05", "1582-10-14", "1582-10-15"]
)
def test_duplicate_lookup_handles_gregorian_cutover_dates(spark, lake, day):
    table = trips_table(spark, lake.silver)
    trips = silver(spark, [make_trip(f"{day} 08:00")])
    table.overwrite(trips)
    assert read_overlapping_trips(table, trips).count() == 1
