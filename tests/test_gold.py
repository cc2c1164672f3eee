"""Tests for gold table full builds, incremental merges and backfills of reissued files."""

from __future__ import annotations

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.builders import (
    SimulatedCrash,
    list_data_files,
    write_raw_file,
    inject_crash,
    make_trip,
)
from tests.compare import assert_same_rows
from triplake.lake import Lake
from triplake.plans.bronze import Bronze, ingest
from triplake.plans.gold import build_gold, daily_table, gold_tables, hourly_table
from triplake.plans.incremental import (
    merge_daily_gold,
    merge_hourly_gold,
    refresh_silver,
)
from triplake.plans.reissue import backfill_reissue
from triplake.plans.silver import build_silver, trips_table
from triplake.sources.feeds import GREEN, PRICED_FEEDS, YELLOW
from triplake.sources.storage import StoragePath
from triplake.sources.table import Table


def run_gold_build(raw, lake):
    bronze = Bronze(raw.spark, lake.bronze)
    ingest(raw, bronze, PRICED_FEEDS)
    build_silver(bronze, lake.silver)
    build_gold(raw.spark, lake.silver, lake.gold)


def assert_matches_full_rebuild(raw, lake):
    def get_tables(lake):
        spark = raw.spark
        return (
            Bronze(spark, lake.bronze).table(YELLOW),
            trips_table(spark, lake.silver),
            *gold_tables(spark, lake.gold),
        )

    rebuilt_lake = Lake(f"{lake.root}/fresh")
    run_gold_build(raw, rebuilt_lake)
    for actual, expected in zip(
        get_tables(lake), get_tables(rebuilt_lake), strict=True
    ):
        assert_same_rows(actual.read(), expected.read())


def test_merge_is_idempotent_and_weights_averages_by_trip_count(spark, lake, raw):
    unknown_zone = {"route": (None, 2)}
    write_raw_file(
        lake,
        "2024-06",
        [make_trip(miles=1, minutes=10, **unknown_zone)] * 3
        + [make_trip("2024-06-04 23:59", fare=-1)],
    )
    run_gold_build(raw, lake)
    unaffected_files = list_data_files(lake.gold, "2024-06-04")
    write_raw_file(
        lake,
        "2024-07",
        [
            make_trip(miles=5, minutes=30, fare=2.5, **unknown_zone),
            make_trip("2024-06-03 09:00"),
        ],
    )
    for _ in range(2):
        merge_daily_gold(raw, lake.gold)
        merge_hourly_gold(raw, lake.gold)
    expected_daily = [
        ("2024-06-03", None, "yellow", 4, 32.5, 2.0, 15.0),
        ("2024-06-03", 1, "yellow", 1, 10.0, 2.0, 10.0),
        ("2024-06-04", 1, "yellow", 1, -1.0, 2.0, 10.0),
    ]
    expected_hourly = [
        ("2024-06-03", 8, None, "yellow", 4),
        ("2024-06-03", 9, 1, "yellow", 1),
        ("2024-06-04", 23, 1, "yellow", 1),
    ]
    assert_same_rows(daily_table(spark, lake.gold).read(), expected_daily)
    assert_same_rows(hourly_table(spark, lake.gold).read(), expected_hourly)
    assert list_data_files(lake.gold, "2024-06-04") == unaffected_files


def test_rebuild_preserves_old_data_on_failure_and_replaces_it_on_success(
    spark, lake, raw
):
    write_raw_file(lake, "2024-06", [make_trip("2024-06-03"), make_trip("2024-06-04")])
    run_gold_build(raw, lake)
    old_files = list_data_files(lake.gold)
    (trips_file,) = list_data_files(lake.silver, "2024-06-04")
    Path(lake.silver, trips_file).write_text("made-up damage")
    with pytest.raises((PySparkException, Py4JJavaError)):
        build_gold(spark, lake.silver, lake.gold)
    assert list_data_files(lake.gold) == old_files
    write_raw_file(lake, "2024-06", [make_trip("2024-06-04")] * 2)
    run_gold_build(raw, lake)
    for table in gold_tables(spark, lake.gold):
        assert_same_rows(
            table.read().select("pickup_date", "trips"), [("2024-06-04", 2)]
        )


def test_gold_build_rejects_partially_updated_silver_table(spark, lake, raw):
    write_raw_file(lake, "2024-06", [make_trip("2024-06-03"), make_trip("2024-06-04")])
    with inject_crash(StoragePath, "move_to", after=2), pytest.raises(SimulatedCrash):
        refresh_silver(raw, lake.silver)
    with pytest.raises(RuntimeError, match="is being changed"):
        build_gold(spark, lake.silver, lake.gold)
    assert len(list_data_files(f"{lake.silver}/trips")) == 1
    refresh_silver(raw, lake.silver)
    build_gold(spark, lake.silver, lake.gold)
    assert daily_table(spark, lake.gold).read().count() == 2


@pytest.fixture
def reissued(lake, raw):
    """Build the lake, then reissue the July file with one date unchanged, one corrected, two removed and one added."""
    write_raw_file(lake, "2024-06", [make_trip("2024-06-30")])
    write_raw_file(lake, "2024-07", [make_trip("2024-07-03", feed=GREEN)], GREEN)
    write_raw_file(
        lake,
        "2024-07",
        [
            make_trip("2024-06-30"),
            make_trip("2024-07-01"),
            make_trip("2024-07-02"),
            make_trip("2024-07-03"),
        ],
    )
    write_raw_file(
        lake,
        "2024-08",
        [make_trip("2024-07-02 23:59:59.999999"), make_trip("2024-08-01")],
    )
    run_gold_build(raw, lake)
    return write_raw_file(
        lake,
        "2024-07",
        [
            make_trip("2024-07-01"),
            make_trip("2024-07-02", fare=11),
            make_trip("2024-08-01"),
        ],
    )


def test_backfill_rewrites_only_changed_partitions(lake, raw, reissued):
    unaffected_files = list_data_files(lake.root, "2024-07-01") | list_data_files(
        lake.root, "green"
    )
    assert backfill_reissue(raw, lake, YELLOW, [reissued]) == [
        "2024-06-30",
        "2024-07-02",
        "2024-07-03",
        "2024-08-01",
    ]
    assert backfill_reissue(raw, lake, YELLOW, [reissued]) == []
    assert unaffected_files < list_data_files(lake.root)
    assert not list_data_files(lake.root, "2024-07-03/service_type=yellow")
    assert_matches_full_rebuild(raw, lake)


def test_backfill_resumes_after_crash_between_silver_and_gold(lake, raw, reissued):
    with inject_crash(Table, "overwrite_partitions", after=1), pytest.raises(
        SimulatedCrash
    ):
        backfill_reissue(raw, lake, YELLOW, [reissued])
    backfill_reissue(raw, lake, YELLOW, [reissued])
    assert refresh_silver(raw, lake.silver) == {}
    assert_matches_full_rebuild(raw, lake)


def test_backfill_fails_when_silver_is_ahead_of_bronze(lake, raw, reissued):
    write_raw_file(lake, "2024-09", [make_trip("2024-07-02")])
    refresh_silver(raw, lake.silver)
    with pytest.raises(RuntimeError, match="different yellow files"):
        backfill_reissue(raw, lake, YELLOW, [reissued])
