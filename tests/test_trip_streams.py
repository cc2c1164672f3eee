"""Tests for streams over raw files. Each run starts a new query from its checkpoint, which also covers restarts."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at,
    list_data_files,
    remove_last_commit,
    make_df,
    write_raw_file,
    make_trip,
    write_parquet,
)
from tests.compare import assert_same_rows, get_query_plan
from triplake.plans.bronze import Bronze
from triplake.plans.compaction import compact
from triplake.plans.gold import hourly_table
from triplake.plans.silver import TRIPS_SCHEMA, clean_trips, distinct_trips, trips_table
from triplake.session import using_settings
from triplake.sources.dataset import ZONES_SCHEMA
from triplake.sources.feeds import FHV, GREEN, YELLOW
from triplake.sources.journal import TableJournal
from triplake.streaming import layers, live_totals
from triplake.streaming.runner import await_streams
from triplake.streaming.spells import ZoneSessionStore


def test_bronze_ingests_each_file_once(spark, lake, raw, options):
    bronze = Bronze(spark, lake.bronze)
    for name, feed in [("2024-07", YELLOW), ("late (1)", YELLOW), ("2024-06", FHV)]:
        write_raw_file(lake, name, [make_trip(feed=feed)] * 2, feed)
        await_streams(*layers.stream_bronze(raw, bronze, options, [YELLOW, FHV]))
    assert_same_rows(
        bronze.read(YELLOW).select("year", "month"), [("2024", "07"), (None, None)] * 2
    )
    assert_same_rows(bronze.read(FHV).select("year", "month"), [("2024", "06")] * 2)


def test_silver_batch_replay_is_idempotent_after_compaction(spark, lake, raw, options):
    table = trips_table(spark, lake.silver)
    options = replace(options, files_per_batch=1)
    write_raw_file(lake, "2024-06", [make_trip(), make_trip(), make_trip(miles=-1)])
    write_raw_file(lake, "2024-07", [make_trip(), make_trip("2088-01-01")])
    await_streams(layers.stream_silver(raw, lake.silver, options))
    compact(table)
    remove_last_commit(options)
    write_raw_file(lake, "2024-07", [make_trip("2001-01-01", feed=GREEN)], GREEN)
    await_streams(layers.stream_silver(raw, lake.silver, options))
    assert_same_rows(table.read(), clean_trips(raw))


def test_rejects_new_checkpoint_for_populated_table(lake, raw, options):
    write_raw_file(lake, "2024-06", [make_trip()])
    await_streams(layers.stream_silver(raw, lake.silver, options))
    with pytest.raises(StreamingQueryException, match="could double rows"):
        await_streams(
            layers.stream_silver(
                raw, lake.silver, replace(options, checkpoint=f"{lake.root}/new")
            )
        )


def test_late_trip_updates_hourly_demand_after_far_future_trip(
    spark, lake, raw, options
):
    write_raw_file(
        lake, "2024-06", [make_trip(route=(None, 1)), make_trip("2088-01-01")]
    )
    await_streams(live_totals.stream_hourly_demand(raw, lake.gold, options))
    future_files = list_data_files(lake.gold, "=2088")
    remove_last_commit(options)
    write_raw_file(lake, "2024-08", [make_trip("2024-06-03 08:59", route=(None, 1))])
    await_streams(live_totals.stream_hourly_demand(raw, lake.gold, options))
    expected = [("2024-06-03", 8, None, "yellow", 2), ("2088-01-01", 0, 1, "yellow", 1)]
    assert_same_rows(hourly_table(spark, lake.gold).read(), expected)
    assert list_data_files(lake.gold, "=2088") == future_files


def test_deduplicates_resent_trips_across_restarts(spark, lake, raw, options):
    files = {
        "2024-06": [make_trip(), make_trip()],
        "2024-08": [make_trip(), make_trip(passenger_count=2, total_amount=1)],
    }
    for name, rows in files.items():
        write_raw_file(lake, name, rows)
        await_streams(layers.stream_first_seen_trips(raw, lake.silver, options))
    stored_df = layers.first_seen_trips_table(spark, lake.silver).read()
    assert_same_rows(stored_df.select("total_amount"), [(10.0,), (1.0,)])


def test_deduplicates_edge_case_trips_within_and_across_batches(
    spark, lake, raw, options
):
    edge_cases = [
        make_trip(fare=None, route=(None, None)),
        make_trip(fare=float("nan")),
        make_trip("1582-10-10 23:59"),
        make_trip(miles=-1),
        {},
    ]
    near_duplicates = [
        make_trip(VendorID=1),
        make_trip(passenger_count=1),
        make_trip(fare=0.0),
    ]
    batches = [
        [],
        [*edge_cases, make_trip(fare=-0.0)] * 2,
        [{}],
        [*edge_cases, *near_duplicates] * 2,
    ]
    for month, rows in enumerate(batches, start=1):
        write_raw_file(lake, f"2024-{month:02d}", rows)
        await_streams(layers.stream_first_seen_trips(raw, lake.silver, options))
    stored_df = (
        layers.first_seen_trips_table(spark, lake.silver)
        .read()
        .select(TRIPS_SCHEMA.names)
    )
    assert stored_df.count() == 6
    assert_same_rows(stored_df, distinct_trips(raw).select(TRIPS_SCHEMA.names))


def test_anti_join_is_skipped_for_empty_table_and_adds_no_shuffle(
    spark, lake, raw, options
):
    plans, original_append = [], TableJournal.append

    def capture_plan_and_append(journal, df, progress):
        plans.append(get_query_plan(df).partition("\n\n")[0])
        original_append(journal, df, progress)

    large_table_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with using_settings(spark, large_table_settings), mock.patch.object(
        TableJournal, "append", capture_plan_and_append
    ):
        for name in ("2024-06", "2024-07"):
            write_raw_file(lake, name, [make_trip(), make_trip(f"{name}-20")])
            await_streams(layers.stream_first_seen_trips(raw, lake.silver, options))
    first_plan, second_plan = plans
    assert (
        "InMemoryRelation" not in first_plan and first_plan.count("HashAggregate") == 2
    )
    plan_above_cache = second_plan[: second_plan.index("InMemoryRelation")]
    assert "LeftAnti" in plan_above_cache and "Exchange" not in plan_above_cache


def test_each_pickup_counts_in_four_sliding_windows_across_month_boundary(
    spark, lake, raw, options
):
    zones = make_df(spark, [{"location_id": 1, "borough": "North"}], ZONES_SCHEMA)
    for name, pickup in {
        "2024-07": "2024-07-01 00:15",
        "2024-08": "2024-07-01 00:14:59.999999",
    }.items():
        write_raw_file(lake, name, [make_trip(pickup), make_trip(pickup, route=(9, 1))])
        await_streams(
            live_totals.stream_borough_revenue(raw, zones, lake.gold, options)
        )
    counts = {
        "06-30 23:15": 1,
        "06-30 23:30": 2,
        "06-30 23:45": 2,
        "07-01 00:00": 2,
        "07-01 00:15": 1,
    }
    expected = [
        (at(f"2024-{start}"), borough, n, 10.0 * n)
        for start, n in counts.items()
        for borough in ("North", None)
    ]
    assert_same_rows(
        live_totals.borough_revenue_windows(spark, lake.gold).drop("window_end"),
        expected,
    )


def test_late_trip_merges_sessions_and_gap_change_is_rejected(
    spark, lake, raw, options
):
    session_store = ZoneSessionStore(spark, lake.gold)
    times = [
        "06-30 23:40",
        "06-30 23:45",
        "07-01 00:05",
        "07-01 00:05",
        "07-01 00:15:00.000001",
    ]
    write_raw_file(
        lake,
        "2024-07",
        [make_trip(f"2024-{time}") for time in times]
        + [make_trip(route=(None, 1))] * 3,
    )
    await_streams(session_store.follow(raw, options))
    assert session_store.read().isEmpty()
    write_raw_file(lake, "2024-08", [make_trip("2024-06-30 23:55", feed=GREEN)], GREEN)
    await_streams(session_store.follow(raw, options))
    assert_same_rows(
        session_store.read(),
        [(1, at("2024-06-30 23:40"), at("2024-07-01 00:05"), 5, 50.0)],
    )
    write_raw_file(lake, "2024-09", [make_trip()])
    with pytest.raises(StreamingQueryException, match="was built with"):
        await_streams(
            ZoneSessionStore(spark, lake.gold, max_gap_min=5).follow(raw, options)
        )


def test_stream_with_trigger_interval_stays_active_and_ingests_new_files(
    spark, lake, raw, options
):
    write_raw_file(lake, "2024-06", [make_trip()])
    query = layers.stream_silver(
        raw, lake.silver, replace(options, interval="200 milliseconds")
    )
    try:
        query.processAllAvailable()
        write_parquet(f"{lake.root}/upload", [make_trip(), make_trip()], YELLOW.schema)
        Path(lake.root, "upload").rename(
            f"{lake.raw}/yellow/yellow_tripdata_2024-07.parquet"
        )
        # The first call may return based on a directory listing that started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
        assert query.isActive and trips_table(spark, lake.silver).read().count() == 3
    finally:
        query.stop()
