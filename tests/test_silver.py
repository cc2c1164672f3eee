"""Tests for the row-level cleaning rules and the silver tables built with them."""

from __future__ import annotations

import math
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.builders import (
    SimulatedCrash,
    at,
    list_data_files,
    make_df,
    write_raw_file,
    silver,
    inject_crash,
    make_trip,
)
from tests.compare import assert_same_rows, collect_records
from triplake.analyses import LakeInputs, analyse
from triplake.plans.compaction import compact
from triplake.plans.gold import build_gold, daily_table
from triplake.plans.incremental import refresh_silver
from triplake.plans.silver import (
    build_distinct_trips,
    build_quarantine,
    build_silver,
    clean,
    conform,
    trips_table,
)
from triplake.session import using_settings
from triplake.sources.feeds import ALL_FEEDS, FHV, FHVHV, GREEN
from triplake.sources.journal import TableJournal
from triplake.sources.storage import StoragePath
from triplake.sources.table import FILE_FORMATS, TABLE_FORMAT_KEY, Table


def test_conforms_trip_to_silver_schema(spark):
    row = make_trip(
        "2024-03-10 02:59:59.9",
        minutes=0.2 / 60,
        route=(7, 2**31),
        fare=-5,
        tip_amount=None,
    )
    assert collect_records(silver(spark, [row])) == [
        {
            "pickup_datetime": at("2024-03-10 02:59:59.9"),
            "dropoff_datetime": at("2024-03-10 03:00:00.1"),
            "pu_location_id": 7,
            "do_location_id": None,
            "trip_distance": 2.0,
            "fare_amount": -5.0,
            "tip_amount": 0.0,
            "total_amount": -5.0,
            "service_type": "yellow",
            "duration_min": 1 / 60,
            "pickup_date": "2024-03-10",
            "pickup_hour": 2,
        }
    ]


def test_fhvhv_total_is_zero_when_a_charge_is_null(spark):
    charges = {
        "tips": 1.0,
        "tolls": 2.0,
        "sales_tax": 4.0,
        "congestion_surcharge": 8.0,
        "bcf": 100.0,
    }
    rows = [
        make_trip(feed=FHVHV, **charges),
        make_trip(feed=FHVHV, **charges | {"tolls": None}),
    ]
    trips = clean(conform(make_df(spark, rows, FHVHV.schema), FHVHV))
    assert_same_rows(
        trips.select("fare_amount", "total_amount"), [(10.0, 25.0), (10.0, 0.0)]
    )


def test_every_row_is_valid_or_quarantined_with_first_failed_rule(lake, raw):
    cases = [
        (None, {"miles": 0, "minutes": 0}),
        (None, {"miles": 200, "minutes": 600 + 0.9 / 60}),
        ("missing_time", {"tpep_dropoff_datetime": None, "miles": -1}),
        ("bad_distance", {"miles": None}),
        ("bad_distance", {"miles": math.nan, "minutes": -1}),
        ("bad_distance", {"miles": 200.01}),
        ("reversed_time", {"pickup": "2024-06-03 08:00:00.5", "minutes": -0.1 / 60}),
        ("too_long", {"minutes": 600 + 1 / 60}),
    ]
    write_raw_file(
        lake,
        "2024-06",
        [make_trip(fare=i, **overrides) for i, (_, overrides) in enumerate(cases)],
    )
    valid_df = build_silver(raw, lake.silver).read().selectExpr("total_amount", "NULL")
    build_quarantine(raw, lake.silver)
    quarantined_df = (
        build_quarantine(raw, lake.silver).read().select("total_amount", "reason")
    )
    assert_same_rows(
        valid_df.union(quarantined_df),
        [(float(i), reason) for i, (reason, _) in enumerate(cases)],
    )


def test_fhv_feed_is_validated_against_time_rules_only(lake, raw):
    write_raw_file(
        lake, "2024-06", [make_trip(feed=FHV), make_trip(feed=FHV, minutes=601)], FHV
    )
    trips = build_silver(raw, lake.silver, ALL_FEEDS).read()
    assert_same_rows(
        trips.select("service_type", "trip_distance", "total_amount"),
        [("fhv", None, 0.0)],
    )
    assert build_silver(raw, lake.silver).read().isEmpty()


def test_deduplicates_on_all_feed_columns(lake, raw):
    write_raw_file(
        lake,
        "2024-06",
        [make_trip(extra=math.nan), make_trip(extra=math.nan, passenger_count=2)],
    )
    write_raw_file(lake, "2024-06 (1)", [make_trip(extra=math.nan)] * 2)
    assert_same_rows(
        build_distinct_trips(raw, lake.silver).read().select("copies"), [(3,), (1,)]
    )


def test_refresh_appends_late_trips_once_without_rewriting_files(lake, raw):
    write_raw_file(lake, "2024-06", [make_trip("2024-06-03"), make_trip("2024-06-04")])
    table = build_silver(raw, lake.silver)
    files_before = list_data_files(table.path)
    july_file = write_raw_file(
        lake, "2024-07", [make_trip("2024-06-03"), make_trip("2024-07-01")]
    )
    green_file = write_raw_file(
        lake, "2024-07", [make_trip("2024-07-01", feed=GREEN)], GREEN
    )
    assert refresh_silver(raw, lake.silver) == {
        "yellow": [july_file],
        "green": [green_file],
    }
    assert refresh_silver(raw, lake.silver) == {}
    assert (
        files_before < list_data_files(table.path)
        and len(list_data_files(table.path, "2024-06-04")) == 1
    )
    assert_same_rows(table.read(), build_silver(raw, f"{lake.root}/rebuilt").read())


def test_refresh_uses_feeds_from_original_build(lake, raw):
    write_raw_file(lake, "2024-06", [make_trip()])
    table = build_silver(raw, lake.silver, ALL_FEEDS)
    july_file = write_raw_file(lake, "2024-07", [make_trip(feed=FHV)], FHV)
    assert refresh_silver(raw, lake.silver) == {"fhv": [july_file]}
    assert_same_rows(table.read().select("service_type"), [("yellow",), ("fhv",)])


def rebuild_with_write_failure(raw, lake):
    def failing_rebalance(table, df):
        return df.repartition(2).filter("assert_true(spark_partition_id() < 0) IS NULL")

    with mock.patch.object(Table, "_rebalance", failing_rebalance), pytest.raises(
        (PySparkException, Py4JJavaError)
    ):
        build_silver(raw, lake.silver)


def test_failed_rebuild_preserves_data_and_retry_removes_stale_partitions(
    spark, lake, raw
):
    write_raw_file(lake, "2024-06", [make_trip("2024-06-03"), make_trip("2024-06-04")])
    table = build_silver(raw, lake.silver)
    files_before = list_data_files(table.path)
    write_raw_file(
        lake,
        "2024-06",
        [make_trip("2024-06-04", fare=1), make_trip("2024-06-05", fare=2)],
    )
    rebuild_with_write_failure(raw, lake)
    assert list_data_files(table.path) == files_before
    build_gold(spark, lake.silver, lake.gold)
    assert daily_table(spark, lake.gold).read().count() == 2
    build_silver(raw, lake.silver)
    assert_same_rows(
        table.read().select("pickup_date", "fare_amount"),
        [("2024-06-04", 1.0), ("2024-06-05", 2.0)],
    )
    assert len(table.stored_partitions()) == 2


def test_gold_build_raises_if_initial_silver_build_failed(spark, lake, raw):
    write_raw_file(lake, "2024-06", [make_trip()])
    rebuild_with_write_failure(raw, lake)
    with pytest.raises(RuntimeError, match="unfinished"):
        build_gold(spark, lake.silver, lake.gold)


def test_compaction_preserves_rows_and_load_progress(spark, lake, raw):
    table = trips_table(spark, lake.silver)
    for month in ("06", "07", "08"):
        write_raw_file(
            lake,
            f"2024-{month}",
            [make_trip("2024-05-01"), make_trip(f"2024-{month}-01")],
        )
        refresh_silver(raw, lake.silver)
    rows = collect_records(table.read())
    progress = TableJournal(table).progress()
    june_files = list_data_files(table.path, "2024-06-01")
    file_counts = compact(table).filter("files_before != files_after")
    assert_same_rows(file_counts, [("2024-05-01", "yellow", 3, 1)])
    assert_same_rows(table.read(), [row.values() for row in rows])
    assert list_data_files(table.path, "2024-06-01") == june_files
    assert TableJournal(table).progress() == progress


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_compaction_splits_oversized_partition_of_identical_rows(
    spark, lake, file_format
):
    table = trips_table(spark, lake.silver)
    with using_settings(spark, {TABLE_FORMAT_KEY: file_format}):
        table.overwrite(
            silver(spark, [make_trip()] * 240), lambda df: df.repartition(24)
        )
        file_bytes = table.read().select("_metadata.file_size").first()[0]
        (file_counts,) = collect_records(compact(table, target_bytes=4 * file_bytes))
        assert file_counts["files_before"] == 24 and 1 < file_counts["files_after"] <= 6
        assert table.read().count() == 240


def test_compaction_recovers_from_crash_during_file_swap(spark, lake):
    table = trips_table(spark, lake.silver)
    table.overwrite(
        silver(spark, [make_trip(fare=fare) for fare in range(9)]),
        lambda df: df.repartition(3),
    )
    # Worst case: crash after the old files are deleted but before the new file is moved into place.
    with inject_crash(StoragePath, "move_to", after=1), pytest.raises(SimulatedCrash):
        compact(table)
    assert not list_data_files(table.path)
    with pytest.raises(RuntimeError, match="is being changed"):
        analyse("poolable_trips", LakeInputs(spark, lake))
    # Recovery reuses the files staged before the crash instead of rewriting them.
    with inject_crash(Table, "_write"):
        compact(table)
    assert_same_rows(
        table.read().select("fare_amount"), [(float(fare),) for fare in range(9)]
    )
    assert len(list_data_files(table.path)) == 1


def test_compacting_empty_table_is_noop(spark, lake):
    table = trips_table(spark, lake.silver)
    table.overwrite(silver(spark, []))
    assert compact(table).isEmpty()
