"""Tests for registering gold tables in the catalog and for the dashboard reports that query them."""

from __future__ import annotations

import math

import pytest

from tests.builders import list_data_files, silver, make_trip
from tests.compare import collect_records, collect_rows
from triplake.analytics import dashboard
from triplake.plans.catalog import catalog_listings, register_gold, registered_columns
from triplake.plans.gold import DAILY, HOURLY, daily_table, write_gold


@pytest.fixture
def publish(spark, lake, database):
    def write_and_register(*rows):
        write_gold(silver(spark, rows), lake.gold)
        register_gold(spark, lake.gold, database)

    return write_and_register


def test_reregistering_preserves_data_and_syncs_partitions(
    spark, lake, database, publish
):
    publish(make_trip("2024-06-04"), make_trip("2024-06-03"))
    existing_files = list_data_files(lake.gold)
    register_gold(spark, lake.gold, database)
    assert list_data_files(lake.gold) == existing_files
    assert [
        day for day, *_ in collect_rows(dashboard.revenue_by_day(spark, database))
    ] == ["2024-06-03", "2024-06-04"]
    publish(make_trip("2024-06-05 23:00"), make_trip("2024-06-04 07:00", fare=1))
    expected_revenue = [("2024-06-04", "yellow", 1.0), ("2024-06-05", "yellow", 10.0)]
    assert collect_rows(dashboard.revenue_by_day(spark, database)) == expected_revenue
    assert collect_rows(dashboard.demand_by_hour(spark, database)) == [
        (7, "yellow", 1),
        (23, "yellow", 1),
    ]


def test_cleared_partition_is_dropped_from_catalog(spark, lake, database, publish):
    publish(make_trip("2024-06-03"), make_trip("2024-06-04"))
    daily_table(spark, lake.gold).clear_partitions([("2024-06-03", "yellow")])
    register_gold(spark, lake.gold, database)
    partitions = collect_rows(spark.sql(f"SHOW PARTITIONS {database}.{DAILY}"))
    assert partitions == [("pickup_date=2024-06-04/service_type=yellow",)]


def test_registration_rejects_missing_or_conflicting_location(
    spark, lake, database, publish
):
    with pytest.raises(FileNotFoundError):
        register_gold(spark, lake.gold, database)
    publish(make_trip())
    write_gold(silver(spark, [make_trip()]), f"{lake.root}/other")
    with pytest.raises(ValueError, match="already registered"):
        register_gold(spark, f"{lake.root}/other", database)


def test_catalog_check_lists_each_column_once_and_excludes_temp_views(
    spark, lake, database, publish
):
    publish(make_trip())
    spark.range(1).createOrReplaceTempView("not_a_table")
    columns = collect_records(registered_columns(spark, database))
    assert len(columns) == 12
    partition_columns = {
        (c["column_name"], c["data_type"]) for c in columns if c["is_partition"]
    }
    assert partition_columns == {("pickup_date", "string"), ("service_type", "string")}
    assert all(
        c["table_type"] == "EXTERNAL"
        and c["location"].endswith(f"gold/{c['table_name']}")
        for c in columns
    )
    assert list(catalog_listings(spark, database))[2:] == [
        f"{database}.{DAILY}",
        f"{database}.{HOURLY}",
    ]
    with pytest.raises(ValueError, match="no database"):
        registered_columns(spark, "unheard_of")


def test_top_zones_rank_by_revenue_in_cents_with_nan_first_and_null_zone_last_on_ties(
    spark, database, publish
):
    fares_by_zone = {None: 10.004, 5: 10.003, 4: 10.001, 9: math.nan, 1: 9.99}
    publish(
        *[make_trip(route=(zone, 2), fare=fare) for zone, fare in fares_by_zone.items()]
    )
    assert [
        zone
        for zone, _ in collect_rows(dashboard.top_zones_by_revenue(spark, database, 4))
    ] == [9, 4, 5, None]


def test_date_range_query_prunes_partitions(spark, lake):
    rows = [
        make_trip("2024-06-02"),
        *[make_trip("2024-06-03", miles=1)] * 3,
        make_trip("2024-06-05", miles=5),
        make_trip("2024-06-06"),
    ]
    write_gold(silver(spark, rows), lake.gold)
    kpis = dashboard.date_range_kpis(
        daily_table(spark, lake.gold), "2024-06-03", "2024-06-05"
    )
    assert collect_rows(kpis) == [(1, "yellow", 4, 40.0, 2.0, 10.0, 2)]
    assert len(kpis.inputFiles()) == 2
