"""Test the reports on small synthetic inputs against hand-computed or brute-force pairwise results."""

from __future__ import annotations

import random
from datetime import timedelta
from statistics import fmean

from tests.builders import (
    at,
    make_df,
    write_raw_file,
    make_change_message,
    silver,
    make_trip,
)
from tests.compare import assert_same_rows, collect_records
from triplake.analytics.bases import fhv_zone_demand_estimate
from triplake.analytics.fares import shared_ride_matching
from triplake.analytics.fleet import (
    BLOCK_MICROS,
    dropoff_to_next_pickup,
    poolable_trips,
)
from triplake.analytics.revenue import monthly_revenue_bridge
from triplake.functions.times import MICROS_PER_HOUR
from triplake.plans.gold import daily_revenue_by_zone
from triplake.quality.clocks import change_feed_lag, fhvhv_clock_audit
from triplake.quality.deliveries import feed_missing_days
from triplake.quality.lineage import resent_rows_by_file, silver_file_lineage
from triplake.quality.money import levies_by_month
from triplake.sources.dataset import MESSAGES_SCHEMA
from triplake.sources.feeds import FHV, FHVHV, YELLOW


def test_dense_zone_hour_spanning_many_blocks_matches_brute_force(spark):
    rng = random.Random(0)
    duration = timedelta(minutes=3)
    max_gap = timedelta(seconds=12)
    pickups = [
        at("2024-06-03 08:00") + timedelta(microseconds=n)
        for n in rng.sample(range(MICROS_PER_HOUR), 500)
    ]
    trips = silver(
        spark, [make_trip(pickup, minutes=3, route=(1, 1)) for pickup in pickups]
    )
    assert MICROS_PER_HOUR // BLOCK_MICROS >= 100

    match_counts = [
        sum(abs(other - pickup) <= max_gap for other in pickups) - 1
        for pickup in pickups
    ]
    poolable = sum(map(bool, match_counts))
    assert_same_rows(
        poolable_trips(trips, max_gap_min=0.2),
        [(1, 500, poolable, 2.0 * poolable, sum(match_counts) // 2)],
    )

    waits = [
        min(
            (p - pickup - duration for p in pickups if p > pickup + duration),
            default=duration,
        )
        for pickup in pickups
    ]
    matched_waits = [wait / timedelta(minutes=1) for wait in waits if wait <= max_gap]
    expected = [("yellow", 1, 500, len(matched_waits), fmean(matched_waits))]
    assert_same_rows(dropoff_to_next_pickup(trips, max_wait_min=0.2), expected)


def test_duplicate_dropoffs_each_match_a_strictly_later_pickup(spark):
    arrival = silver(spark, [make_trip("2024-06-03 08:00", route=(1, 2))])
    departures = silver(
        spark,
        [
            make_trip(f"2024-06-03 {time_str}", route=(2, 3))
            for time_str in ("08:10", "08:15", "08:15")
        ],
    )
    trips = spark.range(50_000).crossJoin(arrival).drop("id").union(departures)
    assert_same_rows(
        dropoff_to_next_pickup(trips),
        [("yellow", 2, 50_000, 50_000, 5.0), ("yellow", 3, 3, 0, None)],
    )


def test_empty_monthly_file_reports_all_days_missing(lake, raw):
    write_raw_file(lake, "2024-07", [])
    days = collect_records(feed_missing_days(raw, [YELLOW]))
    assert len(days) == 31 and {day["status"] for day in days} == {"missing"}


def test_null_zone_trips_are_allocated_by_base_with_global_fallback_preserving_totals(
    lake, raw
):
    def make_fhv_trips(count, base, zone, day="2024-06-03"):
        return [
            make_trip(day, route=(zone, None), feed=FHV, dispatching_base_num=base)
        ] * count

    june = (
        make_fhv_trips(1, "A", 1)
        + make_fhv_trips(2, "a ", None)
        + make_fhv_trips(1, "B", 2)
        + make_fhv_trips(4, "C", None)
    )
    write_raw_file(
        lake, "2024-06", june + make_fhv_trips(5, "A", None, "2024-07-01"), FHV
    )
    expected = [
        ("2024-06", 1, 1, 6.0),
        ("2024-06", 2, 1, 2.0),
        ("2024-07", None, 0, 5.0),
    ]
    assert_same_rows(fhv_zone_demand_estimate(raw), expected)


def test_lineage_maps_days_to_source_files_and_duplicates_to_first_file(lake, raw):
    june_file = write_raw_file(
        lake, "2024-06", [make_trip(), make_trip(), make_trip(fare=5)]
    )
    july_file = write_raw_file(lake, "2024-07", [make_trip(), make_trip("2024-07-01")])
    lineage = [
        ("2024-06-03", "yellow", june_file, 3, 25.0, 0.75),
        ("2024-06-03", "yellow", july_file, 1, 10.0, 0.25),
        ("2024-07-01", "yellow", july_file, 1, 10.0, 1.0),
    ]
    assert_same_rows(silver_file_lineage(raw), lineage)
    assert_same_rows(
        resent_rows_by_file(raw),
        [
            ("yellow", june_file, 3, 2, 1, 0, None),
            ("yellow", july_file, 2, 1, 0, 1, june_file),
        ],
    )


def test_fhvhv_clock_audit_counts_each_timestamp_violation(lake, raw):
    def make_fhvhv_trip(request_time, arrival_time, minutes=10, seconds=600):
        times = {"request_datetime": request_time, "on_scene_datetime": arrival_time}
        times = {
            name: time_str and at(f"2024-06-03 {time_str}")
            for name, time_str in times.items()
        }
        return make_trip(
            minutes=minutes,
            feed=FHVHV,
            hvfhs_license_num="A",
            trip_time=seconds,
            **times,
        )

    trips = [
        make_fhvhv_trip("07:50", "07:55", seconds=660),
        make_fhvhv_trip("07:50", None, seconds=661),
        make_fhvhv_trip("07:56", "07:55"),
    ]
    write_raw_file(
        lake,
        "2024-06",
        [
            *trips,
            make_fhvhv_trip("08:01", "08:02"),
            make_fhvhv_trip("07:50", "08:03", minutes=-1),
        ],
        FHVHV,
    )
    assert_same_rows(fhvhv_clock_audit(raw), [("A", 5, 1, 1, 1, 2, 1, 2)])


def test_change_feed_lag_deduplicates_redelivered_messages(spark):
    on_time = make_change_message(1, 1)
    late = make_change_message(2, 1) | {"published_at": at("2024-06-03 09:02")}
    lag = change_feed_lag(make_df(spark, [on_time, late, late, late], MESSAGES_SCHEMA))
    assert_same_rows(lag, [("2024-06-03", 2, 2, 1, 60.0, 120.0)])


def test_levies_are_netted_and_missing_amounts_counted(lake, raw):
    write_raw_file(
        lake,
        "2024-06",
        [make_trip(mta_tax=tax) for tax in (0.5, 1.0, -0.5, 0.0, None)]
        + [make_trip(miles=-1, mta_tax=9.0)],
    )
    tax = levies_by_month(raw).filter("levy = 'mta_tax'")
    assert_same_rows(tax, [("yellow", "2024-06", "mta_tax", 2, 1, 1.5, 0.5, 1.0)])


def test_revenue_bridge_splits_change_into_volume_price_and_mix(spark):
    june = [make_trip(route=(1, 1), fare=10), make_trip(route=(2, 1), fare=30)]
    july = [make_trip("2024-07-01", route=(1, 1), fare=12)] + [
        make_trip("2024-07-01", route=(2, 1), fare=30)
    ] * 2
    bridge = monthly_revenue_bridge(daily_revenue_by_zone(silver(spark, june + july)))
    metrics = bridge.select(
        "previous_revenue", "volume_effect", "price_effect", "mix_effect", "revenue"
    )
    assert_same_rows(metrics, [(40.0, 20.0, 2.0, 10.0, 72.0)])


def test_shared_ride_requests_are_compared_with_solo_rides(lake, raw):
    cases = [
        ("Y", "Y", 6),
        ("Y", "N", 10),
        ("N", "Y", 12),
        (None, None, 16),
        ("Y", "Y", 0),
    ]
    rows = [
        make_trip(
            fare=fare,
            feed=FHVHV,
            shared_request_flag=requested,
            shared_match_flag=matched,
        )
        for requested, matched, fare in cases
    ]
    write_raw_file(lake, "2024-06", rows, FHVHV)
    assert_same_rows(
        shared_ride_matching(raw), [(None, "2024-06", 4, 2, 1, 4.0, 7.0, 0.5)]
    )
