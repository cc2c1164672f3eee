"""Tests that compare approximate summaries with exact results."""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict

import pytest

from tests.compare import collect_records, collect_rows
from triplake.analytics import summaries
from triplake.plans.silver import dataset_trips


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, data):
    groups = defaultdict(list)
    for trip in collect_records(dataset_trips(spark, data)):
        for metric in summaries.QUANTILE_METRICS:
            if math.isfinite(trip[metric]):
                groups[trip["service_type"], trip["pickup_date"][:7], metric].append(
                    trip[metric]
                )
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(summaries.approx_trip_quantiles_query(spark, data))
    }
    assert estimates.keys() == groups.keys()
    for key, (count, *quantiles) in estimates.items():
        values = sorted(groups[key])
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip(
            summaries.QUANTILES.values(), quantiles, strict=True
        ):
            ranks = range(
                bisect.bisect_left(values, value) + 1,
                bisect.bisect_right(values, value) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


def test_sketches_estimate_daily_monthly_and_total_distinct_routes(spark, data):
    routes_by_period = defaultdict(list)
    for trip in collect_records(dataset_trips(spark, data)):
        route = trip["pu_location_id"], trip["do_location_id"]
        if None not in route:
            for period in (trip["pickup_date"], trip["pickup_date"][:7], "all"):
                routes_by_period[trip["service_type"], period].append(route)
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(summaries.approx_distinct_routes_query(spark, data))
    }
    expected = {
        key: (len(routes), pytest.approx(len(set(routes)), rel=0.05, abs=2))
        for key, routes in routes_by_period.items()
    }
    assert estimates == expected


def test_stratified_sample_covers_every_day_and_service_without_bias(spark, data):
    def count_by_stratum(trips):
        return Counter((trip["pickup_date"], trip["service_type"]) for trip in trips)

    trips = collect_records(dataset_trips(spark, data))
    sample = collect_records(summaries.stratified_trip_sample_query(spark, data))
    assert count_by_stratum(sample) == {
        stratum: math.ceil(size / 20)
        for stratum, size in count_by_stratum(trips).items()
    }
    assert sum(trip["weight"] for trip in sample) == pytest.approx(len(trips))
    error = sum(trip["weight"] * trip["pickup_hour"] for trip in sample) - sum(
        trip["pickup_hour"] for trip in trips
    )
    assert abs(error) / len(trips) <= 50 / math.sqrt(len(sample))
