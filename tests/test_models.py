"""Test the models against reference solutions, or against simple baselines on holdout trips."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.builders import make_df, silver, make_trip
from tests.compare import assert_same_rows, to_pandas_utc, collect_records, collect_rows
from triplake.models import anomalies, forecast, tariff, trip_models, zone_clusters
from triplake.plans.gold import DAILY_SCHEMA, dataset_daily, hourly_demand_by_zone
from triplake.plans.silver import dataset_trips
from triplake.sources.dataset import ZONES_SCHEMA, Dataset


def test_fare_rates_and_price_index_match_numpy_least_squares(spark, data):
    trips = to_pandas_utc(dataset_trips(spark, data)).query(
        "trip_distance > 0 and duration_min > 0 and fare_amount > 0"
    )
    expected_rates, expected_index = [], []
    for service, group in trips[np.isfinite(trips.fare_amount)].groupby("service_type"):
        design_matrix = np.column_stack(
            [np.ones(len(group)), group.trip_distance, group.duration_min]
        )
        rates = np.linalg.lstsq(design_matrix, group.fare_amount)[0]
        group = group.assign(
            fitted=design_matrix @ rates, weekend=group.pickup_datetime.dt.weekday >= 5
        )
        expected_rates.append(
            (
                service,
                len(group),
                *rates.tolist(),
                math.sqrt(((group.fare_amount - group.fitted) ** 2).mean()),
            )
        )
        for (weekend, hour), hour_group in group.groupby(["weekend", "pickup_hour"]):
            fares = float(hour_group.fare_amount.sum())
            fitted = float(hour_group.fitted.sum())
            expected_index.append(
                (
                    service,
                    bool(weekend),
                    int(hour),
                    len(hour_group),
                    fares,
                    fitted,
                    fares / fitted,
                )
            )
    assert_same_rows(tariff.fare_rate_model_query(spark, data), expected_rates)
    assert_same_rows(tariff.hourly_price_index_query(spark, data), expected_index)


@pytest.mark.parametrize(
    "lengths",
    [[(1, 5), (2, 7)], [(0.1, 3), (0.2, 6), (0.7, 21)], [(0.1, 3), (0.1, 4), (0.1, 9)]],
)
def test_fare_rates_are_null_when_underdetermined(spark, lengths):
    trips = silver(
        spark,
        [
            make_trip(miles=miles, minutes=minutes, fare=minutes**2)
            for miles, minutes in lengths
        ],
    )
    assert collect_rows(tariff.fare_rate_model(trips)) == [
        ("yellow", len(lengths), None, None, None, None)
    ]


def load_training_trips(spark, data_dir):
    return to_pandas_utc(
        dataset_trips(spark, data_dir).where(
            F.col("pickup_date") < trip_models.FIRST_SCORED_DATE
        )
    )


def test_duration_model_beats_median_baseline_on_holdout(spark, sample_data):
    scored = to_pandas_utc(trip_models.trip_duration_model_query(spark, sample_data))
    baseline_mae = (
        (
            scored.duration_min
            - load_training_trips(spark, sample_data).duration_min.median()
        )
        .abs()
        .mean()
    )
    assert (
        scored.duration_min - scored.predicted_min
    ).abs().mean() <= 0.65 * baseline_mae


def test_tip_model_auc_beats_per_service_baseline_on_holdout(spark, sample_data):
    scored = to_pandas_utc(trip_models.tip_propensity_model_query(spark, sample_data))

    def compute_auc(probabilities):
        num_tipped = scored.tipped.sum()
        return (probabilities.rank()[scored.tipped].mean() - (num_tipped + 1) / 2) / (
            len(scored) - num_tipped
        )

    training = load_training_trips(spark, sample_data)
    baseline = scored.service_type.map(
        (training.tip_amount > 0).groupby(training.service_type).mean()
    )
    assert compute_auc(scored.tip_probability) >= compute_auc(baseline) + 0.03


@pytest.mark.parametrize(("name", "highest"), [("duration", 600), ("tip", 1)])
def test_edge_case_predictions_are_bounded_and_have_no_target_leakage(
    spark, odd_data, tmp_path, name, highest
):
    model = trip_models.MODELS[name]
    trips = dataset_trips(spark, odd_data)
    zones = Dataset(spark, odd_data).zones()
    is_holdout = trip_models.picked_up_since(trip_models.FIRST_SCORED_DATE)
    outcome_cols = ["duration_min", "tip_amount", "total_amount"]
    altered = trips.withColumns(
        {
            column: F.when(is_holdout, 99.0).otherwise(F.col(column))
            for column in outcome_cols
        }
    )
    scored = trip_models.score_later_trips(
        model, trips, zones, f"{tmp_path}/model"
    ).drop(*outcome_cols)
    assert (
        scored.where(F.col(model.output_name).between(0, highest)).count()
        == trips.where(is_holdout).count()
        > 0
    )
    assert_same_rows(
        trip_models.score_later_trips(model, altered, zones, f"{tmp_path}/other").drop(
            *outcome_cols
        ),
        scored,
    )


@pytest.mark.parametrize("name", trip_models.MODELS)
@pytest.mark.parametrize("earlier_trips", [0, 1, 5])
def test_prediction_is_finite_for_constant_training_set_and_null_for_empty(
    spark, tmp_path, name, earlier_trips
):
    model = trip_models.MODELS[name]
    zones = make_df(spark, [], ZONES_SCHEMA)
    trips = silver(
        spark,
        [make_trip()] * earlier_trips
        + [make_trip("2024-08-01", route=(None, 77), miles=150)],
    )
    (scored,) = collect_records(
        trip_models.score_later_trips(model, trips, zones, f"{tmp_path}/model")
    )
    assert (
        scored[model.output_name] is None
        if not earlier_trips
        else math.isfinite(scored[model.output_name])
    )


def test_unknown_zones_share_one_level_and_exceeding_max_levels_raises(spark, tmp_path):
    zone_ids = range(trip_models.MAX_LEVELS + 1)
    trips = silver(
        spark,
        [make_trip(route=(zone, 1), tip_amount=float(zone % 2)) for zone in zone_ids],
    )
    trip_models.TIP.train(
        trips, make_df(spark, [{"location_id": 1}], ZONES_SCHEMA), f"{tmp_path}/few"
    )
    levels = PipelineModel.load(f"{tmp_path}/few").stages[0].vocabulary
    assert sorted(level for level in levels if "listed" in level) == [
        "pu_listed_id=1",
        "pu_listed_id=?",
    ]
    with pytest.raises(ValueError, match="levels"):
        trip_models.TIP.train(
            trips,
            make_df(spark, [{"location_id": n} for n in zone_ids], ZONES_SCHEMA),
            f"{tmp_path}/many",
        )


def test_forecast_uses_full_history_weighted_by_recency(spark):
    def get_mean_forecasts(days_by_zone):
        rows = [
            {
                "pu_location_id": zone,
                "pickup_date": str(date(2024, 8, 25) - timedelta(offset)),
                "trips": 100,
            }
            for zone, days_ago in days_by_zone.items()
            for offset in days_ago
        ]
        forecasts = to_pandas_utc(
            forecast.zone_demand_forecast(make_df(spark, rows, DAILY_SCHEMA))
        )
        return forecasts.groupby("pu_location_id").forecast_trips.mean().to_dict()

    assert get_mean_forecasts({1: range(1, 43), 2: range(127, 169)}) == pytest.approx(
        {1: 800 / 9, 2: 100 / 9}
    )
    assert get_mean_forecasts({1: range(100, 130)}) == pytest.approx({1: 100})


def test_forecast_beats_previous_week_baseline(spark, sample_data):
    forecasts = to_pandas_utc(forecast.zone_demand_forecast_query(spark, sample_data))
    mae = (
        forecasts[["forecast_trips", "last_week_trips"]]
        .sub(forecasts.actual_trips, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_trips < mae.last_week_trips


def test_forecast_covers_one_week_per_zone_with_history_without_leakage(spark, data):
    daily = dataset_daily(spark, data)
    counts = {
        (z, day): n
        for z, day, n in collect_rows(
            daily.groupBy("pu_location_id", "pickup_date").sum("trips")
        )
    }
    zones = {zone for zone, day in counts if zone is not None and day < "2024-08-25"}
    days = [(f"2024-08-{day}", f"2024-08-{day - 7}") for day in range(25, 32)]
    expected = [
        (z, day, counts.get((z, day), 0), counts.get((z, lag_day), 0))
        for z in zones
        for day, lag_day in days
    ]
    forecasts = collect_rows(forecast.zone_demand_forecast(daily))
    assert_same_rows([row[:4] for row in forecasts], expected)
    assert all(0 <= row[4] < math.inf for row in forecasts)
    without_holdout = forecast.zone_demand_forecast(
        daily.where("pickup_date < '2024-08-25'")
    )
    assert_same_rows(
        without_holdout, [(zone, day, 0, *rest) for zone, day, _, *rest in forecasts]
    )


def test_each_zone_is_assigned_to_nearest_centroid(spark, data):
    trips = to_pandas_utc(dataset_trips(spark, data).dropna(subset="pu_location_id"))
    counts = (
        trips.groupby(["pu_location_id", "pickup_hour"]).size().unstack(fill_value=0)
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        to_pandas_utc(zone_clusters.zone_demand_clusters_query(spark, data))
        .set_index("pu_location_id")
        .sort_index()
    )
    assert list(result.trips) == list(counts.sum(axis=1)) and list(
        result.peak_hour
    ) == list(counts.idxmax(axis=1))
    centroids = profiles.groupby(result.cluster_id).mean()
    assert (
        list(centroids.index) == sorted(result.drop_duplicates("cluster_id").index)
        and len(centroids) == 4
    )
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_dist = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[result.cluster_id].to_numpy(), axis=1
    )
    assert result.centre_distance.to_numpy() == pytest.approx(
        assigned_dist
    ) and assigned_dist == pytest.approx(distances.min(axis=1))


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    hours = {1: "08", 2: "23", 3: "08", 4: "23", 5: "23"}
    rows = [
        make_trip(f"2024-06-03 {hour}:00", route=(zone, 1))
        for zone, hour in hours.items()
        for _ in range(zone)
    ]
    result = zone_clusters.zone_demand_clusters(
        hourly_demand_by_zone(silver(spark, rows))
    )
    assert_same_rows(
        result.select("pu_location_id", "cluster_id"),
        [(1, 1), (2, 2), (3, 1), (4, 2), (5, 2)],
    )


def test_injected_anomalies_are_flagged_with_their_main_signal(spark):
    rng = random.Random(3)

    def make_random_trip(**overrides):
        defaults = {
            "miles": rng.uniform(1.8, 2.2),
            "minutes": rng.uniform(9, 11),
            "fare": rng.uniform(9, 11),
        }
        return make_trip(**defaults | overrides)

    # Synthetic anomalies: an overcharge, a meter left running, a misplaced decimal point in a tip, and a long detour.
    outliers = {
        "fare": make_random_trip(fare=95),
        "duration": make_random_trip(minutes=400),
        "tip": make_random_trip(fare=10, tip_amount=200, total_amount=210),
        "distance": make_random_trip(miles=40, minutes=90),
    }
    scored = anomalies.trip_anomaly_scores(
        silver(
            spark, [make_random_trip() for _ in range(300)] + list(outliers.values())
        )
    )
    assert_same_rows(
        scored.where("is_anomaly").select("main_signal"),
        [(signal,) for signal in outliers],
    )


def test_anomaly_scoring_falls_back_to_broader_peer_group(spark):
    # Synthetic overcharges: one on a trip with no similar trips in its service, one on its service's only trip.
    outlier = {"route": (77, 78), "miles": 120, "minutes": 150, "fare": 99_999}
    normal_trips = [
        make_trip(miles=1 + n % 9, minutes=5 + n % 30, fare=8 + n % 25)
        for n in range(200)
    ]
    trips = silver(spark, [*normal_trips, make_trip(**outlier)])
    trips = trips.union(
        silver(spark, [make_trip(**outlier)]).withColumn("service_type", F.lit("green"))
    )
    flagged = anomalies.trip_anomaly_scores(trips).where(
        "is_anomaly AND fare_amount > 1000"
    )
    assert_same_rows(
        flagged.select("service_type", "main_signal"),
        [("yellow", "fare"), ("green", "fare")],
    )


def test_every_trip_gets_a_finite_anomaly_score(spark, data):
    scored = to_pandas_utc(anomalies.trip_anomaly_scores_query(spark, data))
    assert len(scored) == dataset_trips(spark, data).count()
    assert np.isfinite(scored.anomaly_score).all() and (scored.anomaly_score >= 0).all()
