"""Fare, tip and driver pay analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.numbers import (
    distance_band,
    is_finite,
    is_positive_finite,
    sum_if,
)
from triplake.functions.times import month_key
from triplake.operators.frames import broadcast_if_small
from triplake.operators.ranks import exact_percentile
from triplake.plans.silver import ROUTE, clean_trips, dataset_trips, with_known_route
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import FHVHV, TAXI_FEEDS, FeedReader


def fare_by_distance_band(trips: DataFrame) -> DataFrame:
    """Aggregate fare metrics for paid trips by service and distance band."""
    return (
        trips.filter(is_positive_finite("fare_amount"))
        .groupBy(
            "service_type", distance_band(F.col("trip_distance")).alias("band_start")
        )
        .agg(
            F.count("*").alias("trips"),
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("duration_min").alias("avg_duration_min"),
            F.try_divide(F.sum("fare_amount"), F.sum("trip_distance")).alias(
                "fare_per_mile"
            ),
        )
    )


def tipping_by_payment_type(source: FeedReader) -> DataFrame:
    """Aggregate tip counts, totals and rates for paid taxi trips by service and payment type."""
    has_tip = is_positive_finite("tip_amount")
    tip_total = sum_if(has_tip, "tip_amount")
    return (
        clean_trips(source, TAXI_FEEDS, carry=["payment_type"])
        .filter(is_positive_finite("fare_amount"))
        .groupBy("service_type", "payment_type")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(has_tip).alias("tipped_trips"),
            tip_total.alias("tip_total"),
            (tip_total / F.sum("fare_amount")).alias("tip_rate"),
        )
    )


def driver_pay_share(source: FeedReader) -> DataFrame:
    """Compute driver pay as a share of fares and per trip hour, by FHVHV licensee and week starting Monday."""
    pickup_date = F.to_date("pickup_date")
    total_pay = F.sum("driver_pay")
    return (
        clean_trips(source, [FHVHV], carry=["hvfhs_license_num", "driver_pay"])
        .filter(is_finite("driver_pay") & is_positive_finite("fare_amount"))
        .groupBy(
            "hvfhs_license_num",
            F.date_sub(pickup_date, F.weekday(pickup_date)).alias("week_start"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.sum("fare_amount").alias("fares"),
            total_pay.alias("pay"),
            (total_pay / F.sum("fare_amount")).alias("pay_share"),
            F.try_divide(total_pay * 60, F.sum("duration_min")).alias("pay_per_hour"),
            F.count_if(F.col("driver_pay") > F.col("fare_amount")).alias(
                "subsidised_trips"
            ),
        )
        .withColumn("week_start", F.col("week_start").cast("string"))
    )


def shared_ride_matching(source: FeedReader) -> DataFrame:
    """Compute the match rate and shared vs. solo fare per mile for paid trips, by FHVHV licensee and month."""
    is_share_request = F.col("shared_request_flag").eqNullSafe("Y")

    def fare_per_mile(condition: Column) -> Column:
        return F.try_divide(
            sum_if(condition, "fare_amount"), sum_if(condition, "trip_distance")
        )

    return (
        clean_trips(
            source,
            [FHVHV],
            carry=["hvfhs_license_num", "shared_request_flag", "shared_match_flag"],
        )
        .filter(is_positive_finite("fare_amount"))
        .groupBy("hvfhs_license_num", month_key("pickup_date").alias("pickup_month"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_share_request).alias("requested"),
            F.count_if(is_share_request & (F.col("shared_match_flag") == "Y")).alias(
                "matched"
            ),
            fare_per_mile(is_share_request).alias("shared_fare_per_mile"),
            fare_per_mile(~is_share_request).alias("solo_fare_per_mile"),
        )
        .withColumn("match_rate", F.try_divide("matched", "requested"))
    )


def route_fare_outliers(
    trips: DataFrame, min_trips: int = 3, factor: float = 2.0
) -> DataFrame:
    """Return paid trips with a fare more than ``factor`` times above or below their service and route median."""
    keys = ["service_type", *ROUTE]
    paid_trips = with_known_route(trips).filter(is_positive_finite("fare_amount"))
    medians = (
        exact_percentile(
            paid_trips.groupBy(*keys, "fare_amount").count(), keys, "fare_amount", 50
        )
        .withColumnsRenamed({"percentile": "median_fare", "total": "route_trips"})
        .filter(F.col("route_trips") >= min_trips)
    )
    fare = F.col("fare_amount")
    median = F.col("median_fare")
    return (
        paid_trips.join(broadcast_if_small(medians), keys)
        .filter((fare > median * factor) | (fare < median / factor))
        .select(
            "service_type",
            "pickup_datetime",
            *ROUTE,
            "trip_distance",
            fare,
            median,
            "route_trips",
        )
    )


def fare_by_distance_band_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare metrics by service and distance band."""
    return fare_by_distance_band(dataset_trips(spark, data_dir))


def tipping_by_payment_type_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taxi tip counts, totals and rates by service and payment type."""
    return tipping_by_payment_type(Dataset(spark, data_dir))


def driver_pay_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly driver pay as a share of fares and per trip hour for each FHVHV licensee."""
    return driver_pay_share(Dataset(spark, data_dir))


def shared_ride_matching_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly shared-ride match rate and fare per mile for each FHVHV licensee."""
    return shared_ride_matching(Dataset(spark, data_dir))


def route_fare_outliers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is an outlier relative to the median for their service and route."""
    return route_fare_outliers(dataset_trips(spark, data_dir))
