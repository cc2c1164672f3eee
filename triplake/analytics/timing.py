"""Travel time and pickup wait time analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.numbers import sum_if, weighted_mean
from triplake.functions.times import MICROS_PER_MINUTE, epoch_micros
from triplake.operators.frames import broadcast_if_small, join_null_safe
from triplake.operators.ranks import (
    exact_percentile,
    interpolated_percentile,
    with_cumulative_counts,
)
from triplake.operators.zones import with_zone_columns
from triplake.plans.silver import clean_trips, dataset_trips
from triplake.scratch import stored_copy
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import FHVHV, FeedReader


def travel_time_percentiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute exact p50 and p90 travel times and mean speed by borough pair and pickup hour.

    Silver durations have at most 36,001 distinct whole-second values, which bounds each group's histogram size.
    """
    keys = ["pu_borough", "do_borough", "pickup_hour"]
    zones = broadcast_if_small(zones)
    enriched_trips = with_zone_columns(
        trips.filter("duration_min > 0"), zones, "pu_location_id", pu_borough="borough"
    )
    histogram = (
        with_zone_columns(enriched_trips, zones, "do_location_id", do_borough="borough")
        .groupBy(*keys, "duration_min")
        .agg(F.count("*").alias("count"), F.sum("trip_distance").alias("miles"))
    )
    return (
        with_cumulative_counts(histogram, keys, "duration_min")
        .groupBy(keys)
        .agg(
            F.sum("count").alias("trips"),
            interpolated_percentile("duration_min", 50).alias("p50_min"),
            interpolated_percentile("duration_min", 90).alias("p90_min"),
            (60 * F.sum("miles") / F.sum(F.col("duration_min") * F.col("count"))).alias(
                "mph"
            ),
        )
    )


def fhvhv_wait_times(source: FeedReader, zones: DataFrame) -> DataFrame:
    """Compute mean and exact p90 pickup wait times by FHVHV licensee, borough and wheelchair request flag."""
    keys = ["hvfhs_license_num", "borough", "wheelchair"]
    wait_min = (
        epoch_micros("pickup_datetime") - epoch_micros("request_datetime")
    ) / MICROS_PER_MINUTE
    trips = (
        clean_trips(
            source,
            [FHVHV],
            carry=["hvfhs_license_num", "request_datetime", "wav_request_flag"],
        )
        .withColumns(
            {
                "wait_min": wait_min,
                "wheelchair": F.col("wav_request_flag").eqNullSafe("Y"),
            }
        )
        .filter("wait_min >= 0")
    )
    enriched_trips = with_zone_columns(
        trips, broadcast_if_small(zones), "pu_location_id", borough="borough"
    )
    histogram = stored_copy(enriched_trips.groupBy(*keys, "wait_min").count())
    summary = histogram.groupBy(keys).agg(
        weighted_mean("wait_min", "count").alias("avg_wait_min"),
        sum_if(F.col("wait_min") <= 10, "count").alias("within_10_min"),
    )
    return join_null_safe(
        summary, exact_percentile(histogram, keys, "wait_min", 90), keys
    ).selectExpr(
        *keys,
        "total AS trips",
        "avg_wait_min",
        "percentile AS p90_wait_min",
        "within_10_min",
    )


def travel_time_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return p50 and p90 travel times and mean speed by borough pair and hour of day."""
    return travel_time_percentiles(
        dataset_trips(spark, data_dir), Dataset(spark, data_dir).zones()
    )


def fhvhv_wait_times_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup wait times by FHVHV licensee, borough and wheelchair request flag."""
    dataset = Dataset(spark, data_dir)
    return fhvhv_wait_times(dataset, dataset.zones())
