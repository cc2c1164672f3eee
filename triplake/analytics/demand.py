"""Reports on trip demand and its trends by zone, service and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from triplake.functions.numbers import floor_to, sum_if
from triplake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    day_number,
    epoch_micros,
    iso_weekday,
    month_key,
    month_number,
)
from triplake.plans.gold import dataset_daily, dataset_hourly
from triplake.plans.silver import dataset_trips
from triplake.scratch import cut_lineage
from triplake.sources.feeds import PRICED_FEEDS, TAXI_FEEDS


def service_share_by_zone(daily: DataFrame) -> DataFrame:
    """Return each pickup zone's trip counts by service and its leading service, breaking ties alphabetically."""
    count_cols = {feed.name: f"{feed.name}_trips" for feed in PRICED_FEEDS}
    zone_counts = daily.groupBy("pu_location_id").agg(
        *[
            sum_if(F.col("service_type") == service, "trips").alias(name)
            for service, name in count_cols.items()
        ],
        F.sum("trips").alias("all_trips"),
    )
    max_trips = F.greatest(*count_cols.values())
    top_service = F.coalesce(
        *[
            F.when(F.col(name) == max_trips, service)
            for service, name in sorted(count_cols.items())
        ]
    )
    return zone_counts.select(
        "pu_location_id",
        *count_cols.values(),
        top_service.alias("leading_service"),
        (max_trips / F.col("all_trips")).alias("leading_share"),
        (
            sum(F.col(count_cols[feed.name]) for feed in TAXI_FEEDS)
            / F.col("all_trips")
        ).alias("taxi_share"),
    )


def weekday_hour_demand(hourly: DataFrame) -> DataFrame:
    """Return each service's mean trips by weekday and hour for a heat map, filling hours without trips with 0."""
    trips_by_hour = F.array(
        *[sum_if(F.col("pickup_hour") == hour, "trips") for hour in range(24)]
    )
    return (
        hourly.groupBy("service_type", "pickup_date", "pickup_hour")
        .agg(F.sum("trips").alias("trips"))
        .groupBy("service_type", iso_weekday("pickup_date").alias("weekday"))
        .agg(
            trips_by_hour.alias("by_hour"),
            F.count_distinct("pickup_date").alias("active_days"),
        )
        .select(
            "service_type",
            "weekday",
            F.posexplode("by_hour").alias("pickup_hour", "trips"),
            "active_days",
        )
        .withColumn("avg_trips", F.col("trips") / F.col("active_days"))
    )


def zone_monthly_growth(daily: DataFrame) -> DataFrame:
    """Compare each non-null zone's monthly trip count and rank with the previous calendar month."""
    monthly_counts = (
        daily.filter("pu_location_id IS NOT NULL")
        .groupBy("pu_location_id", month_key("pickup_date").alias("pickup_month"))
        .agg(F.sum("trips").alias("trips"))
        .withColumn(
            "trips_rank",
            F.rank().over(Window.partitionBy("pickup_month").orderBy(F.desc("trips"))),
        )
    )
    prev_month_window = (
        Window.partitionBy("pu_location_id")
        .orderBy(month_number("pickup_month"))
        .rangeBetween(-1, -1)
    )
    return monthly_counts.withColumns(
        {
            "previous_trips": F.zeroifnull(F.max("trips").over(prev_month_window)),
            "previous_rank": F.max("trips_rank").over(prev_month_window),
        }
    ).withColumn(
        "growth",
        F.try_divide(F.col("trips") - F.col("previous_trips"), "previous_trips"),
    )


def zone_demand_spikes(
    hourly: DataFrame, min_trips: int = 5, factor: float = 3
) -> DataFrame:
    """Find hours when a zone had at least ``factor`` times its trailing four-week mean for that weekday and hour.

    The baseline excludes dates with no trips in any zone, so an outage does not cause false spikes.
    """
    hourly_counts = cut_lineage(
        hourly.filter("pu_location_id IS NOT NULL")
        .groupBy("pu_location_id", "pickup_date", "pickup_hour")
        .agg(F.sum("trips").alias("trips"))
    )

    def build_baseline_window(*keys: str) -> WindowSpec:
        day = day_number("pickup_date")
        return (
            Window.partitionBy(*keys, iso_weekday("pickup_date"))
            .orderBy(day)
            .rangeBetween(-28, -7)
        )

    comparison_days = F.count("*").over(build_baseline_window()).cast("int")
    active_dates = (
        hourly_counts.select("pickup_date")
        .distinct()
        .withColumn("comparison_days", comparison_days)
    )
    earlier_trips = F.sum("trips").over(
        build_baseline_window("pu_location_id", "pickup_hour")
    )
    return (
        hourly_counts.withColumn("earlier_trips", F.zeroifnull(earlier_trips))
        .filter(F.col("trips") >= min_trips)
        .join(active_dates.filter("comparison_days > 0"), "pickup_date")
        .filter(
            F.col("trips") * F.col("comparison_days") >= F.col("earlier_trips") * factor
        )
        .withColumn("baseline", F.col("earlier_trips") / F.col("comparison_days"))
        .select(
            "pu_location_id",
            "pickup_date",
            "pickup_hour",
            "trips",
            "baseline",
            "comparison_days",
        )
    )


def zone_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Return each zone's hourly net inflow (dropoffs minus pickups) and its running total since midnight."""
    time_cols = {
        "left_at": epoch_micros("pickup_datetime"),
        "arrived_at": epoch_micros("dropoff_datetime"),
    }
    trip_events = trips.withColumns(time_cols).selectExpr(
        "stack(2, pu_location_id, left_at, false, do_location_id, arrived_at, true) AS (location_id, at, arrives)"
    )
    hourly_counts = (
        trip_events.filter("location_id IS NOT NULL")
        .groupBy("location_id", floor_to(F.col("at"), MICROS_PER_HOUR).alias("hour"))
        .agg(
            F.count_if(~F.col("arrives")).alias("pickups"),
            F.count_if("arrives").alias("dropoffs"),
        )
    )
    net_inflow = F.col("dropoffs") - F.col("pickups")
    intraday_window = Window.partitionBy(
        "location_id", floor_to(F.col("hour"), MICROS_PER_DAY)
    ).orderBy("hour")
    return hourly_counts.select(
        "location_id",
        F.timestamp_micros("hour").alias("hour_start"),
        "pickups",
        "dropoffs",
        net_inflow.alias("net_inflow"),
        F.sum(net_inflow).over(intraday_window).alias("day_balance"),
    )


def service_share_by_zone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts for the three services and the leading service in each pickup zone."""
    return service_share_by_zone(dataset_daily(spark, data_dir))


def weekday_hour_demand_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's mean demand by weekday and hour."""
    return weekday_hour_demand(dataset_hourly(spark, data_dir))


def zone_monthly_growth_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's trip count and rank month over month."""
    return zone_monthly_growth(dataset_daily(spark, data_dir))


def zone_demand_spikes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a zone's pickups far exceeded its recent baseline for that weekday and hour."""
    return zone_demand_spikes(dataset_hourly(spark, data_dir))


def zone_hourly_net_flow_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly net inflow per zone to show vehicle surpluses and shortages."""
    return zone_hourly_net_flow(dataset_trips(spark, data_dir))
