"""Revenue analytics by borough, zone, airport and route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from triplake.functions.numbers import to_cents
from triplake.functions.times import day_number, month_key, month_number
from triplake.operators.frames import broadcast_if_small
from triplake.operators.zones import airports, with_zone_columns
from triplake.plans.gold import combined_measures, dataset_daily, trip_measures
from triplake.plans.silver import dataset_trips
from triplake.sources.dataset import Dataset

BRIDGE_EFFECTS = ("volume_effect", "mix_effect", "price_effect")


def borough_revenue_rollup(daily: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by pickup borough and service, with subtotals for each and a grand total.

    ``grouping_level`` distinguishes a null in a subtotal row from the null of an unknown borough.
    """
    zone_totals = daily.groupBy("pu_location_id", "service_type").agg(
        *combined_measures()
    )
    grouping_level = F.get(
        F.lit(["borough_service", "borough", "service", "total"]),
        F.grouping_id().cast("int"),
    )
    return (
        with_zone_columns(zone_totals, zones, "pu_location_id", borough="borough")
        .cube("borough", "service_type")
        .agg(grouping_level.alias("grouping_level"), *combined_measures())
        .select(
            "grouping_level", "borough", "service_type", "trips", "revenue", "avg_miles"
        )
    )


def top_zones_per_day(daily: DataFrame, zones: DataFrame, places: int = 3) -> DataFrame:
    """Return the top non-null pickup zones per day and service, ranked by revenue in cents, then lowest zone ID."""
    window = Window.partitionBy("pickup_date", "service_type").orderBy(
        to_cents("revenue").desc(), "pu_location_id"
    )
    top_zones = (
        daily.filter("pu_location_id IS NOT NULL")
        .withColumn("revenue_rank", F.row_number().over(window))
        .filter(F.col("revenue_rank") <= places)
    )
    return with_zone_columns(
        top_zones, zones, "pu_location_id", zone_name="zone_name"
    ).select(
        "pickup_date",
        "service_type",
        "revenue_rank",
        "pu_location_id",
        "zone_name",
        "trips",
        "revenue",
    )


def zone_rolling_revenue(daily: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day, previous 7-day and month-to-date revenue per zone, using calendar days."""
    daily_totals = (
        daily.groupBy("pu_location_id", "pickup_date")
        .agg(F.sum("revenue").alias("revenue"), F.sum("trips").alias("trips"))
        .withColumn("day", day_number("pickup_date"))
    )
    zone_window = Window.partitionBy("pu_location_id").orderBy("day")
    month_window = Window.partitionBy(
        "pu_location_id", month_key("pickup_date")
    ).orderBy("day")
    return daily_totals.select(
        "pu_location_id",
        "pickup_date",
        "revenue",
        F.sum("revenue").over(zone_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        F.sum("trips").over(zone_window.rangeBetween(-6, 0)).alias("trips_7d"),
        F.zeroifnull(F.sum("revenue").over(zone_window.rangeBetween(-13, -7))).alias(
            "previous_7d"
        ),
        F.sum("revenue").over(month_window).alias("month_to_date"),
    )


def monthly_revenue_bridge(daily: DataFrame) -> DataFrame:
    """Decompose each service's revenue change from the previous calendar month into three additive effects.

    ``volume_effect`` is the change in trip count times the previous revenue per trip. ``price_effect`` is the
    change in each zone's revenue per trip times its current trip count. ``mix_effect`` is the residual, caused
    by trips shifting to higher-priced, lower-priced or new zones.
    """

    def prev_month_window(*keys: str) -> WindowSpec:
        return (
            Window.partitionBy("service_type", *keys)
            .orderBy(month_number("pickup_month"))
            .rangeBetween(-1, -1)
        )

    agg_exprs = [F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")]
    prev_revenue_per_trip = F.max(F.col("revenue") / F.col("trips")).over(
        prev_month_window("pu_location_id")
    )
    return (
        daily.groupBy(
            "service_type",
            "pu_location_id",
            month_key("pickup_date").alias("pickup_month"),
        )
        .agg(*agg_exprs)
        .withColumn(
            "price_effect",
            F.zeroifnull(F.col("revenue") - F.col("trips") * prev_revenue_per_trip),
        )
        .groupBy("service_type", "pickup_month")
        .agg(*agg_exprs, F.sum("price_effect").alias("price_effect"))
        .withColumns(
            {
                f"previous_{name}": F.max(name).over(prev_month_window())
                for name in ("trips", "revenue")
            }
        )
        .filter("previous_trips IS NOT NULL")
        .withColumn(
            "volume_effect",
            F.expr("(trips - previous_trips) * previous_revenue / previous_trips"),
        )
        .withColumn(
            "mix_effect",
            F.expr("revenue - previous_revenue - volume_effect - price_effect"),
        )
        .select(
            "service_type",
            "pickup_month",
            "previous_revenue",
            *BRIDGE_EFFECTS,
            "revenue",
        )
    )


def airport_traffic_daily(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate daily trips and revenue to and from each airport. A trip between airports is counted for both."""
    trip_endpoints = trips.selectExpr(
        "*",
        "stack(2, pu_location_id, 'from_airport', do_location_id, 'to_airport') AS (airport_id, direction)",
    )
    return (
        trip_endpoints.join(broadcast_if_small(airports(zones)), "airport_id")
        .groupBy("airport_id", "pickup_date", "direction", "service_type", "zone_name")
        .agg(*trip_measures())
        .drop("avg_miles")
    )


def origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and averages per origin-destination pair, with its share of the origin's trips."""
    routes = trips.groupBy("pu_location_id", "do_location_id").agg(*trip_measures())
    origin_trip_count = F.sum("trips").over(Window.partitionBy("pu_location_id"))
    return routes.withColumn("origin_share", F.col("trips") / origin_trip_count)


def borough_revenue_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue by pickup borough and service, with subtotals and a grand total."""
    return borough_revenue_rollup(
        dataset_daily(spark, data_dir), Dataset(spark, data_dir).zones()
    )


def top_zones_per_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pickup zones by revenue for each day and service."""
    return top_zones_per_day(
        dataset_daily(spark, data_dir), Dataset(spark, data_dir).zones()
    )


def zone_rolling_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day, previous 7-day and month-to-date revenue per zone."""
    return zone_rolling_revenue(dataset_daily(spark, data_dir))


def monthly_revenue_bridge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's month-over-month revenue change, split into volume, zone mix and price effects."""
    return monthly_revenue_bridge(dataset_daily(spark, data_dir))


def airport_traffic_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue to and from each airport, by service."""
    return airport_traffic_daily(
        dataset_trips(spark, data_dir), Dataset(spark, data_dir).zones()
    )


def origin_destination_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips per origin-destination pair and each pair's share of its origin's trips."""
    return origin_destination_matrix(dataset_trips(spark, data_dir))
