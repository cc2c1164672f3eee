"""Compact trip summaries for fast queries: quantile and route sketches, frequent routes and a stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.numbers import is_finite
from triplake.functions.times import month_key
from triplake.lake import Lake
from triplake.operators.sampling import stratified_sample
from triplake.plans.silver import (
    PARTITION_COLUMNS,
    ROUTE,
    dataset_trips,
    with_known_route,
)
from triplake.schemas import BINARY, LONG, STRING, schema_of
from triplake.scratch import cut_lineage
from triplake.sources.table import Table

QUANTILE_METRICS = ("trip_distance", "duration_min", "total_amount")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A HyperLogLog sketch of 2^14 registers takes at most 16 kB and has a standard error of 0.8 percent.
SKETCH_BITS = 14
ROUTE_SKETCH_SCHEMA = schema_of(
    service_type=STRING, pickup_date=STRING, trips=LONG, route_sketch=BINARY
)


def approx_trip_quantiles(trips: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p90 and p99 of finite distances, durations and total amounts per service and month.

    Each estimate is a value from the group, with a rank error of at most ``rank_error`` times the group size.
    """
    agg_exprs = []
    for metric in QUANTILE_METRICS:
        value = F.when(is_finite(metric), F.col(metric))
        estimates = F.percentile_approx(
            value, list(QUANTILES.values()), round(1 / rank_error)
        )
        agg_exprs.append(
            F.struct(
                F.count(value).alias("value_count"), estimates.alias("estimates")
            ).alias(metric)
        )
    return (
        trips.groupBy("service_type", month_key("pickup_date").alias("pickup_month"))
        .agg(*agg_exprs)
        .unpivot(
            ["service_type", "pickup_month"],
            list(QUANTILE_METRICS),
            "metric",
            "summary",
        )
        .filter("summary.value_count > 0")
        .select(
            "service_type",
            "pickup_month",
            "metric",
            "summary.value_count",
            *[
                F.col("summary.estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def route_sketch_table(spark: SparkSession, gold_root: str) -> Table:
    return Table(spark, f"{gold_root}/daily_route_sketches", ROUTE_SKETCH_SCHEMA)


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Count trips with a known route and build a HyperLogLog sketch of their routes, per day and service."""
    route_key = F.shiftleft(F.col("pu_location_id").cast("long"), 32) + F.pmod(
        "do_location_id", F.lit(2**32)
    )
    # Pre-aggregate by route so the full scan of trips only needs a cheap hash aggregate.
    return (
        with_known_route(trips)
        .groupBy("service_type", "pickup_date", route_key.alias("route"))
        .count()
        .groupBy("service_type", "pickup_date")
        .agg(
            F.sum("count").alias("trips"),
            F.hll_sketch_agg("route", SKETCH_BITS).alias("route_sketch"),
        )
    )


def approx_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct routes per service for each day, each month and ``all``."""
    periods = F.explode(F.array("pickup_date", month_key("pickup_date"), F.lit("all")))
    return (
        sketches.withColumn("period_label", periods)
        .groupBy("service_type", "period_label")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("route_sketch")).alias("routes"),
        )
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips with a known route.

    The counts are exact. Route cardinality is so low relative to the trip count that partial aggregation
    is as cheap as a sketch, and unlike sketches the counts are merged in parallel.
    """
    routes = cut_lineage(
        with_known_route(trips)
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("estimated_trips"))
    )
    all_trips = routes.agg(F.sum("estimated_trips")).scalar()
    return routes.withColumn("all_trips", all_trips).filter(
        F.col("estimated_trips") / F.col("all_trips") >= min_share
    )


def stratified_trip_sample(
    trips: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Return a weighted 1-in-``one_in`` sample, stratified by day and service, with at least one trip per stratum."""
    return stratified_sample(trips, PARTITION_COLUMNS, one_in, seed)


def approx_trip_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 of distance, duration and total amount per service and month."""
    return approx_trip_quantiles(dataset_trips(spark, data_dir))


def approx_distinct_routes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct route counts per service by day, month and overall, from stored daily sketches."""
    sketch_table = route_sketch_table(spark, Lake.scratch(spark).gold)
    sketch_table.overwrite(daily_route_sketches(dataset_trips(spark, data_dir)))
    return approx_distinct_routes(sketch_table.read())


def approx_frequent_routes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of trips with a known route."""
    return frequent_routes(dataset_trips(spark, data_dir))


def stratified_trip_sample_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 5% random sample of trips, stratified by day and service."""
    return stratified_trip_sample(dataset_trips(spark, data_dir))
