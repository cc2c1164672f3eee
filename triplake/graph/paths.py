"""Shortest paths between zones, weighted by median trip duration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.graph.flows import filter_inter_zone_trips
from triplake.operators.frames import broadcast_if_small
from triplake.operators.ranks import contains_rank, nearest_rank, with_cumulative_counts
from triplake.operators.zones import airports
from triplake.plans.silver import dataset_trips
from triplake.scratch import cut_lineage
from triplake.sources.dataset import Dataset


def compute_median_legs(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the lower median duration, ``leg_seconds``, for each zone pair with at least ``min_trips`` trips.

    Silver durations have at most 36,001 distinct values in whole seconds, which bounds each pair's histogram size.
    """
    keys = ["origin", "destination"]
    seconds = F.rint(F.col("duration_min") * 60).cast("long").alias("leg_seconds")
    histogram = (
        filter_inter_zone_trips(trips)
        .filter("duration_min > 0")
        .groupBy(*keys, seconds)
        .count()
    )
    return (
        with_cumulative_counts(histogram, keys, "leg_seconds")
        .filter(contains_rank(nearest_rank(50)) & (F.col("total") >= min_trips))
        .select(*keys, "leg_seconds")
    )


def airport_fastest_paths(
    trips: DataFrame, zones: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Return the shortest travel time from each airport to every reachable zone, along with the predecessor zone.

    Runs Bellman-Ford for all airports at once until no path improves. Durations are integer
    seconds so that floating-point error cannot prevent convergence.
    """
    edges = broadcast_if_small(cut_lineage(compute_median_legs(trips, min_trips)))
    paths = airports(zones).selectExpr(
        "airport_id",
        "airport_id AS location_id",
        "0L AS seconds",
        "true AS is_new",
        "int(NULL) AS previous_zone",
    )
    while not paths.filter("is_new").isEmpty():
        paths = cut_lineage(_extend_paths(paths, edges))
    reachable_zones = paths.filter("location_id != airport_id")
    return reachable_zones.selectExpr(
        "airport_id", "location_id", "seconds / 60 AS minutes", "previous_zone"
    )


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax the outgoing edges of paths found in the previous iteration, keeping the existing path on ties."""
    candidate_paths = (
        paths.filter("is_new")
        .join(edges, F.col("location_id") == F.col("origin"))
        .selectExpr(
            "airport_id", "destination", "seconds + leg_seconds", "is_new", "origin"
        )
    )
    return (
        paths.withColumn("is_new", F.lit(False))
        .union(candidate_paths)
        .groupBy("airport_id", "location_id")
        .agg(F.expr("min(struct(seconds, is_new, previous_zone)) AS fastest"))
        .select("airport_id", "location_id", "fastest.*")
    )


def airport_fastest_paths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from each airport to every reachable zone using median trip durations."""
    return airport_fastest_paths(
        dataset_trips(spark, data_dir), Dataset(spark, data_dir).zones()
    )
