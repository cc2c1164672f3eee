"""Cluster zones into types, such as commuter or nightlife areas, using k-means on hourly demand profiles."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators.frames import collect_bounded
from triplake.plans.gold import dataset_hourly
from triplake.scratch import cut_lineage

HOURS = range(24)

# Profiles or centroids within this distance are treated as equal, to allow for floating-point error.
_DISTANCE_TOLERANCE = 1e-12

Centroid = list[float]


def demand_profiles(hourly: DataFrame) -> DataFrame:
    """Compute the trip count, peak hour (earliest on ties) and hourly trip shares of each non-null pickup zone."""
    counts_sql = ", ".join(f"sum(if(pickup_hour = {hour}, trips, 0))" for hour in HOURS)
    return (
        hourly.filter("pu_location_id IS NOT NULL")
        .groupBy("pu_location_id")
        .agg(F.sum("trips").alias("trips"), F.expr(f"array({counts_sql}) AS by_hour"))
        .selectExpr(
            "pu_location_id",
            "trips",
            "int(array_position(by_hour, array_max(by_hour)) - 1) AS peak_hour",
            "transform(by_hour, in_hour -> in_hour / trips) AS profile",
        )
    )


def zone_demand_clusters(hourly: DataFrame, clusters: int = 4) -> DataFrame:
    """Return each zone's cluster, identified by its smallest zone id, and the zone's distance from the centroid.

    Runs Lloyd's algorithm until the centroids converge. Empty clusters are reseeded,
    so there are fewer than ``clusters`` only if there are fewer distinct profiles.
    """
    if clusters < 1:
        raise ValueError("There must be at least one cluster.")
    profiles = cut_lineage(demand_profiles(hourly))
    centroids: list[Centroid] = []
    while True:
        seeds = _seed_centroids(profiles, centroids, clusters)
        centroids = _compute_centroids(_assign_clusters(profiles, seeds))
        if len(centroids) == len(seeds) and all(
            math.dist(*pair) <= _DISTANCE_TOLERANCE for pair in zip(centroids, seeds)
        ):
            break
    assignments = _assign_clusters(profiles, seeds)
    cluster_ids = assignments.groupBy("cluster").agg(
        F.min("pu_location_id").alias("cluster_id")
    )
    clustered_df = assignments.join(cluster_ids, "cluster")
    return clustered_df.select(
        "pu_location_id", "trips", "peak_hour", "cluster_id", "centre_distance"
    )


def _seed_centroids(
    profiles: DataFrame, centroids: list[Centroid], clusters: int
) -> list[Centroid]:
    """Add centroids by farthest-first selection, weighted by trip count because low-volume zones are noisy."""
    seeds = list(centroids)
    while len(seeds) < clusters:
        candidates = (
            _assign_clusters(profiles, seeds)
            .fillna(1.0, "centre_distance")
            .filter(F.col("centre_distance") > _DISTANCE_TOLERANCE)
        )
        seed_row = candidates.orderBy(
            F.desc(F.col("centre_distance") * F.col("trips")), "pu_location_id"
        ).first()
        if seed_row is None:
            break
        seeds.append(seed_row.profile)
    return seeds


def _assign_clusters(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    distance = "sqrt(aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, x) -> sum + x))"
    nearest = f"array_min(transform(centres, (centre, i) -> struct({distance} AS centre_distance, i AS cluster)))"
    return (
        profiles.withColumn(
            "centres", F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
        )
        .selectExpr("*", f"{nearest} AS nearest")
        .selectExpr(*profiles.columns, "nearest.*")
    )


def _compute_centroids(assignments: DataFrame) -> list[Centroid]:
    mean = F.expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)})")
    return [
        centroid
        for _, centroid in sorted(
            collect_bounded(assignments.groupBy("cluster").agg(mean), "clusters")
        )
    ]


def zone_demand_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly demand profiles."""
    return zone_demand_clusters(dataset_hourly(spark, data_dir))
