"""Build the origin-destination flow graph and its catchment areas.

Trips are aggregated once to one row per zone pair, and all subsequent joins operate on that aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.plans.silver import dataset_trips
from triplake.scratch import cut_lineage, temporary_copies


def filter_inter_zone_trips(trips: DataFrame) -> DataFrame:
    """Keep trips between distinct non-null zones and rename the zone columns to ``origin`` and ``destination``."""
    inter_zone_trips = trips.filter("pu_location_id != do_location_id")
    return inter_zone_trips.withColumnsRenamed(
        {"pu_location_id": "origin", "do_location_id": "destination"}
    )


def zone_flows(trips: DataFrame) -> DataFrame:
    """Count ``trips`` by ``origin`` and ``destination``, and checkpoint the result."""
    return cut_lineage(
        filter_inter_zone_trips(trips)
        .groupBy("origin", "destination")
        .agg(F.count("*").alias("trips"))
    )


def zone_traffic(flows: DataFrame) -> DataFrame:
    """Return inbound and outbound trip counts for each zone in the graph."""
    endpoints = flows.selectExpr(
        "stack(2, destination, trips, 0L, origin, 0L, trips) AS (location_id, arriving, leaving)"
    )
    return endpoints.groupBy("location_id").agg(
        F.sum("arriving").alias("trips_in"), F.sum("leaving").alias("trips_out")
    )


def zone_catchment_groups(trips: DataFrame) -> DataFrame:
    """Find the connected components of the graph linking each zone to its most common destination.

    Each zone has one outgoing edge, so all paths in a component end in the same cycle. Pointer jumping doubles
    the path length on each iteration, finding that cycle in log2(N) iterations however long the paths are.
    """
    endpoints = zone_flows(trips).selectExpr(
        "stack(2, origin, destination, trips, destination, NULL, 0L) AS (location_id, other, trips)"
    )
    top_destination = F.min_by("other", F.struct(-F.col("trips"), "other"))
    zones = cut_lineage(
        endpoints.groupBy("location_id").agg(top_destination.alias("top_destination"))
    )
    zone_count = zones.count()
    paths = zones.selectExpr(
        "location_id",
        "nvl(top_destination, location_id) AS reached",
        "location_id AS lowest",
    )
    with temporary_copies(trips.sparkSession) as materialize:
        for _ in range(zone_count.bit_length()):
            paths = materialize(_double_paths(paths))
        paths = cut_lineage(_double_paths(paths))
    catchments = paths.groupBy("lowest_ahead").agg(
        F.min("location_id").alias("catchment_id"), F.count("*").alias("catchment_size")
    )
    assignments = zones.join(paths, "location_id").join(catchments, "lowest_ahead")
    return assignments.select(*zones.columns, "catchment_id", "catchment_size")


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each path with that of its ``reached`` zone, tracking the minimum ID of the full path and the suffix."""
    suffixes = paths.selectExpr(
        "location_id AS reached", "reached AS reached_ahead", "lowest AS lowest_ahead"
    )
    return (
        paths.select("location_id", "reached", "lowest")
        .join(suffixes, "reached")
        .selectExpr(
            "location_id",
            "reached_ahead AS reached",
            "least(lowest, lowest_ahead) AS lowest",
            "lowest_ahead",
        )
    )


def zone_catchment_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchment areas by following each zone's most common destination."""
    return zone_catchment_groups(dataset_trips(spark, data_dir))
