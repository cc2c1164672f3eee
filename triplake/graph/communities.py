"""Community detection on the zone flow graph.

Modularity is optimized with a Louvain-style algorithm: zones move to the neighbouring community
with the highest gain, then whole communities do the same, until neither phase improves it. Each
iteration moves a batch of nodes and is accepted only if modularity increases, which guarantees termination.

Edge weights and node volumes are normalized by the total number of trip endpoints.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from triplake.graph.flows import zone_flows
from triplake.operators.zones import with_zone_columns
from triplake.plans.silver import dataset_trips
from triplake.scratch import Store, cut_lineage, temporary_copies
from triplake.sources.dataset import Dataset


@dataclass(frozen=True)
class _Clustering:
    """A scored clustering: each node's ``volume``, ``community``, best ``target`` community and modularity ``gain``."""

    nodes: DataFrame
    modularity: float
    best_gain: float
    best_node: int
    best_goes_up: bool


def zone_communities(
    trips: DataFrame, zones: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Return each zone's official borough and its community, identified by the community's smallest zone ID.

    The search starts from singleton communities and restarts from the boroughs only if they have higher modularity.
    At convergence, no single zone move or merge of two communities improves modularity by more than ``min_gain``.
    """
    flows = zone_flows(trips)
    flow_count, trip_count = flows.agg(F.count("*"), F.sum("trips")).first()
    endpoints = flows.selectExpr(
        "bigint(origin)", "bigint(destination)", "trips"
    ).selectExpr(
        "stack(2, origin, destination, destination, origin) AS (node, neighbour)",
        "trips",
    )
    trip_share = F.sum("trips") / (2 * (trip_count or 1))
    nodes = endpoints.groupBy("node").agg(
        F.sum("trips").alias("trip_ends"), trip_share.alias("volume")
    )
    nodes = cut_lineage(with_zone_columns(nodes, zones, "node", borough="borough"))
    assignments = nodes.withColumn("community", F.col("node"))
    if flow_count:
        with temporary_copies(trips.sparkSession) as materialize:
            edges = materialize(
                endpoints.groupBy("node", "neighbour").agg(trip_share.alias("weight"))
            )
            clustering = _optimize_modularity(
                edges,
                _evaluate_clustering(edges, assignments, materialize),
                min_gain,
                materialize,
            )
            borough_clustering = _evaluate_clustering(
                edges, nodes.withColumn("community", F.xxhash64("borough")), materialize
            )
            if borough_clustering.modularity > clustering.modularity:
                clustering = _optimize_modularity(
                    edges, borough_clustering, min_gain, materialize
                )
            assignments = cut_lineage(clustering.nodes)
    community_ids = assignments.groupBy("community").agg(
        F.min("node").alias("community_id")
    )
    return (
        nodes.join(assignments.select("node", "community"), "node")
        .join(community_ids, "community")
        .selectExpr(
            "int(node) AS location_id",
            "borough",
            "trip_ends",
            "int(community_id) AS community_id",
        )
    )


def _optimize_modularity(
    edges: DataFrame, clustering: _Clustering, min_gain: float, materialize: Store
) -> _Clustering:
    while True:
        clustering = _move_nodes(edges, clustering, min_gain, materialize)
        community_edges, communities = _contract_graph(edges, clustering.nodes)
        singleton_clustering = _evaluate_clustering(
            community_edges, communities, materialize
        )
        if singleton_clustering.best_gain <= min_gain:
            return clustering
        merged_nodes = _move_nodes(
            community_edges, singleton_clustering, min_gain, materialize
        ).nodes
        merge_mapping = merged_nodes.selectExpr(
            "node AS community", "community AS merged"
        )
        assignments = clustering.nodes.join(merge_mapping, "community").selectExpr(
            "node", "volume", "merged AS community"
        )
        clustering = _evaluate_clustering(edges, assignments, materialize)


def _move_nodes(
    edges: DataFrame, clustering: _Clustering, min_gain: float, materialize: Store
) -> _Clustering:
    while clustering.best_gain > min_gain:
        for should_move in _candidate_move_filters(clustering):
            community = F.when(should_move, F.col("target")).otherwise(
                F.col("community")
            )
            candidate = _evaluate_clustering(
                edges, clustering.nodes.withColumn("community", community), materialize
            )
            if candidate.modularity > clustering.modularity + min_gain / 2:
                break
        clustering = candidate
    return clustering


def _candidate_move_filters(clustering: _Clustering) -> list[Column]:
    """Return predicates that select progressively smaller batches of nodes to move.

    The last selects only the best node, whose move is guaranteed to improve modularity. Nodes in a batch
    all move towards higher community IDs or all towards lower ones, so no two nodes swap communities.
    """
    same_direction = (F.col("target") > F.col("community")) == clustering.best_goes_up
    return [
        same_direction & (F.col("gain") > 0),
        same_direction & (F.col("gain") > clustering.best_gain / 2),
        F.col("node") == clustering.best_node,
    ]


def _evaluate_clustering(
    edges: DataFrame, assignments: DataFrame, materialize: Store
) -> _Clustering:
    """Compute a clustering's modularity and each node's best move.

    ``pull`` is the edge weight between a node and a community's other nodes, minus the weight expected by chance.
    """
    assignments = assignments.select("node", "volume", "community")
    volumes = assignments.groupBy(F.col("community").alias("target")).agg(
        F.expr("sum(volume) AS target_volume")
    )
    candidate_moves = (
        edges.join(
            assignments.selectExpr("node AS neighbour", "community AS target"),
            "neighbour",
        )
        .select("node", "target", "weight")
        .union(assignments.selectExpr("node", "community", "0D"))
        .groupBy("node", "target")
        .agg(F.expr("sum(weight) AS weight"))
        .join(volumes, "target")
        .join(assignments, "node")
        .withColumn(
            "pull",
            F.expr(
                "weight - volume * (target_volume - if(target = community, volume, 0))"
            ),
        )
    )
    metrics = Observation()
    nodes = materialize(
        candidate_moves.groupBy("node", "volume", "community")
        .agg(
            F.expr("max(struct(pull, target)) AS best"),
            F.expr("max(pull) FILTER (WHERE target = community) AS own_pull"),
        )
        .selectExpr(
            "node",
            "volume",
            "community",
            "own_pull",
            "best.target",
            "2 * (best.pull - own_pull) AS gain",
        )
        .observe(
            metrics,
            F.expr("sum(own_pull - volume * volume) AS modularity"),
            F.expr("max(struct(gain, node, target > community)) AS best"),
        )
    )
    return _Clustering(nodes, metrics.get["modularity"], *metrics.get["best"])


def _contract_graph(
    edges: DataFrame, assignments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Contract each community into one node with its own singleton community, and return the new edges and nodes."""
    community_edges = (
        edges.join(assignments.selectExpr("node", "community AS here"), "node")
        .join(
            assignments.selectExpr("node AS neighbour", "community AS there"),
            "neighbour",
        )
        .filter("here != there")
        .groupBy(F.col("here").alias("node"), F.col("there").alias("neighbour"))
        .agg(F.sum("weight").alias("weight"))
    )
    communities = assignments.groupBy("community").agg(F.sum("volume").alias("volume"))
    return cut_lineage(community_edges), communities.withColumn(
        "node", F.col("community")
    )


def zone_communities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zone communities from trip flows and list them alongside the official boroughs."""
    return zone_communities(
        dataset_trips(spark, data_dir), Dataset(spark, data_dir).zones()
    )
