"""Join-based connected components for large, sparse graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.scratch import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Given edges (``node``, ``other``), map each ``node`` to its ``root``, the smallest node in its component.

    The roots themselves are omitted. In each iteration a node's parent is its smallest neighbour; the edge to the
    parent is redirected to the grandparent, and any other edge to the parents of its endpoints (after Liu and Tarjan,
    2019). Path lengths halve, the edge count never grows, and no node's adjacency list is collected in one task.
    """
    node, root = F.col("node"), F.col("root")
    edges = store(_orient_edges(edges, node, F.col("other")))
    while not (parents := store(_parents_of_inner_nodes(edges))).isEmpty():
        node_parent = F.coalesce("node_parent", root)
        root_parent = F.coalesce("root_parent", root)
        joined = edges.join(parents.toDF("node", "node_parent"), "node", "left")
        joined = joined.join(parents.toDF("root", "root_parent"), "root", "left")
        edges = store(
            _orient_edges(
                joined,
                F.when(node_parent == root, node).otherwise(node_parent),
                root_parent,
            )
        )
    return edges


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _parents_of_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return the parent of each node with degree > 1 and a smaller neighbour. Stars rooted at their minimum have none."""
    neighbours = edges.union(edges.select("root", "node")).groupBy("node")
    node_stats = neighbours.agg(
        F.min("root").alias("parent"), F.count("*").alias("degree")
    )
    return node_stats.filter(
        (F.col("parent") < F.col("node")) & (F.col("degree") > 1)
    ).select("node", "parent")
