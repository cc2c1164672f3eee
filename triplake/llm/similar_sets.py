"""Cluster similar sets that share a MinHash bucket, without generating all pairs within a bucket.

1. Deduplicate identical sets into one node, so exact duplicates cost no more than a single text.
2. Compare each bucket member with the bucket's pivot only. This connects most of a cluster of near-duplicates
   at a cost linear in its size.
3. Treat a bucket as resolved if its non-pivot members are now in one component, since more edges would change
   nothing. Members of the remaining buckets go through an exact prefix filter, which finds the prefix groups
   that each of them could still match.
4. Compare each such node with two samples from every candidate prefix group, which connects it to a large
   cluster of similar sets in one step. Only nodes still in different components are compared with the whole group.

The result therefore connects at least the sets that an all-pairs comparison within each bucket would connect.
Every edge is verified against the full sets, and no caps are applied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.components import connected_components
from triplake.llm.relational import force_shuffle, aggregate_by_key
from triplake.scratch import Store

# Prefix group key: sets in a group have the same size and the same shingle at the same prefix position.
_KIND = ["shingle", "other_size", "other_room"]


def find_group_representatives(
    sketches: DataFrame,
    add_shingles: Callable[[DataFrame], DataFrame],
    percent: int,
    store: Store,
) -> DataFrame:
    """Map the ``digest`` of each non-empty set to ``first``, the smallest ``place`` in its group of similar sets.

    ``sketches`` has the fields of ``minhash.sketch`` and a ``place`` column, each set's source location and sort key.
    ``add_shingles`` adds the full ``shingles`` to rows with a ``place``; it only receives sets with a bucket collision.
    """
    unique_sets = sketches.filter(F.col("size") > 0).groupBy("digest")
    unique_sets = unique_sets.agg(
        F.min("place").alias("place"), F.first("buckets").alias("buckets")
    )
    nodes = store(unique_sets.withColumn("node", F.monotonically_increasing_id()))
    collisions = store(_find_bucket_collisions(nodes))
    colliding_nodes = nodes.select("node", "place").join(
        collisions.select("node").distinct(), "node"
    )
    sets = store(add_shingles(colliding_nodes).select("node", "shingles"))

    pivot_pairs = store(_pair_with_pivots(collisions))
    roots = connected_components(_confirmed(pivot_pairs, sets, percent), store)
    unresolved_sets = store(_unresolved_nodes(pivot_pairs, roots).join(sets, "node"))
    prefixes = store(_prefixes(unresolved_sets, percent))

    def merge_components(pairs: DataFrame, roots: DataFrame) -> DataFrame:
        edges = store(_confirmed(pairs, unresolved_sets.select(sets.columns), percent))
        return (
            roots
            if edges.isEmpty()
            else connected_components(edges.union(roots), store)
        )

    roots = merge_components(_sample_candidate_pairs(prefixes, percent), roots)
    roots = merge_components(
        _all_candidate_pairs(store(_with_component(prefixes, roots)), percent), roots
    )

    members = store(_with_component(nodes.select("node", "digest", "place"), roots))
    representatives = aggregate_by_key(members, "component", first=F.min("place"))
    return members.join(representatives, "component").select("digest", "first")


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with ``company`` as the total size of each node's shared buckets."""
    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = aggregate_by_key(
        memberships, "bucket", members=F.count("*")
    ).filter(F.col("members") > 1)
    total_size = F.sum("members").over(Window.partitionBy("node"))
    return memberships.join(shared_buckets.hint("shuffle_hash"), "bucket").select(
        "bucket", "node", total_size.alias("company")
    )


def _pair_with_pivots(collisions: DataFrame) -> DataFrame:
    """Pair each member with its bucket's pivot: the node with the highest ``company``, usually the original."""
    pivots = aggregate_by_key(
        collisions, "bucket", other=F.max(F.struct("company", "node"))["node"]
    )
    return (
        collisions.join(pivots, "bucket")
        .filter(F.col("node") != F.col("other"))
        .select("bucket", "node", "other")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    return (
        pairs.select("node", "other")
        .distinct()
        .join(sets, "node")
        .join(sets.toDF("other", "other_shingles"), "other")
        .filter(
            _meets_jaccard_threshold(
                percent, overlap, F.size("shingles"), F.size("other_shingles")
            )
        )
        .select("node", "other")
    )


def _meets_jaccard_threshold(
    percent: int, overlap: Column, size: Column, other_size: Column
) -> Column:
    """Check 100 * overlap >= percent * union using integer arithmetic, evaluating the overlap only once."""
    return (100 + percent) * overlap.cast("long") >= percent * (
        size.cast("long") + other_size
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


def _unresolved_nodes(pivot_pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return nodes that share a bucket with a node in another component and have not been compared with it."""
    memberships = _with_component(pivot_pairs.select("bucket", "node"), roots)
    mixed_buckets = aggregate_by_key(
        memberships, "bucket", mixed=F.min("component") < F.max("component")
    ).filter("mixed")
    return (
        memberships.join(mixed_buckets, "bucket").select("node", "component").distinct()
    )


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: its rarest shingles, of which similar sets must share one (Bayardo et al., 2007).

    ``room`` counts a shingle and all more frequent ones in its set, an upper bound on the overlap if this is the
    rarest shared shingle. Shingles unique to one set are dropped, so a text with many unique edits yields no rows.
    """
    size = F.size("shingles").cast("long").alias("size")
    occurrences = sets.select(
        "node", "component", size, F.explode("shingles").alias("shingle")
    )
    shared_shingles = aggregate_by_key(
        occurrences, "shingle", uses=F.count("*")
    ).filter(F.col("uses") > 1)
    frequency_window = Window.partitionBy("node").orderBy(F.desc("uses"), "shingle")
    return (
        occurrences.join(shared_shingles.hint("shuffle_hash"), "shingle")
        .select(
            "shingle",
            "node",
            "component",
            "size",
            F.row_number().over(frequency_window).alias("room"),
        )
        .filter(100 * F.col("room").cast("long") >= percent * F.col("size"))
    )


def _sample_candidate_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    pairs = _candidate_prefix_groups(prefixes, percent).select(
        "node", "component", F.inline("samples")
    )
    return pairs.filter(F.col("component") != F.col("other_component"))


def _all_candidate_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    pairs = _candidate_prefix_groups(prefixes, percent).join(
        _as_candidate_side(prefixes), _KIND
    )
    return pairs.filter(F.col("component") != F.col("other_component"))


def _candidate_prefix_groups(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pair each node with the prefix groups that could meet the threshold and occur in another component.

    A shingle's largest component is excluded from the probe side, so it is never joined with itself. A group's
    ``samples`` come from its components with the lowest and highest IDs.
    """
    component = F.col("component")
    candidate = F.struct("other_component", "other")
    counts = prefixes.groupBy("shingle", "component").count()
    largest_components = aggregate_by_key(
        counts, "shingle", leader=F.max(F.struct("count", "component"))["component"]
    )
    probe_side = prefixes.join(largest_components, "shingle").filter(
        component != F.col("leader")
    )
    prefix_groups = (
        _as_candidate_side(prefixes)
        .groupBy(_KIND)
        .agg(F.array(F.min(candidate), F.max(candidate)).alias("samples"))
    )
    return (
        force_shuffle(probe_side, "shingle")
        .join(prefix_groups, "shingle")
        .filter(
            _meets_jaccard_threshold(
                percent,
                F.least("room", "other_room"),
                F.col("size"),
                F.col("other_size"),
            )
        )
        .filter(F.col("samples.other_component") != F.array(component, component))
    )


def _as_candidate_side(prefixes: DataFrame) -> DataFrame:
    renames = {
        "node": "other",
        "component": "other_component",
        "size": "other_size",
        "room": "other_room",
    }
    return prefixes.withColumnsRenamed(renames)
