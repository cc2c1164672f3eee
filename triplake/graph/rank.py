"""Rank zones by weighted PageRank over the trip flow graph."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.graph.flows import zone_flows, zone_traffic
from triplake.operators.frames import broadcast_if_small
from triplake.plans.silver import dataset_trips
from triplake.scratch import cut_lineage

# Number of power iterations that run as a single job between checkpoints.
_STEPS_PER_CHECK = 8
# Ridge regularisation keeps the extrapolation weights small enough not to amplify rounding errors.
_RIDGE = 1e-10


def zone_flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each zone's PageRank, with edges weighted by trip count, to an L1 error of at most ``tolerance``.

    Teleportation and dangling nodes (zones with no outgoing trips) both add the same amount to every zone.
    That amount is fixed at 1, and the scores are normalised to sum to 1 at the end.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping factor must be at least 0 and below 1.")
    flows = zone_flows(trips)
    if flows.isEmpty():
        return zone_traffic(flows).withColumn("score", F.lit(0.0))
    zones = cut_lineage(zone_traffic(flows))
    scores = zones.select("location_id", F.lit(1 / (1 - damping)).alias("score"))
    transitions = broadcast_if_small(
        cut_lineage(_build_transitions(flows, zones, damping))
    )
    while True:
        for _ in range(_STEPS_PER_CHECK):
            scores = _power_iteration_step(scores, transitions)
        scores, total, residual = _extrapolate(cut_lineage(scores))
        if 2 * residual * damping / (1 - damping) <= total * tolerance:
            return zones.join(scores, "location_id").withColumn(
                "score", F.col("score") / total
            )


def _build_transitions(flows: DataFrame, zones: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped transition probability as ``share``, plus a zero-weight self-loop per zone."""
    trip_edges = (
        flows.withColumnRenamed("origin", "location_id")
        .join(zones, "location_id")
        .select(
            "location_id",
            "destination",
            (damping * F.col("trips") / F.col("trips_out")).alias("share"),
        )
    )
    return trip_edges.unionByName(
        zones.selectExpr("location_id", "location_id AS destination", "0D AS share")
    )


def _power_iteration_step(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Append the next score column. Self-loops retain zones with no incoming trips and carry earlier columns."""
    score_cols = scores.columns[1:]
    previous_scores = [
        F.expr(f"max(if(location_id = destination, {name}, NULL)) AS {name}")
        for name in score_cols
    ]
    return (
        transitions.join(scores, "location_id")
        .groupBy("destination")
        .agg(
            *previous_scores,
            F.expr(f"1 + sum(share * {score_cols[-1]}) AS score_{len(score_cols)}"),
        )
        .withColumnRenamed("destination", "location_id")
    )


def _extrapolate(scores: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the best ``score`` estimate from a sequence of iterations, with its sum and L1 residual.

    Power iteration converges slowly when districts exchange few trips. Reduced rank extrapolation finds the
    combination of iterations that minimises the residual; it is used only if it improves on the last iteration.
    """
    score_cols = scores.columns[1:]
    deltas = [f"({after} - {before})" for before, after in pairwise(score_cols)]
    by_step = scores.selectExpr(
        "*", f"posexplode(array({', '.join(deltas)})) AS (step, change)"
    ).groupBy("step")
    gram_rows = by_step.agg(
        *[F.expr(f"sum(change * {delta})") for delta in deltas]
    ).take(len(deltas))
    gram_matrix = np.array(sorted(gram_rows))[:, 1:]
    candidates = [np.eye(len(deltas))[-1], _solve_min_norm_weights(gram_matrix)]
    metrics = [
        f"struct(sum(abs({_weighted_sum_sql(deltas, weights)})), sum({_weighted_sum_sql(score_cols[1:], weights)}))"
        for weights in candidates
    ]
    (residual, total), weights = min(
        zip(scores.selectExpr(metrics).first(), candidates, strict=True),
        key=lambda pair: pair[0],
    )
    return (
        scores.selectExpr(
            "location_id", f"{_weighted_sum_sql(score_cols[1:], weights)} AS score"
        ),
        total,
        residual,
    )


def _solve_min_norm_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights summing to 1 that minimise the norm of a combination of vectors, given their Gram matrix."""
    *others, last = identity = np.eye(len(gram_matrix))
    basis = np.array(others) - last
    regularised = gram_matrix + _RIDGE * gram_matrix[-1, -1] * identity
    return (
        last
        + np.linalg.lstsq(
            basis @ regularised @ basis.T, -basis @ regularised @ last, rcond=None
        )[0]
        @ basis
    )


def _weighted_sum_sql(terms: list[str], weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight!r}D * {term}"
        for weight, term in zip(weights.tolist(), terms, strict=True)
    )


def zone_flow_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by weighted PageRank over the trip flow graph."""
    return zone_flow_rank(dataset_trips(spark, data_dir))
