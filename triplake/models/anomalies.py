"""Score each trip by its deviation from similar trips, to help auditors find faulty meters and overcharging.

Each signal compares one log-scaled trip metric with the trip's peer group. The deviation is a robust
z-score based on the group's median and interquartile range, so the anomalies themselves can't skew
the baseline. A trip with too few peers falls back to the baseline for its service type, and then to
the global baseline.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.hashing import row_hash
from triplake.functions.numbers import is_finite, signed_log
from triplake.functions.times import is_weekend
from triplake.operators.frames import broadcast_if_small, collect_bounded
from triplake.operators.ranks import nearest_rank, value_at_rank, with_cumulative_counts
from triplake.plans.silver import ROUTE, dataset_trips
from triplake.scratch import cut_lineage


class Signal(NamedTuple):
    """A metric expression, the columns that define its peer groups, and a lower bound on their spread."""

    figure: str
    peers: tuple[str, ...]
    min_spread: float


SIGNALS = {
    "distance": Signal("trip_distance", ROUTE, 0.15),
    "duration": Signal("duration_min", ("miles_step", "day_part", "weekend"), 0.15),
    "speed": Signal(
        "60 * trip_distance / greatest(duration_min, 1)",
        ("minutes_step", "day_part", "weekend"),
        0.2,
    ),
    "fare": Signal("fare_amount", ("service_type", "miles_step", "minutes_step"), 0.12),
    "tip": Signal(
        "tip_amount / greatest(abs(fare_amount), 1)", ("service_type",), 0.15
    ),
    "surcharges": Signal(
        "total_amount - fare_amount - tip_amount", ("service_type", "miles_step"), 0.5
    ),
}

# Cap on the absolute deviation, also assigned to non-finite values.
MAX_DEVIATION = 100.0

_BINS_PER_LOG_UNIT = 50
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_peer_baselines(trips: DataFrame, min_peers: int = 8) -> DataFrame:
    """Compute the ``centre`` and ``spread`` of every signal at each ``level``: peer group, service and global.

    Peer groups and services need at least ``min_peers`` trips to get their own baseline.
    """
    stack_args = ", ".join(f"'{name}', {name}_peers, {name}_value" for name in SIGNALS)
    group_keys = ["signal", "level", "peers"]
    histogram = (
        _with_signals(trips)
        .selectExpr(
            "service_peers",
            f"stack({len(SIGNALS)}, {stack_args}) AS (signal, peers, value)",
        )
        .filter(is_finite("value"))
        .withColumn(
            "bin", F.rint(F.col("value") * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT
        )
        .groupBy("signal", "peers", "service_peers", "bin")
        .count()
        .selectExpr(
            "signal",
            "bin",
            "count",
            "stack(3, 'close', peers, 'service', service_peers, 'all', 0L) AS (level, peers)",
        )
        .groupBy(*group_keys, "bin")
        .agg(F.sum("count").alias("count"))
    )
    q1, median, q3 = (
        value_at_rank("bin", nearest_rank(percent)) for percent in (25, 50, 75)
    )
    return (
        with_cumulative_counts(histogram, group_keys, "bin")
        .filter((F.col("total") >= min_peers) | (F.col("level") == "all"))
        .groupBy(group_keys)
        .agg(median.alias("centre"), ((q3 - q1) / _NORMAL_IQR).alias("spread"))
    )


def trip_anomaly_scores(
    trips: DataFrame, norms: DataFrame | None = None, threshold: float = 6.0
) -> DataFrame:
    """Add each trip's signed deviations, their L2 norm ``anomaly_score`` and the top contributor ``main_signal``.

    ``norms`` may hold baselines from an earlier period; by default they are computed from ``trips``.
    A signal with no baseline gets a deviation of ``MAX_DEVIATION``.
    """
    norms = cut_lineage(compute_peer_baselines(trips)) if norms is None else norms
    peer_baselines = broadcast_if_small(norms.filter("level = 'close'"))
    fallbacks = _fallback_baselines(norms)
    enriched_trips = _with_signals(trips)
    deviations = {}
    for name, signal in SIGNALS.items():
        lookup = peer_baselines.filter(F.col("signal") == name)
        lookup = lookup.selectExpr(
            f"peers AS {name}_peers", f"array(centre, spread) AS {name}_norm"
        )
        enriched_trips = enriched_trips.join(lookup, f"{name}_peers", "left")
        baseline = F.coalesce(f"{name}_norm", *fallbacks[name])
        deviation = (F.col(f"{name}_value") - baseline[0]) / F.greatest(
            baseline[1], F.lit(signal.min_spread)
        )
        clipped = F.greatest(
            F.lit(-MAX_DEVIATION), F.least(F.lit(MAX_DEVIATION), deviation)
        )
        deviations[f"{name}_deviation"] = F.when(
            is_finite(f"{name}_value"), clipped
        ).otherwise(MAX_DEVIATION)
    largest = F.greatest(*[F.abs(deviation) for deviation in deviations])
    main_signal = F.coalesce(
        *[
            F.when(F.abs(f"{name}_deviation") == F.nullifzero(largest), name)
            for name in SIGNALS
        ]
    )
    return (
        enriched_trips.withColumns(deviations)
        .select(*trips.columns, *deviations)
        .withColumn(
            "anomaly_score",
            F.sqrt(
                sum(F.col(deviation) * F.col(deviation) for deviation in deviations)
            ),
        )
        .withColumns(
            {
                "main_signal": main_signal,
                "is_anomaly": F.col("anomaly_score") >= threshold,
            }
        )
    )


def _fallback_baselines(norms: DataFrame) -> dict[str, list[Column]]:
    """Build each signal's fallback baseline expressions in priority order: the trip's service, then global."""
    fallbacks = {name: [] for name in SIGNALS}
    for row in collect_bounded(
        norms.filter("level != 'close'").orderBy(F.col("level") == "all"),
        "norms of services",
    ):
        applies = F.lit(row.level == "all") | (F.col("service_peers") == row.peers)
        fallbacks[row.signal].append(F.when(applies, F.lit([row.centre, row.spread])))
    return fallbacks


def _with_signals(trips: DataFrame) -> DataFrame:
    peer_features = {
        "miles_step": F.expr("ceil(6 * log1p(trip_distance))"),
        "minutes_step": F.expr("ceil(4 * log1p(duration_min))"),
        "day_part": F.expr("pickup_hour DIV 3"),
        "weekend": is_weekend("pickup_datetime"),
    }
    signals = {"service_peers": row_hash(["service_type"])}
    for name, signal in SIGNALS.items():
        signals[f"{name}_value"] = signed_log(F.expr(signal.figure))
        signals[f"{name}_peers"] = row_hash(signal.peers)
    return trips.withColumns(peer_features).withColumns(signals)


def trip_anomaly_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip by how unusual its combination of route, time, distance, duration and charges is."""
    return trip_anomaly_scores(dataset_trips(spark, data_dir))
