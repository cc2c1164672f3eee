"""Fleet utilisation analytics: concurrent trips, idle time and poolable trips.

These reports compare trips that are close in time without a self-join: each converts trips
to events, partitions them into time blocks and scans every block in order. This handles skew:
even a zone or route with a third of all trips in one hour is distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.functions.numbers import floor_to, sum_if
from triplake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    date_key,
    epoch_micros,
)
from triplake.operators.dedupe import collapse_hot_rows
from triplake.operators.frames import broadcast_if_small
from triplake.operators.ordered import scan_in_blocks
from triplake.plans.silver import COMMON_SCHEMA, ROUTE, dataset_trips, with_known_route
from triplake.scratch import cut_lineage, stored_copy

BLOCK_MICROS = 10 * MICROS_PER_SECOND


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per service and day, and when it was first reached.

    A trip is active over the half-open interval [pickup, dropoff). Events are pre-aggregated by
    minute so that only those in the few candidate peak minutes are shuffled and sorted.
    """
    # A silver trip crosses midnight at most once. An extra start event at midnight makes days independent.
    events = (
        _with_epoch_micros(trips)
        .filter("pickup < dropoff")
        .withColumn("midnight", floor_to(F.col("dropoff"), MICROS_PER_DAY))
        .selectExpr(
            "service_type",
            "stack(3, pickup, 1, dropoff, -1, if(midnight > pickup, midnight, NULL), 1) AS (at, change)",
        )
        .filter("at IS NOT NULL")
        .withColumn("block", floor_to(F.col("at"), MICROS_PER_MINUTE))
    )
    minute_keys = ["service_type", "block"]
    cumulative_change = F.sum("change").over(
        Window.partitionBy(minute_keys).orderBy("at")
    )
    earliest_peak = F.timestamp_micros(F.min_by("at", F.struct(-F.col("level"), "at")))
    return (
        events.join(
            broadcast_if_small(cut_lineage(_find_candidate_peak_minutes(events))),
            minute_keys,
        )
        .groupBy(*minute_keys, "level_before", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("level", F.col("level_before") + cumulative_change)
        .groupBy(
            "service_type", date_key(F.timestamp_micros("block")).alias("service_date")
        )
        .agg(F.max("level").alias("peak_trips"), earliest_peak.alias("peak_at"))
        .filter("peak_trips > 0")
    )


def _find_candidate_peak_minutes(events: DataFrame) -> DataFrame:
    """Return the minutes whose trip starts could raise concurrency to the day's highest end-of-minute value."""
    day_window = Window.partitionBy(
        "service_type", floor_to(F.col("block"), MICROS_PER_DAY)
    )
    return (
        events.groupBy("service_type", "block")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
        .withColumn(
            "level_before",
            F.sum("change").over(day_window.orderBy("block")) - F.col("change"),
        )
        .withColumn(
            "highest", F.max(F.col("level_before") + F.col("change")).over(day_window)
        )
        .filter("starts > 0 AND level_before + starts >= highest")
        .select("service_type", "block", "level_before")
    )


def _with_epoch_micros(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "pickup": epoch_micros("pickup_datetime"),
            "dropoff": epoch_micros("dropoff_datetime"),
        }
    )


def dropoff_to_next_pickup(trips: DataFrame, max_wait_min: float = 60) -> DataFrame:
    """Count dropoffs followed by a pickup within ``max_wait_min`` and average the wait, per service and zone."""
    max_wait_micros = round(max_wait_min * MICROS_PER_MINUTE)
    events = (
        _with_epoch_micros(trips)
        .selectExpr(
            "service_type",
            """stack(2,
                do_location_id, dropoff, NULL,
                pu_location_id, pickup, pickup
            ) AS (zone, at, pickup)""",
        )
        .filter("zone IS NOT NULL")
    )
    within_max_wait = F.col("wait") <= max_wait_micros
    return (
        scan_in_blocks(
            collapse_hot_rows(events),
            ["service_type", "zone"],
            "at",
            BLOCK_MICROS,
            minima_after=["pickup"],
        )
        .withColumn("wait", F.col("pickup_after") - F.col("at"))
        .filter("pickup IS NULL")
        .groupBy("service_type", F.col("zone").alias("do_location_id"))
        .agg(
            F.sum("copies").alias("dropoffs"),
            sum_if(within_max_wait, "copies").alias("followed"),
            sum_if(
                within_max_wait, F.col("wait").cast("double") * F.col("copies")
            ).alias("micros"),
        )
        .withColumn(
            "avg_wait_min",
            F.try_divide(F.col("micros") / MICROS_PER_MINUTE, "followed"),
        )
        .drop("micros")
    )


def poolable_trips(trips: DataFrame, max_gap_min: float = 5) -> DataFrame:
    """Count distinct trips starting within ``max_gap_min`` of another on the same route, per pickup zone.

    Pairs are never materialised. Each trip opens an interval [pickup, pickup + gap]. Its earlier matches are the
    intervals still open at its pickup, and it has a later match if the next pickup falls within its own interval.
    """
    gap_micros = round(max_gap_min * MICROS_PER_MINUTE)
    departures = stored_copy(
        with_known_route(trips)
        .filter("fare_amount >= 0")
        .select(COMMON_SCHEMA.names)
        .distinct()
        .groupBy(*ROUTE, epoch_micros("pickup_datetime").alias("at"))
        .agg(F.count("*").alias("trips"), F.sum("trip_distance").alias("miles"))
    )
    # Ticks are half microseconds, so an interval's end event sorts just after any pickup at its inclusive upper bound.
    events = departures.selectExpr(
        *ROUTE,
        f"""stack(2,
            2 * at, trips, at, miles,
            2 * (at + {gap_micros}) + 1, -trips, NULL, NULL
        ) AS (tick, trips, pickup, miles)""",
    )
    is_poolable = F.expr(
        f"trips > 1 OR trips_before > 0 OR pickup_after - pickup <= {gap_micros}"
    )
    return (
        scan_in_blocks(
            events,
            ROUTE,
            "tick",
            2 * BLOCK_MICROS,
            sums_before=["trips"],
            minima_after=["pickup"],
        )
        .filter("pickup IS NOT NULL")
        .groupBy("pu_location_id")
        .agg(
            F.sum("trips").alias("trips"),
            sum_if(is_poolable, "trips").alias("poolable_trips"),
            sum_if(is_poolable, "miles").alias("poolable_miles"),
            F.expr("sum(trips * trips_before + trips * (trips - 1) DIV 2)").alias(
                "partner_pairs"
            ),
        )
    )


def peak_concurrent_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent trips per service and day, a lower bound on fleet size."""
    return peak_concurrent_trips(dataset_trips(spark, data_dir))


def dropoff_to_next_pickup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean time from a dropoff to the next pickup, per service and zone."""
    return dropoff_to_next_pickup(dataset_trips(spark, data_dir))


def poolable_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of trips per pickup zone that could have been pooled with another on the same route."""
    return poolable_trips(dataset_trips(spark, data_dir))
