"""Audits of source-reported timestamps: ride-hailing event times and change feed lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    epoch_seconds,
    utc_date,
)
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import FHVHV, FeedReader


def fhvhv_clock_audit(source: FeedReader, tolerance_sec: int = 60) -> DataFrame:
    """Count raw rides with missing or out-of-order timestamps, or a misreported duration, per FHVHV licensee.

    Wait times and driver pay depend on these timestamps, so this shows which licensees report them reliably.
    """
    elapsed_sec = epoch_seconds(FHVHV.dropoff) - epoch_seconds(FHVHV.pickup)
    violations = {
        "arrival_missing": F.expr("on_scene_datetime IS NULL"),
        "arrival_before_request": F.expr("on_scene_datetime < request_datetime"),
        "pickup_before_request": F.expr("pickup_datetime < request_datetime"),
        "pickup_before_arrival": F.expr("pickup_datetime < on_scene_datetime"),
        "dropoff_before_pickup": F.expr("dropoff_datetime < pickup_datetime"),
        "length_misreported": ~F.col("trip_time").between(
            elapsed_sec - tolerance_sec, elapsed_sec + tolerance_sec
        ),
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in violations.items()
    ]
    return (
        source.read(FHVHV)
        .groupBy("hvfhs_license_num")
        .agg(F.count("*").alias("rides"), *counts)
    )


def change_feed_lag(messages: DataFrame, late_after_sec: float = 60) -> DataFrame:
    """Summarize redeliveries, late changes and publish lag per change date.

    The maximum lag is how long after a day ends the replica may still receive changes for it.
    """
    lag = (
        epoch_micros("published_at") - epoch_micros("changed_at")
    ) / MICROS_PER_SECOND
    return (
        messages.groupBy(
            "lsn", utc_date("changed_at").alias("change_date"), lag.alias("lag_sec")
        )
        .count()
        .groupBy("change_date")
        .agg(
            F.count("*").alias("changes"),
            F.sum(F.col("count") - 1).alias("redeliveries"),
            F.count_if(F.col("lag_sec") > late_after_sec).alias("late_changes"),
            F.avg("lag_sec").alias("avg_lag_sec"),
            F.max("lag_sec").alias("max_lag_sec"),
        )
        .withColumn("change_date", F.col("change_date").cast("string"))
    )


def fhvhv_clock_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides with missing, out-of-order or inconsistent timestamps per FHVHV licensee."""
    return fhvhv_clock_audit(Dataset(spark, data_dir))


def change_feed_lag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily lag and redelivery metrics for the source database's change feed."""
    return change_feed_lag(Dataset(spark, data_dir).change_messages())
