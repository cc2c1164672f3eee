"""Sessionize pickups by zone. A session ends when the time between pickups exceeds the maximum gap.

Stored sessions are split at month boundaries, so a batch only rewrites the month partitions it has
trips for. The partial sessions are merged on read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.functions.numbers import floor_to
from triplake.functions.times import MICROS_PER_MINUTE, epoch_micros, month_key
from triplake.schemas import DOUBLE, TIMESTAMP, INT, LONG, STRING, schema_of
from triplake.sources.raw import RawFolder
from triplake.sources.table import Table
from triplake.streaming.layers import read_trip_stream
from triplake.streaming.runner import StreamOptions, merge_into, start_stream

SESSIONS_SCHEMA = schema_of(
    pu_location_id=INT,
    first_pickup=TIMESTAMP,
    last_pickup=TIMESTAMP,
    trips=LONG,
    revenue=DOUBLE,
)


class ZoneSessionStore:
    """Stores the pickup sessions of all zones for a fixed maximum gap between pickups."""

    def __init__(self, spark: SparkSession, gold_root: str, max_gap_min: float = 10):
        if max_gap_min <= 0:
            raise ValueError("The gap must be positive.")
        self.table = Table(
            spark,
            f"{gold_root}/zone_spells",
            schema_of(SESSIONS_SCHEMA, month=STRING),
            ("month",),
        )
        self._gap = round(max_gap_min * MICROS_PER_MINUTE)

    def follow(self, raw: RawFolder, options: StreamOptions) -> StreamingQuery:
        """Start a stream that updates the stored sessions, merging any that a late-arriving trip connects."""
        pickups = (
            read_trip_stream(raw, options)
            .filter("pu_location_id IS NOT NULL")
            .select(
                "pu_location_id",
                "pickup_datetime",
                "total_amount",
                month_key("pickup_date").alias("month"),
            )
        )
        handler = merge_into(
            self.table,
            self._pieces,
            lambda df: self._join(df, ["pu_location_id", "month"]),
        )
        return start_stream(pickups, options, handler, gap_micros=self._gap)

    def read(self, min_trips: int = 3) -> DataFrame:
        """Return sessions with at least ``min_trips`` trips, including those that may still be extended."""
        return self._join(self.table.read_or_empty(), ["pu_location_id"]).filter(
            F.col("trips") >= min_trips
        )

    def _pieces(self, pickups: DataFrame) -> DataFrame:
        """Pre-aggregate pickups into one partial session per zone, month and time bucket.

        Buckets are as wide as the maximum gap, so pickups in the same bucket always share a session.
        The row count per zone is bounded by the number of buckets, regardless of trip volume.
        """
        time_bucket = floor_to(epoch_micros("pickup_datetime"), self._gap)
        return (
            pickups.groupBy("pu_location_id", "month", time_bucket.alias("slot"))
            .agg(
                F.min("pickup_datetime").alias("first_pickup"),
                F.max("pickup_datetime").alias("last_pickup"),
                F.count("*").alias("trips"),
                F.sum("total_amount").alias("revenue"),
            )
            .drop("slot")
        )

    def _join(self, sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge partial sessions that overlap or are within the maximum gap of each other."""
        window = Window.partitionBy(*keys).orderBy("first_pickup")
        prev_max_end = F.max(epoch_micros("last_pickup")).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "after_break", epoch_micros("first_pickup") - prev_max_end > self._gap
            )
            .withColumn("spell_no", F.count_if("after_break").over(window))
            .groupBy(*keys, "spell_no")
            .agg(
                F.min("first_pickup").alias("first_pickup"),
                F.max("last_pickup").alias("last_pickup"),
                F.sum("trips").alias("trips"),
                F.sum("revenue").alias("revenue"),
            )
            .drop("spell_no")
        )
