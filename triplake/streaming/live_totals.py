"""Streaming trip aggregates. A late-arriving trip updates the totals for its pickup hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.functions.times import date_key, month_key
from triplake.operators.frames import broadcast_if_small
from triplake.operators.zones import with_zone_columns
from triplake.plans.gold import (
    HOURLY_KEYS,
    combine_hours,
    hourly_demand_by_zone,
    hourly_table,
)
from triplake.schemas import DOUBLE, TIMESTAMP, LONG, STRING, schema_of
from triplake.sources.raw import RawFolder
from triplake.sources.registration import DEFAULT_DATABASE, refresh_registered_table
from triplake.sources.table import Table
from triplake.streaming.layers import read_trip_stream
from triplake.streaming.runner import (
    MicroBatch,
    StreamOptions,
    merge_into,
    start_stream,
)

WINDOWS_SCHEMA = schema_of(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    borough=STRING,
    trips=LONG,
    revenue=DOUBLE,
)


def stream_hourly_demand(
    raw: RawFolder,
    gold_root: str,
    options: StreamOptions,
    database: str = DEFAULT_DATABASE,
) -> StreamingQuery:
    """Start a stream that adds each micro-batch's trip counts to the hourly gold table."""
    table = hourly_table(raw.spark, gold_root)
    merge_batch = merge_into(table, hourly_demand_by_zone, combine_hours)

    def process_batch(batch: MicroBatch) -> None:
        merge_batch(batch)
        refresh_registered_table(database, table)

    return start_stream(
        read_trip_stream(raw, options).select(*HOURLY_KEYS), options, process_batch
    )


def _windows_table(spark: SparkSession, gold_root: str) -> Table:
    return Table(
        spark,
        f"{gold_root}/borough_revenue_windows",
        schema_of(WINDOWS_SCHEMA, month=STRING),
        ("month",),
    )


def borough_revenue_windows(spark: SparkSession, gold_root: str) -> DataFrame:
    """Return the stored sliding-window aggregates for each borough."""
    return _windows_table(spark, gold_root).read_or_empty().select(WINDOWS_SCHEMA.names)


def stream_borough_revenue(
    raw: RawFolder,
    zones: DataFrame,
    gold_root: str,
    options: StreamOptions,
    window_min: int = 60,
    slide_min: int = 15,
) -> StreamingQuery:
    """Start a stream that aggregates trip counts and revenue by pickup borough over sliding windows."""
    if window_min % slide_min:
        raise ValueError("A window must last a whole number of slides.")
    zones = broadcast_if_small(zones)
    window_duration = f"{window_min} minutes"
    slide_duration = f"{slide_min} minutes"

    def sum_by_window(windows: DataFrame) -> DataFrame:
        keys = ("window_start", "window_end", "borough", "month")
        return windows.groupBy(*keys).agg(
            F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")
        )

    def aggregate_trips(trips: DataFrame) -> DataFrame:
        """Pre-aggregate by slide interval so that only subtotals are expanded into the overlapping windows."""
        return sum_by_window(
            with_zone_columns(trips, zones, "pu_location_id", borough="borough")
            .groupBy(
                F.window("pickup_datetime", slide_duration)["start"].alias(
                    "slide_start"
                ),
                "borough",
            )
            .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
            .select("*", F.window("slide_start", window_duration, slide_duration))
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .withColumn("month", month_key(date_key("window_start")))
        )

    stream = read_trip_stream(raw, options).select(
        "pickup_datetime", "pu_location_id", "total_amount"
    )
    handler = merge_into(
        _windows_table(raw.spark, gold_root), aggregate_trips, sum_by_window
    )
    return start_stream(
        stream, options, handler, window_min=window_min, slide_min=slide_min
    )
