"""Stream raw files into the bronze and silver layers as they land."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.functions.hashing import FINGERPRINT_COLUMNS, fingerprint
from triplake.functions.times import span_pushdown_filter, date_key, epoch_micros
from triplake.operators.frames import collect_bounded, union_all
from triplake.plans.bronze import Bronze, with_file_month
from triplake.plans.silver import (
    PARTITION_COLUMNS,
    TRIPS_SCHEMA,
    clean,
    conform,
    trips_table,
)
from triplake.schemas import LONG, schema_of
from triplake.scratch import cached
from triplake.sources.feeds import ALL_FEEDS, PRICED_FEEDS, Feed
from triplake.sources.raw import RawFolder
from triplake.sources.table import Table, as_is
from triplake.streaming.runner import (
    MicroBatch,
    StreamOptions,
    make_append_handler,
    start_stream,
)

_DEDUP_KEYS = ("service_type", "pickup_datetime", *FINGERPRINT_COLUMNS)


def read_trip_stream(raw: RawFolder, options: StreamOptions) -> DataFrame:
    """Read the three priced feeds as a single stream of conformed, cleaned silver trips."""
    return clean(
        union_all(
            conform(raw.stream(feed, options.files_per_batch), feed)
            for feed in PRICED_FEEDS
        )
    )


def stream_bronze(
    raw: RawFolder,
    bronze: Bronze,
    options: StreamOptions,
    feeds: Sequence[Feed] = ALL_FEEDS,
) -> list[StreamingQuery]:
    """Append each raw file to its feed's bronze table exactly once, using one streaming query per feed."""
    return [
        start_stream(
            with_file_month(raw.stream(feed, options.files_per_batch)),
            replace(options, checkpoint=f"{options.checkpoint}/{feed.name}"),
            make_append_handler(bronze.table(feed), as_is),
        )
        for feed in feeds
    ]


def stream_silver(
    raw: RawFolder, silver_root: str, options: StreamOptions
) -> StreamingQuery:
    """Clean incoming trips and append them to the trips table, regardless of how late they arrive."""
    return start_stream(
        read_trip_stream(raw, options),
        options,
        make_append_handler(trips_table(raw.spark, silver_root)),
    )


def first_seen_trips_table(spark: SparkSession, silver_root: str) -> Table:
    schema = schema_of(TRIPS_SCHEMA, **dict.fromkeys(FINGERPRINT_COLUMNS, LONG))
    return Table(spark, f"{silver_root}/first_seen_trips", schema, PARTITION_COLUMNS)


def stream_first_seen_trips(
    raw: RawFolder, silver_root: str, options: StreamOptions
) -> StreamingQuery:
    """Append only the first occurrence of each trip, deduplicating on all raw feed columns.

    A duplicate has the same partition and pickup time as the original, so the lookup is restricted to those.
    """
    table = first_seen_trips_table(raw.spark, silver_root)

    def read_with_fingerprint(feed: Feed) -> DataFrame:
        raw_df = raw.stream(feed, options.files_per_batch)
        return conform(
            raw_df.withColumns(fingerprint(feed.schema.names)),
            feed,
            FINGERPRINT_COLUMNS,
        )

    def process_batch(batch: MicroBatch) -> None:
        if journal := batch.journal_unless_applied(table):
            trips_df = _deduplicate_trips(batch.rows)
            if table.has_data():
                with cached(trips_df):
                    new_df = trips_df.join(
                        read_overlapping_trips(table, trips_df),
                        list(_DEDUP_KEYS),
                        "left_anti",
                    )
                    journal.append(new_df, batch.progress)
            else:
                journal.append(trips_df, batch.progress)

    return start_stream(
        clean(union_all(read_with_fingerprint(feed) for feed in PRICED_FEEDS)),
        options,
        process_batch,
    )


def _deduplicate_trips(trips_df: DataFrame) -> DataFrame:
    """Return one row per trip, grouping only by the dedup keys so that a join on them avoids another shuffle.

    Duplicates match in every column. ``pickup_date`` is recomputed because aggregating a string would force a sort.
    """
    agg_exprs = [
        F.max(name).alias(name)
        for name in trips_df.columns
        if name not in (*_DEDUP_KEYS, "pickup_date")
    ]
    return (
        trips_df.groupBy(*_DEDUP_KEYS)
        .agg(*agg_exprs)
        .withColumn("pickup_date", date_key("pickup_datetime"))
    )


def read_overlapping_trips(table: Table, trips_df: DataFrame) -> DataFrame:
    """Read existing trips for the days and services in ``trips_df``, pushing down each day's pickup time range."""
    pickup_micros = epoch_micros("pickup_datetime")
    day_ranges = trips_df.groupBy("pickup_date").agg(
        F.collect_set("service_type"), F.min(pickup_micros), F.max(pickup_micros) + 1
    )
    day_ranges = collect_bounded(day_ranges, "days of a batch")
    existing_df = table.read_partitions(
        [(day, service) for day, services, *_ in day_ranges for service in services]
    )
    return existing_df.filter(
        span_pushdown_filter(
            "pickup_datetime", [(start, end) for *_, start, end in day_ranges]
        )
    )
