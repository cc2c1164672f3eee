"""Silver layer: trips from all priced feeds, conformed to a common schema with invalid rows removed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.times import date_key, epoch_seconds, utc_clock, utc_instant
from triplake.lake import Lake
from triplake.operators.frames import union_all
from triplake.plans.bronze import Bronze, ingest
from triplake.plans.loaded_files import list_files_by_feed, progress_for_files
from triplake.schemas import DOUBLE, TIMESTAMP, INT, LONG, STRING, schema_of
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import (
    ALL_FEEDS,
    PRICED_FEEDS,
    SRC_FILE,
    Feed,
    FeedFiles,
    FeedReader,
)
from triplake.sources.journal import TableJournal
from triplake.sources.table import Table

# Maximum distance and duration of a valid trip. Both bounds are inclusive.
MAX_MILES = 200
MAX_MINUTES = 600

PARTITION_COLUMNS = ("pickup_date", "service_type")
ROUTE = ("pu_location_id", "do_location_id")
COMMON_SCHEMA = schema_of(
    pickup_datetime=TIMESTAMP,
    dropoff_datetime=TIMESTAMP,
    pu_location_id=INT,
    do_location_id=INT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
    service_type=STRING,
)
TRIPS_SCHEMA = schema_of(
    COMMON_SCHEMA, duration_min=DOUBLE, pickup_date=STRING, pickup_hour=INT
)
QUARANTINE_SCHEMA = schema_of(
    service_type=STRING,
    src_file=STRING,
    pickup_datetime=TIMESTAMP,
    dropoff_datetime=TIMESTAMP,
    pu_location_id=INT,
    do_location_id=INT,
    trip_distance=DOUBLE,
    total_amount=DOUBLE,
    reason=STRING,
)


def trips_table(spark: SparkSession, silver_root: str) -> Table:
    return Table(spark, f"{silver_root}/trips", TRIPS_SCHEMA, PARTITION_COLUMNS)


def distinct_trips_table(spark: SparkSession, silver_root: str) -> Table:
    schema = schema_of(TRIPS_SCHEMA, copies=LONG)
    return Table(spark, f"{silver_root}/distinct_trips", schema, PARTITION_COLUMNS)


def quarantine_table(spark: SparkSession, silver_root: str) -> Table:
    return Table(
        spark,
        f"{silver_root}/quarantine",
        QUARANTINE_SCHEMA,
        ("reason", "service_type"),
    )


def conform(df: DataFrame, feed: Feed, carry: Sequence[str] = ()) -> DataFrame:
    """Map a feed's rows to the common schema, followed by the passthrough columns in ``carry``.

    Null amounts default to 0. If any component of the total is null, the whole total is null and so becomes 0.
    """

    def build_amount_expr(expression: str | None) -> str:
        return f"coalesce(try_cast({expression or 'NULL'} AS double), 0D)"

    return df.selectExpr(
        f"{feed.pickup} AS pickup_datetime",
        f"{feed.dropoff} AS dropoff_datetime",
        f"try_cast({feed.pickup_zone} AS int) AS pu_location_id",
        f"try_cast({feed.dropoff_zone} AS int) AS do_location_id",
        f"try_cast({feed.distance or 'NULL'} AS double) AS trip_distance",
        f"{build_amount_expr(feed.fare)} AS fare_amount",
        f"{build_amount_expr(feed.tip)} AS tip_amount",
        f"{build_amount_expr(' + '.join(feed.total_terms))} AS total_amount",
        f"'{feed.name}' AS service_type",
        *carry,
    )


def duration_min() -> Column:
    """Return the minutes from pickup to dropoff, with both timestamps floored to whole seconds first."""
    return (epoch_seconds("dropoff_datetime") - epoch_seconds("pickup_datetime")) / 60.0


def cleaning_rules(check_distance: bool = True) -> dict[str, Column]:
    """Return the predicates a conformed row must satisfy, keyed by rejection reason."""
    rules = {
        "missing_time": F.expr(
            "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL"
        ),
        "bad_distance": F.expr(f"trip_distance >= 0 AND trip_distance <= {MAX_MILES}"),
        "reversed_time": F.expr("dropoff_datetime >= pickup_datetime"),
        "too_long": duration_min() <= MAX_MINUTES,
    }
    if not check_distance:
        del rules["bad_distance"]
    return rules


def rejection_reason() -> Column:
    """Return the name of the first rule a conformed row fails, or null if the row is valid."""
    return F.coalesce(
        *[
            F.when(~rule.eqNullSafe(True), reason)
            for reason, rule in cleaning_rules().items()
        ]
    )


def clean(conformed_df: DataFrame, check_distance: bool = True) -> DataFrame:
    """Filter out invalid trips and add duration, pickup date and pickup hour. Supports streaming DataFrames."""
    for rule in cleaning_rules(check_distance).values():
        conformed_df = conformed_df.filter(rule)
    return conformed_df.withColumns(
        {
            **_times_as_utc(),
            "duration_min": duration_min(),
            "pickup_date": date_key("pickup_datetime"),
            "pickup_hour": F.hour(utc_clock("pickup_datetime")),
        }
    )


def _times_as_utc() -> dict[str, Column]:
    return {name: utc_instant(name) for name in ("pickup_datetime", "dropoff_datetime")}


def clean_trips(
    source: FeedReader, feeds: Sequence[Feed] = PRICED_FEEDS, carry: Sequence[str] = ()
) -> DataFrame:
    """Conform, clean and union the given feeds. Feeds without a distance column get only the time checks."""
    groups: dict[bool, list[DataFrame]] = {}
    for feed in feeds:
        groups.setdefault(feed.distance is not None, []).append(
            conform(source.read(feed), feed, carry)
        )
    return union_all(
        clean(union_all(dfs), has_distance) for has_distance, dfs in groups.items()
    )


def with_known_route(trips: DataFrame) -> DataFrame:
    """Filter to trips with non-null pickup and dropoff zones."""
    return trips.filter("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")


def daily_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue per day and service."""
    return trips.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )


def rejected_trips(
    source: FeedFiles, feeds: Sequence[Feed] = PRICED_FEEDS
) -> DataFrame:
    """Return the rows dropped by cleaning, with their source file and first failed rule."""
    return (
        union_all(conform(source.read(feed), feed, [SRC_FILE]) for feed in feeds)
        .withColumns({**_times_as_utc(), "reason": rejection_reason()})
        .filter("reason IS NOT NULL")
        .select(QUARANTINE_SCHEMA.names)
    )


def distinct_trips(
    source: FeedReader, feeds: Sequence[Feed] = PRICED_FEEDS
) -> DataFrame:
    """Return silver rows deduplicated on all raw feed columns, with the occurrence count in ``copies``."""

    def deduplicate_feed(feed: Feed) -> DataFrame:
        deduped_df = (
            source.read(feed)
            .groupBy(feed.schema.names)
            .agg(F.count("*").alias("copies"))
        )
        return conform(deduped_df, feed, ["copies"])

    return clean(union_all(deduplicate_feed(feed) for feed in feeds))


def build_silver(
    source: FeedReader, silver_root: str, feeds: Sequence[Feed] = PRICED_FEEDS
) -> Table:
    """Overwrite the trips table with the cleaned rows from ``source``, usually the bronze layer.

    Readers see the previous data during the write, and it is left intact if the write fails.
    """
    table = trips_table(source.spark, silver_root)
    progress = progress_for_files(list_files_by_feed(source, feeds))
    TableJournal(table).replace_all(clean_trips(source, feeds), progress)
    return table


def build_distinct_trips(source: FeedReader, silver_root: str) -> Table:
    """Overwrite the table of deduplicated trips."""
    table = distinct_trips_table(source.spark, silver_root)
    table.overwrite(distinct_trips(source))
    return table


def build_quarantine(source: FeedFiles, silver_root: str) -> Table:
    """Overwrite the quarantine table, which traces rows rejected from silver to their source files."""
    table = quarantine_table(source.spark, silver_root)
    table.overwrite(rejected_trips(source))
    return table


def dataset_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's silver rows without materializing them, so reports benefit from column pruning."""
    return clean_trips(Dataset(spark, data_dir))


def silver_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the priced feeds into bronze, then build and read the silver trips table."""
    lake = Lake.scratch(spark)
    bronze = Bronze(spark, lake.bronze)
    ingest(Dataset(spark, data_dir), bronze, PRICED_FEEDS)
    return build_silver(bronze, lake.silver).read()


def silver_four_feeds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read a trips table that includes the fhv feed, which has no distances or amounts."""
    return build_silver(
        Dataset(spark, data_dir), Lake.scratch(spark).silver, ALL_FEEDS
    ).read()


def silver_dedupe_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the deduplicated trips table, with each trip's raw occurrence count."""
    return build_distinct_trips(
        Dataset(spark, data_dir), Lake.scratch(spark).silver
    ).read()


def silver_quarantine_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the quarantine table, with each rejected row's first failed rule."""
    return build_quarantine(Dataset(spark, data_dir), Lake.scratch(spark).silver).read()
