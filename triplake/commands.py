"""CLI commands. Each function's name defines the command name, and its parameters define the options."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from triplake import analyses
from triplake.analyses import LakeInputs
from triplake.analytics import dashboard, summaries
from triplake.lake import Lake
from triplake.models.trip_models import MODELS, picked_up_since
from triplake.plans import (
    catalog,
    changes,
    daily_batch,
    diagnostics,
    incremental,
    orders,
)
from triplake.plans.bronze import Bronze, append_new_files, ingest, replace_months
from triplake.plans.compaction import compact
from triplake.plans.gold import build_gold, daily_table
from triplake.plans.reissue import backfill_reissue
from triplake.plans.retention import archive_old_trips, retention_summary
from triplake.plans.silver import (
    build_distinct_trips,
    build_quarantine,
    build_silver,
    trips_table,
)
from triplake.plans.sweep import ingest_readable_files
from triplake.quality.file_schemas import raw_schema_differences
from triplake.queries import dataset_queries
from triplake.scratch import cached
from triplake.sources.dataset import MESSAGES_SCHEMA, ORDER_LINES_SCHEMA, ZONES_SCHEMA
from triplake.sources.feeds import ALL_FEEDS, PRICED_FEEDS, Feed
from triplake.sources.raw import RawFolder
from triplake.sources.registration import DEFAULT_DATABASE
from triplake.streaming import layers, live_totals
from triplake.streaming.change_feed import DEFAULT_IDS_PER_RANGE, read_change_stream
from triplake.streaming.mirror import TripMirror
from triplake.streaming.runner import StreamOptions, await_streams
from triplake.streaming.spells import ZoneSessionStore
from triplake.streaming.unclosed import UnclosedTripTracker

PRINTED_ROWS = 1000
COMMANDS: dict[str, Callable[..., int | None]] = {}


def command(function: Callable[..., int | None]) -> Callable[..., int | None]:
    """Register a function as a CLI command. The function may return an exit code."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _show(df: DataFrame) -> None:
    df.show(PRINTED_ROWS, truncate=False)


def _write_or_show(df: DataFrame, output: str) -> None:
    """Write Parquet to ``output``, which must not exist yet, or print the first rows if no path is given."""
    if output:
        df.write.parquet(output)
    else:
        _show(df)


def _get_by_name(name: str, registry: Mapping[str, Callable]) -> Callable:
    if name not in registry:
        choices = [
            f"  {key}: {function.__doc__.splitlines()[0]}"
            for key, function in registry.items()
        ]
        raise SystemExit("\n".join(["Give one of these with --name:", *choices]))
    return registry[name]


@command
def daily(
    spark: SparkSession,
    lake: str,
    database: str = DEFAULT_DATABASE,
    retries: int = 1,
    new_files_only: bool = False,
    mixed_schemas: bool = False,
) -> None:
    """Run the bronze, silver, gold and register steps on all files in LAKE/raw, or on new files only."""
    daily_batch.run_daily_batch(
        spark, Lake(lake), database, retries, new_files_only, mixed_schemas
    )
    _show(
        daily_batch.layer_totals(spark, Lake(lake), database).orderBy(
            "table_name", "service_type"
        )
    )


@command
def bronze(
    spark: SparkSession,
    raw: str,
    bronze: str,
    feeds: Sequence[Feed] = ALL_FEEDS,
    mixed_schemas: bool = False,
) -> None:
    """Ingest all raw files into bronze, overwriting the months given in their file names."""
    ingest(RawFolder(spark, raw, mixed_schemas), Bronze(spark, bronze), feeds)


@command
def bronze_append(
    spark: SparkSession,
    raw: str,
    bronze: str,
    feeds: Sequence[Feed] = ALL_FEEDS,
    mixed_schemas: bool = False,
) -> None:
    """Append raw files that have not yet been ingested into bronze."""
    for run in append_new_files(
        RawFolder(spark, raw, mixed_schemas), Bronze(spark, bronze), feeds
    ):
        print(f"{run.feed}: added {run.files_added} files with {run.rows_added} rows")


@command
def bronze_sweep(
    spark: SparkSession,
    raw: str,
    bronze: str,
    feeds: Sequence[Feed] = ALL_FEEDS,
    output: str = "",
    mixed_schemas: bool = False,
) -> None:
    """Ingest all readable files under RAW regardless of name, quarantine unreadable ones, and report on each file."""
    _write_or_show(
        ingest_readable_files(
            RawFolder(spark, raw, mixed_schemas), Bronze(spark, bronze), feeds
        ),
        output,
    )


@command
def bronze_replace(
    spark: SparkSession,
    raw: str,
    bronze: str,
    feed: Feed,
    files: Sequence[str],
    mixed_schemas: bool = False,
) -> None:
    """Reload the bronze months covered by republished raw files."""
    replace_months(
        RawFolder(spark, raw, mixed_schemas), Bronze(spark, bronze), feed, files
    )


@command
def silver(
    spark: SparkSession, bronze: str, silver: str, feeds: Sequence[Feed] = PRICED_FEEDS
) -> None:
    """Rebuild the trips table from bronze."""
    build_silver(Bronze(spark, bronze), silver, feeds)


@command
def silver_distinct(spark: SparkSession, bronze: str, silver: str) -> None:
    """Rebuild the deduplicated trips table, with an occurrence count for each trip."""
    build_distinct_trips(Bronze(spark, bronze), silver)


@command
def silver_quarantine(
    spark: SparkSession, raw: str, silver: str, mixed_schemas: bool = False
) -> None:
    """Rebuild the quarantine table of rows rejected during cleaning, with source files and rejection reasons."""
    build_quarantine(RawFolder(spark, raw, mixed_schemas), silver)


@command
def silver_refresh(
    spark: SparkSession, raw: str, silver: str, mixed_schemas: bool = False
) -> None:
    """Incrementally load new raw files into the trips table."""
    print(
        f"Added: {incremental.refresh_silver(RawFolder(spark, raw, mixed_schemas), silver)}"
    )


@command
def silver_compact(
    spark: SparkSession, silver: str, target_mb: int = 128, output: str = ""
) -> None:
    """Compact small files in the trips table."""
    _write_or_show(
        compact(trips_table(spark, silver), target_mb * 2**20).filter(
            "files_after < files_before"
        ),
        output,
    )


@command
def gold(
    spark: SparkSession, silver: str, gold: str, database: str = DEFAULT_DATABASE
) -> None:
    """Rebuild both gold tables from the trips table."""
    build_gold(spark, silver, gold, database)


@command
def gold_merge(
    spark: SparkSession,
    raw: str,
    gold: str,
    database: str = DEFAULT_DATABASE,
    mixed_schemas: bool = False,
) -> None:
    """Merge trips from new raw files into both gold tables."""
    daily_result, hourly_result = incremental.merge_gold(
        RawFolder(spark, raw, mixed_schemas), gold, database
    )
    print(
        f"Merged into the daily table: {daily_result}\nMerged into the hourly table: {hourly_result}"
    )


@command
def backfill(
    spark: SparkSession,
    lake: str,
    feed: Feed,
    files: Sequence[str],
    database: str = DEFAULT_DATABASE,
    mixed_schemas: bool = False,
) -> None:
    """Backfill bronze, silver and gold from republished files in LAKE/raw."""
    days = backfill_reissue(
        RawFolder(spark, Lake(lake).raw, mixed_schemas),
        Lake(lake),
        feed,
        files,
        database,
    )
    print(f"Redone: {days}")


@command
def archive(spark: SparkSession, lake: str, archive: str, before: str) -> None:
    """Move bronze and silver trips picked up before a cutoff date to the corresponding tables under ARCHIVE."""
    archive_old_trips(spark, Lake(lake), Lake(archive), before)
    _show(
        retention_summary(spark, Lake(lake), Lake(archive)).orderBy(
            "table_name", "service_type"
        )
    )


@command
def register(spark: SparkSession, gold: str, database: str = DEFAULT_DATABASE) -> None:
    """Register both gold directories as external tables, or refresh their partition metadata."""
    catalog.register_gold(spark, gold, database)


@command
def check_catalog(
    spark: SparkSession, database: str = DEFAULT_DATABASE, gold: str = ""
) -> None:
    """Print the databases, the gold database's tables and their descriptions. If GOLD is set, register it first."""
    if gold:
        catalog.register_gold(spark, gold, database)
    for heading, listing_df in catalog.catalog_listings(spark, database).items():
        print(heading)
        listing_df.show(listing_df.count(), truncate=False)


@command
def check_tables(spark: SparkSession, lake: str) -> int:
    """Run data quality checks on silver and gold. Exit with code 1 if any check fails."""
    with cached(
        analyses.analyse("table_quality_checks", LakeInputs(spark, Lake(lake)))
    ) as checks_df:
        _show(checks_df)
        return 0 if checks_df.filter("NOT passed").isEmpty() else 1


@command
def check_layers(spark: SparkSession, lake: str, output: str = "") -> int:
    """Reconcile bronze, silver and gold and report mismatched days. Exit with code 1 if there are any."""
    reconciliation_df = analyses.analyse(
        "layer_reconciliation", LakeInputs(spark, Lake(lake))
    )
    with cached(reconciliation_df.filter("NOT balanced")) as mismatches_df:
        _write_or_show(mismatches_df.orderBy("pickup_date", "service_type"), output)
        return 0 if mismatches_df.isEmpty() else 1


@command
def check_schemas(
    spark: SparkSession, raw: str, feeds: Sequence[Feed] = ALL_FEEDS, output: str = ""
) -> int:
    """Report raw file columns that differ from their feed's schema. Exit with code 1 if there are any."""
    schema_diff_df = raw_schema_differences(
        RawFolder(spark, raw).file_schemas(feeds)
    ).drop("file_id")
    _write_or_show(schema_diff_df, output)
    return 0 if schema_diff_df.isEmpty() else 1


@command
def check_write(spark: SparkSession, target: str) -> None:
    """Verify storage access by overwriting the TARGET table with two rows and reading them back."""
    diagnostics.verify_write_round_trip(
        spark,
        [(1, "first probe", 41), (2, "second probe", 37)],
        ("id", "name", "age"),
        target,
    )
    print(f"Wrote {target} and read it back.")


@command
def settings(spark: SparkSession, raw: str = "", output: str = "") -> None:
    """Print the effective settings with secrets redacted. If RAW is set, also check that each feed is readable."""
    _write_or_show(
        diagnostics.settings_report(spark, RawFolder(spark, raw) if raw else None),
        output,
    )


@command
def manifest(
    spark: SparkSession, raw: str, feeds: Sequence[Feed] = ALL_FEEDS, output: str = ""
) -> None:
    """List every raw file with its month, size and row count."""
    _write_or_show(
        RawFolder(spark, raw).manifest(feeds).orderBy("feed", "file_name"), output
    )


@command
def report(
    spark: SparkSession,
    name: Literal["revenue_by_day", "demand_by_hour", "top_zones_by_revenue"],
    database: str = DEFAULT_DATABASE,
    gold: str = "",
    output: str = "",
) -> None:
    """Run a dashboard report on the registered gold tables. If GOLD is set, register it first."""
    if gold:
        catalog.register_gold(spark, gold, database)
    _write_or_show(getattr(dashboard, name)(spark, database), output)


@command
def report_range(
    spark: SparkSession, gold: str, first_date: str, last_date: str, output: str = ""
) -> None:
    """Report trip counts, revenue and averages by zone and service for a date range."""
    kpis_df = dashboard.date_range_kpis(daily_table(spark, gold), first_date, last_date)
    _write_or_show(kpis_df.orderBy("pu_location_id", "service_type"), output)


@command
def export(
    spark: SparkSession, gold: str, output: str, database: str = DEFAULT_DATABASE
) -> None:
    """Export all three dashboard reports in full to OUTPUT, overwriting the previous export."""
    for table in dashboard.export_reports(spark, gold, output, database).values():
        print(f"Wrote {table.path}")


@command
def analyse(
    spark: SparkSession,
    lake: str,
    name: str = "",
    parameters: str = "{}",
    output: str = "",
    mixed_schemas: bool = False,
) -> None:
    """Run a report, audit or graph job on a lake, with PARAMETERS as a JSON object. Omit NAME to list the jobs."""
    _get_by_name(name, analyses.ANALYSES)
    _write_or_show(
        analyses.analyse(
            name, LakeInputs(spark, Lake(lake), mixed_schemas), **json.loads(parameters)
        ),
        output,
    )


@command
def route_sketches(
    spark: SparkSession, silver: str, gold: str, output: str = ""
) -> None:
    """Rebuild the daily route sketches and use them to estimate daily, monthly and overall distinct route counts."""
    sketch_table = summaries.route_sketch_table(spark, gold)
    sketch_table.overwrite(
        summaries.daily_route_sketches(trips_table(spark, silver).read())
    )
    _write_or_show(summaries.approx_distinct_routes(sketch_table.read()), output)


@command
def train(
    spark: SparkSession,
    lake: str,
    model: Literal["duration", "tip"],
    before: str,
    path: str,
) -> None:
    """Train a model on trips picked up before a cutoff date and save it to PATH."""
    inputs = LakeInputs(spark, Lake(lake))
    MODELS[model].train(
        inputs.trips.filter(~picked_up_since(before)), inputs.zones, path
    )


@command
def score(
    spark: SparkSession,
    lake: str,
    model: Literal["duration", "tip"],
    since: str,
    path: str,
    output: str = "",
) -> None:
    """Score trips picked up on or after a date using the model saved at PATH."""
    inputs = LakeInputs(spark, Lake(lake))
    _write_or_show(
        MODELS[model].score(
            inputs.trips.filter(picked_up_since(since)), inputs.zones, path
        ),
        output,
    )


@command
def orders_dedupe(
    spark: SparkSession, source: str, target: str, as_text: bool = False
) -> None:
    """Deduplicate an orders CSV by customer and write it with inferred types or with all columns as strings."""
    (orders.dedupe_csv_as_text if as_text else orders.dedupe_csv)(spark, source, target)


@command
def orders_validate(
    spark: SparkSession, lines: str, target: str, quarantine: str
) -> None:
    """Split a Parquet table of numbered CSV lines into typed orders and rejected lines."""
    orders.load_validated(
        spark.read.schema(ORDER_LINES_SCHEMA).parquet(lines), target, quarantine
    )


@command
def orders_upsert(
    spark: SparkSession, lines: str, target: str, buckets: int = orders.DEFAULT_BUCKETS
) -> None:
    """Upsert each customer's latest order from a Parquet table of numbered CSV lines."""
    orders.LatestOrders(spark, target, buckets).upsert(
        spark.read.schema(ORDER_LINES_SCHEMA).parquet(lines)
    )


@command
def decode_changes(spark: SparkSession, messages: str, target: str) -> None:
    """Rebuild the change, quarantine and history tables under TARGET from CDC messages."""
    changes_table, _ = changes.store_changes(
        spark.read.schema(MESSAGES_SCHEMA).parquet(messages), target
    )
    changes.build_history(changes_table.read(), target)


@command
def trips_as_of(
    spark: SparkSession, decoded: str, moment: str, output: str = ""
) -> None:
    """Show a snapshot of live trips as of a UTC timestamp, using the output directory of decode-changes."""
    _write_or_show(
        changes.trips_as_of(changes.changes_table(spark, decoded).read(), moment),
        output,
    )


@command
def stream_bronze(
    spark: SparkSession,
    raw: str,
    bronze: str,
    options: StreamOptions,
    feeds: Sequence[Feed] = ALL_FEEDS,
) -> None:
    """Stream incoming raw files into bronze."""
    await_streams(
        *layers.stream_bronze(
            RawFolder(spark, raw), Bronze(spark, bronze), options, feeds
        )
    )


@command
def stream_silver(
    spark: SparkSession,
    raw: str,
    silver: str,
    options: StreamOptions,
    distinct: bool = False,
) -> None:
    """Stream cleaned trips into silver. With --distinct, write to a deduplicated table."""
    start_stream = layers.stream_first_seen_trips if distinct else layers.stream_silver
    await_streams(start_stream(RawFolder(spark, raw), silver, options))


@command
def stream_hourly_demand(
    spark: SparkSession, raw: str, gold: str, options: StreamOptions
) -> None:
    """Update the hourly gold table as trips arrive."""
    await_streams(
        live_totals.stream_hourly_demand(RawFolder(spark, raw), gold, options)
    )


@command
def stream_borough_revenue(
    spark: SparkSession, raw: str, zones: str, gold: str, options: StreamOptions
) -> None:
    """Maintain trip counts and revenue per borough over one-hour windows that slide every 15 minutes."""
    zones_df = spark.read.schema(ZONES_SCHEMA).parquet(zones)
    await_streams(
        live_totals.stream_borough_revenue(
            RawFolder(spark, raw), zones_df, gold, options
        )
    )


@command
def stream_spells(
    spark: SparkSession,
    raw: str,
    gold: str,
    options: StreamOptions,
    max_gap_min: float = 10,
) -> None:
    """Sessionize pickups by zone as trips arrive."""
    await_streams(
        ZoneSessionStore(spark, gold, max_gap_min).follow(
            RawFolder(spark, raw), options
        )
    )


@command
def stream_mirror(
    spark: SparkSession,
    messages: str,
    target: str,
    options: StreamOptions,
    keep_revenue: bool = False,
    ids_per_range: int = DEFAULT_IDS_PER_RANGE,
) -> None:
    """Replicate a live trip database from its CDC messages, optionally maintaining daily revenue."""
    mirror = TripMirror(spark, target, ids_per_range)
    await_streams(
        mirror.follow(
            read_change_stream(spark, messages, options), options, keep_revenue
        )
    )


@command
def stream_unclosed(
    spark: SparkSession,
    messages: str,
    target: str,
    options: StreamOptions,
    max_open_min: float = 600,
    ids_per_range: int = DEFAULT_IDS_PER_RANGE,
) -> None:
    """Maintain the table of live trips that started but did not end within the timeout."""
    tracker = UnclosedTripTracker(spark, target, max_open_min, ids_per_range)
    await_streams(tracker.follow(read_change_stream(spark, messages, options), options))


@command
def query(spark: SparkSession, data: str, name: str = "", output: str = "") -> None:
    """Run a predefined query on a dataset directory. Omit NAME to list the queries."""
    _write_or_show(_get_by_name(name, dataset_queries())(spark, data), output)
