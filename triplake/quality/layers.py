"""Read-only data quality checks and cross-layer reconciliation for the lake tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.hashing import summable_hash
from triplake.functions.numbers import sum_if, to_cents
from triplake.functions.times import date_key
from triplake.operators.frames import broadcast_if_small, union_all
from triplake.operators.zones import with_zone_columns
from triplake.plans.bronze import with_file_month
from triplake.plans.gold import DAILY_KEYS, HOURLY_KEYS, dataset_gold
from triplake.plans.loaded_files import landed_files
from triplake.plans.silver import conform, dataset_trips, rejection_reason
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import (
    ALL_FEEDS,
    PRICED_FEEDS,
    YELLOW,
    Feed,
    FeedFiles,
    FeedReader,
)
from triplake.sources.views import ReissuedFilesView

# Maps each check name to a SQL predicate that is true for failing silver rows.
SILVER_FAILURE_CONDITIONS = {
    "zone_missing": "pu_location_id IS NULL OR do_location_id IS NULL",
    "zone_unknown": "NOT (pu_location_id <=> pu_listed AND do_location_id <=> do_listed)",
    "negative_total": "total_amount < 0",
    "total_lost": "total_amount = 0 AND fare_amount > 0",
    "zero_duration": "duration_min = 0",
}


def table_quality_checks(
    trips: DataFrame, daily: DataFrame, hourly: DataFrame, zones: DataFrame
) -> DataFrame:
    """Count the failing rows per check. Each table is scanned once, and all checks run even if some fail."""
    zones = broadcast_if_small(zones)
    deduped_df = trips.groupBy(trips.columns).agg(F.count("*").alias("copies"))
    deduped_df = with_zone_columns(
        deduped_df, zones, "pu_location_id", pu_listed="location_id"
    )
    deduped_df = with_zone_columns(
        deduped_df, zones, "do_location_id", do_listed="location_id"
    )
    silver_checks = {
        name: sum_if(F.expr(condition), "copies")
        for name, condition in SILVER_FAILURE_CONDITIONS.items()
    }
    silver_checks["repeated_row"] = F.sum(F.col("copies") - 1)
    daily_checks = {
        "zone_missing": F.count_if(F.isnull("pu_location_id")),
        "negative_revenue": F.count_if(to_cents("revenue") < 0),
        "repeated_key": _count_duplicates(DAILY_KEYS),
    }
    return union_all(
        [
            _build_check_report("silver", deduped_df, F.sum("copies"), silver_checks),
            _build_check_report("daily", daily, F.count("*"), daily_checks),
            _build_check_report(
                "hourly",
                hourly,
                F.count("*"),
                {"repeated_key": _count_duplicates(HOURLY_KEYS)},
            ),
        ]
    )


def _count_duplicates(keys: tuple[str, ...]) -> Column:
    return F.count("*") - F.count_distinct(F.struct(*keys))


def _build_check_report(
    table_name: str, df: DataFrame, row_count: Column, checks: Mapping[str, Column]
) -> DataFrame:
    metrics = {"rows_checked": row_count, **checks}
    return (
        df.agg(*[F.zeroifnull(metric).alias(name) for name, metric in metrics.items()])
        .unpivot("rows_checked", list(checks), "check_name", "rows_failed")
        .selectExpr(
            f"'{table_name}' AS table_name",
            "check_name",
            "rows_checked",
            "rows_failed",
            "rows_failed = 0 AS passed",
        )
    )


def layer_reconciliation(
    bronze: FeedReader, trips: DataFrame, daily: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Reconcile trip counts per service and day. A day is balanced if every layer matches bronze's valid row count."""
    keys = ["service_type", "pickup_date"]
    layer_counts_df = union_all(
        [
            union_all(conform(bronze.read(feed), feed) for feed in PRICED_FEEDS)
            .groupBy("service_type", date_key("pickup_datetime").alias("pickup_date"))
            .agg(
                F.count("*").alias("bronze_rows"),
                F.count(rejection_reason()).alias("rejected_rows"),
            ),
            trips.groupBy(keys).agg(F.count("*").alias("silver_rows")),
            daily.select(*keys, F.col("trips").alias("daily_trips")),
            hourly.select(*keys, F.col("trips").alias("hourly_trips")),
        ]
    )
    counts = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in layer_counts_df.columns
        if name not in keys
    ]
    balanced = "bronze_rows - rejected_rows = silver_rows AND silver_rows = daily_trips AND silver_rows = hourly_trips"
    return (
        layer_counts_df.groupBy(keys)
        .agg(*counts)
        .withColumn("balanced", F.expr(balanced))
    )


def bronze_stale_months(
    raw: FeedFiles, bronze: FeedReader, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Return raw and bronze row counts per feed and month, flagging the month as stale if any row differs.

    Incremental loads track files by name, so they miss reissued files. Comparing sums of row hashes
    detects these without shuffling the rows. A month whose raw files were archived is not stale, but
    one whose file was reissued empty is.
    """

    def hash_rows(df: DataFrame, feed: Feed, side: int) -> DataFrame:
        with_month_df = df if "month" in df.columns else with_file_month(df)
        columns = {
            "feed": F.lit(feed.name),
            "side": F.lit(side),
            "hash": summable_hash(feed.schema.names),
        }
        return with_month_df.withColumns(columns).select(*columns, "year", "month")

    layers = {1: raw, -1: bronze}
    hashed_dfs = [
        hash_rows(layer.read(feed), feed, side)
        for side, layer in layers.items()
        for feed in feeds
    ]
    raw_files_df = with_file_month(landed_files(raw, feeds)).select(
        "feed", "year", "month", F.lit(0).alias("side")
    )
    mismatch_condition = "sum(side) != 0 OR coalesce(sum(hash * side), 0) != 0"
    return (
        union_all([*hashed_dfs, raw_files_df])
        .groupBy("feed", "year", "month")
        .agg(
            F.expr("count_if(side = 1) AS raw_rows"),
            F.expr("count_if(side = -1) AS bronze_rows"),
            F.expr(f"any(side = 0) AND ({mismatch_condition}) AS is_stale"),
        )
    )


def table_quality_checks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten data quality checks on the silver and gold tables and count the rows that fail each."""
    trips_df = dataset_trips(spark, data_dir)
    zones_df = Dataset(spark, data_dir).zones()
    return table_quality_checks(trips_df, *dataset_gold(spark, data_dir), zones_df)


def layer_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the layers per day and service when only bronze has ingested the reissued yellow files."""
    dataset = Dataset(spark, data_dir)
    trips_df = dataset_trips(spark, data_dir)
    bronze = ReissuedFilesView(dataset, dataset.reissued(), YELLOW)
    return layer_reconciliation(bronze, trips_df, *dataset_gold(spark, data_dir))


def bronze_stale_months_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the bronze months that need reloading after the reissued yellow files replace the originals."""
    dataset = Dataset(spark, data_dir)
    return bronze_stale_months(
        ReissuedFilesView(dataset, dataset.reissued(), YELLOW), dataset
    )
