"""Detect changes in reissued monthly files and backfill them through the lake."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.file_names import parse_file_month
from triplake.functions.hashing import summable_hash
from triplake.functions.times import day_pushdown_filter, date_key, day_number
from triplake.lake import Lake
from triplake.operators.frames import collect_bounded, union_all
from triplake.plans.bronze import (
    Bronze,
    files_in_same_months,
    in_months,
    ingest,
    replace_months,
)
from triplake.plans.gold import build_gold, daily_table, gold_tables, write_gold
from triplake.plans.loaded_files import (
    recorded_archives,
    loaded_files,
    files_outside_months,
    replacing_months,
)
from triplake.plans.retention import is_being_archived
from triplake.plans.silver import (
    COMMON_SCHEMA,
    build_silver,
    clean,
    conform,
    trips_table,
)
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import SRC_FILE, YELLOW, Feed, FeedFiles
from triplake.sources.journal import TableJournal
from triplake.sources.registration import DEFAULT_DATABASE, refresh_registered_table
from triplake.sources.table import Partition, Table
from triplake.sources.views import ReissuedFilesView


class _ChangedDay(NamedTuple):
    number: int
    date: str
    has_new_trips: bool


def backfill_reissue(
    source: FeedFiles,
    lake: Lake,
    feed: Feed,
    reissued_files: Collection[str],
    database: str = DEFAULT_DATABASE,
) -> list[str]:
    """Backfill reissued files through all layers, reprocessing only the days whose trips changed.

    ``source`` holds the new file versions and bronze the old ones. Bronze is overwritten last, so rerunning
    an interrupted job detects the same changed days. Returns those days.

    Archived rows are included. Reprocessed data moves back into the lake until the next archival run.
    """
    spark = source.spark
    bronze = Bronze(spark, lake.bronze)
    silver = trips_table(spark, lake.silver)
    files = files_in_same_months(source, feed, reissued_files)
    _require_same_files(bronze, silver, feed, files)
    if any(map(is_being_archived, (bronze.table(feed), silver))):
        raise RuntimeError(
            f"Old trips of {lake.root} are being archived. If that job was stopped, run it again first."
        )

    archives = recorded_archives(TableJournal(silver))
    months = {parse_file_month(name) for name in files}
    archived_bronze = [
        Bronze(spark, archive.bronze).table(feed) for archive in archives
    ]
    bronze_df = union_all(
        [bronze.read(feed), *(table.read_or_empty() for table in archived_bronze)]
    )
    in_reissued_months = in_months(months)
    reissued_df = clean(conform(source.read(feed, files), feed))
    changed_days = _changed_days(
        clean(conform(bronze_df.filter(in_reissued_months), feed)), reissued_df
    )

    with ExitStack() as stack:
        tables = [silver, *gold_tables(spark, lake.gold)]
        for table in tables:
            stack.enter_context(replacing_months(table, feed, files))
        if changed_days:
            pushdown_filter = day_pushdown_filter(
                feed.pickup, [day.number for day in changed_days]
            )
            retained_df = clean(
                conform(bronze_df.filter(~in_reissued_months & pushdown_filter), feed)
            )
            silver.overwrite_partitions(
                _filter_to_days(retained_df.unionByName(reissued_df), changed_days)
            )
            removed_days = [day for day in changed_days if not day.has_new_trips]
            to_drop = _partitions(removed_days, feed) - silver.partitions_of(
                _filter_to_days(retained_df, removed_days)
            )
            for table in tables:
                table.clear_partitions(to_drop)
            for archive in archives:
                trips_table(spark, archive.silver).clear_partitions(
                    _partitions(changed_days, feed)
                )
            write_gold(
                silver.read_partitions(_partitions(changed_days, feed)),
                lake.gold,
                Table.overwrite_partitions,
            )
    for table in gold_tables(spark, lake.gold):
        refresh_registered_table(database, table)
    replace_months(source, bronze, feed, files)
    for table in archived_bronze:
        table.clear_partitions(months)
    return [day.date for day in changed_days]


def _filter_to_days(trips: DataFrame, days: Collection[_ChangedDay]) -> DataFrame:
    return trips.filter(F.col("pickup_date").isin([day.date for day in days]))


def _partitions(days: Collection[_ChangedDay], feed: Feed) -> set[Partition]:
    return {(day.date, feed.name) for day in days}


def _require_same_files(
    bronze: Bronze, silver: Table, feed: Feed, files: list[str]
) -> None:
    """Raise if bronze and silver were loaded from different files outside the reissued months.

    Days are rebuilt from bronze, so a mismatch would drop or duplicate trips.
    """
    bronze_files = bronze.file_names(feed)
    silver_files = loaded_files(TableJournal(silver))
    if bronze_files is None or silver_files is None:
        return
    if files_outside_months(bronze_files, files) != files_outside_months(
        silver_files.get(feed.name, []), files
    ):
        raise RuntimeError(
            f"Bronze and silver hold different {feed.name} files. Bring both up to date first."
        )


def _changed_days(old_df: DataFrame, new_df: DataFrame) -> list[_ChangedDay]:
    """Return the sorted days whose trips differ. Compares counts and summed row hashes to avoid shuffling trips."""
    signed_df = union_all(
        [old_df.withColumn("side", F.lit(-1)), new_df.withColumn("side", F.lit(1))]
    )
    daily_deltas = signed_df.groupBy("pickup_date").agg(
        F.sum("side").alias("count_change"),
        F.sum(summable_hash(COMMON_SCHEMA.names) * F.col("side")).alias("hash_change"),
        (F.max("side") == 1).alias("has_new_trips"),
    )
    changed_df = daily_deltas.filter("count_change != 0 OR hash_change != 0")
    changed_days = changed_df.select(
        day_number("pickup_date"), "pickup_date", "has_new_trips"
    )
    return sorted(
        _ChangedDay(*day) for day in collect_bounded(changed_days, "changed days")
    )


def diff_file_versions(old_df: DataFrame, new_df: DataFrame, feed: Feed) -> DataFrame:
    """Count unchanged, removed and added raw rows between two versions, per file and day.

    Identical rows are matched one to one, so a corrected trip counts as one removed and one added.
    """
    copy_counts = (
        union_all(
            [
                old_df.withColumn("is_new", F.lit(False)),
                new_df.withColumn("is_new", F.lit(True)),
            ]
        )
        .groupBy(feed.schema_with_file.names)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_copies"),
            F.count_if("is_new").alias("new_copies"),
        )
    )
    matched_count = F.least("old_copies", "new_copies")
    return copy_counts.groupBy(
        SRC_FILE, date_key(feed.pickup).alias("pickup_date")
    ).agg(
        F.sum(matched_count).alias("rows_unchanged"),
        F.sum(F.col("old_copies") - matched_count).alias("rows_removed"),
        F.sum(F.col("new_copies") - matched_count).alias("rows_added"),
    )


def reissue_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the reissued yellow files through silver and gold, and return the daily table."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    ingest(dataset, Bronze(spark, lake.bronze), [YELLOW])
    build_silver(dataset, lake.silver)
    build_gold(spark, lake.silver, lake.gold)
    reissued_view = ReissuedFilesView(dataset, dataset.reissued(), YELLOW)
    backfill_reissue(reissued_view, lake, YELLOW, reissued_view.reissued_files)
    return daily_table(spark, lake.gold).read()


def reissue_row_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, removed and added rows per reissued yellow file and day."""
    dataset = Dataset(spark, data_dir)
    reissue = dataset.reissued()
    return diff_file_versions(
        dataset.read(YELLOW, reissue.file_names(YELLOW)), reissue.read(YELLOW), YELLOW
    )
