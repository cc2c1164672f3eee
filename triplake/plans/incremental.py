"""Incrementally update silver and gold from newly landed files, without reading previously loaded trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.lake import Lake
from triplake.operators.frames import join_null_safe, union_all
from triplake.plans.gold import (
    DAILY,
    DAILY_KEYS,
    HOURLY,
    combine_days,
    combine_hours,
    daily_revenue_by_zone,
    daily_table,
    gold_tables,
    hourly_demand_by_zone,
    hourly_table,
    write_gold,
)
from triplake.plans.loaded_files import FilesByFeed, new_files, recorded_feeds
from triplake.plans.silver import (
    PARTITION_COLUMNS,
    build_silver,
    clean,
    conform,
    daily_totals,
    trips_table,
)
from triplake.scratch import cut_lineage
from triplake.session import run_concurrently
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import FEEDS_BY_NAME, PRICED_FEEDS, Feed, FeedFiles
from triplake.sources.journal import TableJournal, Progress
from triplake.sources.registration import DEFAULT_DATABASE, refresh_registered_table
from triplake.sources.table import Table
from triplake.sources.views import ClosedMonthsView, RawFileSnapshot

_SUMMARISE = {DAILY: daily_revenue_by_zone, HOURLY: hourly_demand_by_zone}
_COMBINE = {DAILY: combine_days, HOURLY: combine_hours}


class IncrementalLoad:
    """A single incremental run. New files are listed and cleaned once, regardless of the number of target tables.

    Each table tracks its own feeds and loaded files. A table that fell behind in a failed run is missing a
    different set of files, and reads them separately.
    """

    def __init__(self, source: FeedFiles):
        self.delivery = RawFileSnapshot(source)
        self._feeds: Sequence[Feed] = PRICED_FEEDS
        self._added_to_silver: tuple[FilesByFeed, DataFrame | None] = ({}, None)

    def refresh_silver(self, silver_root: str) -> FilesByFeed:
        """Append the trips from files not yet loaded into silver, and return those files.

        Late-arriving trips are appended to their date partition in a new file, so no existing data is rewritten.
        """
        journal = TableJournal(trips_table(self.delivery.spark, silver_root))
        self._feeds = recorded_feeds(journal, self._feeds)
        files, progress = self._lacking(journal.table)
        if files:
            self._added_to_silver = files, journal.append_and_read(
                self._trips_in(files), progress
            )
        return files

    def merge_gold(
        self, gold_root: str, database: str = DEFAULT_DATABASE
    ) -> list[FilesByFeed]:
        """Upsert aggregates from the files not yet loaded into each gold table, and return those files per table."""
        tables = gold_tables(self.delivery.spark, gold_root)
        (files, progress), hourly_files_and_progress = map(self._lacking, tables)

        def upsert(table: Table, df: DataFrame) -> None:
            TableJournal(table).merge(df, _COMBINE[table.name], progress)

        if files and (files, progress) == hourly_files_and_progress:
            write_gold(self._trips_in(files), gold_root, upsert)
            merged_files = [files, files]
        else:
            merged_files = run_concurrently(
                self.delivery.spark, self.merge_into, tables
            )
        for table in tables:
            refresh_registered_table(database, table)
        return merged_files

    def merge_into(self, table: Table) -> FilesByFeed:
        """Upsert aggregates from new files into a single gold table, and return those files."""
        files, progress = self._lacking(table)
        if files:
            TableJournal(table).merge(
                _SUMMARISE[table.name](self._trips_in(files)),
                _COMBINE[table.name],
                progress,
            )
        return files

    def _lacking(self, table: Table) -> tuple[FilesByFeed, Progress]:
        journal = TableJournal(table)
        return new_files(journal, self.delivery, recorded_feeds(journal, self._feeds))

    def _trips_in(self, files: FilesByFeed) -> DataFrame:
        appended_files, appended_trips = self._added_to_silver
        if files == appended_files:
            return appended_trips
        return union_all(
            clean(
                conform(self.delivery.read(feed, files[feed.name]), feed),
                feed.distance is not None,
            )
            for feed in map(FEEDS_BY_NAME.get, files)
        )


def refresh_silver(source: FeedFiles, silver_root: str) -> FilesByFeed:
    return IncrementalLoad(source).refresh_silver(silver_root)


def merge_gold(
    source: FeedFiles, gold_root: str, database: str = DEFAULT_DATABASE
) -> list[FilesByFeed]:
    return IncrementalLoad(source).merge_gold(gold_root, database)


def merge_daily_gold(source: FeedFiles, gold_root: str) -> FilesByFeed:
    return IncrementalLoad(source).merge_into(daily_table(source.spark, gold_root))


def merge_hourly_gold(source: FeedFiles, gold_root: str) -> FilesByFeed:
    return IncrementalLoad(source).merge_into(hourly_table(source.spark, gold_root))


def silver_incremental_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the closed months, append the remaining files, and return the totals per partition."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    table = build_silver(ClosedMonthsView(dataset), lake.silver)
    before = cut_lineage(
        table.read().groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("trips_before"))
    )
    refresh_silver(dataset, lake.silver)
    return (
        daily_totals(table.read())
        .join(before, list(PARTITION_COLUMNS), "left")
        .withColumn("trips_added", F.col("trips") - F.zeroifnull("trips_before"))
        .drop("trips_before")
    )


def gold_incremental_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the closed months, merge the remaining files, and return the daily table with each row's merge action."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    table = daily_table(spark, lake.gold)
    merge_daily_gold(ClosedMonthsView(dataset), lake.gold)
    before = cut_lineage(
        table.read().select(*DAILY_KEYS, F.col("trips").alias("trips_before"))
    )
    merge_daily_gold(dataset, lake.gold)
    merge_action = (
        F.when(F.col("trips_before").isNull(), "inserted")
        .when(F.col("trips_before") == F.col("trips"), "unchanged")
        .otherwise("updated")
    )
    merged = join_null_safe(table.read(), before, DAILY_KEYS, "left")
    return merged.withColumn("merge_action", merge_action).drop("trips_before")
