"""Bronze layer: unmodified raw rows in one table per feed, partitioned by the month in the source file name."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake.functions.file_names import (
    FileMonth,
    file_month,
    file_year,
    parse_file_month,
)
from triplake.functions.times import utc_instant
from triplake.lake import Lake
from triplake.operators.frames import union_all
from triplake.plans.loaded_files import loaded_files, new_files, replacing_months
from triplake.schemas import INT, LONG, STRING, empty_frame, local_frame, schema_of
from triplake.session import run_concurrently
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import ALL_FEEDS, SRC_FILE, YELLOW, Feed, FeedFiles
from triplake.sources.journal import TableJournal
from triplake.sources.raw import RawFolder
from triplake.sources.storage import StoragePath
from triplake.sources.table import Table, as_is
from triplake.sources.views import ClosedMonthsView, RawFileSnapshot, ReissuedFilesView


@dataclass(frozen=True)
class Bronze:
    """The bronze tables under one root. Each has its feed's schema plus any columns added by its source files."""

    spark: SparkSession
    root: str

    def table(self, feed: Feed) -> Table:
        added_schemas = [
            StructType.fromJson(json.loads(path.read_text()))
            for path in self._column_notes(feed)
        ]
        schema = schema_of(feed.schema, *added_schemas, year=STRING, month=STRING)
        return Table(self.spark, f"{self.root}/{feed.name}", schema, ("year", "month"))

    def table_for(self, feed: Feed, df: DataFrame) -> Table:
        """Return the feed's table after evolving its schema with new columns from ``df``. Never drops columns."""
        known_cols = {SRC_FILE, *self.table(feed).schema.names}
        if added_schema := StructType(
            [field for field in df.schema if field.name not in known_cols]
        ):
            schema_dir = self._columns_folder(feed)
            with schema_dir.work_folder() as staging_dir:
                (staging_dir / "draft").write_text(added_schema.json())
                (staging_dir / "draft").move_to(
                    schema_dir / f"{len(self._column_notes(feed)):06d}.json"
                )
        return self.table(feed)

    def _columns_folder(self, feed: Feed) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/{feed.name}/_added_columns")

    def _column_notes(self, feed: Feed) -> list[StoragePath]:
        schema_files = [
            entry
            for entry in self._columns_folder(feed).children()
            if entry.name.endswith(".json")
        ]
        return sorted(schema_files, key=lambda path: path.name)

    def read(self, feed: Feed) -> DataFrame:
        return self.table(feed).read()

    def file_names(self, feed: Feed) -> list[str] | None:
        files_by_feed = loaded_files(TableJournal(self.table(feed), as_reader=True))
        return None if files_by_feed is None else files_by_feed.get(feed.name, [])


class AppendResult(NamedTuple):
    """Number of files and rows appended for one feed by a run of ``append_new_files``."""

    feed: str
    files_added: int
    rows_added: int


def with_file_month(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` parsed from the source file name, or nulls if it doesn't match the pattern."""
    return df.withColumns({"year": file_year(SRC_FILE), "month": file_month(SRC_FILE)})


def _read_bronze_rows(
    source: FeedFiles, bronze: Bronze, feed: Feed, files: Sequence[str]
) -> DataFrame:
    """Read ``files``, merging their columns with the existing table's schema."""
    source = source.source if isinstance(source, RawFileSnapshot) else source
    table_schema = bronze.table(feed).schema
    if isinstance(source, RawFolder):
        return source.read_whole(feed, files, table_schema)
    return union_all(
        [
            empty_frame(bronze.spark, table_schema),
            with_file_month(source.read(feed, files)),
        ]
    )


def in_months(months: Collection[FileMonth]) -> Column:
    """Return whether a bronze row's partition is in ``months``, which may include the unknown month."""
    return F.concat_ws("-", "year", "month").isin(
        ["-".join(filter(None, month)) for month in months]
    )


def ingest(
    source: FeedFiles, bronze: Bronze, feeds: Sequence[Feed] = ALL_FEEDS
) -> None:
    """Load all raw files, overwriting the partition of each month found so that reruns are idempotent.

    Months whose raw files have all been archived stay in bronze.
    """
    run_concurrently(
        bronze.spark,
        lambda feed: overwrite_months(source, bronze, feed, source.file_names(feed)),
        feeds,
    )


def replace_months(
    source: FeedFiles, bronze: Bronze, feed: Feed, reissued_files: Collection[str]
) -> None:
    """Reload the month partitions of ``reissued_files``, leaving all other partitions untouched."""
    overwrite_months(
        source, bronze, feed, files_in_same_months(source, feed, reissued_files)
    )


def files_in_same_months(
    source: FeedFiles, feed: Feed, files: Collection[str]
) -> list[str]:
    """Return ``files`` and all other landed files that belong to the same bronze partitions."""
    landed_files = source.file_names(feed)
    if missing_files := set(files).difference(landed_files):
        raise FileNotFoundError(
            f"These {feed.name} files haven't landed: {sorted(missing_files)}"
        )
    months = {parse_file_month(name) for name in files}
    return [name for name in landed_files if parse_file_month(name) in months]


def overwrite_months(
    source: FeedFiles, bronze: Bronze, feed: Feed, files: list[str]
) -> None:
    """Overwrite the month partitions covered by ``files`` with the contents of those files."""
    df = _read_bronze_rows(source, bronze, feed, files)
    table = bronze.table_for(feed, df)
    with replacing_months(table, feed, files):
        old_files = table.stored_files({parse_file_month(name) for name in files})
        # Each input split belongs to one file, and therefore one month, so no shuffle is needed.
        table.overwrite_partitions(df, as_is)
        if old_files:
            # Rewritten months have rows. Re-read the input only for the others, to confirm it is empty before clearing.
            unchanged = {
                month
                for month, names in table.stored_files(old_files).items()
                if names == old_files[month]
            }
            table.clear_partitions(
                unchanged - table.partitions_of(df.filter(in_months(unchanged)))
            )


def append_new_files(
    source: FeedFiles, bronze: Bronze, feeds: Sequence[Feed] = ALL_FEEDS
) -> list[AppendResult]:
    """Incrementally append the files that haven't been loaded yet, without reading or rewriting existing rows."""

    def append_feed(feed: Feed) -> AppendResult:
        pending_files, progress = new_files(
            TableJournal(bronze.table(feed)), source, [feed]
        )
        if not pending_files:
            return AppendResult(feed.name, 0, 0)
        files = pending_files[feed.name]
        df = _read_bronze_rows(source, bronze, feed, files)
        appended_df = TableJournal(bronze.table_for(feed, df)).append_and_read(
            df, progress, as_is
        )
        if isinstance(source, RawFileSnapshot):
            source.note_copy(feed, files, appended_df)
        return AppendResult(feed.name, len(files), appended_df.count())

    return run_concurrently(bronze.spark, append_feed, feeds)


def month_summary(bronze: Bronze, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """Return the row count and pickup time range of each bronze partition."""
    return (
        union_all(
            bronze.read(feed).select(
                F.lit(feed.name).alias("feed"),
                "year",
                "month",
                utc_instant(feed.pickup).alias("pickup"),
            )
            for feed in feeds
        )
        .groupBy("feed", "year", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.min("pickup").alias("first_pickup"),
            F.max("pickup").alias("last_pickup"),
        )
    )


def bronze_append_new_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts for three daily incremental loads: the closed months, the remaining files, then a no-op."""
    dataset = Dataset(spark, data_dir)
    bronze = Bronze(spark, Lake.scratch(spark).bronze)
    run_stats = []
    for run_no, source in enumerate(
        [ClosedMonthsView(dataset), dataset, dataset], start=1
    ):
        results = append_new_files(source, bronze)
        row_counts = run_concurrently(
            spark, lambda feed: bronze.read(feed).count(), ALL_FEEDS
        )
        run_stats += [
            (run_no, *result, row_count)
            for result, row_count in zip(results, row_counts, strict=True)
        ]
    schema = schema_of(
        run_no=INT, feed=STRING, files_added=LONG, rows_added=LONG, rows_stored=LONG
    )
    return local_frame(spark, run_stats, schema)


def bronze_replace_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the yellow bronze table by month after reissued files replace the originals of the same name."""
    dataset = Dataset(spark, data_dir)
    bronze = Bronze(spark, Lake.scratch(spark).bronze)
    ingest(dataset, bronze, [YELLOW])
    updated_source = ReissuedFilesView(dataset, dataset.reissued(), YELLOW)
    replace_months(updated_source, bronze, YELLOW, updated_source.reissued_files)
    return (
        bronze.read(YELLOW)
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("row_count"), F.sum("total_amount").alias("total_amount")
        )
        .withColumn(
            "reloaded",
            in_months(
                {parse_file_month(name) for name in updated_source.reissued_files}
            ),
        )
    )
