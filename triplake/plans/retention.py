"""Move expired trips from bronze and silver to an archive. Raw files and gold are not modified.

A move writes to two tables. The source journal first records the move as started, and the archive journal records it
once the rows are appended, so the next run can resume an interrupted move without dropping or duplicating rows.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.times import utc_instant
from triplake.lake import Lake
from triplake.operators.frames import union_all
from triplake.plans.bronze import Bronze, ingest
from triplake.plans.loaded_files import (
    recorded_archives,
    read_committed,
    record_archive,
)
from triplake.plans.silver import build_silver, trips_table
from triplake.schemas import STRING, local_frame, schema_of
from triplake.session import run_concurrently, using_settings
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import ALL_FEEDS
from triplake.sources.journal import PENDING, TableJournal
from triplake.sources.storage import StoragePath
from triplake.sources.table import Partition, Table, as_is

EXAMPLE_CUT_OFF = "2024-07-15"


def archive_old_trips(
    spark: SparkSession, lake: Lake, archive: Lake, cut_off: str
) -> None:
    """Move trips picked up before 00:00 UTC on ``cut_off`` to tables with the same names in ``archive``.

    Rows with a null pickup time are retained, and partitions without expired rows aren't rewritten. The archive is
    registered in silver's journal so that backfills and gold rebuilds include its trips. A full rebuild of silver
    clears that registration, after which silver reflects only the contents of bronze.
    """
    cut_off = datetime.date.fromisoformat(cut_off).isoformat()
    _register_archive(
        Lake(StoragePath(spark, archive.root).qualified()),
        trips_table(spark, lake.silver),
    )
    bronze, moves = Bronze(spark, lake.bronze), []
    for feed in ALL_FEEDS:
        if (table := bronze.table(feed)).location.exists():
            moves.append(
                (
                    table,
                    Bronze(spark, archive.bronze).table_for(feed, table.read_paths([])),
                    feed.pickup,
                )
            )
    # Silver is partitioned by UTC pickup date, so each partition is either fully archived or fully retained.
    moves.append(
        (
            trips_table(spark, lake.silver),
            trips_table(spark, archive.silver),
            "pickup_date",
        )
    )
    # A task that reads a single file writes to a single partition, so no shuffle or sort is needed.
    one_file_per_task = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )
    }
    with using_settings(spark, one_file_per_task):
        run_concurrently(spark, lambda move: _archive_table(*move, cut_off), moves)


def is_being_archived(table: Table) -> bool:
    """Return whether a move is incomplete, in which case rows may exist in both the table and its archive."""
    return "archiving" in TableJournal(table).progress()


def _register_archive(archive: Lake, silver: Table) -> None:
    journal = TableJournal(silver)
    archive_table = trips_table(silver.spark, archive.silver)
    if archive in recorded_archives(journal):
        return
    if not silver.location.exists():
        raise FileNotFoundError(f"{silver.path} was never written.")
    if archive_table.has_data():
        raise RuntimeError(
            f"{archive_table.path} has trips that {silver.path} may hold too. Use a new archive."
        )
    archive_table.location.make_folder()
    record_archive(journal, archive)


def _archive_table(table: Table, archive: Table, pickup_col: str, cut_off: str) -> None:
    journal = TableJournal(table)
    if is_being_archived(table):
        prev_cut_off = journal.progress()["archiving"]["cut_off"]
        _finish_move(
            journal,
            archive,
            pickup_col,
            _affected_partitions(table, table.read(), pickup_col, prev_cut_off),
        )
    if partitions := _affected_partitions(
        table, read_committed(table), pickup_col, cut_off
    ):
        move = {"id": uuid.uuid4().hex, "cut_off": cut_off}
        journal.record(journal.progress() | {PENDING: True, "archiving": move})
        _finish_move(journal, archive, pickup_col, partitions)


def _affected_partitions(
    table: Table, df: DataFrame, pickup_col: str, cut_off: str
) -> set[Partition]:
    """Return the partitions with expired rows. ``df`` isn't scanned if ``pickup_col`` is a partition column."""
    if pickup_col in table.partition_by:
        partition_schema = schema_of(**dict.fromkeys(table.partition_by, STRING))
        df = local_frame(table.spark, table.stored_partitions(), partition_schema)
    return table.partitions_of(_filter_by_cut_off(df, pickup_col, cut_off))


def _finish_move(
    journal: TableJournal, archive: Table, pickup_col: str, partitions: set[Partition]
) -> None:
    state = journal.progress()
    archive_journal = TableJournal(archive)
    move = state.pop("archiving")
    del state[PENDING]
    df = journal.table.read_partitions(partitions)
    if archive_journal.progress() != move:
        archive_journal.append(
            _filter_by_cut_off(df, pickup_col, move["cut_off"]), move, as_is
        )
    journal.replace_partitions(
        _filter_by_cut_off(df, pickup_col, move["cut_off"], keep=True),
        state,
        partitions,
        as_is,
    )


def _filter_by_cut_off(
    df: DataFrame, pickup_col: str, cut_off: str, keep: bool = False
) -> DataFrame:
    """Return the rows before the cut-off, or all other rows if ``keep`` is set.

    ``pickup_col`` must hold timestamps without a time zone, or date strings.
    """
    is_expired = F.col(pickup_col).cast("date") < F.lit(cut_off).cast("date")
    return df.filter(~is_expired | F.isnull(pickup_col) if keep else is_expired)


def retention_summary(spark: SparkSession, lake: Lake, archive: Lake) -> DataFrame:
    """Count retained and archived rows per table and service, with the first retained and last archived pickups."""
    dfs = []
    for tier, is_kept in ((lake, True), (archive, False)):
        layers = [
            (
                "bronze",
                Bronze(spark, tier.bronze).table(feed),
                F.lit(feed.name),
                feed.pickup,
            )
            for feed in ALL_FEEDS
        ]
        layers.append(
            (
                "silver",
                trips_table(spark, tier.silver),
                F.col("service_type"),
                "pickup_datetime",
            )
        )
        for name, table, service, pickup_col in layers:
            columns = F.lit(name), service, utc_instant(pickup_col), F.lit(is_kept)
            dfs.append(
                table.read_or_empty()
                .select(*columns)
                .toDF("table_name", "service_type", "pickup", "is_kept")
            )
    return (
        union_all(dfs)
        .groupBy("table_name", "service_type")
        .agg(
            F.expr("count_if(is_kept) AS rows_kept"),
            F.expr("count_if(NOT is_kept) AS rows_archived"),
            F.expr("min(pickup) FILTER (WHERE is_kept) AS first_kept"),
            F.expr("max(pickup) FILTER (WHERE NOT is_kept) AS last_archived"),
        )
    )


def lake_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive trips before ``EXAMPLE_CUT_OFF`` and return the retention summary for bronze and silver."""
    lake = Lake.scratch(spark)
    archive = Lake.scratch(spark)
    bronze = Bronze(spark, lake.bronze)
    ingest(Dataset(spark, data_dir), bronze)
    build_silver(bronze, lake.silver)
    archive_old_trips(spark, lake, archive, EXAMPLE_CUT_OFF)
    return retention_summary(spark, lake, archive)
