"""The daily batch pipeline: raw files to bronze, silver, gold and the catalog.

Stages are idempotent: each either overwrites its output or tracks the files it has ingested, and Spark
commits a write's files only once all its tasks have succeeded. A stage can therefore be retried, and an
interrupted batch restarted, without any cleanup.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.lake import Lake
from triplake.operators.frames import union_all
from triplake.plans.bronze import Bronze, append_new_files, ingest
from triplake.plans.catalog import register_gold, scratch_database
from triplake.plans.gold import DAILY, HOURLY, build_gold
from triplake.plans.incremental import IncrementalLoad
from triplake.plans.reissue import backfill_reissue
from triplake.plans.silver import build_silver, trips_table
from triplake.schemas import quote_identifier
from triplake.scratch import cut_lineage
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import ALL_FEEDS, YELLOW, FeedFiles
from triplake.sources.raw import RawFolder
from triplake.sources.registration import DEFAULT_DATABASE
from triplake.sources.views import ClosedMonthsView, ReissuedFilesView

log = logging.getLogger(__name__)

Stage = Callable[[], object]


class StageFailed(RuntimeError):
    """Raised when a stage exhausts its retries. Downstream stages are not run."""

    def __init__(self, stage: str, attempts: int):
        super().__init__(
            f"The {stage} stage failed {attempts} times; later stages were not run."
        )
        self.stage = stage


def rebuilding_stages(
    source: FeedFiles, lake: Lake, database: str = DEFAULT_DATABASE
) -> dict[str, Stage]:
    """Return the stages of a full rebuild, in order. Each reads only the previous stage's stored output."""
    spark = source.spark
    bronze = Bronze(spark, lake.bronze)
    return {
        "bronze": lambda: ingest(source, bronze),
        "silver": lambda: build_silver(bronze, lake.silver),
        "gold": lambda: build_gold(spark, lake.silver, lake.gold, database),
        "register": lambda: register_gold(spark, lake.gold, database),
    }


def incremental_stages(
    source: FeedFiles, lake: Lake, database: str = DEFAULT_DATABASE
) -> dict[str, Stage]:
    """Return the stages of an incremental load, which produces the same tables as a rebuild from new files only.

    The files are listed once and each stage reads only the rows added by the previous stage, so the cost
    doesn't grow with the size of the lake.
    """
    spark = source.spark
    load = IncrementalLoad(source)
    return {
        "bronze": lambda: append_new_files(load.delivery, Bronze(spark, lake.bronze)),
        "silver": lambda: load.refresh_silver(lake.silver),
        "gold": lambda: load.merge_gold(lake.gold, database),
        "register": lambda: register_gold(spark, lake.gold, database),
    }


def run_stages(stages: Mapping[str, Stage], max_retries: int = 1) -> None:
    """Run stages sequentially, stopping at the first one that exhausts its retries."""
    if max_retries < 0:
        raise ValueError("The number of retries can't be negative.")
    for name, stage in stages.items():
        for attempt in range(max_retries + 1):
            try:
                stage()
            except Exception as error:
                if attempt == max_retries:
                    raise StageFailed(name, max_retries + 1) from error
                log.warning("The %s stage failed and is tried again: %s", name, error)
            else:
                log.info("The %s stage succeeded.", name)
                break


def run_daily_batch(
    spark: SparkSession,
    lake: Lake,
    database: str = DEFAULT_DATABASE,
    max_retries: int = 1,
    incremental: bool = False,
    mixed_schemas: bool = False,
) -> None:
    """Update all layers from the lake's raw files and register the gold tables in ``database``."""
    build_stages = incremental_stages if incremental else rebuilding_stages
    run_stages(
        build_stages(RawFolder(spark, lake.raw, mixed_schemas), lake, database),
        max_retries,
    )


def layer_totals(
    spark: SparkSession, lake: Lake, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return the end-of-batch report: row count, trips and revenue per table and service."""

    def select_measures(
        table_name: str,
        df: DataFrame,
        service_expr: str,
        trips_expr: str,
        revenue_expr: str,
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            f"{service_expr} AS service_type",
            f"bigint({trips_expr}) AS trips",
            f"double({revenue_expr}) AS revenue",
        )

    bronze = Bronze(spark, lake.bronze)
    layers = [
        *[
            select_measures("bronze", bronze.read(feed), f"'{feed.name}'", "1", "NULL")
            for feed in ALL_FEEDS
        ],
        select_measures(
            "silver",
            trips_table(spark, lake.silver).read(),
            "service_type",
            "1",
            "total_amount",
        ),
        select_measures(
            DAILY,
            spark.table(quote_identifier(database, DAILY)),
            "service_type",
            "trips",
            "revenue",
        ),
        select_measures(
            HOURLY,
            spark.table(quote_identifier(database, HOURLY)),
            "service_type",
            "trips",
            "NULL",
        ),
    ]
    return (
        union_all(layers)
        .groupBy("table_name", "service_type")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
        )
    )


def registered_totals(
    spark: SparkSession, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return the totals of both registered gold tables per day and service, to verify a recovery."""
    daily = spark.table(quote_identifier(database, DAILY))
    hourly = spark.table(quote_identifier(database, HOURLY)).withColumnRenamed(
        "trips", "hourly_trips"
    )
    return (
        union_all([daily, hourly])
        .groupBy("pickup_date", "service_type")
        .agg(
            *[F.sum(name).alias(name) for name in ("trips", "revenue", "hourly_trips")]
        )
    )


def daily_batch_incremental_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's totals after two incremental runs: one over the closed months and one over all files."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    database = scratch_database(spark, lake)
    for source in (ClosedMonthsView(dataset), dataset):
        run_stages(incremental_stages(source, lake, database))
    return layer_totals(spark, lake, database)


def gold_catalog_sync_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold totals SQL users see after an initial load, a merge and a backfill, with no manual refresh."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    database = scratch_database(spark, lake)
    snapshots = []

    def run_incremental_load(source: FeedFiles) -> None:
        load = IncrementalLoad(source)
        append_new_files(load.delivery, Bronze(spark, lake.bronze), [YELLOW])
        load.refresh_silver(lake.silver)
        load.merge_gold(lake.gold, database)

    def snapshot_totals(stage: str) -> None:
        snapshots.append(
            cut_lineage(
                registered_totals(spark, database).select(
                    F.lit(stage).alias("stage"), "*"
                )
            )
        )

    run_incremental_load(ClosedMonthsView(dataset))
    register_gold(spark, lake.gold, database)
    snapshot_totals("initial")
    run_incremental_load(dataset)
    snapshot_totals("merged")
    reissued_source = ReissuedFilesView(dataset, dataset.reissued(), YELLOW)
    backfill_reissue(
        reissued_source, lake, YELLOW, reissued_source.reissued_files, database
    )
    snapshot_totals("reissued")
    return union_all(snapshots)
