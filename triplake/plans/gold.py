"""Gold layer: daily revenue and hourly demand by pickup zone and service."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.numbers import weighted_mean
from triplake.functions.times import utc_date
from triplake.lake import Lake
from triplake.operators.frames import Transform, union_all
from triplake.plans.loaded_files import (
    recorded_archives,
    read_committed,
    progress_for_files,
    loaded_files,
)
from triplake.plans.silver import (
    PARTITION_COLUMNS,
    build_silver,
    dataset_trips,
    trips_table,
)
from triplake.schemas import DOUBLE, INT, LONG, STRING, schema_of
from triplake.scratch import cached, stored_copy
from triplake.session import run_concurrently
from triplake.sources.dataset import Dataset
from triplake.sources.journal import TableJournal
from triplake.sources.registration import DEFAULT_DATABASE, refresh_registered_table
from triplake.sources.table import Table

DAILY = "daily_revenue_by_zone"
HOURLY = "hourly_demand_by_zone"
DAILY_KEYS = ("pickup_date", "pu_location_id", "service_type")
HOURLY_KEYS = ("pickup_date", "pickup_hour", "pu_location_id", "service_type")
DAILY_SCHEMA = schema_of(
    pickup_date=STRING,
    pu_location_id=INT,
    service_type=STRING,
    trips=LONG,
    revenue=DOUBLE,
    avg_miles=DOUBLE,
    avg_duration_min=DOUBLE,
)
HOURLY_SCHEMA = schema_of(
    pickup_date=STRING,
    pickup_hour=INT,
    pu_location_id=INT,
    service_type=STRING,
    trips=LONG,
)


def daily_table(spark: SparkSession, gold_root: str) -> Table:
    return Table(spark, f"{gold_root}/{DAILY}", DAILY_SCHEMA, PARTITION_COLUMNS)


def hourly_table(spark: SparkSession, gold_root: str) -> Table:
    return Table(spark, f"{gold_root}/{HOURLY}", HOURLY_SCHEMA, PARTITION_COLUMNS)


def gold_tables(spark: SparkSession, gold_root: str) -> tuple[Table, Table]:
    return daily_table(spark, gold_root), hourly_table(spark, gold_root)


def daily_revenue_by_zone(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue, mean distance and mean duration per day, pickup zone and service."""
    return _aggregate_measures(trips, DAILY_KEYS)


def hourly_demand_by_zone(trips: DataFrame) -> DataFrame:
    """Count trips per day, hour, pickup zone and service."""
    return trips.groupBy(*HOURLY_KEYS).agg(F.count("*").alias("trips"))


def trip_measures() -> list[Column]:
    """Return the aggregate expressions that compute the daily table's four measures from silver rows."""
    return [
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_miles"),
        F.avg("duration_min").alias("avg_duration_min"),
    ]


def combined_measures() -> list[Column]:
    """Return the expressions that merge partial aggregates of the daily measures. Means are weighted by trip count."""
    return [
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        weighted_mean("avg_miles", "trips").alias("avg_miles"),
        weighted_mean("avg_duration_min", "trips").alias("avg_duration_min"),
    ]


def combine_days(rows: DataFrame) -> DataFrame:
    """Merge partial aggregates of the daily measures into one row per day, zone and service."""
    return rows.groupBy(*DAILY_KEYS).agg(*combined_measures())


def combine_hours(rows: DataFrame) -> DataFrame:
    """Sum partial trip counts into one row per day, hour, zone and service."""
    return rows.groupBy(*HOURLY_KEYS).agg(F.sum("trips").alias("trips"))


def _aggregate_measures(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    return trips.groupBy(*keys).agg(*trip_measures())


def write_gold(
    trips: DataFrame,
    gold_root: str,
    write: Callable[[Table, DataFrame], None] = Table.overwrite,
) -> None:
    """Write both gold tables in one pass over ``trips`` by rolling the much smaller hourly aggregate up to days."""
    spark = trips.sparkSession
    with cached(_aggregate_measures(trips, HOURLY_KEYS)) as hourly_agg:
        outputs = zip(
            gold_tables(spark, gold_root), _roll_up_hourly(hourly_agg), strict=True
        )
        run_concurrently(spark, lambda output: write(*output), outputs)


def _roll_up_hourly(hourly_agg: DataFrame) -> tuple[DataFrame, DataFrame]:
    return combine_days(hourly_agg), hourly_agg.select(HOURLY_SCHEMA.names)


def build_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    database: str = DEFAULT_DATABASE,
) -> None:
    """Rebuild both gold tables from the stored silver table, which must have no pending write.

    Archived trips are included. Dashboards continue to read the previous data during the rebuild, and that data
    is preserved if the job fails.
    """
    journal = TableJournal(trips_table(spark, silver_root), as_reader=True)
    roots = [silver_root, *(archive.silver for archive in recorded_archives(journal))]
    trips = union_all(read_committed(trips_table(spark, root)) for root in roots)
    progress = progress_for_files(loaded_files(journal))

    def overwrite_and_refresh(table: Table, df: DataFrame) -> None:
        TableJournal(table).replace_all(df, progress)
        refresh_registered_table(database, table)

    write_gold(trips, gold_root, overwrite_and_refresh)


def dataset_gold(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Compute a dataset's daily and hourly aggregates in one pass over its trips."""
    hourly_agg = _aggregate_then_format_dates(
        lambda trips: _aggregate_measures(trips, HOURLY_KEYS),
        dataset_trips(spark, data_dir),
    )
    return _roll_up_hourly(stored_copy(hourly_agg))


def dataset_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a dataset's daily aggregates without writing them."""
    return _aggregate_then_format_dates(
        daily_revenue_by_zone, dataset_trips(spark, data_dir)
    )


def dataset_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a dataset's hourly aggregates without writing them."""
    return _aggregate_then_format_dates(
        hourly_demand_by_zone, dataset_trips(spark, data_dir)
    )


def _aggregate_then_format_dates(aggregate: Transform, trips: DataFrame) -> DataFrame:
    """Aggregate, then cast dates to strings. For unmaterialized trips this is much cheaper than casting per trip."""
    aggregated = aggregate(trips.withColumn("pickup_date", utc_date("pickup_datetime")))
    return aggregated.withColumn("pickup_date", F.col("pickup_date").cast("string"))


def _build_lake_through_gold(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    build_silver(Dataset(spark, data_dir), lake.silver)
    build_gold(spark, lake.silver, lake.gold)
    return lake


def gold_daily_revenue_by_zone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the table of trip count, revenue, mean distance and mean duration per day, zone and service."""
    return daily_table(spark, _build_lake_through_gold(spark, data_dir).gold).read()


def gold_hourly_demand_by_zone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the table of trip counts per day, hour, zone and service."""
    return hourly_table(spark, _build_lake_through_gold(spark, data_dir).gold).read()
