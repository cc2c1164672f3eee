"""The dashboard's reports. They read the gold tables only, never the trips."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.lake import Lake
from triplake.operators.frames import union_all
from triplake.plans.catalog import register_gold, scratch_database
from triplake.plans.gold import (
    DAILY,
    HOURLY,
    combined_measures,
    daily_table,
    dataset_daily,
    dataset_hourly,
    hourly_table,
    write_gold,
)
from triplake.plans.silver import dataset_trips
from triplake.schemas import quote_identifier
from triplake.session import run_concurrently
from triplake.sources.registration import DEFAULT_DATABASE, register_table
from triplake.sources.table import Table


def revenue_by_day(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Revenue per day and service, in date order."""
    return spark.sql(
        """
        SELECT pickup_date, service_type, sum(revenue) AS total_revenue
        FROM IDENTIFIER(:daily)
        GROUP BY ALL
        ORDER BY pickup_date, service_type
        """,
        args={"daily": quote_identifier(database, DAILY)},
    )


def demand_by_hour(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Trips per hour of the day and service, in hour order."""
    return spark.sql(
        """
        SELECT pickup_hour, service_type, sum(trips) AS total_trips
        FROM IDENTIFIER(:hourly)
        GROUP BY ALL
        ORDER BY pickup_hour, service_type
        """,
        args={"hourly": quote_identifier(database, HOURLY)},
    )


def top_zones_by_revenue(
    spark: SparkSession, database: str = DEFAULT_DATABASE, zones: int = 10
) -> DataFrame:
    """The pickup zones with the highest revenue, compared in cents. Ties go to the smaller id."""
    return spark.sql(
        """
        SELECT pu_location_id, sum(revenue) AS total_revenue
        FROM IDENTIFIER(:daily)
        GROUP BY ALL
        ORDER BY round(total_revenue, 2) DESC, pu_location_id NULLS LAST
        LIMIT :zones
        """,
        args={"daily": quote_identifier(database, DAILY), "zones": zones},
    )


def export_reports(
    spark: SparkSession, gold_root: str, output: str, database: str = DEFAULT_DATABASE
) -> dict[str, Table]:
    """Replace one table per report under ``output``. Their files, in the order of their names, hold all rows in order.

    The gold tables are registered first, so the export needs nothing of the session that built them.
    """
    register_gold(spark, gold_root, database)

    def export(report: Callable[[SparkSession, str], DataFrame]) -> tuple[str, Table]:
        rows = report(spark, database)
        table = Table(spark, f"{output}/{report.__name__}", rows.schema)
        table.overwrite(rows)
        return report.__name__, table

    return dict(
        run_concurrently(
            spark, export, (revenue_by_day, demand_by_hour, top_zones_by_revenue)
        )
    )


def date_range_kpis(daily: Table, first_date: str, last_date: str) -> DataFrame:
    """Trips, revenue and trip-weighted means per zone and service over an inclusive range of dates.

    Only the partitions of those dates are listed and read.
    """
    first = datetime.date.fromisoformat(first_date)
    last = datetime.date.fromisoformat(last_date)
    dates = [
        (str(first + datetime.timedelta(days)),)
        for days in range((last - first).days + 1)
    ]
    return (
        daily.read_partitions(dates)
        .groupBy("pu_location_id", "service_type")
        .agg(*combined_measures(), F.count("*").alias("active_days"))
    )


def _write_and_register(lake: Lake, table: Table, rows: DataFrame) -> str:
    table.overwrite(rows)
    database = scratch_database(table.spark, lake)
    register_table(database, table)
    return database


def _create_daily_database(spark: SparkSession, data_dir: str) -> str:
    lake = Lake.scratch(spark)
    return _write_and_register(
        lake, daily_table(spark, lake.gold), dataset_daily(spark, data_dir)
    )


def _create_hourly_database(spark: SparkSession, data_dir: str) -> str:
    lake = Lake.scratch(spark)
    return _write_and_register(
        lake, hourly_table(spark, lake.gold), dataset_hourly(spark, data_dir)
    )


def report_revenue_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day and service, from the registered daily table."""
    return revenue_by_day(spark, _create_daily_database(spark, data_dir))


def report_demand_by_hour_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour of the day and service, from the registered hourly table."""
    return demand_by_hour(spark, _create_hourly_database(spark, data_dir))


def report_top_zones_by_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-earning pickup zones, from the registered daily table."""
    return top_zones_by_revenue(spark, _create_daily_database(spark, data_dir))


def report_date_range_kpis_query(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2024-06-24",
    last_date: str = "2024-07-21",
) -> DataFrame:
    """Trips, revenue and means per zone and service for a range of dates, from the stored daily table."""
    daily = daily_table(spark, Lake.scratch(spark).gold)
    daily.overwrite(dataset_daily(spark, data_dir))
    return date_range_kpis(daily, first_date, last_date)


def dashboard_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of all three reports, read back from the files of an export."""
    lake = Lake.scratch(spark)
    write_gold(dataset_trips(spark, data_dir), lake.gold)
    exported = export_reports(
        spark, lake.gold, f"{lake.root}/export", scratch_database(spark, lake)
    )
    rows = union_all(
        table.read().withColumn("report", F.lit(name))
        for name, table in exported.items()
    )
    return rows.select(
        "report",
        "pickup_date",
        "pickup_hour",
        "service_type",
        "pu_location_id",
        "total_revenue",
        "total_trips",
    )
