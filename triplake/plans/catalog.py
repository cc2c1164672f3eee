"""Register the gold tables in the catalog so that SQL users can query them by name, and inspect the catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.lake import Lake
from triplake.operators.frames import collect_bounded, union_all
from triplake.plans.gold import DAILY, HOURLY, gold_tables, write_gold
from triplake.plans.silver import clean_trips
from triplake.schemas import BOOLEAN, STRING, local_frame, quote_identifier, schema_of
from triplake.sources.dataset import Dataset
from triplake.sources.registration import (
    DEFAULT_DATABASE,
    register_table,
    table_details,
)
from triplake.sources.storage import StoragePath
from triplake.sources.table import sql_literal

COLUMNS_SCHEMA = schema_of(
    database_name=STRING,
    table_name=STRING,
    column_name=STRING,
    data_type=STRING,
    is_partition=BOOLEAN,
    table_type=STRING,
    location=STRING,
)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it doesn't exist. The location defaults to the session's warehouse directory."""
    location_clause = (
        f" LOCATION {sql_literal(StoragePath(spark, location).qualified())}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}{location_clause}"
    )


def scratch_database(spark: SparkSession, lake: Lake) -> str:
    """Create a uniquely named database to isolate a scratch lake from existing databases, and return its name."""
    database = f"scratch_{uuid.uuid4().hex[:12]}"
    create_database(spark, database, f"{lake.root}/warehouse")
    return database


def register_gold(
    spark: SparkSession, gold_root: str, database: str = DEFAULT_DATABASE
) -> None:
    """Register both gold directories as external tables. Jobs that are passed the database refresh them."""
    create_database(spark, database)
    for table in gold_tables(spark, gold_root):
        register_table(database, table)


def list_databases(spark: SparkSession) -> DataFrame:
    return spark.sql("SHOW DATABASES")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """List the tables in a database, excluding the temporary views that Spark lists in every database."""
    return spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").filter(
        "NOT isTemporary"
    )


def describe_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.sql(f"DESCRIBE EXTENDED {quote_identifier(database, table)}")


def catalog_listings(
    spark: SparkSession, database: str = DEFAULT_DATABASE
) -> dict[str, DataFrame]:
    """Return all databases, the tables in ``database`` and each table's extended description, keyed by heading."""
    return {
        "Databases": list_databases(spark),
        f"Tables in {database}": list_tables(spark, database),
        **{
            f"{database}.{name}": describe_table(spark, database, name)
            for name in _table_names(spark, database)
        },
    }


def registered_columns(
    spark: SparkSession, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return one row per column of each table in a database, with the table's type and location."""
    database_names = [
        name for (name,) in collect_bounded(list_databases(spark), "databases")
    ]
    if database.lower() not in database_names:
        raise ValueError(
            f"There is no database {database}; the catalog has {database_names}."
        )
    columns = []
    for table in _table_names(spark, database):
        details = table_details(spark, database, table)
        partition_columns = details.get("partition_columns", [])
        columns += [
            (
                database,
                table,
                column,
                data_type,
                column in partition_columns,
                details["type"],
                details.get("location"),
            )
            for column, data_type in spark.table(
                quote_identifier(database, table)
            ).dtypes
        ]
    return local_frame(spark, columns, COLUMNS_SCHEMA)


def _table_names(spark: SparkSession, database: str) -> list[str]:
    return [
        row.tableName
        for row in collect_bounded(
            list_tables(spark, database), f"tables in {database}"
        )
    ]


def _build_and_register_gold(spark: SparkSession, data_dir: str) -> str:
    lake = Lake.scratch(spark)
    database = scratch_database(spark, lake)
    write_gold(clean_trips(Dataset(spark, data_dir)), lake.gold)
    register_gold(spark, lake.gold, database)
    return database


def register_gold_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and trip counts per partition of both gold tables, read through the catalog."""
    database = _build_and_register_gold(spark, data_dir)
    return (
        union_all(
            spark.table(quote_identifier(database, name)).withColumn(
                "table_name", F.lit(name)
            )
            for name in (DAILY, HOURLY)
        )
        .groupBy("table_name", "pickup_date", "service_type")
        .agg(F.count("*").alias("row_count"), F.sum("trips").alias("trips"))
    )


def catalog_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog metadata of the registered gold tables: columns, partitioning and location."""
    return registered_columns(spark, _build_and_register_gold(spark, data_dir))
