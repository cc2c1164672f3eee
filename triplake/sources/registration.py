"""Register and refresh stored tables in the catalog."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from triplake.schemas import quote_identifier
from triplake.session import using_settings
from triplake.sources.storage import StoragePath
from triplake.sources.table import FILE_FORMATS, Table, listing_settings, sql_literal

DEFAULT_DATABASE = "trips_gold"


def register_table(database: str, table: Table) -> None:
    """Register an external table in the catalog and sync its partitions. No data is modified."""
    spark = table.spark
    full_name = quote_identifier(database, table.name)
    location = table.location
    if not location.exists():
        raise FileNotFoundError(f"There is no table at {table.path}.")
    # Plain file formats have no table-level schema or partition list, so the catalog must store both.
    is_file_format = table.format in FILE_FORMATS
    definition = f"USING {table.format}"
    if is_file_format:
        definition = f"({table.schema.toDDL()}) {definition} PARTITIONED BY ({', '.join(table.partition_by)})"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full_name} {definition} LOCATION {sql_literal(location.qualified())}"
    )
    if (
        registered_location := _get_registered_location(database, table)
    ) != location.qualified():
        raise ValueError(
            f"{database}.{table.name} is already registered over {registered_location}."
        )
    if is_file_format:
        with using_settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
            spark.sql(f"REPAIR TABLE {full_name} SYNC PARTITIONS")
    # Fail here rather than on a dashboard if the table is unreadable. The session caches the file listing.
    with listing_settings(spark):
        spark.table(full_name).isEmpty()


def refresh_registered_table(database: str, table: Table) -> None:
    """Refresh the catalog entry so SQL users see the latest changes, if the table is registered in ``database``."""
    is_registered = table.spark.catalog.tableExists(
        quote_identifier(database, table.name)
    )
    if (
        is_registered
        and _get_registered_location(database, table) == table.location.qualified()
    ):
        register_table(database, table)


def table_details(
    spark: SparkSession, database: str, table_name: str
) -> dict[str, Any]:
    return json.loads(
        spark.sql(
            f"DESCRIBE EXTENDED {quote_identifier(database, table_name)} AS JSON"
        ).first()[0]
    )


def _get_registered_location(database: str, table: Table) -> str:
    return StoragePath(
        table.spark, table_details(table.spark, database, table.name)["location"]
    ).qualified()
