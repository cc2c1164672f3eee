"""Path-based tables with a declared schema and partitioning."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from contextlib import AbstractContextManager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from triplake.operators.frames import collect_bounded
from triplake.schemas import (
    STRING,
    empty_frame,
    local_frame,
    quote_identifier,
    schema_of,
)
from triplake.session import run_concurrently, using_settings
from triplake.sources.storage import StoragePath, escape_glob

TABLE_FORMAT_KEY = "spark.triplake.tableFormat"
FILE_FORMATS = ("parquet", "orc")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = tuple[str | int | None, ...]
Layout = Callable[[DataFrame], DataFrame]

_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Write cost depends on file count as well as size, so spread even small writes across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # Each task in a large write covers only a few partitions. One open writer per partition avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Unlike the default INT96, this type has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Trips compress so well that a default row group holds millions of rows, which a single task would have to read.
_WRITE_OPTIONS = {"parquet.block.row.count.limit": "500000"}
_HIDDEN_FILE_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "mapreduce.output.basename": "_emptied",
}


def as_is(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This layout avoids a shuffle when the data is already grouped by partition."""
    return rows


def listing_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure partition discovery to use one task per core instead of one per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return using_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


@dataclass(frozen=True)
class Table:
    """A path-based table. Reads use the declared schema, so partition values such as ``06`` remain strings."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def format(self) -> str:
        return self.spark.conf.get(TABLE_FORMAT_KEY, "parquet")

    @property
    def location(self) -> StoragePath:
        return StoragePath(self.spark, self.path)

    @property
    def _columns(self) -> list[str]:
        return [quote_identifier(name) for name in self.schema.names]

    def has_data(self) -> bool:
        return any(not entry.is_hidden for entry in self.location.children())

    def read(self) -> DataFrame:
        """Read the whole table. Fails if it was never written, so a wrong path isn't mistaken for an empty table."""
        if self.format not in FILE_FORMATS:
            return (
                self.spark.read.format(self.format)
                .load(self.path)
                .select(self._columns)
            )
        return self._read_folders([self.path])

    def read_or_empty(self) -> DataFrame:
        return (
            self.read()
            if self.location.exists()
            else empty_frame(self.spark, self.schema)
        )

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing the files of any others.

        Partitions may specify just a prefix of the partition columns, provided all prefixes have the same length.
        """
        return self.read_paths(list(self._folders_of(partitions).values()))

    def read_paths(self, paths: list[str]) -> DataFrame:
        """Read the given directories or files within the table."""
        return (
            self._read_folders(paths) if paths else empty_frame(self.spark, self.schema)
        )

    def stored_partitions(self) -> dict[Partition, str]:
        """Map each existing partition's values, as strings, to its path relative to the table root."""
        dirs = {(): self.location}
        for _ in self.partition_by:
            dirs = {
                (*values, _parse_partition_value(child)): child
                for values, directory in dirs.items()
                for child in directory.children()
                if not child.is_hidden
            }
        return {
            values: directory.path.removeprefix(f"{self.path.rstrip('/')}/")
            for values, directory in dirs.items()
        }

    def stored_files(
        self, partitions: Collection[Partition]
    ) -> dict[Partition, set[str]]:
        """List file names for each of ``partitions`` that exists, keyed by its string values. No files are opened."""
        return {
            partition: {
                entry.name
                for entry in StoragePath(self.spark, path).children()
                if not entry.is_hidden
            }
            for partition, path in self._folders_of(partitions).items()
        }

    def _folders_of(self, partitions: Collection[Partition]) -> dict[Partition, str]:
        return (
            _find_partition_folders(self.location, set(map(spelled, partitions)))
            if partitions
            else {}
        )

    def _read_folders(self, paths: list[str]) -> DataFrame:
        reader = (
            self.spark.read.format(self.format)
            .schema(self.schema)
            .option("basePath", self.path)
        )
        with listing_settings(self.spark):
            return reader.load([escape_glob(path) for path in paths]).select(
                self._columns
            )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct values of this table's partition columns in ``rows``."""
        partitions_df = rows.select(*self.partition_by).distinct()
        return {
            tuple(row)
            for row in collect_bounded(partitions_df, f"partitions of {self.name}")
        }

    def overwrite(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Overwrite the whole table, removing all existing partitions."""
        self._write(rows, layout, "overwrite", "static")

    def overwrite_partitions(
        self, rows: DataFrame, layout: Layout | None = None
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._write(rows, layout, "overwrite", "dynamic")

    def append(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Append rows. This is not idempotent; use ``TableJournal.append`` for exactly-once writes."""
        self._write(rows, layout, "append", "static")

    def clear_partitions(self, partitions: Collection[Partition]) -> None:
        """Delete all rows in the given partitions, which ``overwrite_partitions`` cannot do."""
        values_by_parent: dict[str, list[str | None]] = {}
        for partition, path in self._folders_of(partitions).items():
            values_by_parent.setdefault(path.rpartition("/")[0], []).append(
                partition[-1]
            )
        run_concurrently(
            self.spark, lambda group: self._clear(*group), values_by_parent.items()
        )

    def empty_partitions(self, partitions: Collection[Partition]) -> None:
        """Truncate the given partitions, keeping their directories. Unlike ``clear_partitions``, this runs one job.

        Spark overwrites each partition with a marker file that is hidden from readers.
        """
        if partitions:
            schema = schema_of(**dict.fromkeys([*self.partition_by, "_marker"], STRING))
            markers_df = local_frame(
                self.spark,
                [(*spelled(partition), "") for partition in partitions],
                schema,
            )
            markers_df.write.options(**_HIDDEN_FILE_WRITE_OPTIONS).save(
                self.path, "text", "overwrite", list(self.partition_by)
            )

    def _clear(self, parent_dir: str, values: list[str | None]) -> None:
        """Clear partitions under ``parent_dir``. Loads only that directory, since Spark lists loaded paths twice."""
        schema = StructType(
            [field for field in self.schema if field.name not in self.partition_by[:-1]]
        )
        view = f"clearing_{uuid.uuid4().hex}"
        nulls = ", ".join(["NULL"] * (len(schema) - 1))
        reader = (
            self.spark.read.format(self.format)
            .schema(schema)
            .option("partitionOverwriteMode", "static")
        )
        with listing_settings(self.spark):
            reader.load(escape_glob(parent_dir)).createTempView(view)
            try:
                for value in values:
                    partition_spec = f"{self.partition_by[-1]} = {sql_literal(value)}"
                    self.spark.sql(
                        f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
                    )
            finally:
                self.spark.catalog.dropTempView(view)

    def _rebalance(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns, letting adaptive query execution split skewed partitions."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _write(
        self, rows: DataFrame, layout: Layout | None, mode: str, overwrite_mode: str
    ) -> None:
        with using_settings(rows.sparkSession, _WRITE_SETTINGS):
            output_df = (layout or self._rebalance)(rows).select(self._columns)
            self._check_types(output_df.schema)
            writer = (
                output_df.write.format(self.format)
                .mode(mode)
                .partitionBy(*self.partition_by)
            )
            writer.options(
                partitionOverwriteMode=overwrite_mode, **_WRITE_OPTIONS
            ).save(self.path)

    def _check_types(self, actual_schema: StructType) -> None:
        """Validate column types against the table schema. A mismatch would otherwise fail only on read."""
        for expected, actual in zip(self.schema, actual_schema, strict=True):
            if expected.dataType.simpleString() != actual.dataType.simpleString():
                raise TypeError(
                    f"{self.name} stores {expected.simpleString()}, not {actual.simpleString()}."
                )


def sql_literal(value: str | int | None) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def spelled(partition: Partition) -> Partition:
    """Convert non-null partition values to strings, matching the values parsed from directory names."""
    return tuple(None if value is None else str(value) for value in partition)


def _parse_partition_value(directory: StoragePath) -> str | None:
    value = unquote(directory.name.partition("=")[2])
    return None if value == NULL_PARTITION else value


def _find_partition_folders(
    directory: StoragePath, partitions: set[Partition]
) -> dict[Partition, str]:
    """Find the existing ``column=value`` directories under ``directory`` that match ``partitions``."""
    if () in partitions:
        return {(): directory.path}
    subpartitions: dict[str | None, set[Partition]] = {}
    for first, *rest in partitions:
        subpartitions.setdefault(first, set()).add(tuple(rest))
    paths = {}
    for child in directory.children():
        if (value := _parse_partition_value(child)) in subpartitions:
            paths |= {
                (value, *rest): path
                for rest, path in _find_partition_folders(
                    child, subpartitions[value]
                ).items()
            }
    return paths
