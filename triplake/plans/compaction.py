"""Compact the small files that appends leave in a table into fewer, larger files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.operators.frames import collect_bounded, join_null_safe
from triplake.schemas import BINARY, TIMESTAMP, LONG, STRING, empty_frame, schema_of
from triplake.scratch import cut_lineage
from triplake.sources.journal import TableJournal
from triplake.sources.storage import escape_glob
from triplake.sources.table import Table, listing_settings

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024

_LISTING_SCHEMA = schema_of(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BINARY
)


def partition_sizes(table: Table) -> DataFrame:
    """Return the data file count and total bytes per partition, computed from the file listing only."""
    schema = schema_of(
        _LISTING_SCHEMA,
        **{name: table.schema[name].dataType for name in table.partition_by},
    )
    files = empty_frame(table.spark, schema)
    if not table.read().isEmpty():
        with listing_settings(table.spark):
            files = (
                table.spark.read.format("binaryFile")
                .schema(schema)
                .load(escape_glob(table.path))
            )
    return files.groupBy(*table.partition_by).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: Table, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Rewrite only the partitions that have more files than the target file size requires.

    The new files are written once and swapped in by the table's journal, so an interruption at any point
    loses no data. Returns ``files_before`` and ``files_after`` per partition.
    """
    if target_bytes <= 0:
        raise ValueError("The target file size must be positive.")
    journal = TableJournal(table)
    keys = table.partition_by
    before = cut_lineage(partition_sizes(table))
    fragmented = before.withColumn(
        "wanted_files", F.ceil(F.col("bytes") / target_bytes)
    )
    fragmented = fragmented.filter("files > wanted_files")
    partitions = collect_bounded(fragmented, "fragmented partitions")
    num_tasks = max(
        table.spark.sparkContext.defaultParallelism,
        math.ceil(sum(p.bytes for p in partitions) / target_bytes),
    )

    def repartition_to_target_files(df: DataFrame) -> DataFrame:
        """Distribute each partition's rows over its target files by hashing their values, file name and block offset.

        The file name and offset are stable across task retries, and hashing them spreads even duplicate rows.
        """
        row_hash = F.xxhash64(
            "_metadata.file_name", "_metadata.file_block_start", *df.columns
        )
        hashed = df.withColumn("place", row_hash)
        # Safe to broadcast: collect_bounded has already checked the row count.
        with_file_counts = join_null_safe(
            hashed, F.broadcast(fragmented.select(*keys, "wanted_files")), keys
        )
        return with_file_counts.repartition(
            num_tasks, *keys, F.pmod("place", "wanted_files")
        )

    if partitions:
        rows = table.read_partitions(
            [tuple(partition[key] for key in keys) for partition in partitions]
        )
        journal.replace_partitions(
            rows, journal.progress(), layout=repartition_to_target_files
        )
    after = partition_sizes(table).select(*keys, F.col("files").alias("files_after"))
    return join_null_safe(
        before.select(*keys, F.col("files").alias("files_before")), after, keys
    )
