"""Shared helpers for change stream jobs: the streaming source and id-range partitioning for trip id lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.numbers import floor_to
from triplake.sources.dataset import MESSAGES_SCHEMA
from triplake.sources.raw import read_parquet_stream
from triplake.streaming.runner import StreamOptions

ID_RANGE = "id_range"
DEFAULT_IDS_PER_RANGE = 65_536
# Buckets wrap around at this count to cap the number of partitions for sparse ids. A prime spreads strided ids evenly.
_NUM_ID_RANGE_BUCKETS = 65_521


def read_change_stream(
    spark: SparkSession, path: str, options: StreamOptions
) -> DataFrame:
    """Stream change messages from the Parquet files that land under ``path``."""
    return read_parquet_stream(spark, path, MESSAGES_SCHEMA, options.files_per_batch)


def with_id_range(changes_df: DataFrame, ids_per_range: int) -> DataFrame:
    """Add an ``id_range`` column that buckets trips into ranges of consecutive ids.

    As trips accumulate, ranges grow in number rather than size; by default, buckets wrap around after four
    billion ids. Trips that change at the same time have nearby ids, so a batch touches few ranges.
    """
    range_start = floor_to(
        F.pmod("trip_id", F.lit(ids_per_range * _NUM_ID_RANGE_BUCKETS)), ids_per_range
    )
    return changes_df.withColumn(ID_RANGE, (range_start / ids_per_range).cast("int"))
