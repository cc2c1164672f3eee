"""File-level lineage: the source files of each silver partition, and duplicate rows across files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.functions.file_names import file_month_start
from triplake.functions.hashing import FINGERPRINT_COLUMNS, fingerprint
from triplake.functions.numbers import sum_if
from triplake.operators.frames import union_all
from triplake.plans.silver import PARTITION_COLUMNS, clean_trips
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import ALL_FEEDS, SRC_FILE, Feed, FeedFiles


def silver_file_lineage(source: FeedFiles) -> DataFrame:
    """Return each raw file's trip count, revenue and share of trips in each silver partition.

    Filter by file to see which days a reissue would affect, or by day to trace a suspect metric to its source.
    """
    contributions_df = (
        clean_trips(source, carry=[SRC_FILE])
        .groupBy(*PARTITION_COLUMNS, SRC_FILE)
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    partition_total = F.sum("trips").over(Window.partitionBy(*PARTITION_COLUMNS))
    return contributions_df.withColumn(
        "partition_share", F.col("trips") / partition_total
    )


def resent_rows_by_file(
    source: FeedFiles, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Count each raw file's new rows, duplicates of those rows, and rows resent from an earlier file.

    Delivery order is taken to be by month, then file name, with files that lack a valid month last. ``mostly_from``
    is the file where the most resent rows first appeared. A file with no new rows can be removed.
    """
    fingerprints_df = union_all(
        source.read(feed)
        .withColumns({"feed": F.lit(feed.name), **fingerprint(feed.schema.names)})
        .select("feed", SRC_FILE, *FINGERPRINT_COLUMNS)
        for feed in feeds
    )
    month = file_month_start(SRC_FILE)
    delivery_order = F.struct(month.isNull(), month, SRC_FILE)
    # Pre-aggregate duplicates so the window sees each row at most once per file. Most rows appear in only one file.
    fingerprint_window = Window.partitionBy("feed", *FINGERPRINT_COLUMNS)
    origins_df = (
        fingerprints_df.groupBy(fingerprints_df.columns)
        .count()
        .withColumn(
            "delivery",
            F.when(F.count("*").over(fingerprint_window) > 1, delivery_order),
        )
        .withColumn(
            "origin",
            F.coalesce(F.min("delivery").over(fingerprint_window)[SRC_FILE], SRC_FILE),
        )
        .groupBy("feed", SRC_FILE, "origin")
        .agg(F.sum("count").alias("copies"), F.count("*").alias("distinct_rows"))
    )
    is_origin_file = F.col("origin") == F.col(SRC_FILE)
    return origins_df.groupBy("feed", SRC_FILE).agg(
        F.sum("copies").alias("row_count"),
        sum_if(is_origin_file, "distinct_rows").alias("new_rows"),
        sum_if(is_origin_file, F.col("copies") - F.col("distinct_rows")).alias(
            "repeated_rows"
        ),
        sum_if(~is_origin_file, "copies").alias("resent_rows"),
        F.min_by(
            "origin", F.when(~is_origin_file, F.struct(-F.col("copies"), "origin"))
        ).alias("mostly_from"),
    )


def silver_file_lineage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw source files for each day and service in the trips table."""
    return silver_file_lineage(Dataset(spark, data_dir))


def resent_rows_by_file_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new rows, within-file duplicates and cross-file duplicates in each raw file."""
    return resent_rows_by_file(Dataset(spark, data_dir))
