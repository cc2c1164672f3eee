"""Reports on the fhv feed, whose trips have a dispatch base but usually no pickup zone."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.functions.numbers import sum_if
from triplake.functions.times import month_key, utc_date
from triplake.plans.silver import clean_trips
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import FHV, FeedReader


def normalize_base_number(col_name: str) -> Column:
    """Trim spaces, convert blanks to null and uppercase ASCII letters; ``upper`` would also change non-ASCII ones."""
    trimmed = F.nullif(F.trim(col_name), F.lit(""))
    return F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)


def dispatch_base_activity(source: FeedReader) -> DataFrame:
    """Aggregate the uncleaned feed by dispatch base and month, ignoring padding and case in base numbers."""
    normalized_df = (
        source.read(FHV)
        .filter(F.isnotnull(FHV.pickup))
        .select(
            normalize_base_number("dispatching_base_num").alias("base_num"),
            normalize_base_number("Affiliated_base_number").alias("own_base"),
            utc_date(FHV.pickup).alias("date"),
            FHV.pickup_zone,
        )
    )
    daily_counts = normalized_df.groupBy("base_num", "date").agg(
        F.count("*").alias("trips"),
        F.count(FHV.pickup_zone).alias("located_trips"),
        F.count_if(F.col("base_num") != F.col("own_base")).alias("borrowed_trips"),
    )
    return daily_counts.groupBy(
        "base_num", month_key(F.col("date").cast("string")).alias("pickup_month")
    ).agg(
        F.sum("trips").alias("trips"),
        F.count("*").alias("active_days"),
        F.sum("located_trips").alias("located_trips"),
        F.sum("borrowed_trips").alias("borrowed_trips"),
    )


def fhv_zone_demand_estimate(source: FeedReader) -> DataFrame:
    """Estimate monthly fhv pickups per zone, allocating trips with a null zone while preserving the total.

    A base's null-zone trips are allocated in proportion to its known-zone trips that month. Bases with no known
    zones use the estimated distribution of all other bases. If a month has no known zones, its trips keep a null zone.
    """
    has_pickup_zone = F.isnotnull("pu_location_id")

    def allocate_to_zones(count_col: str, *keys: str) -> Column:
        """Allocate a group's null-zone trips proportionally to its known zones, or leave them if it has none."""
        window = Window.partitionBy("pickup_month", *keys)
        scale_factor = F.sum(count_col).over(window) / F.sum(
            F.when(has_pickup_zone, F.col(count_col))
        ).over(window)
        return F.coalesce(
            F.col(count_col) * has_pickup_zone.cast("int") * scale_factor, count_col
        )

    return (
        clean_trips(source, [FHV], carry=["dispatching_base_num"])
        .withColumns(
            {
                "pickup_month": month_key("pickup_date"),
                "base_num": normalize_base_number("dispatching_base_num"),
            }
        )
        .groupBy("pickup_month", "base_num", "pu_location_id")
        .count()
        .withColumn("by_base", allocate_to_zones("count", "base_num"))
        .groupBy("pickup_month", "pu_location_id")
        .agg(
            sum_if(has_pickup_zone, "count").alias("located_trips"),
            F.sum("by_base").alias("by_base"),
        )
        .withColumn("estimated_trips", allocate_to_zones("by_base"))
        .filter(has_pickup_zone | (F.col("estimated_trips") > 0))
        .drop("by_base")
    )


def dispatch_base_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity per dispatch base in the fhv feed."""
    return dispatch_base_activity(Dataset(spark, data_dir))


def fhv_zone_demand_estimate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly fhv pickups per zone, accounting for the majority of trips that have no pickup zone."""
    return fhv_zone_demand_estimate(Dataset(spark, data_dir))
