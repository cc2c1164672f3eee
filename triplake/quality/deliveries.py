"""Audit monthly feed files for late-arriving rows, missing days and trip distance drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.functions.file_names import file_month_start
from triplake.functions.numbers import DISTANCE_BANDS, distance_band, sum_if
from triplake.functions.times import month_key, month_number, utc_date
from triplake.operators.frames import union_all
from triplake.plans.loaded_files import landed_files
from triplake.plans.silver import dataset_trips
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import ALL_FEEDS, SRC_FILE, Feed, FeedFiles

# Pseudocount added to every distance band so that empty bands have a non-zero share.
_BAND_SMOOTHING = 0.5


def _rows_by_file_and_date(source: FeedFiles, feeds: Sequence[Feed]) -> DataFrame:
    """Count raw rows per file and pickup date, and add the ``month_start`` parsed from the file name."""
    pickups = union_all(
        source.read(feed).select(
            F.lit(feed.name).alias("feed"),
            SRC_FILE,
            utc_date(feed.pickup).alias("date"),
        )
        for feed in feeds
    )
    return (
        pickups.groupBy("feed", SRC_FILE, "date")
        .count()
        .withColumn("month_start", file_month_start(SRC_FILE))
    )


def late_rows_by_file(
    source: FeedFiles, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Count each raw file's pickups before, during and after the month in its name (null if it has no month)."""
    date, start = F.col("date"), F.col("month_start")
    periods = {
        "late_rows": date < start,
        "on_time_rows": date.between(start, F.last_day(start)),
        "future_rows": date > F.last_day(start),
    }
    return (
        _rows_by_file_and_date(source, feeds)
        .groupBy("feed", SRC_FILE, "month_start")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(date.isNull(), "count").alias("undated_rows"),
            *[
                F.when(start.isNotNull(), sum_if(period, "count")).alias(name)
                for name, period in periods.items()
            ],
            F.max(F.when(date < start, F.datediff(start, date))).alias("max_days_late"),
        )
        .drop("month_start")
    )


def feed_missing_days(
    source: FeedFiles, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Classify each day in a feed's file months as missing, low or ok against the median row count for that weekday."""
    months = (
        landed_files(source, feeds)
        .select("feed", file_month_start(SRC_FILE).alias("month_start"))
        .distinct()
    )
    date_spine = months.select(
        "feed",
        F.explode(F.sequence("month_start", F.last_day("month_start"))).alias("date"),
    )
    daily_counts = (
        _rows_by_file_and_date(source, feeds)
        .groupBy("feed", "date")
        .agg(F.sum("count").alias("row_count"))
    )
    lower_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY row_count)")
    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(F.col("row_count") * 2 < F.col("usual_count"), "low")
        .otherwise("ok")
    )
    return (
        date_spine.join(daily_counts, ["feed", "date"], "left")
        .fillna(0, "row_count")
        .withColumn(
            "usual_count",
            lower_median.over(Window.partitionBy("feed", F.weekday("date"))).cast(
                "long"
            ),
        )
        .withColumns({"pickup_date": F.col("date").cast("string"), "status": status})
        .select("feed", "pickup_date", "row_count", "usual_count", "status")
    )


def monthly_distance_drift(trips: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each service's distance bands vs. the previous calendar month."""
    trips_in_month = F.sum("count")
    shares = [
        (sum_if(F.col("band") == band_start, "count") + _BAND_SMOOTHING)
        / (trips_in_month + _BAND_SMOOTHING * len(DISTANCE_BANDS))
        for band_start in DISTANCE_BANDS
    ]
    monthly_shares = (
        trips.withColumns(
            {
                "pickup_month": month_key("pickup_date"),
                "band": distance_band(F.col("trip_distance")),
            }
        )
        .groupBy("service_type", "pickup_month", "band")
        .count()
        .groupBy("service_type", "pickup_month")
        .agg(trips_in_month.alias("trips"), F.array(*shares).alias("shares"))
    )
    prev_month_window = (
        Window.partitionBy("service_type")
        .orderBy(month_number("pickup_month"))
        .rangeBetween(-1, -1)
    )
    psi_terms = F.zip_with(
        "shares",
        "previous.shares",
        lambda curr, prev: (curr - prev) * F.ln(curr / prev),
    )
    return (
        monthly_shares.withColumn(
            "previous", F.first(F.struct("trips", "shares")).over(prev_month_window)
        )
        .filter("previous IS NOT NULL")
        .select(
            "service_type",
            "pickup_month",
            "trips",
            F.col("previous.trips").alias("previous_trips"),
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias(
                "stability_index"
            ),
        )
    )


def late_rows_by_file_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw file's trips before, during and after the month in its name."""
    return late_rows_by_file(Dataset(spark, data_dir))


def feed_missing_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts per feed, flagging days with no trips or unusually low volume."""
    return feed_missing_days(Dataset(spark, data_dir))


def monthly_distance_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month drift in each service's trip distance distribution."""
    return monthly_distance_drift(dataset_trips(spark, data_dir))
