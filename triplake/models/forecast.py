"""Forecast each zone's daily trips for the coming week.

A forecast is the expected citywide volume times the zone's share of it on that weekday. Citywide
volume, with its weekly seasonality and trend, is smooth enough to model well, so only the share is
estimated per zone. All history is used, with weights that halve every ``HALF_LIFE_DAYS``.
"""

from __future__ import annotations

import math
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.operators.frames import collect_bounded
from triplake.plans.gold import dataset_daily
from triplake.scratch import cut_lineage

FIRST_FORECAST_DATE = "2024-08-25"
HORIZON_DAYS = 7
HALF_LIFE_DAYS = 42

# A day below this fraction of the trip-weighted median daily volume is treated as an outage or a bad date.
# It is excluded from the citywide forecast, although its trips still count towards the zones' shares.
_MIN_BASELINE_VOLUME = 0.25
# Cap on a day's log-scale deviation from its weekday's trend, limiting the effect of holidays and resent files.
_MAX_DAY_EFFECT = 0.1
# Cap a zone's daily shares at this percentile; higher values are one-off events that aren't expected to recur.
_EVENT_PERCENTILE = 0.97
_MAX_DAILY_GROWTH = 0.02


def zone_demand_forecast(
    daily: DataFrame,
    first_date: str = FIRST_FORECAST_DATE,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast one week from ``first_date`` for each zone with earlier trips, training only on those trips.

    The output includes the actual counts and, as a seasonal naive baseline, the counts from seven days earlier.
    """
    start = F.to_date(F.lit(first_date))
    day = F.col("day")
    zone_counts = cut_lineage(
        daily.filter("pu_location_id IS NOT NULL")
        .groupBy("pu_location_id", F.datediff("pickup_date", start).alias("day"))
        .agg(F.sum("trips").alias("trips"))
    )
    city_volumes = cut_lineage(
        _daily_city_volumes(zone_counts.filter(day < 0), half_life_days)
    )
    city_forecast = F.lit(_forecast_city_volumes(city_volumes, half_life_days))[day]
    observed = (
        zone_counts.filter(day.between(-7, HORIZON_DAYS - 1))
        .groupBy("pu_location_id", F.pmod(day, 7).alias("weekday"))
        .agg(
            F.expr("sum(if(day >= 0, trips, 0)) AS actual"),
            F.expr("sum(if(day < 0, trips, 0)) AS last_week"),
        )
    )
    return (
        _weekday_shares(zone_counts, city_volumes)
        .join(observed, ["pu_location_id", "weekday"], "left")
        .withColumnRenamed("weekday", "day")
        .select(
            "pu_location_id",
            F.date_add(start, day).cast("string").alias("forecast_date"),
            F.zeroifnull("actual").alias("actual_trips"),
            F.zeroifnull("last_week").alias("last_week_trips"),
            F.zeroifnull(F.col("share") * city_forecast).alias("forecast_trips"),
        )
    )


def _daily_city_volumes(history: DataFrame, half_life_days: float) -> DataFrame:
    """Return ``volume``, ``weight`` and ``weekday`` (relative to the forecast start) for each past day with trips."""
    days = history.groupBy("day").agg(F.sum("trips").alias("volume"))
    (median_volume,) = days.agg(F.percentile("volume", 0.5, F.col("volume"))).first()
    has_min_volume = F.col("volume") >= _MIN_BASELINE_VOLUME * (median_volume or 0)
    (latest_day,) = days.filter(has_min_volume).agg(F.max("day")).first()
    weight = F.pow(
        2, F.least(F.col("day") - (latest_day or 0), F.lit(0)) / half_life_days
    )
    return days.withColumns(
        {"is_usual": has_min_volume, "weight": weight, "weekday": F.pmod("day", 7)}
    )


def _forecast_city_volumes(
    city_volumes: DataFrame, half_life_days: float
) -> list[float]:
    """Forecast daily citywide volume from weekly seasonality and constant growth, extrapolated up to one half-life.

    Growth is the median slope from each day to its weekday's median point, weighted by their distance in days.
    """
    weekday_window = Window.partitionBy("weekday")
    day = F.col("day")
    days = city_volumes.filter("is_usual AND weight > 0").withColumn(
        "level", F.log("volume")
    )
    level_delta, day_delta = (
        F.col(name) - F.median(name).over(weekday_window) for name in ("level", "day")
    )
    slopes = days.select(
        day,
        F.try_divide(level_delta, day_delta).alias("slope"),
        F.ceil(F.abs(day_delta)).alias("distance"),
    )
    slope, latest_day = slopes.agg(
        F.percentile("slope", 0.5, F.col("distance")), F.max(day)
    ).first()
    if latest_day is None:
        return [0.0] * HORIZON_DAYS
    growth = max(-_MAX_DAILY_GROWTH, min(_MAX_DAILY_GROWTH, slope or 0.0))

    level = F.col("level") + growth * F.least(
        latest_day - day, F.lit(4 * half_life_days)
    )
    median = F.median(level).over(weekday_window)
    days = days.withColumn(
        "level",
        F.greatest(median - _MAX_DAY_EFFECT, F.least(median + _MAX_DAY_EFFECT, level)),
    )
    levels = dict(
        collect_bounded(
            days.groupBy("weekday").agg(F.expr("sum(weight * level) / sum(weight)")),
            "weekdays",
        )
    )
    return [
        math.exp(
            levels.get(day_offset, fmean(levels.values()))
            + growth * min(day_offset - latest_day, half_life_days)
        )
        for day_offset in range(HORIZON_DAYS)
    ]


def _weekday_shares(zone_counts: DataFrame, city_volumes: DataFrame) -> DataFrame:
    """Estimate each zone's share of citywide volume by weekday. The denominator includes days the zone had no trips.

    Each share is shrunk towards the zone's overall share to the extent that noise explains its weekday variation.
    """
    zone_window = Window.partitionBy("pu_location_id")
    share = F.col("trips") / F.col("volume")
    share_cap = F.percentile(F.when(F.col("is_usual"), share), _EVENT_PERCENTILE).over(
        zone_window
    )
    weekday_sums = ", ".join(
        f"sum(if(weekday = {weekday}, weighted_trips, 0))" for weekday in range(7)
    )
    city_weekdays = city_volumes.groupBy("weekday").agg(
        F.expr("sum(weight * volume) AS volume"),
        F.expr("sum(weight * weight * volume) AS variance"),
    )
    observed_variation = F.sum(
        F.expr("volume * pow(weekday_share - zone_share, 2)")
    ).over(zone_window)
    sampling_noise = F.sum(F.expr("zone_share * try_divide(variance, volume)")).over(
        zone_window
    )
    return (
        zone_counts.join(city_volumes, "day")
        .withColumn(
            "weighted_trips",
            F.col("weight") * F.col("volume") * F.least(share, share_cap),
        )
        .groupBy("pu_location_id")
        .agg(F.expr(f"array({weekday_sums}) AS by_weekday"))
        .selectExpr("pu_location_id", "posexplode(by_weekday) AS (weekday, trips)")
        .join(city_weekdays, "weekday", "left")
        .withColumn(
            "zone_share",
            F.sum("trips").over(zone_window) / F.sum("volume").over(zone_window),
        )
        .withColumn(
            "weekday_share", F.expr("coalesce(try_divide(trips, volume), zone_share)")
        )
        .withColumn(
            "trust",
            F.greatest(
                F.lit(0.0), 1 - F.try_divide(sampling_noise, observed_variation)
            ),
        )
        .withColumn("share", F.expr("trust * weekday_share + (1 - trust) * zone_share"))
    )


def zone_demand_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's daily trip forecast for one week alongside the actual counts."""
    return zone_demand_forecast(dataset_daily(spark, data_dir))
