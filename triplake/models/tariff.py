"""Estimate each service's effective tariff from its trips and identify hours with elevated pricing."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.functions.numbers import is_positive_finite
from triplake.functions.times import is_weekend
from triplake.plans.silver import dataset_trips
from triplake.scratch import cut_lineage

# Distance and duration are treated as collinear if 1 minus their squared correlation is below this.
_COLLINEARITY_TOLERANCE = 1e-12
# Residual variance below this fraction of the fare variance is treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-14

_VARIABLES = {
    "miles": "trip_distance",
    "minutes": "duration_min",
    "fare": "fare_amount",
}
_COVARIANCES = {
    **{f"var_{name}": (name, name) for name in _VARIABLES},
    **{"_".join(pair): pair for pair in combinations(_VARIABLES, 2)},
}


def fare_rate_model(trips: DataFrame) -> DataFrame:
    """Fit fare = base_fare + per_mile * miles + per_minute * minutes for each service by least squares.

    The coefficients and RMSE are derived from central moments, so all services are fitted in a single
    pass. All four values are null when distance and duration don't determine a unique fit.
    """
    return _fit_least_squares(_compute_moments(trips))


def _compute_moments(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the count, minima, maxima, means and covariances, grouped by service and ``keys``."""
    aggs = {"min": F.min, "max": F.max, "mean": F.avg}
    return (
        _filter_valid_fare_trips(trips)
        .groupBy("service_type", *keys)
        .agg(
            F.count("*").alias("trips"),
            *[
                agg(column).alias(f"{stat}_{name}")
                for stat, agg in aggs.items()
                for name, column in _VARIABLES.items()
            ],
            *[
                F.covar_pop(_VARIABLES[a], _VARIABLES[b]).alias(name)
                for name, (a, b) in _COVARIANCES.items()
            ],
        )
    )


def _pool_moments(moments: DataFrame) -> DataFrame:
    """Pool group moments by service, adding the within-group and between-group covariances."""
    window = Window.partitionBy("service_type")
    weight = F.col("share")
    moments = moments.withColumn("share", F.col("trips") / F.sum("trips").over(window))
    moments = moments.withColumns(
        {
            name: F.sum(weight * F.col(f"mean_{name}")).over(window)
            for name in _VARIABLES
        }
    )
    return moments.groupBy("service_type").agg(
        F.sum("trips").alias("trips"),
        *[
            F.expr(f"{stat}({stat}_{name}) AS {stat}_{name}")
            for stat in ("min", "max")
            for name in _VARIABLES
        ],
        *[F.first(name).alias(f"mean_{name}") for name in _VARIABLES],
        *[
            F.expr(
                f"sum(share * ({name} + (mean_{a} - {a}) * (mean_{b} - {b}))) AS {name}"
            )
            for name, (a, b) in _COVARIANCES.items()
        ],
    )


def _fit_least_squares(moments: DataFrame) -> DataFrame:
    predictors_vary = F.expr("min_miles < max_miles AND min_minutes < max_minutes")
    determinant = F.expr("var_miles * var_minutes - miles_minutes * miles_minutes")
    is_full_rank = predictors_vary & (
        determinant > F.expr("var_miles * var_minutes") * _COLLINEARITY_TOLERANCE
    )
    return (
        moments.withColumn("determinant", F.when(is_full_rank, determinant))
        .selectExpr(
            "*",
            "(miles_fare * var_minutes - minutes_fare * miles_minutes) / determinant AS per_mile",
            "(minutes_fare * var_miles - miles_fare * miles_minutes) / determinant AS per_minute",
        )
        .withColumn(
            "unexplained",
            F.expr("var_fare - per_mile * miles_fare - per_minute * minutes_fare"),
        )
        .selectExpr(
            "service_type",
            "trips",
            "mean_fare - per_mile * mean_miles - per_minute * mean_minutes AS base_fare",
            "per_mile",
            "per_minute",
            f"if(unexplained < var_fare * {_ROUNDING_TOLERANCE}D, 0D, sqrt(unexplained)) AS rmse",
        )
    )


def hourly_price_index(trips: DataFrame) -> DataFrame:
    """Compute the ratio of actual fares to fitted tariff fares by service, weekend flag and hour.

    The tariff accounts for longer and slower trips, so an index above 1 suggests surge pricing.
    Hourly moments take one pass. The tariff is fitted from them and, being linear, is applied to the hourly means.
    """
    moments = cut_lineage(
        _compute_moments(
            trips, is_weekend("pickup_datetime").alias("weekend"), "pickup_hour"
        )
    )
    return (
        moments.join(
            _fit_least_squares(_pool_moments(moments)).drop("trips"), "service_type"
        )
        .withColumn("fares", F.expr("trips * mean_fare"))
        .withColumn(
            "tariff_fares",
            F.expr(
                "trips * (base_fare + per_mile * mean_miles + per_minute * mean_minutes)"
            ),
        )
        .select(
            "service_type", "weekend", "pickup_hour", "trips", "fares", "tariff_fares"
        )
        .withColumn(
            "price_index",
            F.when(F.col("tariff_fares") > 0, F.try_divide("fares", "tariff_fares")),
        )
    )


def _filter_valid_fare_trips(trips: DataFrame) -> DataFrame:
    return trips.filter("trip_distance > 0 AND duration_min > 0").filter(
        is_positive_finite("fare_amount")
    )


def fare_rate_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's effective tariff: a base fare plus rates per mile and per minute."""
    return fare_rate_model(dataset_trips(spark, data_dir))


def hourly_price_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's hourly price index relative to its fitted tariff."""
    return hourly_price_index(dataset_trips(spark, data_dir))
