"""Numeric expressions that handle the nulls, NaNs and extreme values in the feeds."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bounds, in miles, of the distance bands used by the fare and drift reports.
DISTANCE_BANDS = (0, 1, 2, 5, 10, 20)


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. NaN yields false because Spark orders it above infinity; null yields null."""
    return F.abs(value) < math.inf


def is_positive_finite(column_name: str) -> Column:
    return (F.col(column_name) > 0) & (F.col(column_name) < math.inf)


def to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimals for ranking, so floating-point summation order cannot break ties."""
    return F.round(amount, 2)


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``. Also exact for negative values."""
    return value - F.pmod(value, F.lit(step))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return F.coalesce(
        F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value)),
        F.lit(0),
    )


def weighted_mean(value: str, weight: str) -> Column:
    return F.sum(F.col(value) * F.col(weight)) / F.sum(weight)


def signed_log(value: Column | str) -> Column:
    """Apply a monotonic log transform that also supports zero and negative values."""
    return F.signum(value) * F.log1p(F.abs(value))


def distance_band(miles: Column) -> Column:
    """Return the lower bound of the distance band containing ``miles``."""
    return F.greatest(
        *[F.when(miles >= lower_bound, lower_bound) for lower_bound in DISTANCE_BANDS]
    )
