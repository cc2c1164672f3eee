"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

import calendar
import heapq
import operator
from collections.abc import Callable, Collection
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# When given a format, to_timestamp and to_timestamp_ntz preserve the underlying microseconds of a
# timestamp input. A cast would apply the session time zone and corrupt values in DST gaps.
_ANY_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The days skipped by the Gregorian calendar reform, padded by a day on each side for time zones. Parquet predicate
# pushdown rebases a timestamp literal in this gap to the day after it, which causes matching rows to be skipped.
_REFORM_START, _REFORM_END = (
    calendar.timegm((1582, 10, day, 0, 0, 0)) * MICROS_PER_SECOND for day in (4, 16)
)


def utc_instant(time: Column | str) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC. A TIMESTAMP_LTZ is returned unchanged."""
    return F.to_timestamp(time, _ANY_FORMAT)


def utc_clock(time: Column | str) -> Column:
    """Convert a TIMESTAMP_LTZ to UTC wall-clock time. A TIMESTAMP_NTZ is returned unchanged."""
    return F.to_timestamp_ntz(time, F.lit(_ANY_FORMAT))


def epoch_micros(time: Column | str) -> Column:
    return F.unix_micros(utc_instant(time))


def epoch_seconds(time: Column | str) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return utc_instant(time).cast("long")


def utc_date(time: Column | str) -> Column:
    return utc_clock(time).cast("date")


def date_key(time: Column | str) -> Column:
    """Return the ``yyyy-MM-dd`` string used as the lake's partition key."""
    return utc_date(time).cast("string")


def month_key(date_str: Column | str) -> Column:
    """Extract ``yyyy-MM`` from a ``yyyy-MM-dd`` string."""
    return F.substring_index(date_str, "-", 2)


def month_number(month_str: Column | str) -> Column:
    """Convert a ``yyyy-MM`` string to a sequential month index."""
    first_day = F.to_date(month_str)
    return F.year(first_day) * 12 + F.month(first_day)


def day_number(date_str: Column | str) -> Column:
    """Convert a ``yyyy-MM-dd`` string to days since the Unix epoch."""
    return F.unix_date(F.to_date(date_str))


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(F.to_date(date)) + 1


def is_weekend(time: Column | str) -> Column:
    return F.weekday(utc_date(time)) >= 5


def day_pushdown_filter(
    time: str, epoch_days: Collection[int], ranges: int = 8
) -> Column:
    """Build the tightest TIMESTAMP_NTZ predicate that covers the given days with at most ``ranges`` ranges.

    Unlike a filter on the derived date, this is pushed down to Parquet, which can then skip row groups and pages.
    """
    intervals = [
        (day * MICROS_PER_DAY, (day + 1) * MICROS_PER_DAY) for day in epoch_days
    ]
    return _build_range_filter(time, intervals, ranges, utc_clock)


def span_pushdown_filter(
    time: str, intervals: Collection[tuple[int, int]], ranges: int = 32
) -> Column:
    """Build a TIMESTAMP_LTZ pushdown predicate covering disjoint ``[start, end)`` intervals in epoch microseconds."""

    def avoid_reform_gap(micros: int, boundary: int) -> int:
        return boundary if _REFORM_START < micros < _REFORM_END else micros

    widened = [
        (avoid_reform_gap(start, _REFORM_START), avoid_reform_gap(end, _REFORM_END))
        for start, end in intervals
    ]
    return _build_range_filter(time, widened, ranges, utc_instant)


def _build_range_filter(
    time: str,
    intervals: Collection[tuple[int, int]],
    ranges: int,
    convert: Callable[[Column], Column],
) -> Column:
    if not intervals:
        return F.lit(False)
    starts, ends = zip(*sorted(intervals), strict=True)
    splits = sorted(
        heapq.nlargest(
            ranges - 1, range(1, len(intervals)), key=lambda i: starts[i] - ends[i - 1]
        )
    )

    def in_range(start: int, end: int) -> Column:
        lower_bound, upper_bound = (
            convert(F.timestamp_micros(F.lit(micros))) for micros in (start, end)
        )
        return (F.col(time) >= lower_bound) & (F.col(time) < upper_bound)

    return reduce(
        operator.or_,
        [
            in_range(starts[i], ends[j - 1])
            for i, j in pairwise([0, *splits, len(intervals)])
        ],
    )
