"""Strict parsers for numeric and timestamp strings. Malformed input becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.functions.times import utc_instant

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_LENIENT_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Null input yields false."""
    return F.coalesce(text.rlike(rf"\A(?:{pattern})\z"), F.lit(False))


def parse_as(text: Column, pattern: str, data_type: str) -> Column:
    """Cast only strings that match ``pattern``, since a plain cast also accepts padding, ``1d`` and ``NaN``."""
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))


def parse_time(text: Column, separator: str) -> Column:
    """Parse a valid UTC timestamp formatted as ``yyyy-MM-dd<separator>HH:mm:ss``."""
    return utc_instant(
        parse_as(
            text, f"(?!0000){_DATE_PATTERN}{separator}{_TIME_PATTERN}", "timestamp_ntz"
        )
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    return F.coalesce(
        utc_instant(
            parse_as(
                text, f"{_DATE_PATTERN}({_LENIENT_TIME_PATTERN})?", "timestamp_ntz"
            )
        ),
        parse_as(
            text,
            f"{_DATE_PATTERN}{_LENIENT_TIME_PATTERN}{_UTC_OFFSET_PATTERN}",
            "timestamp_ltz",
        ),
    )


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse an expensive expression instead of re-evaluating it."""
    return F.explode_outer(F.array(expr))
