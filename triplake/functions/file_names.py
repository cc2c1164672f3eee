"""Extract the year and month from raw file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix of a monthly file name, e.g. yellow_tripdata_2024-06.parquet.
MONTH_SUFFIX = r"_([0-9]{4})-([0-9]{2})\.parquet"
_SUFFIX_LENGTH = len("_2024-06.parquet")

FileMonth = tuple[str, str] | tuple[None, None]


def parse_file_month(name: str) -> FileMonth:
    """Return the year and month strings from a file name, or ``(None, None)`` if the suffix doesn't match."""
    match = re.fullmatch(MONTH_SUFFIX, name[-_SUFFIX_LENGTH:])
    return (match[1], match[2]) if match else (None, None)


def file_year(name: Column | str) -> Column:
    return _extract_suffix_group(name, 1)


def file_month(name: Column | str) -> Column:
    return _extract_suffix_group(name, 2)


def file_month_start(name: Column | str) -> Column:
    """Return the first day of the month in a file name, or null if the year or month is missing or invalid."""
    year = file_year(name).cast("int")
    month = file_month(name).cast("int")
    return F.make_date(
        F.when(year > 0, year), F.when(month.between(1, 12), month), F.lit(1)
    )


def _extract_suffix_group(name: Column | str, group: int) -> Column:
    suffix = F.substring(name, -_SUFFIX_LENGTH, _SUFFIX_LENGTH)
    return F.nullif(F.regexp_extract(suffix, MONTH_SUFFIX, group), F.lit(""))
