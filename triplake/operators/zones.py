"""Lookups against the taxi zone table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_zone_columns(
    df: DataFrame, zones: DataFrame, join_key: str, **columns: str
) -> DataFrame:
    """Left-join zone columns on ``join_key``, aliased as in ``pu_borough="borough"``. Unmatched rows get nulls."""
    lookup_df = zones.selectExpr(
        "location_id AS listed_zone",
        *[f"{old} AS {new}" for new, old in columns.items()],
    )
    return df.join(lookup_df, F.col(join_key) == F.col("listed_zone"), "left").drop(
        "listed_zone"
    )


def airports(zones: DataFrame) -> DataFrame:
    """Return ``airport_id`` and ``zone_name`` for airports whose id fits in a trip's 32-bit zone id."""
    airports_df = zones.filter("service_zone = 'airport'")
    return airports_df.selectExpr(
        "try_cast(location_id AS int) AS airport_id", "zone_name"
    ).dropna(subset="airport_id")
