"""DataFrame helpers, including a bounded collect and a size-checked broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

Transform = Callable[[DataFrame], DataFrame]

# Limit for lists of metadata such as file names and partition values.
MAX_COLLECTED_ROWS = 200_000
# Limit for lookup tables of a few narrow columns; about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect metadata rows to the driver, raising instead of truncating if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}.")
    return rows


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a stored or checkpointed lookup table and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(lookup_df) if lookup_df.count() <= max_rows else lookup_df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
