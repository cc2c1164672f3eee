"""Exact medians and percentiles from histograms.

A histogram here is a DataFrame with one row per group and value, and that value's ``count``. Building
one is a plain aggregation, so no task ever holds or sorts the rows of a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.numbers import signed_log
from triplake.operators.frames import broadcast_if_small, join_null_safe, union_all
from triplake.scratch import cut_lineage

MAX_SORTED_VALUES = 100_000

# Initial buckets have a relative width of about 0.1%. Each refinement splits a bucket into this many sub-buckets.
_BUCKETS = 1024


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``below``, the number of smaller values in the group, and ``total``, the group's size.

    A single task holds all of a group's distinct values, so their cardinality must be bounded.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    count_sum = F.sum("count")
    return histogram.withColumns(
        {
            "below": count_sum.over(window.rowsBetween(Window.unboundedPreceding, 0))
            - F.col("count"),
            "total": count_sum.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def nearest_rank(percent: int) -> Column:
    """Return the rank of a percentile by the nearest-rank method: ``ceil(total * percent / 100)``."""
    return F.expr(f"(total * {int(percent)} + 99) DIV 100")


def contains_rank(rank: Column) -> Column:
    """Return whether a cumulative histogram row covers the 1-based ``rank`` within its group."""
    return (F.col("below") < rank) & (rank <= F.col("below") + F.col("count"))


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate a cumulative histogram to the group's value at ``rank``."""
    return F.max(F.when(contains_rank(rank), F.col(value_col)))


def interpolated_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to a percentile, interpolating linearly between adjacent values."""
    position = f"(total - 1) * {int(percent)}"
    lower = value_at_rank(value_col, F.expr(f"{position} DIV 100 + 1"))
    upper = value_at_rank(value_col, F.expr(f"({position} + 99) DIV 100 + 1"))
    return lower + (upper - lower) * F.max(F.expr(f"{position} % 100")) / 100


def exact_percentile(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percent: int,
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute each group's nearest-rank ``percentile`` and ``total``, for finite values of any cardinality.

    Counts per logarithmic bucket locate the rank, and only that bucket's values are sorted. A bucket
    with more than ``max_sorted`` distinct values is subdivided. The result is checkpointed.
    """
    bucketed_df = histogram.withColumn(
        "bucket", F.floor(signed_log(value_col) * _BUCKETS)
    )
    buckets = _buckets(bucketed_df, keys, value_col).withColumns(
        {"rank": nearest_rank(percent), "size": F.col("total")}
    )
    results = []
    while True:
        ranges = cut_lineage(
            _ranges_around_rank(bucketed_df, buckets, keys, value_col, max_sorted)
        )
        results.append(
            ranges.filter("low = high").selectExpr(
                *keys, "low AS percentile", "size AS total"
            )
        )
        unresolved_df = ranges.filter("low < high")
        if unresolved_df.isEmpty():
            return union_all(results)
        candidates = join_null_safe(
            histogram, broadcast_if_small(unresolved_df), keys
        ).filter(f"{value_col} BETWEEN low AND high")
        candidates = candidates.withColumn(
            "bucket", F.expr(f"width_bucket({value_col}, low, high, {_BUCKETS})")
        )
        bucketed_df = candidates.select(bucketed_df.columns)
        buckets = _buckets(candidates, [*keys, "rank", "size"], value_col)


def _buckets(bucketed_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    buckets = bucketed_df.groupBy(*keys, "bucket").agg(
        F.sum("count").alias("count"),
        F.count("*").alias("distinct_values"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    return with_cumulative_counts(buckets, keys, "bucket")


def _ranges_around_rank(
    bucketed_df: DataFrame,
    buckets: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_sorted: int,
) -> DataFrame:
    """Return each group's ``low`` to ``high`` range containing the target value, and its ``rank`` in that range."""
    target_buckets = buckets.filter(contains_rank(F.col("rank"))).selectExpr(
        *keys,
        "bucket",
        "size",
        "rank - below AS rank",
        "low",
        "high",
        f"distinct_values > {max_sorted} AS is_crowded",
    )
    # Keep one placeholder row for an oversized bucket and pass its range through unchanged.
    candidates = join_null_safe(bucketed_df, target_buckets, [*keys, "bucket"]).filter(
        f"NOT is_crowded OR {value_col} = low"
    )
    return (
        with_cumulative_counts(candidates, keys, value_col)
        .filter(F.col("is_crowded") | contains_rank(F.col("rank")))
        .selectExpr(
            *keys,
            "size",
            "rank",
            *[
                f"if(is_crowded, {bound}, {value_col}) AS {bound}"
                for bound in ("low", "high")
            ],
        )
    )
