"""Skew-resistant running aggregates over the ordered rows of each key.

A plain window sends each key to a single task. Here the order column is first range-partitioned into
slices of similar size. Windows run per key and slice, and a second, much smaller window over one row
per key and slice computes the carry-over from the other slices.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.numbers import floor_to
from triplake.operators.frames import collect_bounded, union_all

MIN_ROWS_PER_SLICE = 20_000
MAX_ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 50_000

# Block size counts rows across all keys, so one block is spread over several tasks.
ROWS_PER_BLOCK = 1_000_000
ROWS_PER_TASK = 250_000
MIN_BLOCKS = 128
MAX_BLOCKS = 10_000

_SAMPLES_PER_BLOCK = 16
_SLICE = "order_slice"


def scan_in_order(
    df: DataFrame,
    key: str,
    order_col: str,
    sums_before: Mapping[str, Column] | None = None,
    minima_after: Mapping[str, Column] | None = None,
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Add running sums over preceding rows and running minima over following rows within each key.

    ``key`` must be non-null, and ``order_col`` must be numeric and unique. ``df`` is read several times,
    so it should be stored or cached. An empty window gives a sum of 0 and a null minimum.
    """
    sums = dict(sums_before or {})
    minima = dict(minima_after or {})
    sliced_df = _with_slice_ids(df, order_col, rows_per_slice)

    def build_running_aggs(
        exprs: Mapping[str, Column], partition_cols: list[str], order_by: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return {
            **{
                name: F.sum(exprs[name]).over(window.orderBy(order_by)) for name in sums
            },
            **{
                name: F.min(exprs[name]).over(window.orderBy(F.desc(order_by)))
                for name in minima
            },
        }

    if sliced_df is None:
        scanned_df = df.withColumns(build_running_aggs(sums | minima, [key], order_col))
        return scanned_df.withColumns({name: F.zeroifnull(name) for name in sums})

    slice_totals = sliced_df.groupBy(key, _SLICE).agg(
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
        *[F.min(expr).alias(name) for name, expr in minima.items()],
    )
    carry_exprs = build_running_aggs(
        {name: F.col(name) for name in sums | minima}, [key], _SLICE
    )
    carry_cols = {name: f"carried_{name}" for name in carry_exprs}
    carry_df = slice_totals.select(
        key,
        _SLICE,
        *[expr.alias(carry_cols[name]) for name, expr in carry_exprs.items()],
    )
    return (
        sliced_df.withColumns(
            build_running_aggs(sums | minima, [key, _SLICE], order_col)
        )
        .join(
            carry_df.dropna(how="all", subset=list(carry_cols.values())),
            [key, _SLICE],
            "left",
        )
        .withColumns(
            {name: F.zeroifnull(name) + F.zeroifnull(carry_cols[name]) for name in sums}
        )
        .withColumns({name: F.least(name, carry_cols[name]) for name in minima})
        .select(*df.columns, *carry_cols)
    )


def scan_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_length: int,
    sums_before: Sequence[str] = (),
    minima_after: Sequence[str] = (),
) -> DataFrame:
    """Add per-key sums over preceding rows (``NAME_before``) and minima over following rows (``NAME_after``).

    ``order_col`` must be a non-null integer, such as an epoch time. Tied rows neither precede nor follow
    each other. ``df`` is read several times, so it should be stored or need no shuffle.

    Blocks are as short as ``block_length`` where rows are dense and longer elsewhere. Each key gets one extra row per
    block, with a null ``order_col``, holding the carry-over from the other blocks. The number of tasks scales with
    the row count, so tasks don't grow with the input.
    """

    def build_running_agg(
        name: str, partition_cols: list[str], order_by: str
    ) -> Column:
        window = Window.partitionBy(partition_cols).rangeBetween(
            Window.unboundedPreceding, -1
        )
        if name in sums_before:
            return F.zeroifnull(
                F.sum(name).over(window.orderBy(F.asc_nulls_first(order_by)))
            )
        return F.min(name).over(window.orderBy(F.desc_nulls_first(order_by)))

    aliases = {name: f"{name}_before" for name in sums_before} | {
        name: f"{name}_after" for name in minima_after
    }
    row_count = df.count()
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_TASK),
    )
    df = _with_range_ids(
        df,
        order_col,
        _sample_block_boundaries(df, order_col, block_length, row_count),
        "block",
    )
    block_totals = df.groupBy(*keys, "block").agg(
        *[F.sum(name).alias(name) for name in sums_before],
        *[F.min(name).alias(name) for name in minima_after],
    )
    carry_df = block_totals.withColumns(
        {name: build_running_agg(name, list(keys), "block") for name in aliases}
    )
    return (
        union_all([df, carry_df])
        .repartition(num_partitions, *keys, "block")
        .withColumns(
            {
                alias: build_running_agg(name, [*keys, "block"], order_col)
                for name, alias in aliases.items()
            }
        )
        .filter(F.isnotnull(order_col))
        .drop("block")
    )


def _sample_block_boundaries(
    df: DataFrame, order_col: str, block_length: int, row_count: int
) -> list[int]:
    """Sample multiples of ``block_length`` that split the rows about evenly. Sampling never affects scan results."""
    num_blocks = max(MIN_BLOCKS, min(MAX_BLOCKS, row_count // ROWS_PER_BLOCK))
    fraction = min(1.0, num_blocks * _SAMPLES_PER_BLOCK / max(row_count, 1))
    sample_df = df.select(floor_to(F.col(order_col), block_length)).sample(
        fraction, seed=0
    )
    boundaries = sorted(
        start for (start,) in collect_bounded(sample_df, "block boundaries")
    )
    return boundaries[:: max(1, len(boundaries) // num_blocks)]


def _with_slice_ids(
    df: DataFrame, order_col: str, rows_per_slice: int | None
) -> DataFrame | None:
    """Assign slice ids to consecutive ranges of ``order_col``, or return None if all rows fit in one slice."""
    row_count = df.count()
    if rows_per_slice is None:
        target_size = row_count // (4 * df.sparkSession.sparkContext.defaultParallelism)
        rows_per_slice = max(
            MIN_ROWS_PER_SLICE,
            min(MAX_ROWS_PER_SLICE, target_size),
            row_count // MAX_SLICES,
        )
    if row_count <= rows_per_slice:
        return None
    # Hash-based sampling works for any distribution and is deterministic across task retries.
    sample_df = df.filter(F.pmod(F.xxhash64(order_col), rows_per_slice) == 0).select(
        F.col(order_col).cast("double")
    )
    return _with_range_ids(
        df,
        order_col,
        [start for (start,) in collect_bounded(sample_df, "slice boundaries")],
        _SLICE,
    )


def _with_range_ids(
    df: DataFrame, order_col: str, boundaries: Sequence[float], output_col: str
) -> DataFrame:
    """Bucket ``order_col`` at ``boundaries`` and add the ascending bucket index as ``output_col``."""
    splits = [-math.inf, *sorted({0.0, *map(float, boundaries)}), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=order_col, outputCol=output_col)
    return bucketizer.transform(df).withColumn(
        output_col, F.col(output_col).cast("int")
    )
