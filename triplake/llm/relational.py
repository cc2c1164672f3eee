"""DataFrame helpers that avoid recomputation and preserve parallelism under key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.scratch import Store, stored_copy


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once.

    An expression used directly inside a higher-order array function is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def force_shuffle(df: DataFrame, key: str) -> DataFrame:
    """Force a shuffle for the next join on ``key``, even if ``df`` is already partitioned by it.

    Adaptive query execution (AQE) splits skewed join partitions only if both sides come directly from a shuffle.
    Recomputing the key hides the existing partitioning from the planner.
    """
    return df.withColumn(key, F.greatest(key, key))


def aggregate_by_key(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per key for joining back to ``df``. Unlike a window, the join can split a skewed key."""
    return force_shuffle(
        df.groupBy(key).agg(
            *[column.alias(name) for name, column in aggregates.items()]
        ),
        key,
    )


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    store: Store = stored_copy,
    **values: Column,
) -> DataFrame:
    """Add exclusive prefix sums of ``values`` over the global ordering given by ``order_by``.

    Rows are range-partitioned and materialized so that retried tasks see the same partitions. A window computes the
    sums within each partition, and the totals of preceding partitions (one row per shuffle partition) are broadcast.
    """
    partitioned_df = store(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )

    def sum_preceding(value: Column | str, window: Window) -> Column:
        return F.zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    totals_df = partitioned_df.groupBy("range").agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    partition_offsets = F.struct(
        *[sum_preceding(name, Window.orderBy("range")).alias(name) for name in values]
    )
    partition_window = Window.partitionBy("range").orderBy(*order_by)
    return (
        partitioned_df.join(
            F.broadcast(totals_df.select("range", partition_offsets.alias("earlier"))),
            "range",
        )
        .withColumns(
            {
                name: F.col("earlier")[name] + sum_preceding(value, partition_window)
                for name, value in values.items()
            }
        )
        .drop("range", "earlier")
    )
