"""Deduplication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.operators.frames import union_all

HOT_ROW_THRESHOLD = 20_000
MAX_HOT_ROWS = 5_000

_SAMPLE_FRACTION = 0.001


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column and keep one row per key."""
    return df.dropna(subset=list(keys)).dropDuplicates(list(keys))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting lowest.

    Uses an aggregate instead of a window: partial aggregation reduces each task's rows before the
    shuffle, so a hot key costs no more than any other.
    """
    value_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    latest_df = df.groupBy(*keys).agg(F.max(F.struct(*value_cols)).alias("latest"))
    return latest_df.select(*keys, "latest.*").select(df.columns)


def collapse_hot_rows(df: DataFrame) -> DataFrame:
    """Collapse each heavily duplicated row into one row with a ``copies`` count. Other rows get a count of 1.

    Grouping all rows would fill task memory with mostly unique rows. Sampling only selects which rows to
    group, so ``copies`` always sums to the exact count for each distinct row.
    """
    digest = F.xxhash64(*df.columns)
    sample_counts = (
        df.sample(_SAMPLE_FRACTION, seed=0).groupBy(digest.alias("digest")).count()
    )
    hot_digests = sample_counts.filter(
        F.col("count") >= HOT_ROW_THRESHOLD * _SAMPLE_FRACTION
    ).orderBy(F.desc("count"))
    is_hot = digest.isin([row.digest for row in hot_digests.take(MAX_HOT_ROWS)])
    collapsed_df = (
        df.filter(is_hot).groupBy(df.columns).agg(F.count("*").alias("copies"))
    )
    return union_all([collapsed_df, df.filter(~is_hot).withColumn("copies", F.lit(1))])
