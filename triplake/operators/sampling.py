"""Exact-size stratified sampling that is deterministic for a given input and seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.hashing import row_hash
from triplake.operators.frames import broadcast_if_small, join_null_safe
from triplake.scratch import cut_lineage, stored_copy

_COPIES_PER_CHUNK = 50_000


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    one_in: int,
    seed: int = 0,
    margin: float = 6.0,
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` rows from each stratum of size n and add an inverse-probability ``weight``.

    Selects the rows with the lowest seeded hashes. A hash closely predicts the row's rank, so only
    rows within ``margin`` standard deviations of the cutoff rank are sorted
    (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013). The margin is widened
    if it proves too narrow; it never changes the sample.
    """
    if one_in < 1 or margin <= 0:
        raise ValueError("one_in must be at least 1 and the margin positive.")
    sample_size = F.expr(f"(count(*) + {int(one_in) - 1}) DIV {int(one_in)}")
    stratum_sizes = cut_lineage(
        df.groupBy(*strata).agg(
            F.count("*").alias("_total"), sample_size.alias("_wanted")
        )
    )
    hashed_df = join_null_safe(
        _number_duplicates(df), broadcast_if_small(stratum_sizes), strata
    )
    hashed_df = hashed_df.withColumn("_ticket", row_hash([*df.columns, "_copy"], seed))
    rank_offset = (F.col("_ticket") / 2.0**64 + 0.5) * F.col("_total") - F.col(
        "_wanted"
    )
    while True:
        slack = margin * (F.sqrt("_wanted") + margin)
        candidates = stored_copy(
            hashed_df.filter(rank_offset <= slack).withColumn(
                "_has_won", rank_offset < -slack
            )
        )
        remaining_quotas = cut_lineage(_places_left(candidates, strata))
        if remaining_quotas.count() == stratum_sizes.count():
            break
        margin *= 2
    top_up_df = (
        join_null_safe(candidates.filter("NOT _has_won"), remaining_quotas, strata)
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*strata).orderBy("_ticket")),
        )
        .filter("_place <= _places_left")
    )
    sample_df = candidates.filter("_has_won").unionByName(
        top_up_df.select(candidates.columns)
    )
    return sample_df.select(
        *df.columns, (F.col("_total") / F.col("_wanted")).alias("weight")
    )


def _places_left(candidates: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Return the remaining sample quota for each stratum whose cutoff falls within the margin."""
    return (
        candidates.groupBy(*strata, "_wanted")
        .agg(F.count_if("_has_won").alias("_won"), F.count("*").alias("_drawn"))
        .filter("_wanted BETWEEN _won AND _drawn")
        .select(*strata, (F.col("_wanted") - F.col("_won")).alias("_places_left"))
    )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``_copy`` index to distinguish duplicate rows. Hot rows are exploded across tasks to avoid skew."""
    row_counts = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    chunks = row_counts.withColumn(
        "_first", F.expr(f"explode(sequence(1L, _copies, {_COPIES_PER_CHUNK}L))")
    )
    is_hot = F.col("_copies") > _COPIES_PER_CHUNK
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    hot_chunks = chunks.filter(is_hot).repartition(
        num_partitions, *df.columns, "_first"
    )
    copy_index = F.expr(
        f"explode(sequence(_first, least(_copies, _first + {_COPIES_PER_CHUNK - 1})))"
    )
    return (
        chunks.filter(~is_hot)
        .unionByName(hot_chunks)
        .select(*df.columns, copy_index.alias("_copy"))
    )
