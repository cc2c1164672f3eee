"""Mix sources to target weights with weighted fair queueing, using only built-in Spark functions.

Each source is a queue of shuffled documents, repeated up to the allowed number of epochs. A document's virtual finish
time is the queue's cumulative word count through that document, divided by the source's target. Sorting by finish time
interleaves the queues so that every segment of the stream has the target proportions. The stream is truncated at the
word budget.

All prefix sums are computed over range partitions of a global sort, so neither a very large source nor a very large
number of sources ends up in a single task. Only ids and sizes are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.corpus import (
    document_key,
    deduplicate_by_key,
    pack_row,
    read_table,
    unpack_row,
    word_count,
)
from triplake.llm.relational import with_prefix_sums
from triplake.operators.frames import join_null_safe
from triplake.scratch import Store, stored_copy, temporary_copies


@dataclass(frozen=True)
class MixSettings:
    """Source mixing settings. ``budget_share`` is the size of the mix as a fraction of the total word count.

    With ``whole_documents``, a source may miss its target by about one document. Otherwise the document that
    crosses the target is truncated.
    """

    budget_share: float = 1.0
    max_repeats: int = 3
    whole_documents: bool = True
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a source mix.

    ``rows`` holds each input row with its size and target; ``stream`` holds each sampled occurrence with its position.
    """

    rows: DataFrame
    stream: DataFrame

    def words_taken(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each input row."""
        taken_df = self.stream.groupBy("row_id").agg(F.sum("words").alias("taken"))
        return self.rows.join(taken_df, "row_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def documents(self, docs_df: DataFrame, position: str | None = None) -> DataFrame:
        """Return each document once per sampled occurrence. ``position`` names an optional stream order column."""
        deduplicated_df = deduplicate_by_key(pack_row(docs_df, key=_row_key()), "key")
        sampled_df = self.stream.select("key", "position").join(deduplicated_df, "key")
        return unpack_row(
            sampled_df, **({position: F.col("position")} if position else {})
        )


def plan_mix(
    docs_df: DataFrame, weights_df: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan how many words to sample from each (``doc_id``, ``text``, ``source``) row, and in what order.

    ``weights_df`` has a ``weight`` per ``source``. The budget is allocated by weight; each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed. Null is treated as a separate source.
    Nothing is sampled from sources without a positive weight or from null or empty texts. Duplicate rows count
    separately, ties are broken by source and id, other columns are ignored, and the result is independent of input
    partitioning. Texts are counted in full regardless of length, and empty input produces an empty plan.
    """
    with temporary_copies(docs_df.sparkSession) as store:
        sizes_df = docs_df.select(
            "doc_id", "source", _row_key().alias("key"), word_count().alias("size")
        )
        sizes_df = store(sizes_df.withColumn("row_id", F.monotonically_increasing_id()))
        sources_df, budget = _compute_targets(sizes_df, weights_df, settings, store)
        queued_df = stored_copy(
            _with_queue_offsets(sizes_df, sources_df, settings.seed, store)
        )
        return MixPlan(
            queued_df, stored_copy(_build_stream(queued_df, budget, settings, store))
        )


def cyclic_weights(
    docs_df: DataFrame, weight_cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign ``weight_cycle`` to the sources round-robin, in code point order with nulls last."""
    ranked_df = with_prefix_sums(
        docs_df.select("source").distinct(), [F.asc_nulls_last("source")], rank=F.lit(1)
    )
    return ranked_df.select(
        "source",
        F.lit(list(weight_cycle))[F.col("rank") % len(weight_cycle)].alias("weight"),
    )


def _row_key() -> Column:
    return document_key().withField("source", F.col("source"))


def _compute_targets(
    sizes_df: DataFrame, weights_df: DataFrame, settings: MixSettings, store: Store
) -> tuple[DataFrame, int]:
    """Return each source's size and target, along with the total word budget.

    Targets are allocated by water-filling: each is ``min(cap, weight * fill_level)``. A candidate level assumes that
    the sources that saturate first are capped and the others split the remaining budget. The highest candidate is
    the actual fill level.
    """
    weight, cap = F.col("weight"), F.col("cap")
    weights_df = (
        weights_df.filter(weight > 0)
        .groupBy("source")
        .agg(F.max(weight).cast("double").alias("weight"))
    )
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = join_null_safe(sources_df, weights_df, ["source"], "left")
    sources_df = store(
        sources_df.withColumn(
            "cap", F.when(weight > 0, settings.max_repeats * F.col("source_size"))
        )
    )
    total_words, total_weight, total_cap = sources_df.agg(
        *[F.zeroifnull(F.sum(c)) for c in ("source_size", weight, cap)]
    ).first()
    budget = min(round(settings.budget_share * total_words), total_cap)

    cumulative_df = with_prefix_sums(
        sources_df.filter(weight > 0),
        [cap / weight, "source"],
        store,
        caps=cap,
        weights=weight,
    )
    (fill_level,) = cumulative_df.agg(
        F.max(F.try_divide(budget - F.col("caps"), total_weight - F.col("weights")))
    ).first()
    target = F.zeroifnull(F.least(cap.cast("double"), weight * (fill_level or 0.0)))
    return sources_df.select("source", "source_size", target.alias("target")), budget


def _with_queue_offsets(
    sizes_df: DataFrame, sources_df: DataFrame, seed: int, store: Store
) -> DataFrame:
    """Add the source's size and target, and ``ahead``, the row's word offset in its source's shuffled queue."""
    sort_keys = ["source", F.xxhash64(F.lit(seed), "key"), "key", "row_id"]
    offsets_df = with_prefix_sums(sizes_df, sort_keys, store, before_row=F.col("size"))
    sources_df = store(
        with_prefix_sums(
            sources_df, ["source"], store, before_source=F.col("source_size")
        )
    )
    return (
        join_null_safe(offsets_df, sources_df, ["source"])
        .withColumn("ahead", F.col("before_row") - F.col("before_source"))
        .drop("before_row", "before_source")
    )


def _build_stream(
    queued_df: DataFrame, budget: int, settings: MixSettings, store: Store
) -> DataFrame:
    size = F.col("size")
    target = F.col("target")
    words = F.col("words")
    position = F.col("position")
    last_epoch = F.least(
        F.floor(target / F.col("source_size")), F.lit(settings.max_repeats - 1)
    )
    start = F.col("epoch") * F.col("source_size") + F.col("ahead")
    occurrences_df = (
        queued_df.filter(target > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn(
            "words",
            (
                size
                if settings.whole_documents
                else F.least(size, F.rint(target).cast("long") - start)
            ),
        )
        .filter(words > 0)
        .select(
            "row_id",
            "key",
            "source",
            "epoch",
            words,
            ((start + words) / target).alias("finish"),
        )
    )
    stream_df = with_prefix_sums(
        occurrences_df, ["finish", "source", "key"], store, position=words
    )
    if settings.whole_documents:
        return stream_df.filter(position + words <= budget)
    return stream_df.filter(position < budget).withColumn(
        "words", F.least(words, budget - position)
    )


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with round-robin weights 1, 2, 3 and a budget equal to the corpus size."""
    docs_df = read_table(spark, data_dir, "documents")
    return plan_mix(
        docs_df, cyclic_weights(docs_df), MixSettings(whole_documents=False)
    ).words_taken()
