"""Build a mixed, tokenised training set from raw documents using the operators in ``triplake.llm``.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the columns of ``docs``. See each
operator's docstring for how it handles nulls, empty and long texts, ties, duplicate rows and extra columns.
Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import bpe
from triplake.llm.corpus import read_table, text_or_empty
from triplake.llm.mixing import cyclic_weights, plan_mix
from triplake.llm.near_dedup import drop_near_duplicates
from triplake.llm.quality_rules import drop_rejected
from triplake.llm.substring_dedup import deduplicate_passages
from triplake.scratch import new_scratch_path, temporary_copies
from triplake.session import build_session
from triplake.sources.storage import escape_glob


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_rejected(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages, and drop documents that end up empty."""
    return deduplicate_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, each up to three times, with source weights cycling through 1, 2, 3."""
    return plan_mix(docs, cyclic_weights(docs)).documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and record whether it round-trips through decoding."""
    return bpe.encode_and_decode(docs).select(
        "doc_id",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == text_or_empty().cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's result as Parquet.

    The final result goes to ``output_path``, which must not exist yet. It defaults to a new path under the
    session's shared scratch directory.
    """
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    output_path = output_path or new_scratch_path(spark, "tokens")
    with temporary_copies(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(escape_glob(output_path))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenise a corpus."
    )
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run_pipeline(spark, args.corpus, args.output)


if __name__ == "__main__":
    main()
