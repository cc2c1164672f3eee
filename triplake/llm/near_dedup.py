"""Document-level near-deduplication using circulant MinHash, LSH banding, exact Jaccard and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.corpus import (
    document_key,
    doc_id_from_key,
    deduplicate_by_key,
    pack_row,
    read_table,
    unpack_row,
    with_texts,
)
from triplake.llm.minhash import SimilarityConfig, shingles, sketch
from triplake.llm.similar_sets import find_group_representatives
from triplake.scratch import stored_copy, temporary_copies


def find_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Full texts are compared, and similar documents are clustered transitively. Texts that are null or have no words
    never match. Duplicate rows get the same result. Null ids sort last, so ``component_id`` is null only if every id
    in the cluster is null. Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces no rows.
    """
    return _cluster_near_duplicates(docs_df, similarity).select(
        "doc_id", "n_shingles", doc_id_from_key(F.col("first")).alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``find_near_duplicates`` cluster.

    Ties between different texts with that id are broken by hash. Among duplicate rows, an arbitrary one is kept.
    """
    representatives_df = (
        _cluster_near_duplicates(docs_df, similarity)
        .filter(F.col("place") == F.col("first"))
        .select(F.col("place").alias("doc"))
    )
    return unpack_row(
        deduplicate_by_key(pack_row(docs_df, doc=document_key()), "doc").join(
            representatives_df.distinct(), "doc"
        )
    )


def _cluster_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def add_shingles(df: DataFrame) -> DataFrame:
        return with_texts(df.withColumnRenamed("place", "doc"), docs_df).withColumn(
            "shingles", shingles(similarity)
        )

    with temporary_copies(docs_df.sparkSession) as store:
        sketches_df = docs_df.select(
            "doc_id", document_key().alias("place"), sketch(similarity).alias("sketch")
        )
        sketches_df = store(sketches_df.select("doc_id", "place", "sketch.*"))
        clustered_df = sketches_df.join(
            find_group_representatives(
                sketches_df, add_shingles, similarity.percent, store
            ),
            "digest",
            "left",
        )
        representative_key = F.coalesce("first", "place").alias("first")
        return stored_copy(
            clustered_df.select(
                "doc_id", "place", F.col("size").alias("n_shingles"), representative_key
            )
        )


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on word bigrams, and whether the document is kept."""
    clusters_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )
    return clusters_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
