"""Corpus table helpers, and the definitions of words and document identity shared by all operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.sources.storage import escape_glob

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_NULL_ID_RANK = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so that results don't depend on the locale or Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str = "text") -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def document_key() -> Column:
    """Build a key that identifies and orders documents even when ``doc_id`` is null or duplicated.

    Rows with the same id and text are the same document. Keys sort by ascending id, nulls last.
    """
    key = F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_RANK)),
        F.xxhash64("text"),
    )
    # Match the nullable fields of a stored key. Otherwise a join would cast this key and reshuffle the texts.
    return key.cast("struct<rank: bigint, text_hash: bigint>")


def doc_id_from_key(key: Column) -> Column:
    """Extract the original ``doc_id`` from a ``document_key``."""
    return F.nullif(key["rank"], F.lit(_NULL_ID_RANK))


def pack_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in the struct ``row`` and add ``temp_cols`` beside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_cols.items()],
    )


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Undo ``pack_row`` and add ``results``, overwriting any input columns with the same names."""
    row = F.col("row")
    for name, column in results.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Each task deduplicates locally before the shuffle."""
    window = Window.partitionBy(key).orderBy(key)
    return (
        df.withColumn("repeat", F.row_number().over(window))
        .filter(F.col("repeat") == 1)
        .drop("repeat")
    )


def with_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` from ``docs`` by joining on the document key in ``doc``."""
    return df.join(
        deduplicate_by_key(docs.select(document_key().alias("doc"), "text"), "doc"),
        "doc",
    )
