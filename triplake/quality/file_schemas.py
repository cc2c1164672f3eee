"""Detect schema drift between raw files and their feeds' declared schemas."""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.parsing import with_pushdown_barrier
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import ALL_FEEDS


def raw_schema_differences(file_schemas: DataFrame) -> DataFrame:
    """Return one row per column that is ``missing``, ``added`` or ``retyped`` in a file relative to its feed.

    Names are matched ignoring ASCII case; types must match exactly. Fields with a null name are skipped, and a file
    with null ``fields`` or an unknown feed is ``unchecked``. Each file is compared within its row to avoid a shuffle.
    """
    feed_fields = F.col("declared")
    file_fields = F.col("entries")
    null_string = F.lit(None).cast("string")

    def build_diff(
        name: Column, diff_type: Column, feed_type: Column, file_type: Column
    ) -> Column:
        values = {
            "column_name": name,
            "difference": diff_type,
            "feed_type": feed_type,
            "file_type": file_type,
        }
        return F.when(
            diff_type.isNotNull(),
            F.struct(*[value.alias(label) for label, value in values.items()]),
        )

    def diff_field(field: Column) -> Column:
        feed_type = feed_fields[field["key"]]["type"]
        diff_type = F.when(feed_type.isNull(), "added").when(
            ~feed_type.eqNullSafe(field["data_type"]), "retyped"
        )
        return build_diff(field["name"], diff_type, feed_type, field["data_type"])

    def flag_missing(field: Column) -> Column:
        diff_type = F.when(
            ~F.array_contains(file_fields["key"], F.lower(field["name"])), "missing"
        )
        return build_diff(field["name"], diff_type, field["type"], null_string)

    def add_lookup_key(field: Column) -> Column:
        return field.withField(
            "key",
            F.translate(field["name"], string.ascii_uppercase, string.ascii_lowercase),
        )

    named_fields = F.transform(
        F.filter("fields", lambda field: field["name"].isNotNull()), add_lookup_key
    )
    diffs = F.array_union(
        F.transform(file_fields, diff_field),
        F.transform(F.map_values(feed_fields), flag_missing),
    )
    unchecked = F.array(
        build_diff(null_string, F.lit("unchecked"), null_string, null_string)
    )
    results = F.when(feed_fields.isNull() | file_fields.isNull(), unchecked).otherwise(
        F.array_compact(diffs)
    )
    return (
        file_schemas.withColumn("entries", with_pushdown_barrier(named_fields))
        .withColumn("declared", _columns_by_feed()[F.col("feed")])
        .select("file_id", "feed", "file_path", F.inline(results))
    )


def _columns_by_feed() -> Column:
    columns = {
        feed.name: {
            col.name.lower(): {"name": col.name, "type": col.dataType.simpleString()}
            for col in feed.schema
        }
        for feed in ALL_FEEDS
    }
    return F.from_json(
        F.lit(json.dumps(columns)),
        "map<string, map<string, struct<name: string, type: string>>>",
    )


def raw_schema_differences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing, added and retyped columns of each archived raw file relative to its feed's schema."""
    return raw_schema_differences(Dataset(spark, data_dir).file_schemas())
