"""Aliases for the lake's column types, and helpers for building schemas and DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted SQL identifier for a column, database or table."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few rows of metadata without starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, schema)
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)
