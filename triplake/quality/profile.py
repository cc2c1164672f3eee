"""Column profiles: null counts, exact distinct counts and numeric ranges, from a single scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, NumericType

from triplake.functions.numbers import sum_if
from triplake.functions.times import epoch_micros
from triplake.operators.frames import union_all
from triplake.schemas import (
    BOOLEAN,
    TIMESTAMP,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    local_frame,
    schema_of,
)
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import ALL_FEEDS, FeedReader

# Each unpivoted value is stored in the one value column that represents its type losslessly.
_VALUE_COLUMN_TYPES = {"whole": "bigint", "real": "double", "text": "string"}
_COLUMNS_SCHEMA = schema_of(
    column_no=INT, table_name=STRING, column_name=STRING, is_number=BOOLEAN
)


def column_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per column of each table, including empty tables.

    Grouping by column and value distributes each column across all tasks and lets partial aggregation
    combine frequent values before the shuffle. All metrics are derived from these value counts.
    """
    columns, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        unpivoted_dfs.append(_unpivot_columns(df, first_column_no=len(columns)))
        for field in df.schema:
            columns.append(
                (
                    len(columns),
                    table_name,
                    field.name,
                    isinstance(field.dataType, NumericType),
                )
            )
    is_null = F.expr(
        " AND ".join(f"{value_col} IS NULL" for value_col in _VALUE_COLUMN_TYPES)
    )
    numeric_value = F.coalesce(
        F.when(~F.isnan("real"), F.col("real")), F.col("whole").cast("double")
    )
    count_metrics = {
        "row_count": F.sum("count"),
        "null_count": sum_if(is_null, "count"),
        "nan_count": sum_if(F.isnan("real"), "count"),
        "distinct_count": F.count_if(~is_null),
    }
    range_metrics = {
        "min_value": F.min(numeric_value),
        "max_value": F.max(numeric_value),
    }
    metrics_df = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", *_VALUE_COLUMN_TYPES)
        .count()
        .groupBy("column_no")
        .agg(
            *[
                metric.alias(name)
                for name, metric in (count_metrics | range_metrics).items()
            ]
        )
    )
    return (
        local_frame(spark, columns, _COLUMNS_SCHEMA)
        .join(metrics_df, "column_no", "left")
        .select(
            "table_name",
            "column_name",
            *[F.zeroifnull(name).alias(name) for name in count_metrics],
            *[
                F.when(F.col("is_number"), F.col(name)).alias(name)
                for name in range_metrics
            ],
        )
    )


def _unpivot_columns(df: DataFrame, first_column_no: int) -> DataFrame:
    df = df.toDF(
        *[f"column_{first_column_no + index}" for index in range(len(df.columns))]
    )
    timestamp_cols = [
        field.name
        for field in df.schema
        if field.dataType in (TIMESTAMP, TIMESTAMP_NTZ)
    ]
    df = df.withColumns({name: epoch_micros(name) for name in timestamp_cols})
    stack_args = []
    for column_no, field in enumerate(df.schema, start=first_column_no):
        stack_args.append(str(column_no))
        for value_col, data_type in _VALUE_COLUMN_TYPES.items():
            stack_args.append(
                f"CAST({field.name if value_col == _value_column_for(field.dataType) else 'NULL'} AS {data_type})"
            )
    return df.selectExpr(
        f"stack({len(df.columns)}, {', '.join(stack_args)}) AS (column_no, {', '.join(_VALUE_COLUMN_TYPES)})"
    )


def _value_column_for(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    return "real" if isinstance(data_type, DoubleType | FloatType) else "text"


def feed_column_profile(source: FeedReader) -> DataFrame:
    """Profile every column of the four raw feeds."""
    feed_dfs = {
        feed.name: source.read(feed).selectExpr(feed.schema.names) for feed in ALL_FEEDS
    }
    return column_profile(source.spark, feed_dfs).withColumnRenamed(
        "table_name", "feed"
    )


def feed_column_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and numeric range of every column of the four raw feeds."""
    return feed_column_profile(Dataset(spark, data_dir))
