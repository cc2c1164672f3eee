"""Compare query results with expected rows or with the equivalent SQL run in DuckDB."""

from __future__ import annotations

import contextlib
import datetime
import io
import math
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP",
}

_stdout_lock = threading.Lock()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the session or system time zone."""
    columns = [
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in df.toArrow().columns
    ]
    return list(zip(*columns, strict=True))


def collect_records(df: DataFrame) -> list[dict]:
    column_names = df.columns
    return [dict(zip(column_names, row, strict=True)) for row in collect_rows(df)]


def to_pandas_utc(df: DataFrame) -> pd.DataFrame:
    """Convert to a pandas DataFrame with timestamps in UTC."""
    return df.toArrow().to_pandas()


def get_query_plan(df: DataFrame) -> str:
    with _stdout_lock, contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _to_naive_utc(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by ``action``, including any it runs concurrently."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in the dataset registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    connection = connect_duckdb(data_dir)
    expected_schema = [
        (name, data_type)
        for name, data_type, *_ in connection.execute(f"DESCRIBE {sql}").fetchall()
    ]
    assert [
        (name, DUCKDB_TYPES[data_type]) for name, data_type in df.dtypes
    ] == expected_schema
    assert_same_rows(df, connection.execute(sql).fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates. Doubles get a tolerance for summation order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, collect_rows(rows) if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    def format_value(value) -> str:
        return (
            f"{round(value, 6) + 0.0:.9g}" if isinstance(value, float) else repr(value)
        )

    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [format_value(value) for value in row]
