"""Compare every deterministic query against its reference SQL run in DuckDB."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_matches_sql, get_query_plan
from triplake.expected_sql import expected_sql, has_expected_sql
from triplake.queries import dataset_queries

QUERIES = dataset_queries()
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
SESSION_QUERIES = ("catalog_check", "session_settings_report")


@pytest.mark.parametrize("dataset", ["sample_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_expected_sql(name)])
def test_query_matches_reference_sql(spark, request, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    original_conf = spark.conf.getAll
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan_and_init(writer, df):
        plans.append(get_query_plan(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", capture_plan_and_init):
        result_df = QUERIES[name](spark, data_dir)
    plans.append(get_query_plan(result_df))
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]
    assert_matches_sql(result_df, expected_sql(name), data_dir)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_expected_sql(name)]
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).isEmpty() == (name not in SESSION_QUERIES)
