"""Tests for table storage and the journal that makes writes crash-safe."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import SimulatedCrash, list_data_files, inject_crash
from tests.compare import assert_same_rows
from triplake.schemas import LONG, STRING, local_frame, schema_of
from triplake.session import using_settings
from triplake.sources.journal import TableJournal
from triplake.sources.storage import StoragePath
from triplake.sources.table import FILE_FORMATS, TABLE_FORMAT_KEY, Table

SCHEMA = schema_of(month=STRING, kind=STRING, amount=LONG)
ROWS = [("06", "a", 1), ("06", "b/c=d 'e'", 2), ("07", "a", 3), (None, "a", 4)]


@pytest.fixture
def rows(spark):
    return lambda *values: local_frame(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "odd [name] 100%"), SCHEMA, ("month", "kind"))
    table.overwrite(rows(*ROWS))
    return table


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_overwrite_round_trips_rows_and_types_and_removes_stale_partitions(
    spark, table, rows, file_format
):
    with using_settings(spark, {TABLE_FORMAT_KEY: file_format}):
        table.overwrite(rows(*ROWS[1:]))
        assert table.read().dtypes == rows().dtypes
        assert_same_rows(table.read(), ROWS[1:])
    assert all(name.endswith(file_format) for name in list_data_files(table.path))


def test_overwrite_partitions_leaves_other_partitions_unchanged(table, rows):
    june_files = list_data_files(table.path, "month=06")
    table.overwrite_partitions(rows(("07", "a", 30)))
    assert_same_rows(table.read(), [*ROWS[:2], ("07", "a", 30), ROWS[3]])
    assert list_data_files(table.path, "month=06") == june_files


def test_append_does_not_deduplicate(table, rows):
    table.append(rows(*ROWS))
    assert_same_rows(table.read(), ROWS * 2)


def test_read_partitions_lists_only_requested_partitions(table):
    assert_same_rows(table.read_partitions([("06",), ("12",)]), ROWS[:2])
    assert_same_rows(
        table.read_partitions([ROWS[1][:2], (None, "a")]), [ROWS[1], ROWS[3]]
    )
    assert len(table.read_partitions([("07", "a")]).inputFiles()) == 1
    assert table.read_partitions([]).isEmpty()


def test_clear_partitions_deletes_only_requested_partitions(table):
    table.clear_partitions([ROWS[1][:2], (None, "a"), ("12", "a")])
    assert_same_rows(table.read(), [ROWS[0], ROWS[2]])
    assert len(list_data_files(table.path)) == 2


def test_large_partition_is_written_by_multiple_tasks(spark, table):
    large_df = spark.range(0, 100_000, numPartitions=4).selectExpr(
        "'06' AS month", "'a' AS kind", "xxhash64(id) AS amount"
    )
    with using_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        table.overwrite(large_df)
    assert len(list_data_files(table.path)) > 1


def test_overwrite_rejects_type_mismatch_before_replacing_data(table, rows):
    with pytest.raises(TypeError, match="amount"):
        table.overwrite(rows(*ROWS).withColumn("amount", F.lit(0.5)))
    assert_same_rows(table.read(), ROWS)


def test_read_raises_on_missing_path_but_read_or_empty_does_not(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path / "missing"), SCHEMA)
    with pytest.raises(AnalysisException):
        missing_table.read()
    assert missing_table.read_or_empty().isEmpty()


def test_journal_returns_latest_progress_until_table_is_overwritten(table, rows):
    for number in range(10):
        TableJournal(table).record({"number": number})
        assert TableJournal(table).progress() == {"number": number}
    table.overwrite(rows(*ROWS))
    assert TableJournal(table).progress() == {}


def test_merge_rewrites_only_affected_partitions(table, rows):
    june_files = list_data_files(table.path, "month=06")
    TableJournal(table).merge(
        rows(("07", "a", 10), ("08", "a", 5)),
        lambda combined_df: combined_df.groupBy("month", "kind").agg(
            F.sum("amount").alias("amount")
        ),
        {},
    )
    assert_same_rows(
        table.read(), [*ROWS[:2], ("07", "a", 13), ("08", "a", 5), ROWS[3]]
    )
    assert list_data_files(table.path, "month=06") == june_files


def test_crash_before_commit_leaves_table_unchanged(table, rows):
    with inject_crash(StoragePath, "move_to"), pytest.raises(SimulatedCrash):
        TableJournal(table).append(rows(*ROWS), {"done": True})
    assert TableJournal(table).progress() == {}
    assert_same_rows(table.read(), ROWS)


@pytest.mark.parametrize("moves_done", [1, 3, 5])
def test_committed_append_is_applied_exactly_once_after_crash(table, rows, moves_done):
    with inject_crash(StoragePath, "move_to", after=moves_done), pytest.raises(
        SimulatedCrash
    ):
        TableJournal(table).append(rows(*ROWS), {"done": True})
    assert TableJournal(table).progress() == {"done": True}
    assert_same_rows(table.read(), ROWS * 2)


@pytest.mark.parametrize(
    "step",
    [
        (Table, "empty_partitions"),
        (StoragePath, "move_to", 1),
        (StoragePath, "move_to", 2),
        (Table, "clear_partitions"),
    ],
)
def test_replace_partitions_recovers_from_crash_when_reading_from_target_table(
    table, step
):
    doubled_df = table.read_partitions([("06",)]).withColumn(
        "amount", F.col("amount") * 2
    )
    with inject_crash(*step), pytest.raises(SimulatedCrash):
        TableJournal(table).replace_partitions(
            doubled_df, {"done": True}, scope=[("07", "a")]
        )
    assert TableJournal(table).progress() == {"done": True}
    assert_same_rows(table.read(), [("06", "a", 2), (*ROWS[1][:2], 4), ROWS[3]])
