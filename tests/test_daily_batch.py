from __future__ import annotations

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    SimulatedCrash,
    list_data_files,
    write_raw_file,
    silver,
    inject_crash,
    make_trip,
)
from tests.compare import assert_same_rows
from triplake.plans.daily_batch import (
    StageFailed,
    incremental_stages,
    layer_totals,
    registered_totals,
    run_daily_batch,
    run_stages,
)
from triplake.plans.gold import DAILY, HOURLY
from triplake.plans.silver import trips_table
from triplake.sources.feeds import FHV
from triplake.sources.journal import TableJournal
from triplake.sources.table import Table, as_is


def make_failing_stages(calls, **failure_counts):
    def run_stage(name):
        calls.append(name)
        if calls.count(name) <= failure_counts[name]:
            raise SimulatedCrash

    return {name: lambda name=name: run_stage(name) for name in failure_counts}


def test_stage_is_retried_once_and_second_failure_aborts_run():
    calls = []
    with pytest.raises(StageFailed, match="gold") as exc_info:
        run_stages(make_failing_stages(calls, bronze=1, silver=0, gold=2, register=0))
    assert calls == ["bronze", "bronze", "silver", "gold", "gold"]
    assert isinstance(exc_info.value.__cause__, SimulatedCrash)


def test_rerun_after_partial_failure_counts_each_trip_once(spark, lake, database):
    write_raw_file(
        lake,
        "2024-06",
        [
            make_trip(),
            make_trip(),
            make_trip("2024-06-03 09:00", fare=5),
            make_trip(miles=-1),
        ],
    )
    write_raw_file(lake, "2024-06", [make_trip(feed=FHV)], FHV)
    # Crash after writing four bronze tables, silver and one of the two gold tables.
    with inject_crash(Table, "_write", after=6), pytest.raises(
        StageFailed, match="gold"
    ):
        run_daily_batch(spark, lake, database)
    assert not spark.catalog.databaseExists(database)
    run_daily_batch(spark, lake, database)
    expected = [
        ("bronze", "yellow", 4, 4, None),
        ("bronze", "fhv", 1, 1, None),
        ("silver", "yellow", 3, 3, 25.0),
        (DAILY, "yellow", 1, 3, 25.0),
        (HOURLY, "yellow", 2, 3, None),
    ]
    assert_same_rows(layer_totals(spark, lake, database), expected)
    assert_same_rows(
        registered_totals(spark, database), [("2024-06-03", "yellow", 3, 25.0, 3)]
    )


def test_write_commits_no_rows_when_last_task_fails(spark, lake):
    table = trips_table(spark, lake.silver)
    trips_df = silver(spark, [make_trip(fare=fare) for fare in range(40)]).repartition(
        12
    )
    failing_df = trips_df.filter(F.isnull(F.assert_true(F.spark_partition_id() < 11)))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.overwrite(failing_df, as_is)
    assert table.read().isEmpty()


def test_incremental_run_after_full_load_catches_up_stale_gold_table(
    spark, lake, database
):
    write_raw_file(lake, "2024-06", [make_trip(), make_trip("2024-06-04")])
    run_daily_batch(spark, lake, database)
    unaffected_files = list_data_files(lake.root, "month=06") | list_data_files(
        lake.root, "2024-06-04"
    )
    write_raw_file(lake, "2024-07", [make_trip(), make_trip("2024-07-01")])
    with inject_crash(TableJournal, "merge", after=1), pytest.raises(
        StageFailed, match="gold"
    ):
        run_daily_batch(spark, lake, database, incremental=True)
    run_daily_batch(spark, lake, database, incremental=True)
    expected_counts = {"2024-06-03": 2, "2024-06-04": 1, "2024-07-01": 1}
    assert_same_rows(
        registered_totals(spark, database),
        [(day, "yellow", n, 10.0 * n, n) for day, n in expected_counts.items()],
    )
    assert unaffected_files < list_data_files(lake.root)


def test_stages_read_only_upstream_increment_when_file_arrives_mid_run(
    spark, lake, raw, database
):
    def corrupt_files(directory, names):
        for name in names:
            Path(directory, name).write_text("made-up damage")

    june_file = write_raw_file(lake, "2024-06", [make_trip(), make_trip(miles=-1)])
    stages = incremental_stages(raw, lake, database)
    stages["bronze"]()
    write_raw_file(lake, "2024-07", [make_trip("2024-07-01")])
    corrupt_files(lake.raw, [f"yellow/{june_file}"])
    stages["silver"]()
    corrupt_files(lake.bronze, list_data_files(lake.bronze))
    stages["gold"]()
    stages["register"]()
    assert trips_table(spark, lake.silver).read().count() == 1
    assert_same_rows(
        registered_totals(spark, database), [("2024-06-03", "yellow", 1, 10.0, 1)]
    )
