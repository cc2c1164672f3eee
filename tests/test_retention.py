"""Test the retention job that moves expired trips to an archive."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    SimulatedCrash,
    at,
    list_data_files,
    write_raw_file,
    inject_crash,
    make_trip,
    write_parquet,
)
from tests.compare import assert_same_rows, get_query_plan
from triplake.lake import Lake
from triplake.plans.bronze import Bronze, ingest
from triplake.plans.gold import build_gold, daily_table
from triplake.plans.incremental import refresh_silver
from triplake.plans.reissue import backfill_reissue
from triplake.plans.retention import archive_old_trips, retention_summary
from triplake.plans.silver import build_silver, trips_table
from triplake.schemas import DOUBLE, schema_of
from triplake.session import using_settings
from triplake.sources.feeds import YELLOW
from triplake.sources.journal import TableJournal
from triplake.sources.table import Table

LAST_OLD = "2024-07-14 23:59:59.999999"
FIRST_KEPT = "2024-07-15"


@pytest.mark.parametrize(
    "step",
    [
        (TableJournal, "append"),
        (TableJournal, "replace_partitions"),
        (Table, "clear_partitions"),
    ],
)
def test_archiving_resumes_after_crash_without_data_loss_or_duplicates(
    spark, lake, raw, step
):
    archive = Lake(f"{lake.root}/archive")
    bronze = Bronze(spark, lake.bronze)
    write_parquet(
        f"{lake.raw}/yellow/a_2024-06.parquet",
        [make_trip(fee=1.5)] * 2,
        schema_of(YELLOW.schema, fee=DOUBLE),
    )
    write_raw_file(
        lake,
        "2024-07",
        [
            make_trip(LAST_OLD),
            make_trip(FIRST_KEPT),
            make_trip(tpep_pickup_datetime=None),
        ],
    )
    write_raw_file(lake, "2024-08", [make_trip("2024-08-01")])
    ingest(raw, bronze, [YELLOW])
    silver = build_silver(bronze, lake.silver, [YELLOW])
    unaffected_files = list_data_files(lake.root, "month=08") | list_data_files(
        lake.root, "2024-07-15"
    )

    with inject_crash(*step), pytest.raises(SimulatedCrash):
        archive_old_trips(spark, lake, archive, FIRST_KEPT)
    archive_old_trips(spark, lake, archive, FIRST_KEPT)
    files = list_data_files(lake.root)
    archive_old_trips(spark, lake, archive, FIRST_KEPT)

    assert (
        unaffected_files < files == list_data_files(lake.root)
        and refresh_silver(raw, lake.silver) == {}
    )
    retained_counts = {"bronze": 3, "silver": 2}
    expected = [
        (table, "yellow", count, 3, at(FIRST_KEPT), at(LAST_OLD))
        for table, count in retained_counts.items()
    ]
    assert_same_rows(retention_summary(spark, lake, archive), expected)
    assert_same_rows(
        Bronze(spark, archive.bronze).read(YELLOW).select("fee"),
        [(1.5,), (1.5,), (None,)],
    )
    assert (
        len(silver.stored_partitions())
        == len(bronze.table(YELLOW).stored_partitions())
        == 2
    )


def test_archiving_does_not_read_retained_silver_partitions(spark, lake, raw):
    archive = Lake(f"{lake.root}/archive")
    write_raw_file(lake, "2024-07", [make_trip(LAST_OLD), make_trip(FIRST_KEPT)])
    build_silver(raw, lake.silver, [YELLOW])
    (retained_file,) = list_data_files(lake.silver, FIRST_KEPT)
    Path(lake.silver, retained_file).write_text(
        "damage"
    )  # Corrupt the file so that any attempt to read it fails.
    for _ in range(2):
        archive_old_trips(spark, lake, archive, FIRST_KEPT)
    assert list_data_files(lake.silver) == {retained_file}
    assert_same_rows(
        trips_table(spark, archive.silver).read().select("pickup_datetime"),
        [(at(LAST_OLD),)],
    )


def test_archiving_uses_one_task_per_file_without_shuffle(spark, lake, raw):
    bronze = Bronze(spark, lake.bronze)
    writes = []
    original_init = DataFrameWriter.__init__
    for month in ("2024-06", "2024-07"):
        write_raw_file(lake, month, [make_trip(f"{month}-01"), make_trip(FIRST_KEPT)])
    ingest(raw, bronze, [YELLOW])
    build_silver(bronze, lake.silver, [YELLOW])

    def record_write(writer, df):
        if files := df.inputFiles():
            writes.append(
                (
                    "Exchange" in get_query_plan(df),
                    len(files),
                    df.rdd.getNumPartitions(),
                )
            )
        original_init(writer, df)

    low_parallelism_conf = {"spark.sql.files.minPartitionNum": "1"}
    with using_settings(spark, low_parallelism_conf), mock.patch.object(
        DataFrameWriter, "__init__", record_write
    ):
        archive_old_trips(spark, lake, Lake(f"{lake.root}/archive"), FIRST_KEPT)
    # Silver retains no rows from its expired partitions, so that write has zero tasks.
    assert sorted(writes) == [(False, 2, 0), *[(False, 2, 2)] * 3]


def test_pickup_cutoff_handles_extreme_dates_duplicates_and_nulls_after_crashed_run(
    spark, lake, raw
):
    archive = Lake(f"{lake.root}/archive")
    bronze = Bronze(spark, lake.bronze)
    write_raw_file(
        lake,
        "undated",
        [make_trip("0001-01-01"), make_trip("1582-10-10"), make_trip("9999-12-31"), {}],
    )
    write_raw_file(lake, "2024-06", [{}, {}])
    write_raw_file(lake, "2024-07", [])
    write_raw_file(lake, "2024-08", [make_trip(LAST_OLD)] * 2)
    ingest(raw, bronze)
    build_silver(bronze, lake.silver)
    unaffected_files = list_data_files(lake.bronze, "month=06")
    with inject_crash(TableJournal, "replace_partitions"), pytest.raises(
        SimulatedCrash
    ):
        archive_old_trips(spark, lake, archive, "2000-01-01")
    archive_old_trips(spark, lake, archive, FIRST_KEPT)
    retained_counts = {"bronze": 4, "silver": 1}
    expected = [
        (table, "yellow", count, 4, at("9999-12-31"), at(LAST_OLD))
        for table, count in retained_counts.items()
    ]
    assert_same_rows(retention_summary(spark, lake, archive), expected)
    assert unaffected_files < list_data_files(lake.bronze)


@pytest.fixture
def archive(spark, lake, raw):
    """Return an archive containing the lake's three trips from 3 June, one of which arrived late in the July file."""
    write_raw_file(lake, "2024-06", [make_trip(), make_trip()])
    write_raw_file(lake, "2024-07", [make_trip(fare=5.0), make_trip(FIRST_KEPT)])
    archive = Lake(f"{lake.root}/archive")
    bronze = Bronze(spark, lake.bronze)
    ingest(raw, bronze, [YELLOW])
    build_silver(bronze, lake.silver, [YELLOW])
    build_gold(spark, lake.silver, lake.gold)
    archive_old_trips(spark, lake, archive, FIRST_KEPT)
    return archive


def read_gold_daily(spark, lake):
    return (
        daily_table(spark, lake.gold).read().select("pickup_date", "trips", "revenue")
    )


def test_gold_rebuild_includes_archived_and_late_arriving_trips(
    spark, lake, raw, archive
):
    write_raw_file(lake, "2024-08", [make_trip(fare=1.0)])
    refresh_silver(raw, lake.silver)
    build_gold(spark, lake.silver, lake.gold)
    assert_same_rows(
        read_gold_daily(spark, lake), [("2024-06-03", 4, 26.0), (FIRST_KEPT, 1, 10.0)]
    )


def test_backfill_of_archived_day_does_not_lose_or_duplicate_other_trips(
    spark, lake, raw, archive
):
    reissued_file = write_raw_file(
        lake, "2024-07", [make_trip(fare=7.0), make_trip(FIRST_KEPT)]
    )
    expected = [("2024-06-03", 3, 27.0), (FIRST_KEPT, 1, 10.0)]
    assert backfill_reissue(raw, lake, YELLOW, [reissued_file]) == ["2024-06-03"]
    assert_same_rows(read_gold_daily(spark, lake), expected)
    build_gold(spark, lake.silver, lake.gold)
    assert_same_rows(read_gold_daily(spark, lake), expected)

    with inject_crash(TableJournal, "replace_partitions"), pytest.raises(
        SimulatedCrash
    ):
        archive_old_trips(spark, lake, archive, FIRST_KEPT)
    with pytest.raises(RuntimeError, match="being archived"):
        backfill_reissue(raw, lake, YELLOW, [reissued_file])
    archive_old_trips(spark, lake, archive, FIRST_KEPT)
    assert_same_rows(
        retention_summary(spark, lake, archive).select("rows_kept", "rows_archived"),
        [(1, 3)] * 2,
    )


def test_archiving_reloaded_trips_to_existing_archive_raises(spark, lake, raw, archive):
    build_silver(raw, lake.silver, [YELLOW])
    with pytest.raises(RuntimeError, match="new archive"):
        archive_old_trips(spark, lake, archive, FIRST_KEPT)
