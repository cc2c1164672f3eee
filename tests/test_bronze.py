"""Tests for ingesting raw files into bronze tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.builders import (
    SimulatedCrash,
    at,
    list_data_files,
    write_raw_file,
    inject_crash,
    make_trip,
    write_parquet,
)
from tests.compare import assert_same_rows, count_spark_jobs
from triplake.plans.bronze import (
    AppendResult,
    Bronze,
    append_new_files,
    ingest,
    month_summary,
    replace_months,
)
from triplake.plans.sweep import ingest_readable_files, unreadable_files_table
from triplake.quality.file_schemas import raw_schema_differences
from triplake.quality.layers import bronze_stale_months
from triplake.schemas import DOUBLE, TIMESTAMP, INT, LONG, STRING, schema_of
from triplake.sources.feeds import ALL_FEEDS, FHV, YELLOW
from triplake.sources.raw import RawFolder
from triplake.sources.table import Table


def fares_by_month(bronze):
    return bronze.read(YELLOW).select("month", "fare_amount")


def test_ingest_preserves_rows_partitions_by_file_month_and_is_idempotent(
    spark, lake, raw
):
    bronze = Bronze(spark, lake.bronze)
    write_raw_file(
        lake,
        "2024-06",
        [make_trip("2009-01-01"), make_trip(miles=-1), make_trip(miles=-1)],
    )
    write_raw_file(lake, "2024-07 (1)", [make_trip(tpep_pickup_datetime=None)])
    write_raw_file(lake, "2024-13", [make_trip(feed=FHV)], FHV)
    for _ in range(2):
        ingest(raw, bronze)
    expected = [
        ("yellow", "2024", "06", 3, at("2009-01-01"), at("2024-06-03 08:00")),
        ("yellow", None, None, 1, None, None),
        ("fhv", "2024", "13", 1, at("2024-06-03 08:00"), at("2024-06-03 08:00")),
    ]
    assert_same_rows(month_summary(bronze), expected)
    assert spark.read.parquet(bronze.table(YELLOW).path).columns == [
        *YELLOW.schema.names,
        "year",
        "month",
    ]
    assert_same_rows(
        bronze.read(YELLOW).drop("year", "month"), raw.read(YELLOW).drop("src_file")
    )


def test_ingest_retains_months_whose_raw_files_were_archived(spark, lake, raw):
    bronze = Bronze(spark, lake.bronze)
    june_file = write_raw_file(lake, "2024-06", [make_trip(fare=6)])
    ingest(raw, bronze, [YELLOW])
    Path(lake.raw, "yellow", june_file).unlink()
    write_raw_file(lake, "2024-07", [make_trip(fare=7)])
    ingest(raw, bronze, [YELLOW])
    assert_same_rows(fares_by_month(bronze), [("06", 6.0), ("07", 7.0)])


def test_append_loads_each_file_once_and_preserves_existing_files(spark, lake, raw):
    bronze = Bronze(spark, lake.bronze)
    write_raw_file(lake, "2024-06", [make_trip(fare=6)])
    ingest(raw, bronze, [YELLOW])
    existing_files = list_data_files(lake.bronze)
    write_raw_file(lake, "resent_2024-06", [make_trip(fare=6)])
    write_raw_file(lake, "2024-07", [make_trip(fare=7)] * 2)
    assert append_new_files(raw, bronze, [YELLOW]) == [AppendResult("yellow", 2, 3)]
    assert append_new_files(raw, bronze, [YELLOW]) == [AppendResult("yellow", 0, 0)]
    assert_same_rows(fares_by_month(bronze), [("06", 6.0), ("07", 7.0)] * 2)
    assert existing_files < list_data_files(lake.bronze)


def test_append_requires_rebuild_after_interrupted_load(spark, lake, raw):
    bronze = Bronze(spark, lake.bronze)
    write_raw_file(lake, "2024-06", [make_trip()])
    with inject_crash(Table, "overwrite_partitions"), pytest.raises(SimulatedCrash):
        ingest(raw, bronze, [YELLOW])
    with pytest.raises(RuntimeError, match="Rebuild"):
        append_new_files(raw, bronze, [YELLOW])
    ingest(raw, bronze, [YELLOW])
    assert append_new_files(raw, bronze, [YELLOW]) == [AppendResult("yellow", 0, 0)]


def test_republished_file_replaces_only_its_own_rows(spark, lake, raw):
    bronze = Bronze(spark, lake.bronze)
    for name, fare in {
        "2024-06": 6,
        "2024-07": 7,
        "extra_2024-07": 70,
        "2024-08": 8,
    }.items():
        write_raw_file(lake, name, [make_trip(fare=fare)])
    ingest(raw, bronze, [YELLOW])
    june_files = list_data_files(lake.bronze, "month=06")
    replace_months(
        raw,
        bronze,
        YELLOW,
        [
            write_raw_file(lake, "2024-07", [make_trip(fare=7.5)]),
            write_raw_file(lake, "2024-08", []),
        ],
    )
    assert_same_rows(fares_by_month(bronze), [("06", 6.0), ("07", 7.5), ("07", 70.0)])
    assert list_data_files(lake.bronze, "month=06") == june_files
    with pytest.raises(FileNotFoundError, match="haven't landed"):
        replace_months(raw, bronze, YELLOW, ["yellow_tripdata_2024-09.parquet"])


def test_reload_runs_no_more_spark_jobs_than_initial_load(spark, lake, raw):
    bronze = Bronze(spark, lake.bronze)
    for name in ("2024-06", "2024-07", "undated"):
        write_raw_file(lake, name, [make_trip()])
    initial_job_count, reload_job_count = (
        count_spark_jobs(spark, lambda: ingest(raw, bronze, [YELLOW])) for _ in range(2)
    )
    assert 0 < reload_job_count <= initial_job_count


def test_reload_after_crash_clears_empty_months_and_keeps_null_and_duplicate_rows(
    spark, lake, raw
):
    bronze = Bronze(spark, lake.bronze)
    republished = {
        "2024-06": [{}],
        "2024-07": [make_trip(fare=7)] * 2,
        "2024-08": [],
        "undated": [],
    }
    for name in republished:
        write_raw_file(lake, name, [make_trip()])
    ingest(raw, bronze, [YELLOW])
    for name, rows in (republished | {"extra_2024-07": [], "2024-09": []}).items():
        write_raw_file(lake, name, rows)
    with inject_crash(Table, "clear_partitions"), pytest.raises(SimulatedCrash):
        ingest(raw, bronze, [YELLOW])
    assert bronze.file_names(YELLOW) is None
    ingest(raw, bronze, [YELLOW])
    assert_same_rows(fares_by_month(bronze), [("06", None), ("07", 7.0), ("07", 7.0)])
    assert set(bronze.table(YELLOW).stored_partitions()) == {
        ("2024", "06"),
        ("2024", "07"),
    }


def test_ingest_loads_mixed_schemas_into_one_table(spark, lake):
    june_schema = schema_of(
        passenger_count=DOUBLE,
        PULocationID=INT,
        airport_fee=DOUBLE,
        tpep_pickup_datetime=TIMESTAMP,
    )
    values = [2.0, 7, 1.25, at("2024-03-10 02:30")]
    write_parquet(
        f"{lake.raw}/yellow/a_2024-06.parquet",
        [dict(zip(june_schema.names, values, strict=True))],
        june_schema,
    )
    july_schema = schema_of(passenger_count=LONG, unheard_of=LONG)
    write_parquet(
        f"{lake.raw}/yellow/a_2024-07.parquet",
        [{"passenger_count": 3, "unheard_of": 1}],
        july_schema,
    )
    bronze = Bronze(spark, lake.bronze)
    ingest(RawFolder(spark, lake.raw, mixed_schemas=True), bronze, [YELLOW])
    assert_same_rows(
        bronze.read(YELLOW).select(june_schema.names),
        [(2, *values[1:]), (3, None, None, None)],
    )


def test_schema_drift_check_reports_missing_added_and_retyped_columns(lake, raw):
    write_raw_file(lake, "2024-06", [make_trip()])
    assert raw_schema_differences(raw.file_schemas()).isEmpty()
    columns = {
        field.name.upper(): field.dataType
        for field in FHV.schema
        if field.name != "SR_Flag"
    }
    write_parquet(
        f"{lake.raw}/fhv/a.parquet",
        [],
        schema_of(**columns | {"PULOCATIONID": INT, "new_fee": DOUBLE}),
    )
    expected = [
        ("SR_Flag", "missing", "bigint", None),
        ("PULOCATIONID", "retyped", "bigint", "int"),
        ("new_fee", "added", None, "double"),
    ]
    differences_df = raw_schema_differences(raw.file_schemas()).drop("file_id")
    assert_same_rows(
        differences_df, [("fhv", "a.parquet", *difference) for difference in expected]
    )


@pytest.mark.parametrize("mixed_schemas", [False, True])
def test_schema_evolution_adds_and_retains_new_columns(spark, lake, mixed_schemas):
    raw = RawFolder(spark, lake.raw, mixed_schemas)
    bronze = Bronze(spark, lake.bronze)
    files = [
        ("06", {"zone.fee": INT, "year": INT}, {"zone.fee": 3, "year": 1999}),
        ("07", {"ZONE.FEE": LONG}, {"ZONE.FEE": 4}),
        ("08", {"zone.fee": STRING}, {"zone.fee": "free"}),
        ("09", {}, {}),
    ]
    for month, columns, values in files:
        schema = schema_of(YELLOW.schema, **columns)
        write_parquet(
            f"{lake.raw}/yellow/a_2024-{month}.parquet", [make_trip() | values], schema
        )
        (ingest if month == "08" else append_new_files)(raw, bronze, [YELLOW])
    added_columns_df = bronze.read(YELLOW).drop(*YELLOW.schema.names, "year")
    assert added_columns_df.columns == [
        "zone.fee",
        "year_long",
        "zone.fee_string",
        "month",
    ]
    expected = [
        (3, 1999, None, "06"),
        (4, None, None, "07"),
        (None, None, "free", "08"),
        (None, None, None, "09"),
    ]
    assert_same_rows(added_columns_df, expected)


def test_ingest_loads_hidden_and_uppercase_file_names_and_warns_on_skipped_files(
    spark, lake, raw, caplog
):
    bronze = Bronze(spark, lake.bronze)
    for fare, name in enumerate(
        [
            "a_2024-07.parquet",
            "_late 100%_2024-08.parquet",
            "a_2024-09.PARQUET",
            "a.tmp",
        ]
    ):
        write_parquet(
            f"{lake.raw}/yellow/{name}", [make_trip(fare=fare)], YELLOW.schema
        )
    ingest(raw, bronze, [YELLOW])
    assert_same_rows(fares_by_month(bronze), [("07", 0.0), ("08", 1.0), (None, 2.0)])
    assert (
        "a.tmp" in caplog.text
        and raw.manifest([YELLOW]).filter("row_count = 1 AND size_bytes > 0").count()
        == 3
    )


def test_sweep_detects_parquet_by_content_and_quarantines_corrupt_files(
    spark, lake, raw
):
    bronze = Bronze(spark, lake.bronze)
    june_file = write_raw_file(lake, "2024-06", [make_trip(fare=6)] * 2)
    empty_file = write_raw_file(lake, "2024-07", [])
    content = Path(lake.raw, "yellow", june_file).read_bytes()
    Path(lake.raw, "yellow", "_sub").mkdir()
    # Simulate failed downloads with a truncated file and a zero-byte file.
    for name, size in {"_sub/.copy.1": None, "cut.parquet": 100, "nothing": 0}.items():
        Path(lake.raw, "yellow", name).write_bytes(content[:size])
    expected_statuses = [
        (june_file, "loaded", 2),
        ("_sub/.copy.1", "loaded", 2),
        (empty_file, "empty", 0),
    ]
    expected_statuses += [
        ("cut.parquet", "unreadable", 0),
        ("nothing", "unreadable", 0),
    ]
    for _ in range(2):
        assert_same_rows(
            ingest_readable_files(raw, bronze, [YELLOW]).drop("feed"), expected_statuses
        )
    assert_same_rows(fares_by_month(bronze), [("06", 6.0), (None, 6.0)] * 2)
    quarantined_df = unreadable_files_table(bronze).read().filter("error != ''")
    assert_same_rows(
        quarantined_df.select("file_path"), [("cut.parquet",), ("nothing",)]
    )


def test_empty_republished_file_marks_month_stale(spark, lake, raw):
    bronze = Bronze(spark, lake.bronze)
    write_raw_file(lake, "2024-06", [make_trip()] * 3)
    ingest(raw, bronze, [YELLOW])
    write_raw_file(lake, "2024-06", [])
    assert_same_rows(
        bronze_stale_months(raw, bronze, [YELLOW]),
        [("yellow", "2024", "06", 0, 3, True)],
    )


def test_changed_file_marks_month_stale_even_with_same_row_count(spark, lake, raw):
    bronze = Bronze(spark, lake.bronze)
    file_names = [
        write_raw_file(lake, f"2024-{month}", [make_trip(fare=1), make_trip(fare=2)])
        for month in ("06", "07", "08")
    ]
    ingest(raw, bronze, [YELLOW])
    Path(lake.raw, "yellow", file_names[0]).unlink()
    write_raw_file(lake, "2024-07", [make_trip(fare=2), make_trip(fare=1)])
    write_raw_file(
        lake, "2024-08", [make_trip(fare=1), make_trip(fare=2, passenger_count=3)]
    )
    staleness_df = bronze_stale_months(raw, bronze, [YELLOW]).drop("feed", "year")
    assert_same_rows(
        staleness_df, [("06", 0, 2, False), ("07", 2, 2, False), ("08", 2, 2, True)]
    )


def test_manifest_includes_nested_files_special_character_names_and_empty_files(
    lake, raw
):
    special_char_file = write_raw_file(lake, "100%+[a] é_2024-06", [make_trip()] * 3)
    empty_file = write_raw_file(lake, "backfill", [], FHV)
    write_parquet(
        f"{lake.raw}/yellow/old/2019/a_2019-01.parquet", [make_trip()], YELLOW.schema
    )
    write_parquet(
        f"{lake.raw}/yellow/.uploading_2024-07.parquet", [make_trip()], YELLOW.schema
    )
    Path(lake.raw, "yellow", "notes.txt").write_text("not a raw file")
    sizes = {
        path.name: path.stat().st_size for path in Path(lake.raw).rglob("*.parquet")
    }
    expected = [
        ("yellow", special_char_file, "2024", "06", 3, sizes[special_char_file]),
        ("yellow", "a_2019-01.parquet", "2019", "01", 1, sizes["a_2019-01.parquet"]),
        ("fhv", empty_file, None, None, 0, sizes[empty_file]),
    ]
    assert_same_rows(raw.manifest(ALL_FEEDS), expected)


def test_ingest_raises_on_missing_raw_directory(spark, lake, raw):
    with pytest.raises(FileNotFoundError, match="no raw folder"):
        ingest(raw, Bronze(spark, lake.bronze))
