"""End-to-end CLI tests that run commands in sequence, as an operator would."""

from __future__ import annotations

import inspect
import shlex
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.builders import write_raw_file, make_change_message, make_trip, write_parquet
from tests.compare import assert_same_rows, collect_rows
from triplake import commands
from triplake.analyses import INPUTS, LakeInputs
from triplake.analytics.dashboard import revenue_by_day
from triplake.cli import main
from triplake.commands import COMMANDS
from triplake.sources.dataset import MESSAGES_SCHEMA, ORDER_LINES_SCHEMA, ZONES_SCHEMA
from triplake.sources.feeds import GREEN


@pytest.fixture
def run(spark, lake, database, capsys):
    """Run a command with {lake} and {db} substituted, check its exit code and return its stdout."""

    def run_command(line, exit_code=0):
        assert (
            main(shlex.split(line.format(lake=lake.root, db=database)), spark)
            == exit_code
        )
        return capsys.readouterr().out

    write_raw_file(
        lake,
        "2024-06",
        [make_trip(), make_trip("2024-06-03 08:04", fare=12), make_trip(miles=-1)],
    )
    write_raw_file(lake, "2024-06", [make_trip("2024-06-04", feed=GREEN)], GREEN)
    write_parquet(
        f"{lake.zones}/zones.parquet",
        [{"location_id": 1}, {"location_id": 2}],
        ZONES_SCHEMA,
    )
    return run_command


def test_batch_pipeline_runs_stage_by_stage(run):
    assert "yellow_tripdata_2024-06.parquet" in run("manifest --raw {lake}/raw")
    run("check-schemas --raw {lake}/raw")
    run("bronze --raw {lake}/raw --bronze {lake}/bronze")
    run("silver --bronze {lake}/bronze --silver {lake}/silver")
    run("gold --silver {lake}/silver --gold {lake}/gold")
    run("register --gold {lake}/gold --database {db}")
    assert "/gold/hourly_demand_by_zone" in run("check-catalog --database {db}")
    assert "22.0" in run("report --name revenue_by_day --database {db}")
    assert "yellow" not in run(
        "report-range --gold {lake}/gold --first-date 2024-06-04 --last-date 2024-06-30"
    )


def test_checks_fail_on_stale_or_invalid_data(run, lake):
    run("daily --lake {lake} --database {db}")
    run("check-tables --lake {lake}")
    july_file = write_raw_file(lake, "2024-07", [make_trip(fare=-1)])
    assert "yellow: added 1 files" in run(
        "bronze-append --raw {lake}/raw --bronze {lake}/bronze"
    )
    run("check-layers --lake {lake}", exit_code=1)
    run("silver-refresh --raw {lake}/raw --silver {lake}/silver")
    run("gold-merge --raw {lake}/raw --gold {lake}/gold")
    assert "2024-06-03" in run("silver-compact --silver {lake}/silver")
    run("check-tables --lake {lake}", exit_code=1)
    write_raw_file(lake, "2024-07", [])
    assert "2024-06-03" in run(
        "backfill --lake {lake} --feed yellow --files " + july_file
    )
    run("check-layers --lake {lake}")


def test_catalog_reflects_partitions_added_or_removed_by_merge_and_backfill(
    spark, run, lake, database
):
    def get_registered_dates():
        partition_count = spark.sql(
            f"SHOW PARTITIONS {database}.daily_revenue_by_zone"
        ).count()
        dates = [day[5:] for day, *_ in collect_rows(revenue_by_day(spark, database))]
        assert len(dates) == partition_count
        return dates

    run("daily --lake {lake} --database {db}")
    assert get_registered_dates() == ["06-03", "06-04"]
    june_file = write_raw_file(lake, "2024-06", [make_trip("2024-06-05")])
    run("backfill --lake {lake} --database {db} --feed yellow --files " + june_file)
    assert get_registered_dates() == ["06-04", "06-05"]
    write_raw_file(lake, "2024-07", [make_trip("2024-07-01")])
    run("gold-merge --raw {lake}/raw --gold {lake}/gold --database {db}")
    assert get_registered_dates() == ["06-04", "06-05", "07-01"]
    run("gold --silver {lake}/silver --gold {lake}/gold --database {db}")
    assert get_registered_dates() == ["06-04", "06-05"]


def test_reports_resolve_gold_by_path_and_write_rows_beyond_print_limit(
    spark, run, lake, monkeypatch
):
    monkeypatch.setattr(commands, "PRINTED_ROWS", 1)
    write_parquet(f"{lake.raw}/fhv/narrow.parquet", [], ZONES_SCHEMA)
    run("bronze-sweep --raw {lake}/raw --bronze {lake}/bronze")
    run("silver --bronze {lake}/bronze --silver {lake}/silver")
    run("gold --silver {lake}/silver --gold {lake}/gold")
    run("archive --lake {lake} --archive {lake}/archive --before 2025-01-01")
    expected_exit_codes = {
        "report --name revenue_by_day --gold {lake}/gold --database {db}": 0,
        "report-range --gold {lake}/gold --first-date 2024-06-01 --last-date 2024-06-30": 0,
        "manifest --raw {lake}/raw": 0,
        "check-layers --lake {lake}": 1,
        "check-schemas --raw {lake}/raw": 1,
    }
    for index, (line, exit_code) in enumerate(expected_exit_codes.items()):
        run(f"{line} --output {{lake}}/out/{index}", exit_code)
        assert spark.read.parquet(f"{lake.root}/out/{index}").count() > 1, line
    assert "hourly_demand_by_zone" in run(
        "check-catalog --gold {lake}/gold --database {db}_checked"
    )
    for _ in range(2):
        run("export --gold {lake}/gold --output {lake}/export --database {db}_exported")
    assert_same_rows(
        spark.read.parquet(f"{lake.root}/export/revenue_by_day"),
        spark.read.parquet(f"{lake.root}/out/0"),
    )


def test_analyses_and_models_read_lake_tables(spark, run, lake):
    run("daily --lake {lake} --database {db}")
    pooling_command = """analyse --lake {lake} --name poolable_trips --parameters '{{"max_gap_min": 3}}' --output {lake}/out"""
    run(pooling_command)
    assert_same_rows(spark.read.parquet(f"{lake.root}/out"), [(1, 3, 0, 0.0, 0)])
    with pytest.raises(AnalysisException, match="already exists"):
        run(pooling_command)
    assert "all" in run("route-sketches --silver {lake}/silver --gold {lake}/gold")
    run("train --lake {lake} --model duration --before 2024-06-04 --path {lake}/model")
    assert "green" in run(
        "score --lake {lake} --model duration --since 2024-06-04 --path {lake}/model"
    )


def test_streaming_and_cdc_commands(spark, run, lake):
    write_parquet(
        f"{lake.change_messages}/1.parquet",
        [make_change_message(1, 1, "c"), make_change_message(2, 1)],
        MESSAGES_SCHEMA,
    )
    run(
        "stream-hourly-demand --raw {lake}/raw --gold {lake}/gold --checkpoint {lake}/progress/a --files-per-batch 1"
    )
    run(
        "stream-mirror --messages {lake}/raw/trip_changes --target {lake}/live --checkpoint {lake}/progress/b"
    )
    run("decode-changes --messages {lake}/raw/trip_changes --target {lake}/live")
    assert "yellow" in run(
        "trips-as-of --decoded {lake}/live --moment '2024-06-03 09:00'"
    )
    assert "yellow" not in run(
        "trips-as-of --decoded {lake}/live --moment '2024-06-03 08:59:59'"
    )
    expected_counts = {
        "gold/hourly_demand_by_zone": 2,
        "live/latest_changes": 1,
        "live/history": 2,
    }
    assert {
        name: spark.read.parquet(f"{lake.root}/{name}").count()
        for name in expected_counts
    } == expected_counts


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        ("silver-quarantine --raw {lake}/raw --silver {lake}/out", "quarantine", 1),
        (
            "stream-bronze --raw {lake}/raw --bronze {lake}/out --feeds yellow",
            "yellow",
            3,
        ),
        (
            "stream-silver --raw {lake}/raw --silver {lake}/out --distinct",
            "first_seen_trips",
            3,
        ),
        (
            "stream-spells --raw {lake}/raw --gold {lake}/out --max-gap-min 3",
            "zone_spells",
            3,
        ),
        (
            "stream-unclosed --messages {lake}/raw/trip_changes --target {lake}/out",
            "unclosed_openings",
            1,
        ),
        (
            "stream-borough-revenue --raw {lake}/raw --zones {lake}/raw/taxi_zones --gold {lake}/out",
            "borough_revenue_windows",
            8,
        ),
    ],
)
def test_command_populates_output_table(spark, run, lake, line, table, rows):
    write_parquet(
        f"{lake.change_messages}/1.parquet",
        [make_change_message(1, 1, "c", dropoff_datetime=None)],
        MESSAGES_SCHEMA,
    )
    run(line + " --checkpoint {lake}/progress" if line.startswith("stream") else line)
    assert spark.read.parquet(f"{lake.root}/out/{table}").count() == rows


def test_reissued_month_propagates_to_distinct_trips(spark, run, lake):
    run("bronze --raw {lake}/raw --bronze {lake}/bronze")
    june_file = write_raw_file(lake, "2024-06", [make_trip()] * 5)
    run(
        "bronze-replace --raw {lake}/raw --bronze {lake}/bronze --feed yellow --files "
        + june_file
    )
    run("silver-distinct --bronze {lake}/bronze --silver {lake}/silver")
    assert_same_rows(
        spark.read.parquet(f"{lake.silver}/distinct_trips").select("copies"),
        [(5,), (1,)],
    )


def test_query_runs_on_dataset(run, sample_data):
    assert "net_amount" in run(f"query --data {sample_data} --name levies_by_month")


def test_order_jobs_and_diagnostics(spark, run, lake):
    order_line = "W1,K1,item,1,2024-06-01 08:00:00,2.5,7,North"
    Path(lake.root, "orders.csv").write_text("Sku,CustomerID\nK1,7\nK2,007\nK3,\n")
    write_parquet(
        f"{lake.root}/lines.parquet",
        [{"line_no": 1, "line_text": order_line}],
        ORDER_LINES_SCHEMA,
    )
    run("orders-dedupe --source {lake}/orders.csv --target {lake}/typed")
    run("orders-dedupe --source {lake}/orders.csv --target {lake}/text --as-text")
    run(
        "orders-validate --lines {lake}/lines.parquet --target {lake}/valid --quarantine {lake}/bad"
    )
    run("orders-upsert --lines {lake}/lines.parquet --target {lake}/latest")
    assert "read it back" in run("check-write --target {lake}/probe")
    expected_counts = {
        "typed": 1,
        "text": 2,
        "valid": 1,
        "bad": 0,
        "latest": 1,
        "probe": 2,
    }
    assert {
        name: spark.read.parquet(f"{lake.root}/{name}").count()
        for name in expected_counts
    } == expected_counts
    assert "readable, 3 rows" in run("settings --raw {lake}/raw")


@pytest.mark.parametrize(
    "line", ["analyse --lake {lake}", "query --data {lake} --name unheard_of"]
)
def test_missing_or_unknown_name_lists_choices(run, line):
    with pytest.raises(SystemExit, match="zone_flow_rank: "):
        run(line)


@pytest.mark.parametrize("analysis", INPUTS)
def test_analysis_inputs_match_signature(analysis):
    input_by_annotation = {"FeedReader": "bronze", "FeedFiles": "raw"}
    required_params = [
        p
        for p in inspect.signature(analysis).parameters.values()
        if p.default is p.empty
    ]
    assert (
        tuple(input_by_annotation.get(p.annotation, p.name) for p in required_params)
        == INPUTS[analysis]
    )
    assert all(hasattr(LakeInputs, input_name) for input_name in INPUTS[analysis])


def test_readme_lists_every_command_and_analysis():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in [*COMMANDS, *(a.__name__ for a in INPUTS)]
        if f"`{name}`" not in readme
    ] == []
