"""Test the orders CSV jobs. All input lines are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import pytest

from tests.builders import at, list_data_files, make_df
from tests.compare import assert_same_rows, collect_rows
from triplake.plans.orders import (
    ORDERS_SCHEMA,
    LatestOrders,
    dedupe_csv,
    dedupe_csv_as_text,
    load_validated,
)
from triplake.sources.csv import MAX_FIELDS, read_csv
from triplake.sources.dataset import ORDER_LINES_SCHEMA

LINES = [
    'W1,12D,"a, ""b"" \\",2,2024-03-10 02:30:00,1.5,007,North',
    "W2,3F, 茶碗 ,-1,2024-06-01 08:00:00,2,7,South,extra",
    "W3,1,no customer,1,2024-06-01 08:00:00,2,,North",
    "",
    "W4,2,,3,,4,8",
]


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(header, lines):
        (tmp_path / "export.csv").write_text(
            "\n".join([",".join(header), *lines]), encoding="utf-8"
        )
        return str(tmp_path / "export.csv")

    return write_csv


def make_order_lines_df(spark, lines):
    return make_df(
        spark,
        [{"line_no": line_no, "line_text": text} for line_no, text in lines],
        ORDER_LINES_SCHEMA,
    )


@pytest.mark.parametrize("copies_of_first_line", [1, 5000])
def test_schema_inference_picks_narrowest_type_that_fits_all_values(
    spark, csv_file, copies_of_first_line
):
    columns = {
        "whole": (["007", "", "-3"], "bigint"),
        "long.whole": (["1", "9" * 25, ""], "decimal(38,0)"),
        "decimal": (["1", "2.5", "1e3"], "double"),
        "time": (["2024-06-01 08:00:00", "2024-06-02", ""], "timestamp"),
        "code": (["12D", "3F", "1"], "string"),
        "mixed": (["1", "2024-06-01 08:00:00", ""], "string"),
        "spoiled_time": (["2024-06-02", "1", ""], "string"),
        "filled_late": (["", "", "2024-06-02"], "timestamp"),
    }
    lines = [
        ",".join(values)
        for values in zip(*[values for values, _ in columns.values()], strict=True)
    ]
    inferred = read_csv(
        spark,
        csv_file(columns, lines[:1] * copies_of_first_line + lines[1:]),
        infer_types=True,
    )
    assert inferred.dtypes == [
        (name, data_type) for name, (_, data_type) in columns.items()
    ]


def test_dedupe_csv_compares_inferred_customer_ids_as_numbers(
    spark, tmp_path, csv_file
):
    deduplicated = dedupe_csv(
        spark, csv_file(ORDERS_SCHEMA.names, LINES), str(tmp_path / "orders")
    ).read()
    customer_7, customer_8 = collect_rows(deduplicated.orderBy("CustomerID"))
    assert customer_7 in [
        ("W1", "12D", 'a, "b" \\', 2, at("2024-03-10 02:30"), 1.5, 7, "North"),
        ("W2", "3F", " 茶碗 ", -1, at("2024-06-01 08:00"), 2.0, 7, "South"),
    ]
    assert customer_8 == ("W4", "2", None, 3, None, 4.0, 8, None)


def test_dedupe_csv_as_text_compares_ids_as_strings_and_overwrites_on_rerun(
    spark, tmp_path, csv_file
):
    for _ in range(2):
        deduplicated = dedupe_csv_as_text(
            spark, csv_file(ORDERS_SCHEMA.names, LINES * 2), str(tmp_path / "orders")
        )
    assert_same_rows(
        deduplicated.select("CustomerID", "Description"),
        [("007", 'a, "b" \\'), ("7", " 茶碗 "), ("8", None)],
    )


def test_every_line_is_either_loaded_or_quarantined(spark, tmp_path):
    orders, quarantine = load_validated(
        make_order_lines_df(spark, enumerate(LINES)),
        f"{tmp_path}/orders",
        f"{tmp_path}/bad",
    )
    assert collect_rows(orders.read()) == [
        ("W1", "12D", 'a, "b" \\', 2, at("2024-03-10 02:30"), 1.5, "007", "North", 0)
    ]
    reasons = {1: "field_count", 2: "no_customer", 3: "empty_line", 4: "field_count"}
    assert_same_rows(
        quarantine.read(),
        [(line_no, LINES[line_no], reason) for line_no, reason in reasons.items()],
    )


def test_late_and_replayed_batches_do_not_overwrite_newer_records(spark, tmp_path):
    def make_line(customer, day):
        return f"W,K,item,1,2024-06-{day} 08:00:00,1,{customer},North"

    first_batch = make_order_lines_df(
        spark,
        [
            (1, make_line("a", "02")),
            (2, make_line("b", "02")),
            (3, make_line("c", "31")),
        ],
    )
    second_batch = make_order_lines_df(
        spark,
        [
            (4, make_line("a", "01")),
            (5, make_line("b", "02")),
            (6, make_line("a", "31")),
        ],
    )
    for buckets, batch in [(4, first_batch), (9, second_batch), (2, first_batch)]:
        latest = LatestOrders(spark, str(tmp_path / "latest"), buckets)
        latest.upsert(batch)
    assert_same_rows(
        latest.read().select("CustomerID", "line_no"), [("a", 1), ("b", 5), ("c", 3)]
    )


def test_upsert_rewrites_only_buckets_with_updated_records(spark, tmp_path):
    def make_lines(offset, day, customers):
        return [
            (offset + customer, f"W,K,item,1,2024-06-{day} 08:00:00,1,{customer},North")
            for customer in customers
        ]

    latest = LatestOrders(spark, str(tmp_path / "latest"), buckets=4)
    latest.upsert(make_order_lines_df(spark, make_lines(0, "02", range(50))))
    files_before = list_data_files(latest.table.path)
    latest.upsert(
        make_order_lines_df(
            spark, make_lines(100, "01", range(80)) + make_lines(200, "03", [7])
        )
    )
    assert (
        len(files_before) == 4
        and len(files_before - list_data_files(latest.table.path)) == 1
    )
    assert_same_rows(
        latest.read().select("line_no"),
        [(n,) for n in {*range(50), *range(150, 180), 207} - {7}],
    )


def test_dedupe_csv_accepts_very_wide_line(spark, tmp_path, csv_file):
    csv_path = csv_file(ORDERS_SCHEMA.names, [LINES[0] + ",x" * 21_000])
    assert collect_rows(
        dedupe_csv(spark, csv_path, f"{tmp_path}/typed").read().select("CustomerID")
    ) == [(7,)]
    assert collect_rows(
        dedupe_csv_as_text(spark, csv_path, f"{tmp_path}/text").select("ShipRegion")
    ) == [("North",)]


@pytest.mark.parametrize("extra_fields", [21_000, 2 * MAX_FIELDS])
def test_very_wide_line_fails_validation_but_is_upserted(spark, tmp_path, extra_fields):
    lines = make_order_lines_df(spark, [(1, LINES[0] + ",x" * extra_fields)])
    latest = LatestOrders(spark, f"{tmp_path}/latest")
    _, quarantine = load_validated(lines, f"{tmp_path}/orders", f"{tmp_path}/bad")
    assert collect_rows(quarantine.read().select("reason")) == [("field_count",)]
    latest.upsert(lines)
    assert collect_rows(latest.read().select("CustomerID", "Description")) == [
        ("007", 'a, "b" \\')
    ]
