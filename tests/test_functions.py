"""Tests for column expressions. All malformed inputs are synthetic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df
from tests.compare import collect_rows
from triplake.functions import file_names, json_fields, numbers, parsing, times
from triplake.functions.hashing import row_hash
from triplake.schemas import (
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    schema_of,
)


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value."""

    def assert_expression_results(expression, data_type, cases):
        input_df = make_df(
            spark, [{"value": value} for value in cases], schema_of(value=data_type)
        )
        results = [
            result
            for (result,) in collect_rows(input_df.select(expression(F.col("value"))))
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_expression_results


MONTHS = {
    "yellow_tripdata_2024-06.parquet": ("2024", "06"),
    "x_2023-01.parquet_9999-13.parquet": ("9999", "13"),
    "yellow_tripdata_2024-6.parquet": (None, None),
    "yellow_tripdata_2024-07 (1).parquet": (None, None),
    "yellow_tripdata_2024-06.PARQUET": (None, None),
    "yellow_tripdata_٢٠٢٤-06.parquet": (None, None),
    "2024-06.parquet": (None, None),
}


def test_file_month_parsing_matches_in_spark_and_python(check):
    assert {name: file_names.parse_file_month(name) for name in MONTHS} == MONTHS
    check(
        file_names.file_year, STRING, {name: year for name, (year, _) in MONTHS.items()}
    )
    check(
        file_names.file_month,
        STRING,
        {name: month for name, (_, month) in MONTHS.items()},
    )


def test_file_month_start_is_null_for_invalid_months(check):
    cases = {
        "a_2024-02.parquet": at("2024-02-01").date(),
        "a_2024-13.parquet": None,
        "a_0000-01.parquet": None,
    }
    check(file_names.file_month_start, STRING, cases)


def test_timestamps_are_read_as_utc_during_session_time_zone_dst_gap(check):
    dst_gap_ts = at("2024-03-10 02:30")
    check(times.utc_instant, TIMESTAMP_NTZ, {dst_gap_ts: dst_gap_ts, None: None})
    check(
        lambda ts: F.hour(times.utc_clock(times.utc_instant(ts))),
        TIMESTAMP_NTZ,
        {dst_gap_ts: 2},
    )
    check(
        lambda ts: times.date_key(times.utc_instant(ts)),
        TIMESTAMP_NTZ,
        {at("2024-06-01 00:00"): "2024-06-01"},
    )


def test_epoch_seconds_are_floored_before_and_after_epoch(check):
    check(
        times.epoch_seconds,
        TIMESTAMP_NTZ,
        {at("1969-12-31 23:59:58.5"): -2, at("1970-01-01 00:00:01.9"): 1},
    )


def test_month_numbers_are_consecutive_across_year_boundary(check):
    check(
        lambda month: times.month_number(month) - 2024 * 12,
        STRING,
        {"2023-12": 0, "2024-01": 1},
    )


def test_numeric_expressions(check):
    check(
        numbers.is_finite,
        DOUBLE,
        {-1e308: True, math.nan: False, -math.inf: False, None: None},
    )
    check(
        lambda value: numbers.floor_to(value, 10),
        LONG,
        {-11: -20, -10: -10, 9: 0, 2**62 + 1: 2**62 - 4},
    )
    check(
        numbers.distance_band,
        DOUBLE,
        {0.0: 0, 0.999: 0, 1.0: 1, 4.9: 2, 20.0: 20, 200.0: 20},
    )


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(check):
    invalid = [
        "2024-02-30 08:00:00",
        "2024-06-01T08:00:00",
        " 2024-06-01 08:00:00",
        "2024-06-01 08:00:00\n",
        "",
        None,
    ]
    cases = {"2024-02-29 23:59:59": at("2024-02-29 23:59:59"), **dict.fromkeys(invalid)}
    check(lambda text: parsing.parse_time(text, " "), STRING, cases)


def test_parse_iso_time_accepts_optional_utc_offset(check):
    cases = {
        "2024-06-01": at("2024-06-01"),
        "2024-06-01T08:00:00+02:00": at("2024-06-01 06:00"),
        "noon": None,
    }
    check(parsing.parse_iso_time, STRING, cases)


@pytest.mark.parametrize("data_type", [DOUBLE, TIMESTAMP])
def test_is_complete_object_requires_exactly_one_valid_json_object(check, data_type):
    valid = [
        "{}",
        ' {"a": [1, {"b": "}"}]}\n',
        '{"a": 1, "a": 2}',
        '{"error": 1, "#seal": [2]}',
        '{"a": 1e999}',
    ]
    valid += ['{"a": {"b": 1, "b": 2}}']
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        "{} {}",
        "{},{}",
        "[{}]",
        "null",
        "7",
        "{'a': 1}",
        '{"a": NaN}',
        "{}]}",
        "",
    ]
    invalid += ['{"a": 01}', '{"a": [1,]}', '{"a": "\\x"}', '{"a": 1,}', '{"b": tru}']
    invalid += [
        '{},{"seal":true}',
        '{},{"seal":true}]}',
        '{"a": "cut off',
        '{"a": "cut off\\',
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys([*invalid, None], False)
    schema = schema_of(a=data_type)
    check(
        lambda text: json_fields.is_complete_object(
            json_fields.parse_object(text, schema)
        ),
        STRING,
        cases,
    )


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            INT,
            {
                "7": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "7.0": None,
                "1e2": None,
                '"7"': None,
            },
        ),
        (
            DOUBLE,
            {
                "7": 7.0,
                "0.1": 0.1,
                "-1e-7": -1e-7,
                "1" + "0" * 40: 1e40,
                '"7"': None,
                "true": None,
            },
        ),
        (
            DOUBLE,
            {
                "1e999": math.inf,
                "-1e999": -math.inf,
                "1." + "0" * 1200: 1.0,
                '"Infinity"': None,
                "[7]": None,
            },
        ),
        (
            STRING,
            {
                '"~"': "~",
                r'"a\": \"b\\"': 'a": "b\\',
                f'"{"x" * 60_000}"': "x" * 60_000,
                "1e999": None,
            },
        ),
        (STRING, {'" é "': " é ", '""': "", "7": None, '["a"]': None, "null": None}),
        (
            TIMESTAMP,
            {
                '"2024-06-01T08:00:44"': at("2024-06-01 08:00:44"),
                '"2024-06-01"': None,
                "1717228844": None,
            },
        ),
    ],
)
def test_json_field_is_null_on_type_mismatch(check, data_type, cases):
    json_cases = {f'{{"A": 1, "a": {text}}}': value for text, value in cases.items()}
    parsed = json_fields.parse_object(F.col("value"), schema_of(a=data_type))
    check(
        lambda _: json_fields.object_field(parsed, "a", data_type), STRING, json_cases
    )


def test_row_hash_matches_group_by_equality_semantics(spark):
    pairs = [(0.0, math.nan), (-0.0, -math.nan), (1.0, None), (None, 1.0)]
    df = make_df(
        spark, [{"a": a, "b": b} for a, b in pairs], schema_of(a=DOUBLE, b=DOUBLE)
    )
    hashes = collect_rows(df.select(row_hash(["a", "b"])))
    assert hashes[0] == hashes[1] and len(set(hashes)) == 3
