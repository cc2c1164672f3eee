"""Generate a small synthetic dataset in which nearly every row is an edge case. Malformed text is intentional.

Values are sampled from short lists of edge cases, so ties, boundary values and duplicate rows are common.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import at, write_dataset
from triplake.schemas import DOUBLE, LONG, STRING
from triplake.sources.feeds import ALL_FEEDS, YELLOW, Feed

DAYS = [
    "1969-12-31",
    "2023-12-31",
    "2024-01-01",
    "2024-03-10",
    "2024-06-30",
    "2024-07-07",
    "2024-08-25",
] * 3
DAYS += ["0001-01-02", "1582-10-10", "9999-12-29"]
TIMES_OF_DAY = [
    "00:00",
    "02:00",
    "02:05",
    "02:10",
    "02:30",
    "03:00",
    "03:10",
    "23:50",
    "23:55",
]
TIME_OFFSETS = [timedelta(0)] * 5 + [
    timedelta(microseconds=1),
    timedelta(seconds=0.9),
    timedelta(microseconds=-1),
]
MINUTES = [0, 0, 5, 5, 5, 10, 10, 10, 20, 20, 60, 600, 600.02, -1]
ZONES = (
    [1] * 8 + [2] * 5 + [3, 3, 4, 5, 77, -3, 2**31 - 1, 2**31, -(2**31), -(2**63), None]
)
MILES = [0.0, -0.0, 0.5, 1.0, 1.0, 2.0, 2.0, 4.75, 5.0, 10.0, 20.0, 200.0] * 2 + [
    200.5,
    -1.0,
    math.nan,
    math.inf,
    None,
]
AMOUNTS = (
    [0.0, 2.5, 5.0, 10.0, 10.0, 20.0, 20.25, 45.0, -10.0] * 12
    + [None] * 5
    + [-0.0, math.nan, math.inf]
)
TEXTS = [None, "", " ", "Y", "Y", "y", "N", " b01 ", "B01", "b01\t", "ßé1"]
FILE_NAMES = [
    "2023-12",
    "2024-06",
    "2024-07",
    "2024-07 (1)",
    "100%+[a]=#_2024-06",
    "2024-13",
    "2024-00",
    "é%20x",
]
FILE_NAMES += ["0000-01", "{a:b}*?_2024-05"]

CSV_FIELDS = [
    ["W1", "W2", "", " W3 ", " ", "#W4"],
    ["K1", "12D", '""'],
    [
        "plain",
        '"a, b"',
        '"7"" frame"',
        "back\\slash\\",
        '"ends \\"',
        '""""',
        "茶碗",
        " padded ",
        "#1",
        "x" * 5000,
    ],
    [
        "1",
        "1",
        "2",
        "-3",
        "007",
        "9" * 18,
        "1",
        "2",
        "9" * 19,
        "n/a",
        "+1",
        " 1",
        "1.0",
        "",
        "١",
    ],
    ["2024-06-01 08:00:00"] * 4
    + ["2024-03-10 02:30:00"] * 4
    + [
        "2024-02-30 08:00:00",
        "2024-6-1 08:00:00",
        "2024-06-01T08:00:00",
        "2024-06-01 24:00:00",
        "2024-06-01",
        "",
    ],
    ["1.50", "1.50", "2", "-0.5", "3.25", "2", "1.", ".5", "1e3", "NaN", ""],
    ["7", "7", "7", "007", "8", '"9"', " 7", "", '""', "é"],
    ["North", '"South, Outer"', ""],
]
JSON_FIELDS = {
    "service_type": ["yellow"] * 4
    + ["", "a/b=c", "Yellow", "fhv", 7, None, ["yellow"]],
    "pu_location_id": [1, 1, 1, 2, -5, 2**31 - 1, 2**31, "1", 1.5, True, None],
    "do_location_id": [1, 2, None, {"id": 1}],
    "trip_distance": [1.5, 2, 0, 200, 1.5, 2, 200.5, -1, "2", None],
    "fare_amount": [10.0, 1e-7, 10**25, "NaN", None],
    "tip_amount": [0.0, "n/a", False],
    "total_amount": [12.5, -12.5, 30, None, "12.5"],
}
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "7",
    '"text"',
    "{",
    '{"a": 1} x',
    "{} {}",
    "{'a': 1}",
    "{a: 1}",
]
EDGE_CASE_PAYLOADS += ["{}", '{"tip_amount": {"a": 1, "a": 2}, "fare_amount": 3}']


def _random_timestamp(rng: random.Random) -> datetime:
    return at(f"{rng.choice(DAYS)} {rng.choice(TIMES_OF_DAY)}")


def _random_feed_rows(rng: random.Random, feed: Feed, count: int) -> list[dict]:
    values_by_type = {LONG: [None, 0, 1, 1, 2], DOUBLE: AMOUNTS, STRING: TEXTS}
    rows = []
    for _ in range(count):
        pickup = _random_timestamp(rng) + rng.choice(TIME_OFFSETS)
        timestamp_choices = [
            None,
            *(
                pickup - timedelta(minutes=minutes) + rng.choice(TIME_OFFSETS)
                for minutes in (0, 3, 10, 11)
            ),
        ]
        row = {
            field.name: rng.choice(
                values_by_type.get(field.dataType, timestamp_choices)
            )
            for field in feed.schema
        }
        dropoff = (
            pickup + timedelta(minutes=rng.choice(MINUTES)) + rng.choice(TIME_OFFSETS)
        )
        row |= {
            feed.pickup: rng.choice([pickup] * 30 + [None]),
            feed.dropoff: rng.choice([dropoff] * 30 + [None]),
        }
        row |= {
            feed.pickup_zone: rng.choice(ZONES),
            feed.dropoff_zone: rng.choice(ZONES),
        }
        row |= {feed.distance: rng.choice(MILES)} if feed.distance else {}
        copies = [row] * rng.choice([1] * 12 + [2, 2, 9])
        if row.get("total_amount"):
            copies += [row | {"total_amount": -row["total_amount"]}] * rng.choice(
                [0] * 6 + [1, 3]
            )
        rows += [
            copy | {"src_file": f"{feed.name}_{rng.choice(FILE_NAMES)}.parquet"}
            for copy in copies
        ]
    return rows


def _reissue(rng: random.Random, yellow_rows: list[dict]) -> list[dict]:
    """Return rows for a reissued monthly file, a reissued misnamed file and a new file.

    Also append a row to ``yellow_rows`` on a date the reissue omits, so the reissue deletes an entire day.
    """
    file_names = [
        "yellow_2024-06.parquet",
        "yellow_2024-07 (1).parquet",
        "yellow_2024-09.parquet",
    ]
    deleted_day_values = {
        YELLOW.pickup: at("2011-05-05 10:00"),
        YELLOW.dropoff: at("2011-05-05 10:05"),
        "trip_distance": 1.0,
    }
    retained_rows = [
        row
        for row in yellow_rows
        if row["src_file"] in file_names and rng.random() < 0.8
    ]
    yellow_rows.append(
        yellow_rows[0] | deleted_day_values | {"src_file": file_names[0]}
    )
    return retained_rows + [
        row | {"src_file": rng.choice(file_names)}
        for row in _random_feed_rows(rng, YELLOW, 15)
    ]


def _random_order_lines(rng: random.Random, count: int) -> list[dict]:
    def make_line() -> str:
        fields = [rng.choice(choices) for choices in CSV_FIELDS] + ["", "extra"]
        return ",".join(fields[: rng.choice([8] * 12 + [0, 1, 7, 9, 10])])

    return [
        {"line_no": 3 * index - 5, "line_text": make_line()} for index in range(count)
    ]


def _random_payload(rng: random.Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_PAYLOADS)
    pickup = _random_timestamp(rng)
    dropoff = (
        pickup + timedelta(minutes=round(rng.choice(MINUTES) * 1.001))
    ).isoformat()
    fields = {name: rng.choice(choices) for name, choices in JSON_FIELDS.items()}
    malformed_timestamps = [str(pickup), "2024-02-30T08:00:00", 1717228844]
    fields["pickup_datetime"] = rng.choice(
        [pickup.isoformat()] * 12 + malformed_timestamps
    )
    fields["dropoff_datetime"] = rng.choice(
        [dropoff] * 4 + [None] * 3 + [f"{dropoff}Z"]
    )
    fields |= rng.choice(
        [
            {},
            {"note": 'é "}]" \n'},
            {"Total_Amount": 1},
            {"inner": {"total_amount": 99}},
        ]
    )
    return json.dumps(
        dict(rng.sample(list(fields.items()), len(fields))),
        indent=rng.choice([None, 1]),
    )


def _random_messages(rng: random.Random, count: int) -> list[dict]:
    messages = []
    for lsn in rng.sample(range(-50, 5000), count):
        message = {
            "lsn": lsn,
            "trip_id": rng.choice(
                [7, rng.randrange(60), rng.randrange(-30, 30) * 2**40]
            ),
            "op": rng.choice([*"cccccuuuuurdd", "C", ""]),
            "changed_at": at("2024-03-10")
            + timedelta(hours=rng.choice([0, 2.5, 10, 12.5, 40]))
            + rng.choice(TIME_OFFSETS),
            "published_at": _random_timestamp(rng),
            "payload": _random_payload(rng),
        }
        messages += [message] * rng.choice([1, 1, 1, 2])
    return messages


def _random_file_schemas(rng: random.Random, count: int) -> list[dict]:
    def make_field() -> dict | None:
        name = rng.choice(
            [
                "SR_Flag",
                "sr_flag",
                " SR_Flag",
                "VendorID",
                "VendorİD",
                "tolls",
                "",
                None,
            ]
        )
        data_type = rng.choice(["bigint", "BIGINT", "double", None])
        return rng.choice([None] + [{"name": name, "data_type": data_type}] * 9)

    def make_file_schema(file_id: int) -> dict:
        feed = rng.choice([*(feed.name for feed in ALL_FEEDS), "Yellow", None])
        fields = rng.choice(
            [None] + [[make_field() for _ in range(rng.randrange(12))]] * 9
        )
        return {
            "file_id": file_id,
            "feed": feed,
            "file_path": "a.parquet",
            "fields": fields,
        }

    return [make_file_schema(file_id) for file_id in range(count)]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    feed_tables = {
        f"{feed.name}_tripdata": _random_feed_rows(rng, feed, 400) for feed in ALL_FEEDS
    }
    zones = [
        (1, "Fenn's Field, East", "Aldermere", "airport"),
        (2, "Côte", "aldermere", "core"),
        (3, None, None, "airport"),
        (4, "Côte", "", "Airport"),
        (5, "Moor", "Aldermere", None),
        (2**31, "Too far", "Aldermere", "airport"),
    ]
    return write_dataset(
        output_dir,
        yellow_reissued=_reissue(rng, feed_tables["yellow_tripdata"]),
        taxi_zones=[
            dict(
                zip(
                    ("location_id", "zone_name", "borough", "service_zone"),
                    zone,
                    strict=True,
                )
            )
            for zone in zones
        ],
        order_csv_lines=_random_order_lines(rng, 600),
        trip_changes=_random_messages(rng, 500),
        raw_file_schemas=_random_file_schemas(rng, 60),
        **feed_tables,
    )
