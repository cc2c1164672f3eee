"""Test data builders and fault injection helpers. All rows are synthetic."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triplake.lake import Lake
from triplake.plans.silver import clean, conform
from triplake.sources.dataset import (
    FILE_SCHEMAS_SCHEMA,
    MESSAGES_SCHEMA,
    ORDER_LINES_SCHEMA,
    ZONES_SCHEMA,
)
from triplake.sources.feeds import ALL_FEEDS, YELLOW, Feed
from triplake.streaming.runner import StreamOptions

DATASET_SCHEMAS = {
    **{f"{feed.name}_tripdata": feed.schema_with_file for feed in ALL_FEEDS},
    "yellow_reissued": YELLOW.schema_with_file,
    "taxi_zones": ZONES_SCHEMA,
    "order_csv_lines": ORDER_LINES_SCHEMA,
    "trip_changes": MESSAGES_SCHEMA,
    "raw_file_schemas": FILE_SCHEMAS_SCHEMA,
}


def at(timestamp: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def make_trip(
    pickup: str | datetime = "2024-06-03 08:00",
    minutes: float = 10,
    route: tuple[int | None, int | None] = (1, 2),
    miles: float | None = 2.0,
    fare: float | None = 10.0,
    feed: Feed = YELLOW,
    **overrides,
) -> dict:
    """Build a raw trip row for ``feed``. The total equals the fare unless changed by ``overrides``."""
    row = {
        **dict.fromkeys(feed.total_terms, 0.0),
        feed.pickup: at(pickup),
        feed.dropoff: at(pickup) + timedelta(minutes=minutes),
        feed.pickup_zone: route[0],
        feed.dropoff_zone: route[1],
    }
    if feed.fare:
        row |= {
            feed.distance: miles,
            feed.fare: fare,
            feed.tip: 0.0,
            feed.total_terms[0]: fare,
        }
    return row | overrides


def make_change_message(
    lsn: int,
    trip_id: int,
    op: str = "u",
    changed: str | datetime = "2024-06-03 09:00",
    **fields,
) -> dict:
    """Build a CDC message for a completed trip. Pass ``payload`` to set the raw payload directly."""
    row = {
        "service_type": "yellow",
        "pickup_datetime": "2024-06-03T08:00:00",
        "dropoff_datetime": "2024-06-03T08:10:00",
        "pu_location_id": 1,
        "trip_distance": 2.0,
        "total_amount": 10.0,
    }
    payload = (
        fields["payload"]
        if "payload" in fields
        else None if op == "d" else json.dumps(row | fields)
    )
    timestamps = {"changed_at": at(changed), "published_at": at(changed)}
    return {"lsn": lsn, "trip_id": trip_id, "op": op, "payload": payload, **timestamps}


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def silver(spark: SparkSession, yellow_rows: Iterable[Mapping]) -> DataFrame:
    """Conform and clean raw yellow taxi rows into a silver DataFrame."""
    return clean(conform(make_df(spark, yellow_rows, YELLOW.schema), YELLOW))


def write_parquet(
    path: Path | str, rows: Iterable[Mapping], schema: StructType
) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    with open(path, "wb") as file:
        pq.write_table(make_arrow_table(rows, schema), file)


def write_dataset(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write a dataset and return its path. Tables that aren't given are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        write_parquet(directory / f"{name}.parquet", tables.get(name, ()), schema)
    return str(directory)


def write_raw_file(
    lake: Lake, suffix: str, rows: Iterable[Mapping], feed: Feed = YELLOW
) -> str:
    """Write ``{feed}_tripdata_{suffix}.parquet`` to the lake's raw layer and return the file name."""
    for known_feed in ALL_FEEDS:
        Path(lake.raw, known_feed.name).mkdir(parents=True, exist_ok=True)
    file_name = f"{feed.name}_tripdata_{suffix}.parquet"
    write_parquet(Path(lake.raw, feed.name, file_name), rows, feed.schema)
    return file_name


def list_data_files(directory: str, path_filter: str = "") -> set[str]:
    """List non-hidden data files whose relative path contains ``path_filter``. A rewrite changes their names."""
    paths = (path.relative_to(directory) for path in Path(directory).rglob("part-*"))
    return {
        str(p)
        for p in paths
        if path_filter in str(p)
        and not any(part.startswith(("_", ".")) for part in p.parts)
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash(
    target_class: type, method_name: str, after: int = 0
) -> AbstractContextManager:
    """Patch a method to run normally for the first ``after`` calls and raise ``SimulatedCrash`` on later ones."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after:
            raise SimulatedCrash
        return original(*args, **kwargs)

    return mock.patch.object(target_class, method_name, call_or_crash)


def remove_last_commit(options: StreamOptions) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written to the tables."""
    commits_dir = Path(options.checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
