"""Schemas of the four trip feeds and the mappings from their columns to the common trip fields."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from triplake.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, schema_of

SRC_FILE = "src_file"


@dataclass(frozen=True)
class Feed:
    """Schema and column mapping of a monthly trip feed. A trip's total is the sum of the ``total_terms`` columns."""

    name: str
    schema: StructType = field(compare=False, repr=False)
    pickup: str
    dropoff: str
    pickup_zone: str = "PULocationID"
    dropoff_zone: str = "DOLocationID"
    distance: str | None = None
    fare: str | None = None
    tip: str | None = None
    total_terms: tuple[str, ...] = ()

    @property
    def schema_with_file(self) -> StructType:
        return schema_of(self.schema, **{SRC_FILE: STRING})


class FeedReader(Protocol):
    """Interface for reading uncleaned feed data."""

    spark: SparkSession

    def read(self, feed: Feed) -> DataFrame:
        """Read all rows of a feed, with at least the columns in its schema."""

    def file_names(self, feed: Feed) -> list[str] | None:
        """Return the names of the feed's raw source files, or None if unknown."""


class FeedFiles(FeedReader, Protocol):
    """A feed reader that tracks each row's source file name in the ``src_file`` column."""

    def read(self, feed: Feed, files: Sequence[str] | None = None) -> DataFrame:
        """Read the given files, or all of the feed's files if ``files`` is None."""

    def file_names(self, feed: Feed) -> list[str]:
        """Return the feed's file names in sorted order."""


_METER_COLUMNS = {
    "passenger_count": LONG,
    "trip_distance": DOUBLE,
    "RatecodeID": LONG,
    "store_and_fwd_flag": STRING,
    "PULocationID": LONG,
    "DOLocationID": LONG,
    "payment_type": LONG,
    "fare_amount": DOUBLE,
    "extra": DOUBLE,
    "mta_tax": DOUBLE,
    "tip_amount": DOUBLE,
    "tolls_amount": DOUBLE,
    "improvement_surcharge": DOUBLE,
    "congestion_surcharge": DOUBLE,
}

YELLOW = Feed(
    name="yellow",
    schema=schema_of(
        VendorID=LONG,
        tpep_pickup_datetime=TIMESTAMP_NTZ,
        tpep_dropoff_datetime=TIMESTAMP_NTZ,
        **_METER_COLUMNS,
        Airport_fee=DOUBLE,
        total_amount=DOUBLE,
    ),
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    distance="trip_distance",
    fare="fare_amount",
    tip="tip_amount",
    total_terms=("total_amount",),
)

GREEN = Feed(
    name="green",
    schema=schema_of(
        VendorID=LONG,
        lpep_pickup_datetime=TIMESTAMP_NTZ,
        lpep_dropoff_datetime=TIMESTAMP_NTZ,
        **_METER_COLUMNS,
        total_amount=DOUBLE,
        ehail_fee=DOUBLE,
        trip_type=LONG,
    ),
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    distance="trip_distance",
    fare="fare_amount",
    tip="tip_amount",
    total_terms=("total_amount",),
)

FHVHV = Feed(
    name="fhvhv",
    schema=schema_of(
        hvfhs_license_num=STRING,
        dispatching_base_num=STRING,
        originating_base_num=STRING,
        request_datetime=TIMESTAMP_NTZ,
        on_scene_datetime=TIMESTAMP_NTZ,
        pickup_datetime=TIMESTAMP_NTZ,
        dropoff_datetime=TIMESTAMP_NTZ,
        PULocationID=LONG,
        DOLocationID=LONG,
        trip_miles=DOUBLE,
        trip_time=LONG,
        base_passenger_fare=DOUBLE,
        tolls=DOUBLE,
        bcf=DOUBLE,
        sales_tax=DOUBLE,
        congestion_surcharge=DOUBLE,
        airport_fee=DOUBLE,
        tips=DOUBLE,
        driver_pay=DOUBLE,
        shared_request_flag=STRING,
        shared_match_flag=STRING,
        wav_request_flag=STRING,
        wav_match_flag=STRING,
    ),
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    distance="trip_miles",
    fare="base_passenger_fare",
    tip="tips",
    total_terms=(
        "base_passenger_fare",
        "tips",
        "tolls",
        "sales_tax",
        "congestion_surcharge",
    ),
)

FHV = Feed(
    name="fhv",
    schema=schema_of(
        dispatching_base_num=STRING,
        pickup_datetime=TIMESTAMP_NTZ,
        dropOff_datetime=TIMESTAMP_NTZ,
        PUlocationID=LONG,
        DOlocationID=LONG,
        SR_Flag=LONG,
        Affiliated_base_number=STRING,
    ),
    pickup="pickup_datetime",
    dropoff="dropOff_datetime",
    pickup_zone="PUlocationID",
    dropoff_zone="DOlocationID",
)

TAXI_FEEDS = (YELLOW, GREEN)
PRICED_FEEDS = (YELLOW, GREEN, FHVHV)
ALL_FEEDS = (YELLOW, GREEN, FHVHV, FHV)
FEEDS_BY_NAME = {feed.name: feed for feed in ALL_FEEDS}
