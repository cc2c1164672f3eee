"""Reader for a dataset directory that holds one consolidated Parquet table per input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from triplake.operators.frames import collect_bounded
from triplake.schemas import LONG, STRING, TIMESTAMP_NTZ, schema_of
from triplake.sources.feeds import SRC_FILE, Feed
from triplake.sources.storage import escape_glob

ZONES_SCHEMA = schema_of(
    location_id=LONG, zone_name=STRING, borough=STRING, service_zone=STRING
)
ORDER_LINES_SCHEMA = schema_of(line_no=LONG, line_text=STRING)
MESSAGES_SCHEMA = schema_of(
    lsn=LONG,
    trip_id=LONG,
    op=STRING,
    changed_at=TIMESTAMP_NTZ,
    published_at=TIMESTAMP_NTZ,
    payload=STRING,
)
FILE_SCHEMAS_SCHEMA = schema_of(
    file_id=LONG,
    feed=STRING,
    file_path=STRING,
    fields=ArrayType(schema_of(name=STRING, data_type=STRING)),
)


class Dataset:
    """Reads ``{feed}_tripdata.parquet`` and the other tables in the same directory.

    A feed's table contains the rows of all its monthly files, with each row's source file name in ``src_file``.
    """

    def __init__(self, spark: SparkSession, folder: str, edition: str = "tripdata"):
        self.spark = spark
        self.folder = folder
        self._edition = edition
        self._file_names: dict[Feed, list[str]] = {}

    def table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.folder}/{name}.parquet")
        )

    def read(self, feed: Feed, files: Sequence[str] | None = None) -> DataFrame:
        df = self.table(f"{feed.name}_{self._edition}", feed.schema_with_file)
        return df if files is None else df.filter(F.col(SRC_FILE).isin(list(files)))

    def file_names(self, feed: Feed) -> list[str]:
        if feed not in self._file_names:
            names = collect_bounded(
                self.read(feed).select(SRC_FILE).distinct(), f"{feed.name} files"
            )
            self._file_names[feed] = sorted(name for (name,) in names)
        return self._file_names[feed]

    def reissued(self) -> Dataset:
        """Return a Dataset that reads the reissued files from ``{feed}_reissued.parquet``."""
        return Dataset(self.spark, self.folder, "reissued")

    def zones(self) -> DataFrame:
        return self.table("taxi_zones", ZONES_SCHEMA)

    def order_lines(self) -> DataFrame:
        return self.table("order_csv_lines", ORDER_LINES_SCHEMA)

    def change_messages(self) -> DataFrame:
        return self.table("trip_changes", MESSAGES_SCHEMA)

    def file_schemas(self) -> DataFrame:
        return self.table("raw_file_schemas", FILE_SCHEMAS_SCHEMA)
