"""Readers for the landing zone, which has one directory of monthly Parquet files per feed.

A raw file is an entry whose name ends in ``.parquet`` (case-insensitive). It is either a single file or, for a
large month, a directory of part files. Raw files may be nested in subdirectories. A name that starts with a dot
marks an upload in progress.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegralType, StructField, StructType

from triplake.functions.file_names import (
    FileMonth,
    file_month,
    file_year,
    parse_file_month,
)
from triplake.functions.times import utc_clock
from triplake.operators.frames import union_all
from triplake.schemas import (
    DOUBLE,
    TIMESTAMP,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    empty_frame,
    local_frame,
    quote_identifier,
    schema_of,
)
from triplake.session import run_concurrently
from triplake.sources.dataset import FILE_SCHEMAS_SCHEMA
from triplake.sources.feeds import ALL_FEEDS, SRC_FILE, Feed
from triplake.sources.storage import StoragePath, escape_glob

log = logging.getLogger(__name__)

EXTENSION = ".parquet"
MANIFEST_SCHEMA = schema_of(
    feed=STRING,
    file_name=STRING,
    year=STRING,
    month=STRING,
    row_count=LONG,
    size_bytes=LONG,
)


def extract_raw_file_name(url_col: str) -> Column:
    """Extract the URL-decoded raw file name from ``url_col``. Part files resolve to their parent directory."""
    parent = f"substring_index(substring_index({url_col}, '/', -2), '/', 1)"
    name = f"if(endswith(lower({parent}), '{EXTENSION}'), {parent}, substring_index({url_col}, '/', -1))"
    # Escape plus signs, since url_decode uses form encoding and would turn them into spaces.
    return F.expr(f"url_decode(replace({name}, '+', '%2B'))")


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a stream that reads each Parquet file under ``path`` once, regardless of arrival order."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default, Spark skips late-arriving files whose modification time is over a week old.
    reader = reader.option("maxFileAge", "36500d").option(
        "pathGlobFilter", "*.[pP][aA][rR][qQ][uU][eE][tT]"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(escape_glob(path))


class RawFolder:
    """Reads the raw files under ``root`` with their feed's schema.

    The feed schema already handles narrower numeric types, column name case and missing columns. With
    ``mixed_schemas``, each file's schema is read first, so that any other type mismatch is handled too.
    """

    def __init__(self, spark: SparkSession, root: str, mixed_schemas: bool = False):
        self.spark = spark
        self.root = root
        self._mixed_schemas = mixed_schemas

    def folder(self, feed: Feed) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/{feed.name}")

    def all_files(self, feed: Feed, join_parts: bool = True) -> list[str]:
        """List the relative paths of all files under the feed's directory, regardless of name.

        With ``join_parts``, a directory that contains only part files is listed as a single file.
        """
        feed_dir = self.folder(feed)
        if not feed_dir.exists():
            raise FileNotFoundError(f"There is no raw folder {feed_dir.path}.")
        return sorted(
            entry.path.removeprefix(f"{feed_dir.path}/")
            for entry in _list_files_recursively(feed_dir, join_parts)
        )

    def file_names(self, feed: Feed) -> list[str]:
        """List the relative paths of the feed's raw files, logging a warning for any other files."""
        all_names = self.all_files(feed, join_parts=False)
        names = [
            name
            for name in all_names
            if name.lower().endswith(EXTENSION) and not _is_in_progress(name)
        ]
        if skipped := sorted(set(all_names).difference(names)):
            log.warning(
                "These %s files aren't named like raw files; bronze-sweep loads them: %s",
                feed.name,
                skipped,
            )
        return names

    def read(self, feed: Feed, files: Sequence[str] | None = None) -> DataFrame:
        files = self.file_names(feed) if files is None else files
        if self._mixed_schemas:
            return self.read_whole(feed, files, feed.schema).select(
                feed.schema_with_file.names
            )
        return (
            self._scan(feed, files, feed.schema)
            if files
            else empty_frame(self.spark, feed.schema_with_file)
        )

    def read_whole(
        self, feed: Feed, files: Sequence[str], base_schema: StructType
    ) -> DataFrame:
        """Read ``files`` with the ``base_schema`` columns, any extra columns they contain, ``year`` and ``month``.

        Uses one scan per month and schema, since parsing the file name for every row would cost a third more.
        """
        file_groups: dict[tuple[FileMonth, StructType], list[str]] = {}
        for name, schema in zip(files, self._schemas(feed, files), strict=True):
            file_groups.setdefault((parse_file_month(name), schema), []).append(name)
        merged_fields = {
            field.name.lower(): field
            for field in schema_of(
                base_schema, src_file=STRING, year=STRING, month=STRING
            )
        }
        feed_columns = {name.lower() for name in feed.schema.names}
        scans = []
        for ((year, month), schema), names in file_groups.items():
            extra_fields = StructType(
                [field for field in schema if field.name.lower() not in feed_columns]
            )
            if self._mixed_schemas:
                columns = [_cast_feed_column(field, schema) for field in feed.schema]
            else:
                schema, columns = schema_of(feed.schema, extra_fields), list(
                    feed.schema.names
                )
            columns += [
                _merge_extra_column(field, merged_fields) for field in extra_fields
            ]
            columns += [
                F.lit(year).cast(STRING).alias("year"),
                F.lit(month).cast(STRING).alias("month"),
            ]
            scans.append(self._scan(feed, names, schema, columns))
        return union_all(
            [empty_frame(self.spark, StructType(list(merged_fields.values()))), *scans]
        )

    def stream(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        if hidden := list(filter(_is_hidden, self.file_names(feed))):
            log.warning(
                "A stream passes over these %s files until they lose their underscore: %s",
                feed.name,
                hidden,
            )
        df = read_parquet_stream(
            self.spark, self.folder(feed).path, feed.schema, files_per_batch
        )
        return df.withColumn(SRC_FILE, extract_raw_file_name("_metadata.file_path"))

    def row_count(self, feed: Feed, name: str) -> int:
        """Return the row count from the file's footer. Fails unless the file is a complete Parquet file."""
        return self._load(feed, [name]).count()

    def manifest(self, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
        """Return the month, size and row count of every raw file, using only file listings and footers."""
        manifests = [
            self._measure(feed, names)
            for feed in feeds
            if (names := self.file_names(feed))
        ]
        return union_all([empty_frame(self.spark, MANIFEST_SCHEMA), *manifests])

    def file_schemas(self, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
        """Return one row per raw file with its column names and types."""
        rows = []
        for feed in feeds:
            names = self.file_names(feed)
            for name, schema in zip(names, self._schemas(feed, names), strict=True):
                fields = [
                    {"name": field.name, "data_type": field.dataType.simpleString()}
                    for field in schema
                ]
                rows.append((len(rows), feed.name, name, fields))
        return local_frame(self.spark, rows, FILE_SCHEMAS_SCHEMA)

    def _schemas(self, feed: Feed, names: Sequence[str]) -> list[StructType]:
        return run_concurrently(
            self.spark, lambda name: self._load(feed, [name]).schema, names
        )

    def _measure(self, feed: Feed, names: list[str]) -> DataFrame:
        sizes_df = self._scan(feed, names, None, ["length"], "binaryFile")
        url = F.col("_metadata.file_path").alias("url")
        count_dfs = [
            self._load(feed, group, feed.schema)
            .groupBy(url)
            .count()
            .select("count", _source_file_column(group, "url"))
            for group in _group_files_for_scan(names)
        ]
        return (
            union_all([sizes_df, *count_dfs])
            .groupBy(F.col(SRC_FILE).alias("file_name"))
            .agg(
                F.zeroifnull(F.sum("count")).alias("row_count"),
                F.sum("length").alias("size_bytes"),
            )
            .withColumns(
                {
                    "feed": F.lit(feed.name),
                    "year": file_year("file_name"),
                    "month": file_month("file_name"),
                }
            )
            .select(MANIFEST_SCHEMA.names)
        )

    def _scan(
        self,
        feed: Feed,
        names: Sequence[str],
        schema: StructType | None,
        columns: Sequence[Column | str] = ("*",),
        file_format: str = "parquet",
    ) -> DataFrame:
        return union_all(
            self._load(feed, group, schema, file_format).select(
                *columns, _source_file_column(group, "_metadata.file_path")
            )
            for group in _group_files_for_scan(names)
        )

    def _load(
        self,
        feed: Feed,
        names: Sequence[str],
        schema: StructType | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Load files with globbing disabled, since escaping fails for names with both a bracket and a colon."""
        reader = self.spark.read.option("recursiveFileLookup", True).option(
            "__globPaths__", False
        )
        paths = [f"{self.root}/{feed.name}/{name}" for name in names]
        if _is_hidden(names[0]):
            # Spark skips hidden files, so mount this one under a visible name via ViewFs. Nothing is copied or renamed.
            uri = StoragePath(self.spark, paths[0]).uri()
            mount = f"raw{hashlib.sha256(uri.encode()).hexdigest()[:32]}"
            reader = reader.option(f"fs.viewfs.mounttable.{mount}.link./visible", uri)
            paths = [f"viewfs://{mount}/visible"]
        return reader.load(paths, file_format, schema)


def _list_files_recursively(
    directory: StoragePath, join_parts: bool
) -> Iterator[StoragePath]:
    for entry in directory.children():
        if (
            entry.name.lower().endswith(EXTENSION)
            or not entry.is_folder()
            or (join_parts and _contains_only_part_files(entry))
        ):
            yield entry
        else:
            yield from _list_files_recursively(entry, join_parts)


def _contains_only_part_files(directory: StoragePath) -> bool:
    return {
        entry.name.startswith("part-")
        for entry in directory.children()
        if not entry.is_hidden
    } == {True}


def _is_in_progress(name: str) -> bool:
    *parents, basename = name.split("/")
    return basename.startswith(".") or any(
        parent.startswith(("_", ".")) for parent in parents
    )


def _is_hidden(name: str) -> bool:
    return name.rpartition("/")[2].startswith(("_", "."))


def _group_files_for_scan(names: Sequence[str]) -> list[list[str]]:
    """Put all visible files in one group and each hidden file in its own group."""
    groups = [
        [name for name in names if not _is_hidden(name)],
        *([name] for name in names if _is_hidden(name)),
    ]
    return [group for group in groups if group]


def _source_file_column(names: Sequence[str], url_col: str) -> Column:
    name = (
        F.lit(names[0].rpartition("/")[2])
        if _is_hidden(names[0])
        else extract_raw_file_name(url_col)
    )
    return name.alias(SRC_FILE)


def _merge_extra_column(
    field: StructField, merged_fields: dict[str, StructField]
) -> Column:
    """Add a file's extra column to ``merged_fields`` and return it, with integers widened to long and floats to double.

    If the name collides with a column of another type or an ingestion metadata column, the type name is appended.
    """
    dtype = field.dataType
    dtype = (
        LONG
        if isinstance(dtype, IntegralType)
        else DOUBLE if isinstance(dtype, FloatType) else dtype
    )
    name = (
        f"{field.name}_{dtype.typeName()}"
        if field.name.lower() in (SRC_FILE, "year", "month")
        else field.name
    )
    while (
        merged_field := merged_fields.setdefault(name.lower(), StructField(name, dtype))
    ).dataType != dtype:
        name = f"{name}_{dtype.typeName()}"
    return F.col(quote_identifier(field.name)).cast(dtype).alias(merged_field.name)


def _cast_feed_column(target_field: StructField, file_schema: StructType) -> Column:
    """Resolve a feed column case-insensitively and cast it to the feed's type, or return null if it is missing."""
    matches = [
        field
        for field in file_schema
        if field.name.lower() == target_field.name.lower()
    ]
    if not matches:
        return F.lit(None).cast(target_field.dataType).alias(target_field.name)
    column = F.col(matches[0].name)
    if (matches[0].dataType, target_field.dataType) == (TIMESTAMP, TIMESTAMP_NTZ):
        column = utc_clock(column)
    return column.try_cast(target_field.dataType).alias(target_field.name)
