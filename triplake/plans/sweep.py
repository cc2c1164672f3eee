"""Ingest raw directories with corrupt or misnamed files. Every file is checked by content, regardless of its name."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from triplake.plans.bronze import Bronze, overwrite_months
from triplake.schemas import LONG, STRING, local_frame, schema_of
from triplake.session import run_concurrently
from triplake.sources.feeds import ALL_FEEDS, Feed
from triplake.sources.journal import TableJournal
from triplake.sources.raw import RawFolder
from triplake.sources.table import Table

FILE_STATUS_SCHEMA = schema_of(
    feed=STRING, file_path=STRING, status=STRING, rows_loaded=LONG, error=STRING
)

# Parquet reader errors that indicate a corrupt file. Any other error, such as a lost connection, fails the job.
_CORRUPT_FILE_PATTERN = re.compile(
    r"(?:not a Parquet file|footer is too large|corrupted file|can not read class|EOFException).*"
)


class _FileStatus(NamedTuple):
    feed: str
    file_path: str
    status: str
    rows_loaded: int = 0
    error: str | None = None


def unreadable_files_table(bronze: Bronze) -> Table:
    schema = schema_of(feed=STRING, file_path=STRING, error=STRING)
    return Table(bronze.spark, f"{bronze.root}/unreadable_files", schema, ("feed",))


def ingest_readable_files(
    reader: RawFolder, bronze: Bronze, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Load readable files as ``ingest`` does, record unreadable ones, and return each file's status and row count.

    The status is ``loaded``, ``empty`` or ``unreadable``. Raw files are not modified, and reruns are idempotent.
    """

    def ingest_feed(feed: Feed) -> list[_FileStatus]:
        statuses = run_concurrently(
            reader.spark,
            lambda name: _inspect_file(reader, feed, name),
            reader.all_files(feed),
        )
        overwrite_months(
            reader,
            bronze,
            feed,
            [status.file_path for status in statuses if not status.error],
        )
        return statuses

    statuses = [
        status
        for feed_results in run_concurrently(reader.spark, ingest_feed, feeds)
        for status in feed_results
    ]
    report = local_frame(reader.spark, statuses, FILE_STATUS_SCHEMA)
    partitions = [(feed.name,) for feed in feeds]
    TableJournal(unreadable_files_table(bronze)).replace_partitions(
        report.filter("error IS NOT NULL"), {}, partitions
    )
    return report.drop("error")


def _inspect_file(reader: RawFolder, feed: Feed, file_name: str) -> _FileStatus:
    try:
        row_count = reader.row_count(feed, file_name)
    except (Py4JJavaError, PySparkException) as exc:
        if corruption_match := _CORRUPT_FILE_PATTERN.search(str(exc)):
            return _FileStatus(
                feed.name, file_name, "unreadable", error=corruption_match[0]
            )
        raise
    return _FileStatus(
        feed.name, file_name, "loaded" if row_count else "empty", row_count
    )
