"""Views of a set of feed files at an earlier or later point in time, without copying any data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from triplake.functions.file_names import parse_file_month
from triplake.sources.feeds import Feed, FeedFiles


class RawFileSnapshot:
    """Caches each feed's file listing on first access, so that all stages of a run process the same files.

    Once a stage has stored an unmodified copy of a set of files, later stages read that copy, which lacks ``src_file``.
    """

    def __init__(self, source: FeedFiles):
        self.spark = source.spark
        self.source = source
        self._names: dict[Feed, list[str]] = {}
        self._copies: dict[tuple[Feed, tuple[str, ...]], DataFrame] = {}

    def file_names(self, feed: Feed) -> list[str]:
        if feed not in self._names:
            self._names[feed] = self.source.file_names(feed)
        return self._names[feed]

    def read(self, feed: Feed, files: Sequence[str] | None = None) -> DataFrame:
        files = self.file_names(feed) if files is None else files
        stored_df = self._copies.get((feed, tuple(files)))
        return self.source.read(feed, files) if stored_df is None else stored_df

    def note_copy(self, feed: Feed, files: Sequence[str], df: DataFrame) -> None:
        self._copies[feed, tuple(files)] = df


class ClosedMonthsView:
    """Exposes only the files whose month is known and earlier than their feed's latest month."""

    def __init__(self, source: FeedFiles):
        self.spark = source.spark
        self._source = source

    def file_names(self, feed: Feed) -> list[str]:
        file_months = {
            name: parse_file_month(name) for name in self._source.file_names(feed)
        }
        known_months = {
            name: month for name, month in file_months.items() if None not in month
        }
        latest_month = max(known_months.values(), default=None)
        return [name for name, month in known_months.items() if month != latest_month]

    def read(self, feed: Feed, files: Sequence[str] | None = None) -> DataFrame:
        return self._source.read(
            feed, self.file_names(feed) if files is None else files
        )


class ReissuedFilesView:
    """Overlays one feed's reissued files on ``source``, replacing files with the same name and adding new ones."""

    def __init__(self, source: FeedFiles, reissue: FeedFiles, feed: Feed):
        self.spark = source.spark
        self.reissued_files = reissue.file_names(feed)
        self._source = source
        self._reissue = reissue
        self._feed = feed

    def file_names(self, feed: Feed) -> list[str]:
        names = self._source.file_names(feed)
        return sorted({*names, *self.reissued_files}) if feed == self._feed else names

    def read(self, feed: Feed, files: Sequence[str] | None = None) -> DataFrame:
        if feed != self._feed:
            return self._source.read(feed, files)
        requested = set(self.file_names(feed) if files is None else files)
        unchanged_df = self._source.read(
            feed, sorted(requested.difference(self.reissued_files))
        )
        return unchanged_df.unionByName(
            self._reissue.read(
                feed, sorted(requested.intersection(self.reissued_files))
            )
        )
