"""Track in a table's journal which raw files have been loaded and which archives contain some of their rows.

Full rebuilds, incremental loads and reissues all maintain this state, so they can be alternated on the same table.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from triplake.functions.file_names import parse_file_month
from triplake.lake import Lake
from triplake.schemas import STRING, local_frame, schema_of
from triplake.session import run_concurrently
from triplake.sources.feeds import FEEDS_BY_NAME, Feed, FeedFiles, FeedReader
from triplake.sources.journal import PENDING, TableJournal, Progress
from triplake.sources.table import Table

FilesByFeed = dict[str, list[str]]

_ARCHIVES_KEY = "archives"


def loaded_files(journal: TableJournal) -> FilesByFeed | None:
    """Return the files loaded into a table, or None if a job was interrupted or the source files weren't tracked."""
    progress = journal.progress()
    return None if progress.get(PENDING) else _recorded_files(journal, progress)


def read_committed(table: Table) -> DataFrame:
    """Read a table, raising an error if it has a pending write."""
    if TableJournal(table, as_reader=True).progress().get(PENDING):
        raise RuntimeError(
            f"{table.path} is unfinished. If the job that writes it was stopped, run that again first."
        )
    return table.read()


def recorded_feeds(journal: TableJournal, default: Sequence[Feed]) -> Sequence[Feed]:
    """Return the feeds that a table was built from, or ``default`` for a new table."""
    return [FEEDS_BY_NAME[name] for name in loaded_files(journal) or ()] or default


def landed_files(source: FeedFiles, feeds: Sequence[Feed]) -> DataFrame:
    """Return ``feed`` and ``src_file`` for every landed file, including empty files."""
    files = [
        (feed, name)
        for feed, names in list_files_by_feed(source, feeds).items()
        for name in names
    ]
    return local_frame(source.spark, files, schema_of(feed=STRING, src_file=STRING))


def list_files_by_feed(source: FeedReader, feeds: Sequence[Feed]) -> FilesByFeed | None:
    listings = run_concurrently(source.spark, source.file_names, feeds)
    return (
        None
        if None in listings
        else {feed.name: files for feed, files in zip(feeds, listings, strict=True)}
    )


def progress_for_files(files: FilesByFeed | None) -> Progress:
    """Build the progress record for a table loaded from exactly these files."""
    return {"files": files}


def recorded_archives(journal: TableJournal) -> list[Lake]:
    """Return the archives that rows have been moved to since the table's last full rebuild."""
    return [Lake(root) for root in journal.progress().get(_ARCHIVES_KEY, ())]


def record_archive(journal: TableJournal, archive: Lake) -> None:
    progress = journal.progress()
    journal.record(
        progress | {_ARCHIVES_KEY: [*progress.get(_ARCHIVES_KEY, ()), archive.root]}
    )


def new_files(
    journal: TableJournal, source: FeedFiles, feeds: Sequence[Feed]
) -> tuple[FilesByFeed, Progress]:
    """Return the landed files not yet loaded into a table, and the progress record to commit with their rows.

    Creates the table directory if needed, so that the table reads as empty if no file has landed.
    """
    journal.table.location.make_folder()
    loaded = loaded_files(journal)
    if loaded is None:
        raise RuntimeError(
            f"It isn't known which files {journal.table.path} holds. Rebuild it first."
        )
    missing = {
        feed: new_names
        for feed, landed in list_files_by_feed(source, feeds).items()
        if (new_names := sorted(set(landed).difference(loaded.get(feed, ()))))
    }
    updated_files = {
        feed.name: sorted([*loaded.get(feed.name, ()), *missing.get(feed.name, ())])
        for feed in feeds
    }
    return missing, _updated_progress(journal, loaded | updated_files)


@contextmanager
def replacing_months(
    table: Table, feed: Feed, files: Collection[str]
) -> Iterator[None]:
    """Mark the table as pending during the block, then record ``files`` as the feed's only files for their months.

    If the block fails, incremental loads reject the table until the block has been rerun.
    """
    journal = TableJournal(table)
    loaded = _recorded_files(journal, journal.progress())
    journal.record(_updated_progress(journal, loaded) | {PENDING: True})
    yield
    if loaded is not None:
        loaded[feed.name] = sorted(
            [*files_outside_months(loaded.get(feed.name, ()), files), *files]
        )
    journal.record(_updated_progress(journal, loaded))


def files_outside_months(
    file_names: Collection[str], files: Collection[str]
) -> list[str]:
    """Return the ``file_names`` whose month doesn't match the month of any file in ``files``."""
    months = {parse_file_month(name) for name in files}
    return [name for name in file_names if parse_file_month(name) not in months]


def _updated_progress(journal: TableJournal, files: FilesByFeed | None) -> Progress:
    """Like ``progress_for_files``, but preserve the recorded archives, which remain valid after a partial update."""
    archive_roots = journal.progress().get(_ARCHIVES_KEY)
    return progress_for_files(files) | (
        {_ARCHIVES_KEY: archive_roots} if archive_roots else {}
    )


def _recorded_files(journal: TableJournal, progress: Progress) -> FilesByFeed | None:
    if "files" in progress:
        return progress["files"]
    return None if journal.table.has_data() else {}
