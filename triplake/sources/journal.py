"""Exactly-once changes to a stored table, safe across job failures and restarts.

Plain Parquet has no transactions, so a change is committed in three steps:

1. Stage: Spark writes the new rows to a work directory that is hidden from the table's readers.
2. Commit: ``pending.json`` records that directory. From this point the change is guaranteed to be applied.
3. Publish: the files are moved into place, and ``pending.json`` becomes the table's next applied entry.

Publishing is idempotent, so the table's next writer completes an interrupted change.
Each entry stores the job's progress, such as the files loaded so far, so that a rerun knows where
to resume. A table supports only one writer at a time.
"""

from __future__ import annotations

import bisect
import json
from collections.abc import Collection
from dataclasses import replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame

from triplake.operators.frames import Transform
from triplake.scratch import cached
from triplake.session import run_concurrently
from triplake.sources.storage import StoragePath
from triplake.sources.table import FILE_FORMATS, Layout, Partition, Table, spelled

Progress = dict[str, Any]

# Progress key that marks a table as incomplete until the job that set it is rerun.
PENDING = "unfinished"

# Number of partitions emptied and refilled per batch. Readers see all others complete, either old or new.
_PARTITIONS_PER_SWAP = 200


class TableJournal:
    """Commit log for one table. It is stored in the table directory, so a full overwrite resets it.

    Read-only jobs use ``as_reader``: they must not publish a pending change, as its writer may still be running.
    """

    def __init__(self, table: Table, as_reader: bool = False):
        self.table = table
        self._folder = table.location / "_journal"
        self._pending = self._folder / "pending.json"
        self._applied = self._folder / "applied"
        if self._pending.exists():
            if as_reader:
                raise RuntimeError(
                    f"{table.path} is being changed. If that job was stopped, run it again first."
                )
            self._publish(json.loads(self._pending.read_text()))

    def progress(self) -> Progress:
        """Return the progress recorded by the latest commit, or an empty dict if there is none."""
        entry_count = self._entry_count()
        return (
            json.loads(self._entry(entry_count - 1).read_text())["progress"]
            if entry_count
            else {}
        )

    def record(self, progress: Progress) -> None:
        """Record progress without changing any data."""
        with self._folder.work_folder() as work_dir:
            self._commit(work_dir, {"action": "record", "progress": progress})

    def append(
        self, df: DataFrame, progress: Progress, layout: Layout | None = None
    ) -> None:
        """Append rows as new files, leaving existing files untouched."""
        with self._folder.work_folder() as work_dir:
            self._stage(work_dir, df, layout)
            self._commit(work_dir, {"action": "append", "progress": progress})

    def append_and_read(
        self, df: DataFrame, progress: Progress, layout: Layout | None = None
    ) -> DataFrame:
        """Append rows, then read back only the new files as input for the next stage."""
        with self._folder.work_folder() as work_dir:
            staging_table = self._stage(work_dir, df, layout)
            staging_segment = f"/{work_dir.name}/{self.table.name}/"
            files = [
                unquote(url).partition(staging_segment)[2]
                for url in staging_table.read().inputFiles()
            ]
            self._commit(work_dir, {"action": "append", "progress": progress})
        return self.table.read_paths([f"{self.table.path}/{file}" for file in files])

    def replace_partitions(
        self,
        df: DataFrame,
        progress: Progress,
        scope: Collection[Partition] = (),
        layout: Layout | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any other partitions in ``scope``.

        ``df`` may be derived from the partitions it replaces. The data is written only once.
        """
        if not self.table.partition_by:
            raise ValueError(f"{self.table.path} has no partitions.")
        with self._folder.work_folder() as work_dir:
            staging_table = self._stage(work_dir, df, layout)
            to_clear = (
                set(map(spelled, scope)).difference(staging_table.stored_partitions())
                if scope
                else ()
            )
            self._commit(
                work_dir,
                {"action": "replace", "progress": progress, "emptied": list(to_clear)},
            )

    def replace_all(self, df: DataFrame, progress: Progress) -> None:
        """Replace the whole table. Unlike a plain overwrite, this keeps the old data until the new data is ready."""
        if self.table.format not in FILE_FORMATS:
            self.table.overwrite(df)
            self.record(progress)
        elif self.table.has_data():
            self.replace_partitions(df, progress, scope=self.table.stored_partitions())
        else:
            # Without this marker, a failed initial build would be indistinguishable from an empty table.
            self.record(self.progress() or {PENDING: True})
            self.append(df, progress)

    def merge(
        self, updates_df: DataFrame, merge_fn: Transform, progress: Progress
    ) -> None:
        """Upsert: rewrite the affected partitions by applying ``merge_fn`` to the union of existing and new rows."""
        with cached(updates_df):
            existing_df = self.table.read_partitions(
                self.table.partitions_of(updates_df)
            )
            self.replace_partitions(
                merge_fn(existing_df.unionByName(updates_df)), progress
            )

    def _entry(self, index: int) -> StoragePath:
        return self._applied / f"{index:010d}.json"

    def _entry_count(self) -> int:
        """Count applied entries by binary search, since a stream creates too many to list on every batch."""
        upper_bound = 0
        while self._entry(upper_bound).exists():
            upper_bound = 2 * upper_bound + 1
        return bisect.bisect_left(
            range(upper_bound), True, key=lambda index: not self._entry(index).exists()
        )

    def _staging(self, work_dir: StoragePath) -> Table:
        return replace(self.table, path=(work_dir / self.table.name).path)

    def _stage(
        self, work_dir: StoragePath, df: DataFrame, layout: Layout | None
    ) -> Table:
        """Write ``df`` to the work directory as final data files, ready to be moved into the table."""
        if self.table.format not in FILE_FORMATS:
            raise ValueError(
                f"Incremental jobs need a table in one of the formats {FILE_FORMATS}."
            )
        staging_table = self._staging(work_dir)
        staging_table.overwrite(df, layout)
        return staging_table

    def _commit(self, work_dir: StoragePath, change: dict[str, Any]) -> None:
        change = {**change, "work": work_dir.name}
        temp_file = work_dir / "change.json"
        temp_file.write_text(json.dumps(change))
        temp_file.move_to(self._pending)
        self._publish(change)

    def _publish(self, change: dict[str, Any]) -> None:
        staging_table = self._staging(self._folder / change["work"])
        if change["action"] == "append":
            target = self.table.location
            entries = _list_visible_children(staging_table.location)
            run_concurrently(
                self.table.spark,
                lambda entry: _move_staged_path(entry, target / entry.name),
                entries,
            )
        elif change["action"] == "replace":
            partitions = list(staging_table.stored_partitions().items())
            for start in range(0, len(partitions), _PARTITIONS_PER_SWAP):
                self._swap_in(
                    staging_table.location,
                    partitions[start : start + _PARTITIONS_PER_SWAP],
                )
            self.table.clear_partitions(
                [tuple(partition) for partition in change["emptied"]]
            )
        self._applied.make_folder()
        self._pending.move_to(self._entry(self._entry_count()))

    def _swap_in(
        self, source: StoragePath, partitions: list[tuple[Partition, str]]
    ) -> None:
        """Move staged partitions into the table, marking each first so that a retry doesn't empty its target again."""
        target = self.table.location
        existing = {
            path: values for values, path in partitions if (target / path).exists()
        }
        self.table.empty_partitions(
            [
                existing[path]
                for path in existing
                if not (source / path / "_moving").exists()
            ]
        )

        def move_partition(path: str) -> None:
            required_dir = (
                source / path / "_moving"
                if path in existing
                else target / path.rpartition("/")[0]
            )
            required_dir.make_folder()
            _move_staged_path(source / path, target / path)

        run_concurrently(
            self.table.spark, move_partition, [path for _, path in partitions]
        )


def _move_staged_path(source: StoragePath, target: StoragePath) -> None:
    """Move a file or directory, merging into ``target`` if it exists. Spark's unique file names prevent collisions."""
    if not target.exists():
        source.move_to(target)
    else:
        for entry in _list_visible_children(source):
            _move_staged_path(entry, target / entry.name)


def _list_visible_children(directory: StoragePath) -> list[StoragePath]:
    return [entry for entry in directory.children() if not entry.is_hidden]
