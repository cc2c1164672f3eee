"""Run streaming queries with exactly-once writes to lake tables.

Trips can arrive months late or with timestamps that are years off, so any watermark would drop
rows, and without one Spark's state store would grow unbounded. These jobs keep their state in
partitioned tables instead. A micro-batch reads and rewrites only the affected partitions, and
each table's journal records the last committed batch, so replayed batches are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from triplake.operators.frames import Transform
from triplake.session import using_settings
from triplake.sources.journal import TableJournal, Progress
from triplake.sources.table import Layout, Table


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and batch size settings for a stream.

    Without a trigger ``interval``, such as ``1 minute``, the stream processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None
    files_per_batch: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its metadata. ``parameters`` holds the job settings that the stored state depends on."""

    rows: DataFrame
    stream_id: str
    number: int
    parameters: Mapping[str, float] = field(default_factory=dict)

    @property
    def progress(self) -> Progress:
        return {
            "stream": self.stream_id,
            "batch": self.number,
            "parameters": dict(self.parameters),
        }

    def journal_unless_applied(self, table: Table) -> TableJournal | None:
        """Return the table's journal, or None if this batch has already been committed to the table."""
        journal = TableJournal(table)
        last_commit = journal.progress()
        if last_commit.get("stream") != self.stream_id:
            if table.has_data():
                raise RuntimeError(
                    f"{table.path} wasn't filled from this checkpoint; going on could double rows."
                )
            return journal
        if last_commit["parameters"] != self.parameters:
            raise RuntimeError(
                f"{table.path} was built with {last_commit['parameters']}, not {self.parameters}."
            )
        return journal if last_commit["batch"] < self.number else None


def start_stream(
    stream: DataFrame,
    options: StreamOptions,
    handler: Callable[[MicroBatch], None],
    **parameters: float,
) -> StreamingQuery:
    """Start a query that calls ``handler`` for each micro-batch, resuming from the checkpoint."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with using_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
            handler(MicroBatch(batch_df, stream_id, batch_id, parameters))

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(on_batch).trigger(**trigger)
    return writer.option("checkpointLocation", options.checkpoint).start()


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def make_append_handler(
    table: Table, layout: Layout | None = None
) -> Callable[[MicroBatch], None]:
    """Return a handler that appends each micro-batch to a table, which reads as empty until the first write."""
    table.location.make_folder()

    def process_batch(batch: MicroBatch) -> None:
        if journal := batch.journal_unless_applied(table):
            journal.append(batch.rows, batch.progress, layout)

    return process_batch


def merge_into(
    table: Table, aggregate: Transform, combine: Transform
) -> Callable[[MicroBatch], None]:
    """Return a handler that aggregates each micro-batch and combines the result with the table's existing rows."""
    table.location.make_folder()

    def process_batch(batch: MicroBatch) -> None:
        if journal := batch.journal_unless_applied(table):
            journal.merge(aggregate(batch.rows), combine, batch.progress)

    return process_batch
