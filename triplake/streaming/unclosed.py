"""Alert on live trips that were started but neither finished nor cancelled in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.functions.times import MICROS_PER_MINUTE, epoch_micros
from triplake.operators.frames import union_all
from triplake.operators.ordered import scan_in_order
from triplake.plans.changes import DELETE, INSERT, decode, valid_changes
from triplake.schemas import TIMESTAMP, INT, LONG, STRING, schema_of
from triplake.scratch import cached
from triplake.sources.journal import TableJournal
from triplake.sources.table import Table
from triplake.streaming.change_feed import (
    DEFAULT_IDS_PER_RANGE,
    ID_RANGE,
    with_id_range,
)
from triplake.streaming.runner import MicroBatch, StreamOptions, start_stream

IS_OPEN_EVENT = f"op = '{INSERT}' AND dropoff_datetime IS NULL"
IS_CLOSE_EVENT = f"op = '{DELETE}' OR dropoff_datetime IS NOT NULL"

_CLOSE_EVENTS_SCHEMA = schema_of(
    lsn=LONG, trip_id=LONG, changed_at=TIMESTAMP, id_range=INT
)
_OPEN_EVENTS_SCHEMA = schema_of(
    _CLOSE_EVENTS_SCHEMA, service_type=STRING, pu_location_id=INT
)


class UnclosedTripTracker:
    """Tracks open events that have no subsequent close event for the same trip within ``max_open_min``.

    All close events are retained, in three narrow columns, because an open event may arrive after its
    close event or be redelivered at any time. A batch reads and rewrites only the affected ID range
    partitions, so small files do not accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_open_min: float = 600,
        ids_per_range: int = DEFAULT_IDS_PER_RANGE,
    ):
        self._max_open = round(max_open_min * MICROS_PER_MINUTE)
        self._ids_per_range = ids_per_range
        self._openings = Table(
            spark, f"{root}/unclosed_openings", _OPEN_EVENTS_SCHEMA, (ID_RANGE,)
        )
        self._closings = Table(
            spark, f"{root}/closings", _CLOSE_EVENTS_SCHEMA, (ID_RANGE,)
        )

    def alerts(self) -> DataFrame:
        """Return the unmatched open events, including those that have not timed out yet."""
        open_events = self._openings.read_or_empty()
        return open_events.selectExpr(
            "lsn",
            "trip_id",
            "changed_at AS opened_at",
            "service_type",
            "pu_location_id",
        )

    def follow(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start a stream that matches open and close events in CDC messages across micro-batches."""

        def process_batch(batch: MicroBatch) -> None:
            with cached(
                with_id_range(valid_changes(decode(batch.rows)), self._ids_per_range)
            ) as changes:
                if journal := batch.journal_unless_applied(self._openings):
                    self._update_openings(batch, journal, changes)
                if journal := batch.journal_unless_applied(self._closings):
                    close_events = changes.filter(IS_CLOSE_EVENT).select(
                        _CLOSE_EVENTS_SCHEMA.names
                    )
                    journal.merge(
                        close_events, lambda df: df.distinct(), batch.progress
                    )

        return start_stream(
            messages,
            options,
            process_batch,
            max_open_micros=self._max_open,
            ids_per_range=self._ids_per_range,
        )

    def _update_openings(
        self, batch: MicroBatch, journal: TableJournal, changes: DataFrame
    ) -> None:
        """Rewrite the unmatched open events in the affected partitions.

        One ordered scan finds the earliest subsequent close event for each, avoiding a many-to-many join.
        """
        id_ranges = self._openings.partitions_of(changes)
        new_opens = changes.filter(IS_OPEN_EVENT).select(_OPEN_EVENTS_SCHEMA.names)
        open_events = new_opens.unionByName(
            self._openings.read_partitions(id_ranges)
        ).distinct()
        # Stored open events have already been checked against the stored close events.
        close_events = self._closings.read_partitions(id_ranges).join(
            new_opens.select("trip_id").distinct(), "trip_id"
        )
        close_events = close_events.unionByName(
            changes.filter(IS_CLOSE_EVENT).select(_CLOSE_EVENTS_SCHEMA.names)
        )
        close_events = close_events.distinct().withColumn(
            "closes_at", epoch_micros("changed_at")
        )
        with cached(union_all([open_events, close_events])) as events:
            scanned = scan_in_order(
                events, "trip_id", "lsn", minima_after={"closed_at": F.col("closes_at")}
            )
            closed_late = (
                F.col("closed_at") - epoch_micros("changed_at") > self._max_open
            )
            unclosed = scanned.filter(
                F.isnull("closes_at") & (F.isnull("closed_at") | closed_late)
            )
            journal.replace_partitions(unclosed, batch.progress, id_ranges)
