"""Replicate a live trip database to the lake via change data capture (CDC) and maintain daily revenue."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.functions.times import date_key
from triplake.operators.dedupe import latest_per_key
from triplake.plans.changes import (
    CHANGES_SCHEMA,
    QUARANTINE_SCHEMA,
    decode,
    active_trips,
    invalid_messages,
    valid_changes,
)
from triplake.plans.gold import DAILY_KEYS, DAILY_SCHEMA, combine_days, trip_measures
from triplake.plans.silver import clean
from triplake.schemas import INT, schema_of
from triplake.scratch import cached
from triplake.sources.journal import TableJournal
from triplake.sources.table import Partition, Table
from triplake.streaming.change_feed import (
    DEFAULT_IDS_PER_RANGE,
    ID_RANGE,
    with_id_range,
)
from triplake.streaming.runner import MicroBatch, StreamOptions, start_stream


class TripMirror:
    """Maintains the tables under ``root`` from the CDC stream.

    ``latest`` holds the latest change for each trip. Deletes are kept as tombstones so that an older,
    late-arriving change cannot restore a deleted trip. It is partitioned by ID range, and ``revenue``
    is summed from per-range subtotals, so a batch reads only the ID ranges and dates it affects.
    """

    def __init__(
        self, spark: SparkSession, root: str, ids_per_range: int = DEFAULT_IDS_PER_RANGE
    ):
        self._ids_per_range = ids_per_range
        self.latest = Table(
            spark,
            f"{root}/latest_changes",
            schema_of(CHANGES_SCHEMA, id_range=INT),
            (ID_RANGE,),
        )
        self.quarantine = Table(
            spark,
            f"{root}/unusable_messages",
            schema_of(QUARANTINE_SCHEMA, id_range=INT),
            (ID_RANGE,),
        )
        # The service type is free text here, so it is unsafe to use in a partition path.
        self.revenue = Table(
            spark, f"{root}/live_daily_revenue", DAILY_SCHEMA, ("pickup_date",)
        )
        self._subtotals = Table(
            spark,
            f"{root}/revenue_by_id_range",
            schema_of(DAILY_SCHEMA, id_range=INT),
            ("pickup_date",),
        )

    def trips(self) -> DataFrame:
        """Return the current snapshot of trips, excluding deleted ones."""
        return active_trips(self.latest.read_or_empty())

    def follow(
        self, messages: DataFrame, options: StreamOptions, keep_revenue: bool = False
    ) -> StreamingQuery:
        """Start a stream that applies CDC messages and, if ``keep_revenue`` is set, updates the revenue table."""

        def process_batch(batch: MicroBatch) -> None:
            # Update ``latest`` last, because a retry needs its previous state to find the affected dates.
            if journal := batch.journal_unless_applied(self.latest):
                with cached(decode(batch.rows)) as decoded, cached(
                    self._superseding(valid_changes(decoded))
                ) as changes:
                    id_ranges = self.latest.partitions_of(changes)
                    self._set_aside(batch, invalid_messages(decoded))
                    if keep_revenue:
                        self._update_revenue(batch, changes, id_ranges)
                    self._update_latest(batch, journal, changes, id_ranges)

        return start_stream(
            messages,
            options,
            process_batch,
            ids_per_range=self._ids_per_range,
            keep_revenue=keep_revenue,
        )

    def _superseding(self, changes: DataFrame) -> DataFrame:
        """Return each trip's latest change unless it is stale, adding the stored pickup time as ``old_pickup``."""
        changes = with_id_range(changes, self._ids_per_range)
        existing = self.latest.read_partitions(self.latest.partitions_of(changes))
        return (
            latest_per_key(changes, ["trip_id"], ["lsn"])
            .join(
                existing.selectExpr(
                    "trip_id", "lsn AS old_lsn", "pickup_datetime AS old_pickup"
                ),
                "trip_id",
                "left",
            )
            .filter("old_lsn IS NULL OR old_lsn < lsn")
        )

    def _after(self, changes: DataFrame, id_ranges: Collection[Partition]) -> DataFrame:
        unchanged = self.latest.read_partitions(id_ranges).join(
            changes, "trip_id", "left_anti"
        )
        return unchanged.unionByName(changes.select(self.latest.schema.names))

    def _update_latest(
        self,
        batch: MicroBatch,
        journal: TableJournal,
        changes: DataFrame,
        id_ranges: Collection[Partition],
    ) -> None:
        journal.replace_partitions(self._after(changes, id_ranges), batch.progress)

    def _update_revenue(
        self, batch: MicroBatch, changes: DataFrame, id_ranges: Collection[Partition]
    ) -> None:
        """Recompute revenue for these ID ranges on the old and new pickup dates of the changed trips.

        Subtracting the old amounts instead would accumulate rounding errors.
        """
        dates = F.explode(
            F.array_compact(
                F.array(date_key("pickup_datetime"), date_key("old_pickup"))
            )
        )
        days = self.revenue.partitions_of(changes.select(dates.alias("pickup_date")))
        if journal := batch.journal_unless_applied(self._subtotals):
            trips = clean(
                self._after(changes, id_ranges).withColumn(
                    "total_amount", F.zeroifnull("total_amount")
                )
            )
            trips = trips.filter(
                F.col("pickup_date").isin(sorted(day for (day,) in days))
            )
            recomputed = trips.groupBy(*DAILY_KEYS, ID_RANGE).agg(*trip_measures())
            unchanged = self._subtotals.read_partitions(days).filter(
                ~F.col(ID_RANGE).isin([r for (r,) in id_ranges])
            )
            journal.replace_partitions(
                unchanged.unionByName(recomputed), batch.progress, days
            )
        if journal := batch.journal_unless_applied(self.revenue):
            journal.replace_partitions(
                combine_days(self._subtotals.read_partitions(days)),
                batch.progress,
                days,
            )

    def _set_aside(self, batch: MicroBatch, messages: DataFrame) -> None:
        if journal := batch.journal_unless_applied(self.quarantine):
            messages = with_id_range(messages, self._ids_per_range)
            if id_ranges := self.quarantine.partitions_of(messages):
                existing = self.quarantine.read_partitions(id_ranges)
                journal.append(
                    messages.join(existing, "lsn", "left_anti"), batch.progress
                )
