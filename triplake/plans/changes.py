"""Decode change data capture (CDC) messages from a live trip database and build its version history.

Messages are delivered at least once and in any order. ``lsn``, the log sequence number,
identifies a change and is the only valid ordering key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.json_fields import (
    is_complete_object,
    object_field,
    parse_object,
)
from triplake.functions.parsing import with_pushdown_barrier
from triplake.functions.times import utc_instant
from triplake.operators.dedupe import latest_per_key
from triplake.operators.frames import union_all
from triplake.operators.ordered import scan_in_order
from triplake.plans.silver import COMMON_SCHEMA
from triplake.schemas import (
    BOOLEAN,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    schema_of,
)
from triplake.scratch import cached, new_scratch_path
from triplake.session import run_concurrently
from triplake.sources.dataset import Dataset
from triplake.sources.table import Table

# CDC operation codes: insert, snapshot read, update and delete.
INSERT = "c"
SNAPSHOT = "r"
UPDATE = "u"
DELETE = "d"

HEADER_SCHEMA = schema_of(lsn=LONG, trip_id=LONG, op=STRING, changed_at=TIMESTAMP)
CHANGES_SCHEMA = schema_of(HEADER_SCHEMA, COMMON_SCHEMA)
QUARANTINE_SCHEMA = schema_of(HEADER_SCHEMA, status=STRING, payload=STRING)
HISTORY_SCHEMA = schema_of(
    schema_of(
        trip_id=LONG,
        version_no=INT,
        lsn=LONG,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
    ),
    COMMON_SCHEMA,
)


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message and add a ``status`` of ok, bad_op or bad_payload.

    Trip columns are populated for valid changes other than deletes. Only invalid messages keep their raw payload.
    """
    op = F.col("op")
    payload = F.col("payload")
    parsed = F.col("parsed")
    status = (
        F.when(~op.isin(INSERT, SNAPSHOT, UPDATE, DELETE), "bad_op")
        .when((op != DELETE) & ~is_complete_object(parsed), "bad_payload")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    return (
        messages.select(*HEADER_SCHEMA.names, "payload")
        .withColumn(
            "parsed", with_pushdown_barrier(parse_object(payload, COMMON_SCHEMA))
        )
        .withColumns({"changed_at": utc_instant("changed_at"), "status": status})
        .withColumns(
            {
                "parsed": F.when(is_ok & (op != DELETE), parsed),
                "payload": F.when(~is_ok, payload),
            }
        )
        .withColumns(
            {
                field.name: object_field(parsed, field.name, field.dataType)
                for field in COMMON_SCHEMA
            }
        )
        .drop("parsed")
    )


def valid_changes(decoded: DataFrame) -> DataFrame:
    """Return the valid, typed changes. Redeliveries are kept, as most consumers deduplicate at no extra cost."""
    return decoded.filter("status = 'ok'").select(CHANGES_SCHEMA.names)


def invalid_messages(decoded: DataFrame) -> DataFrame:
    """Return the distinct messages that failed validation."""
    return decoded.filter("status != 'ok'").select(QUARANTINE_SCHEMA.names).distinct()


def changes_table(spark: SparkSession, root: str) -> Table:
    return Table(spark, f"{root}/changes", CHANGES_SCHEMA)


def store_changes(messages: DataFrame, root: str) -> tuple[Table, Table]:
    """Overwrite the typed change table and the quarantine table of invalid messages under ``root``."""
    spark = messages.sparkSession
    changes = changes_table(spark, root)
    quarantine = Table(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    with cached(decode(messages)) as decoded:
        outputs = [
            (changes, valid_changes(decoded).distinct()),
            (quarantine, invalid_messages(decoded)),
        ]
        run_concurrently(spark, lambda output: Table.overwrite(*output), outputs)
    return changes, quarantine


def version_history(changes: DataFrame, rows_per_slice: int | None = None) -> DataFrame:
    """Return the SCD Type 2 history: each version is valid from its change until the trip's next change or delete."""
    is_version = F.col("op") != DELETE
    scanned = scan_in_order(
        changes,
        "trip_id",
        "lsn",
        sums_before={"earlier_versions": is_version.cast("long")},
        minima_after={"next_change": F.struct("lsn", "changed_at")},
        rows_per_slice=rows_per_slice,
    )
    scd_columns = {
        "version_no": (F.col("earlier_versions") + 1).cast("int"),
        "valid_from": F.col("changed_at"),
        "valid_to": F.col("next_change.changed_at"),
        "is_current": F.isnull("next_change"),
    }
    return (
        scanned.filter(is_version).withColumns(scd_columns).select(HISTORY_SCHEMA.names)
    )


def build_history(changes: DataFrame, root: str) -> Table:
    """Overwrite the history table under ``root`` with the versions derived from a stored change table."""
    history = Table(changes.sparkSession, f"{root}/history", HISTORY_SCHEMA)
    history.overwrite(version_history(changes))
    return history


def active_trips(latest_changes: DataFrame) -> DataFrame:
    """Return the non-deleted trips, uncleaned, with the LSN and timestamp of their latest change."""
    return latest_changes.filter(F.col("op") != DELETE).select(
        "trip_id", "lsn", "changed_at", *COMMON_SCHEMA.names
    )


def trips_as_of(changes: DataFrame, as_of: str) -> DataFrame:
    """Return the live table as of a UTC timestamp such as ``2024-08-01 06:00``, to reproduce a past report."""
    changes_as_of = changes.filter(
        F.col("changed_at") <= utc_instant(F.lit(as_of).cast(TIMESTAMP_NTZ))
    )
    return active_trips(latest_per_key(changes_as_of, ["trip_id"], ["lsn"]))


def _store_and_read_changes(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    table = changes_table(spark, root)
    table.overwrite(
        valid_changes(decode(Dataset(spark, data_dir).change_messages())).distinct()
    )
    return table.read()


def change_feed_decode_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct change message with its status and typed trip columns, read back from storage."""
    changes, quarantine = store_changes(
        Dataset(spark, data_dir).change_messages(), new_scratch_path(spark, "changes")
    )
    messages = union_all(
        [changes.read().withColumn("status", F.lit("ok")), quarantine.read()]
    )
    return messages.select(*HEADER_SCHEMA.names, "status", *COMMON_SCHEMA.names)


def change_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored versions of every live trip with their validity intervals."""
    root = new_scratch_path(spark, "changes")
    return build_history(_store_and_read_changes(spark, data_dir, root), root).read()


def trips_as_of_query(
    spark: SparkSession, data_dir: str, as_of: str = "2024-08-01"
) -> DataFrame:
    """Return a point-in-time snapshot of the live trips, ignoring later updates and deletes."""
    return trips_as_of(
        _store_and_read_changes(spark, data_dir, new_scratch_path(spark, "changes")),
        as_of,
    )
