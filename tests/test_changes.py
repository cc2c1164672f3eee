"""Batch and streaming tests for the live trip database's CDC feed. All messages are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at,
    list_data_files,
    remove_last_commit,
    make_df,
    make_change_message,
    inject_crash,
    write_parquet,
)
from tests.compare import assert_same_rows
from triplake.plans.changes import decode, store_changes, valid_changes, version_history
from triplake.sources.dataset import MESSAGES_SCHEMA, Dataset
from triplake.streaming.change_feed import read_change_stream
from triplake.streaming.mirror import TripMirror
from triplake.streaming.runner import await_streams
from triplake.streaming.unclosed import UnclosedTripTracker

JULY = {
    "pickup_datetime": "2024-07-01T08:00:00",
    "dropoff_datetime": "2024-07-01T08:30:00",
}


@pytest.fixture
def deliver(spark, tmp_path, options):
    """Write messages to a new Parquet file and return a stream over all files written so far."""
    messages_dir = tmp_path / "messages"

    def deliver_messages(*messages):
        write_parquet(
            messages_dir / f"{len(list(messages_dir.glob('*')))}.parquet",
            messages,
            MESSAGES_SCHEMA,
        )
        return read_change_stream(spark, str(messages_dir), options)

    return deliver_messages


def test_invalid_messages_are_deduplicated_and_quarantined_with_payload(spark, lake):
    messages = [
        make_change_message(1, 1),
        make_change_message(2, 1, "d", payload="{"),
        make_change_message(3, 1, payload='{"a"'),
        make_change_message(4, 1, "U"),
    ]
    changes, quarantine = store_changes(
        make_df(spark, messages * 2, MESSAGES_SCHEMA), lake.silver
    )
    assert_same_rows(
        changes.read().select("lsn", "total_amount"), [(1, 10.0), (2, None)]
    )
    expected = [(3, "bad_payload", '{"a"'), (4, "bad_op", messages[3]["payload"])]
    assert_same_rows(quarantine.read().select("lsn", "status", "payload"), expected)


def test_decode_ignores_large_unknown_fields_unless_malformed(spark):
    depth, long_text = 100_000, 'n\\"' * 60_000
    well_formed = [
        f'"x": {"9" * 1200}',
        f'"x": {"[" * depth}{"]" * depth}',
        f'"{long_text}" : 1',
        f'"x": "{long_text}"',
    ]
    malformed = [
        f'"x": 0{"9" * 1200}',
        f'"x": {"[" * depth}{"]" * (depth - 1)}',
        f'"{long_text}\\x": 1',
        f'"x": "{long_text}',
    ]
    payloads = [
        f'{{"fare_amount": 2, "tip_amount": 1, {field}}}'
        for field in well_formed + malformed
    ]
    messages_df = make_df(
        spark,
        [
            make_change_message(lsn, 1, payload=payload)
            for lsn, payload in enumerate(payloads)
        ],
        MESSAGES_SCHEMA,
    )
    outcomes = [("ok", 2.0)] * len(well_formed) + [("bad_payload", None)] * len(
        malformed
    )
    expected = [(lsn, *outcome) for lsn, outcome in enumerate(outcomes)]
    assert_same_rows(
        decode(messages_df).select("lsn", "status", "fare_amount"), expected
    )


def test_version_history_is_ordered_by_lsn_and_continues_after_delete(spark):
    changes_by_lsn = {1: ("c", "09"), 2: ("u", "08"), 3: ("d", "10"), 4: ("c", "11")}
    messages = [
        make_change_message(lsn, 1, op, f"2024-06-03 {hour}:00")
        for lsn, (op, hour) in changes_by_lsn.items()
    ]
    expected = [
        (1, 1, at("2024-06-03 08:00"), False),
        (2, 2, at("2024-06-03 10:00"), False),
        (3, 4, None, True),
    ]
    history_df = version_history(
        valid_changes(decode(make_df(spark, messages, MESSAGES_SCHEMA)))
    )
    assert_same_rows(
        history_df.select("version_no", "lsn", "valid_to", "is_current"), expected
    )


def test_version_history_is_unchanged_by_slicing_skewed_trips(spark, odd_data, lake):
    changes, _ = store_changes(Dataset(spark, odd_data).change_messages(), lake.silver)
    assert_same_rows(
        version_history(changes.read(), rows_per_slice=10),
        version_history(changes.read()),
    )


def test_stale_changes_do_not_overwrite_trips_or_undo_deletes(
    spark, lake, options, deliver
):
    mirror = TripMirror(spark, lake.silver)
    malformed = make_change_message(90, 1, payload="{")
    newer = [
        make_change_message(10, 1, total_amount=None),
        make_change_message(11, 2, "d"),
        make_change_message(12, 2**40, "r"),
        malformed,
    ]
    older = [
        make_change_message(1, 1, "c"),
        make_change_message(2, 2, "c"),
        make_change_message(13, 2**40, total_amount=3, **JULY),
        malformed,
    ]
    for messages in (newer, older + newer):
        await_streams(mirror.follow(deliver(*messages), options))
    assert_same_rows(
        mirror.trips().select("trip_id", "lsn", "total_amount"),
        [(1, 10, None), (2**40, 13, 3.0)],
    )
    assert mirror.quarantine.read().count() == 1


def test_revenue_reflects_updated_deleted_and_invalid_trips_after_crash_recovery(
    spark, lake, options, deliver
):
    mirror = TripMirror(spark, lake.silver)
    await_streams(
        mirror.follow(
            deliver(*[make_change_message(lsn, lsn, "c") for lsn in (1, 2, 3)]),
            options,
            keep_revenue=True,
        )
    )
    assert_same_rows(
        mirror.revenue.read(), [("2024-06-03", 1, "yellow", 3, 30.0, 2.0, 10.0)]
    )
    july_update = make_change_message(4, 1, service_type="", total_amount=None, **JULY)
    stream_df = deliver(
        july_update,
        make_change_message(5, 2, "d"),
        make_change_message(6, 3, trip_distance=201),
    )
    with inject_crash(TripMirror, "_update_latest"), pytest.raises(
        StreamingQueryException
    ):
        await_streams(mirror.follow(stream_df, options, keep_revenue=True))
    await_streams(mirror.follow(stream_df, options, keep_revenue=True))
    assert_same_rows(mirror.revenue.read(), [("2024-07-01", 1, "", 1, 0.0, 2.0, 30.0)])
    assert_same_rows(mirror.trips().select("lsn"), [(4,), (6,)])


def test_open_trip_closes_only_on_higher_lsn_within_deadline_in_any_arrival_order(
    spark, lake, options, deliver
):
    def make_open_event(lsn, trip_id):
        return make_change_message(
            lsn, trip_id, "c", "2024-06-03 00:00", dropoff_datetime=None
        )

    tracker = UnclosedTripTracker(spark, lake.silver)
    first_batch = [
        make_open_event(10, 1),
        make_open_event(20, 2),
        make_change_message(31, 3, "d"),
        make_open_event(40, 4),
        make_change_message(39, 4),
        make_open_event(50, 5),
    ]
    await_streams(tracker.follow(deliver(*first_batch), options))
    assert_same_rows(tracker.alerts().select("lsn"), [(10,), (20,), (40,), (50,)])
    remove_last_commit(options)
    at_deadline = "2024-06-03 10:00"
    past_deadline = "2024-06-03 10:00:00.000001"
    second_batch = [
        make_change_message(11, 1, changed=at_deadline),
        make_change_message(21, 2, changed=past_deadline),
        make_open_event(30, 3),
        make_open_event(10, 1),
    ]
    await_streams(tracker.follow(deliver(*second_batch, *second_batch), options))
    assert_same_rows(tracker.alerts().select("lsn"), [(20,), (40,), (50,)])


@pytest.mark.parametrize("job", ["mirror", "unclosed"])
def test_single_change_batch_reads_and_writes_only_affected_partitions(
    spark, lake, options, deliver, job
):
    def process_messages(*messages):
        if job == "mirror":
            await_streams(
                TripMirror(spark, lake.silver, ids_per_range=10).follow(
                    deliver(*messages), options, True
                )
            )
        else:
            await_streams(
                UnclosedTripTracker(spark, lake.silver, ids_per_range=10).follow(
                    deliver(*messages), options
                )
            )

    process_messages(
        make_change_message(1, 1),
        make_change_message(2, 11),
        make_change_message(3, 21, **JULY),
        make_change_message(4, 22, "c", dropoff_datetime=None),
    )
    unaffected_files = (
        list_data_files(lake.silver)
        - list_data_files(lake.silver, "id_range=0")
        - list_data_files(lake.silver, "2024-06-03")
    )
    for name in unaffected_files:
        Path(lake.silver, name).write_text(
            "made-up damage, which a reader would stumble over"
        )
    process_messages(make_change_message(5, 1, total_amount=3))
    assert (
        len(unaffected_files) >= 3
        and unaffected_files < list_data_files(lake.silver)
        and len(list_data_files(lake.silver, "id_range=0")) == 1
    )
    if job == "mirror":
        june_revenue_df = TripMirror(spark, lake.silver).revenue.read_partitions(
            [("2024-06-03",)]
        )
        assert_same_rows(june_revenue_df.select("trips", "revenue"), [(2, 13.0)])
