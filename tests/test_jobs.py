"""Tests that maintenance jobs are idempotent and modify only the targeted data."""

from pathlib import Path

import pytest

from shoptally.functions.clock import TimeRange, utc
from shoptally.jobs import backup, compaction, merging, rebuilding
from shoptally.operators.states import totals
from shoptally.plans.stores import create_store
from shoptally.reports.reconciliation import reconcile
from shoptally.sources.dataset import Dataset
from tests.builders import (
    create_archive_df,
    make_archive_row,
    time_at,
    make_event,
    make_message,
    create_messages_df,
    state,
    create_states_df,
)
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture
def filled(spark, data):
    return create_store(spark, data.archive(), data.states())


def test_compaction_produces_one_mergeable_state_per_key(filled, data):
    compaction.compact_metrics(filled)
    filled.metrics.append(data.states())
    compaction.compact_metrics(filled)
    expected = collect_rows(totals(data.states().unionByName(data.states())))
    assert filled.metrics.read().count() == len(expected)
    assert_same_rows(totals(filled.metrics.read()), expected)


def test_backfill_fixes_discrepancies_only_in_target_months(filled):
    other_month_parts = filled.metrics.snapshot().in_months([202602, 202604]).parts
    for _ in range(2):
        rebuilding.backfill_metrics(filled, [202603])
    discrepancies = collect_rows(
        reconcile(filled.archive.read(), filled.metrics.read()), "time_window"
    )
    assert {minute.month for (minute,) in discrepancies} == {2, 4}
    assert other_month_parts <= filled.metrics.snapshot().parts


def test_repair_rebuilds_only_drifted_minutes(spark):
    events = [
        make_archive_row(event_time=time_at(minutes=minute)) for minute in (0, 1, 2)
    ]
    valid_state = state(
        time_at(minutes=0), gmv=10.004, users=["kept", "as", "it", "is"]
    )
    inflated_state = state(
        time_at(minutes=1), events=2, gmv=20.0, users=["u1", "ghost"]
    )
    orphaned_state = state(time_at(minutes=3), gmv=5.0)
    states_df = create_states_df(spark, [valid_state, inflated_state, orphaned_state])
    store = create_store(spark, create_archive_df(spark, events), states_df)

    changes_df = rebuilding.repair_metrics(store).select(
        "time_window", "gmv_before", "gmv_after"
    )
    assert_same_rows(
        changes_df,
        [
            (time_at(60), 20.0, 10.0),
            (time_at(120), 0.0, 10.0),
            (time_at(180), 5.0, 0.0),
        ],
    )
    user_counts = collect_rows(
        totals(store.metrics.read()), "time_window", "unique_users_count"
    )
    assert dict(user_counts) == {time_at(): 4, time_at(60): 1, time_at(120): 1}

    version = store.metrics.snapshot().version
    assert rebuilding.repair_metrics(store).isEmpty()
    assert store.metrics.snapshot().version == version


def test_reprocessing_is_idempotent(filled, data):
    month_end = TimeRange(utc("2026-03-31 23:00"), utc("2026-04-01 01:00"))
    rebuilding.reprocess_range(filled, data.messages(), month_end)
    archive_df = filled.archive.read()
    metrics_df = totals(filled.metrics.read())
    rebuilding.reprocess_range(filled, data.messages(), month_end)
    assert_same_rows(filled.archive.read(), archive_df)
    assert_same_rows(totals(filled.metrics.read()), metrics_df)
    outside_range = ~month_end.holds("event_time")
    assert_same_rows(
        archive_df.filter(outside_range), data.archive().filter(outside_range)
    )


def test_reprocessing_rejects_partial_minutes(store, data):
    with pytest.raises(ValueError, match="whole minutes"):
        rebuilding.reprocess_range(
            store, data.messages(), TimeRange(time_at(), time_at(90))
        )


def test_upsert_is_idempotent_and_ignores_stale_versions(spark):
    existing_rows = [
        make_archive_row(time_at(50), event_id=key, user_id="stored")
        for key in ("stale", "fresh")
    ]
    store = create_store(spark, archive=create_archive_df(spark, existing_rows))
    arrival_seconds = {"stale": 49, "fresh": 51, "unseen": 1, None: 2}
    messages = [
        make_message(make_event(event_id=key, user_id="sent"), second)
        for key, second in arrival_seconds.items()
    ]
    for _ in range(2):
        merging.upsert_into_archive(
            store, create_messages_df(spark, messages), "replay"
        )
    assert_same_rows(
        store.archive.read().select("event_id", "user_id"),
        [("stale", "stored"), ("fresh", "sent"), ("unseen", "sent"), (None, "sent")],
    )


def test_late_event_merge_is_idempotent_and_deduplicates_users(spark):
    store = create_store(spark, states=create_states_df(spark, [state(users=["u1"])]))
    late_df = create_messages_df(
        spark,
        [
            make_message(make_event(user_id="u1")),
            make_message(make_event(user_id="u2"), 1),
        ],
    )
    for _ in range(2):
        merging.merge_into_metrics(store, late_df, "late")
    totals_df = totals(store.metrics.read())
    assert collect_rows(totals_df, "total_events_count", "unique_users_count") == [
        (3, 2)
    ]


# Synthetic rows with strings and timestamps that are edge cases for JSON serialization.
EDGE_CASE_ROWS = [
    make_archive_row(
        event_id=None, user_id="", order_id="None", payload_json=' \r\n \x00\\"😀 '
    ),
    make_archive_row(
        event_id="007", event_time=utc("0001-01-01"), payload_json="x" * 300_000
    ),
    make_archive_row(
        event_id="", event_time=utc("9999-12-31 23:59:59"), payload_json=""
    ),
    make_archive_row(event_time=utc("2026-03-08 02:30")),
    make_archive_row(event_time=utc("2026-03-08 02:30")),
]


def test_restore_is_lossless_and_idempotent(spark, store, tmp_path):
    archive_df = create_archive_df(spark, EDGE_CASE_ROWS)
    backup_dir = str(tmp_path / "backup")
    backup.export_archive(archive_df, backup_dir, compression="gzip")
    for _ in range(2):
        backup.restore_archive(store, backup_dir)
    assert_same_rows(store.archive.read(), archive_df)


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ('{"event_id": "cut off', "FAILED_READ_FILE|MALFORMED_RECORD"),
        ('{"event_id": "alone"}', "lacks a field"),
        (None, "were exported"),
    ],
)
def test_restore_rejects_corrupt_backup_without_writing(
    spark, store, tmp_path, line, complaint
):
    """Simulate corruption with a truncated record, missing fields, or an extra valid record."""
    backup_dir = str(tmp_path / "backup")
    backup.export_archive(create_archive_df(spark, [make_archive_row()]), backup_dir)
    [exported_file] = Path(backup_dir).glob("event_month=202603/*.json")
    exported_file.with_name("extra.json").write_text(line or exported_file.read_text())
    with pytest.raises(Exception, match=complaint):
        backup.restore_archive(store, backup_dir)
    assert store.archive.read().isEmpty()
