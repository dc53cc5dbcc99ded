import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptally.jobs.compaction import compact_store
from shoptally.jobs.erasure import erase_users
from shoptally.jobs.rebuilding import backfill_metrics
from shoptally.jobs.recovery import recover_quarantine
from shoptally.operators.states import merge_states, totals
from shoptally.schemas import STRING, struct_of
from shoptally.sources.store import Store
from shoptally.streaming.processor import Processor
from tests.builders import (
    ABSENT,
    time_at,
    make_event,
    create_df,
    create_messages_df,
    make_messages,
    state,
    create_states_df,
)
from tests.compare import assert_same_rows, collect_rows


def run_with_write_failure(monkeypatch, table, job):
    """Run a job with a write failure injected for the given table."""

    def fail_write(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "stage", fail_write)
        job()


def get_channel_metrics(store):
    channel_totals = totals(store.metrics.read(), ["dimension_channel"])
    return channel_totals.select(
        "dimension_channel", "total_events_count", "total_gmv_sum"
    )


@pytest.mark.parametrize("failing", ["metrics", "quarantine"])
def test_interrupted_recovery_reprocesses_messages_exactly_once(
    spark, store, monkeypatch, failing
):
    # All of these messages are deliberately invalid.
    recoverable = [
        make_event(event_id="quoted", amount="007.50", user_id=10**40 + 1),
        make_event(
            event_id="both", event_time="soon", amount="-2", note={"kept": [1, None]}
        ),
        make_event(event_id="untimed", event_time=ABSENT),
    ]
    unrecoverable = ["{bad", make_event(event_time=None, amount="1e3")]
    messages = make_messages(recoverable + unrecoverable)
    Processor(store).run_once(create_messages_df(spark, messages), "load")

    run_with_write_failure(
        monkeypatch, getattr(store, failing), lambda: recover_quarantine(store)
    )
    compact_store(store)
    for _ in ("resumed", "repeated"):
        recover_quarantine(store)
        assert_same_rows(get_channel_metrics(store), [("Web", 3, 15.5)])

    archive = store.archive.read().orderBy("event_time")
    assert collect_rows(archive, "event_id", "event_time") == [
        ("quoted", time_at(0)),
        ("both", time_at(1)),
        ("untimed", time_at(2)),
    ]
    quoted, both, _ = (
        json.loads(text) for (text,) in collect_rows(archive, "payload_json")
    )
    assert quoted["user_id"] == str(10**40 + 1) and both["note"] == {"kept": [1, None]}
    expected_quarantine = [(message["msg_value"],) for message in messages[3:]]
    assert_same_rows(store.quarantine.read().select("msg_value"), expected_quarantine)
    backfill_metrics(store, [202603])
    assert_same_rows(get_channel_metrics(store), [("Web", 3, 15.5)])


def users(spark, *user_ids):
    return create_df(
        spark, [{"user_id": user_id} for user_id in user_ids], struct_of(user_id=STRING)
    )


def test_erasure_retry_updates_both_tables_and_purges_user_data(
    spark, store, monkeypatch
):
    events = [
        make_event(user_id="gone"),
        make_event(),
        make_event(),
        make_event(dimension_channel="App"),
    ]
    Processor(store).run_once(create_messages_df(spark, make_messages(events)), "load")
    unarchived_states = [
        state(channel="Listed", users=["gone"]),
        state(channel="App", gmv=1.0),
    ]
    store.metrics.append(create_states_df(spark, unarchived_states))
    store.metrics.append(
        merge_states(create_states_df(spark, [state(channel="X", users=["gone"])]))
    )

    run_with_write_failure(
        monkeypatch, store.archive, lambda: erase_users(store, users(spark, "gone"))
    )
    assert erase_users(store, users(spark, "gone", "unknown")) == []
    assert_same_rows(get_channel_metrics(store), [("Web", 2, 20.0), ("App", 2, 11.0)])
    for path in Path(store.root.removeprefix("file:")).rglob("*.parquet"):
        assert "gone" not in str(pq.read_table(path).to_pylist())

    versions = [table.snapshot().version for table in store.tables]
    erase_users(store, users(spark, "gone"))
    assert [table.snapshot().version for table in store.tables] == versions


def test_erasure_reports_files_from_previous_run_without_deleting_them(spark, store):
    Processor(store).run_once(
        create_messages_df(spark, make_messages([make_event()])), "load"
    )
    obsolete_paths = erase_users(Store(spark, store.root), users(spark, "u1"))
    assert len(obsolete_paths) == 2 and all(
        Path(path.removeprefix("file:")).is_dir() for path in obsolete_paths
    )
    assert store.archive.read().isEmpty() and store.metrics.read().isEmpty()
