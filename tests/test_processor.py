import pytest
from pyspark.errors import StreamingQueryException

from shoptally import schemas
from shoptally.jobs.compaction import gather_recent
from shoptally.operators.offsets import get_group_offsets, filter_unconsumed
from shoptally.operators.states import totals
from shoptally.plans import load_expected_sql, ingestion
from shoptally.reports import operations
from shoptally.rules import MoneyRules
from shoptally.sources.store import Store
from shoptally.sources.table import ConflictError
from shoptally.streaming.processor import Processor
from shoptally.streaming.runner import StreamSettings
from tests.builders import (
    ABSENT,
    StreamFeeder,
    time_at,
    commit,
    make_event,
    create_df,
    make_message,
    create_messages_df,
    make_messages,
)
from tests.compare import assert_same_rows, collect_records, collect_rows

# "{bad" is a deliberately corrupted message.
FIRST_BATCH = make_messages(
    [make_event(), make_event(event_id=None, user_id="u2"), "{bad"]
)
SECOND_BATCH = make_messages(
    [make_event(), make_event(event_time=time_at(days=-400))], first_offset=10
)


class PublishFailureInjector(Processor):
    """Processor that fails each batch just before publishing to the given table."""

    def __init__(self, store, table_name):
        super().__init__(store)
        self.table = getattr(store, table_name)

    def publish(self, table, staged, batch):
        if table is self.table:
            raise OSError("storage is away")
        super().publish(table, staged, batch)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamFeeder(spark, tmp_path, schemas.MESSAGES)


def catch_up(processor, stream, checkpoint="checkpoint"):
    settings = StreamSettings(f"{processor.store.root}/{checkpoint}")
    processor.start(stream, settings).awaitTermination()


def collect_minute_metrics(store):
    per_minute_df = totals(store.metrics.read(), ["time_window"]).orderBy("time_window")
    return collect_rows(
        per_minute_df, "time_window", "total_events_count", "unique_users_count"
    )


def test_late_and_duplicate_events_count_in_their_event_time_windows(store, feed):
    for batch in (FIRST_BATCH, SECOND_BATCH):
        feed.add(batch)
        catch_up(Processor(store, clock=lambda: time_at(7.9)), feed.stream)
    assert collect_minute_metrics(store) == [
        (time_at(days=-400), 1, 1),
        (time_at(), 3, 2),
    ]
    assert (
        collect_rows(store.archive.read(), "ingest_time", "is_deleted")
        == [(time_at(7), 0)] * 4
    )
    assert collect_rows(store.quarantine.read(), "reason", "msg_value") == [
        ("bad_json", b"{bad")
    ]
    progress = store.progress.read().select(
        "batch_number", "read_count", "state_rows", "accepted_total"
    )
    assert_same_rows(progress, [(0, 3, 1, 2), (1, 2, 2, 4)])


@pytest.mark.parametrize("table_name", ["archive", "metrics", "progress"])
def test_retry_completes_partially_written_batch(spark, store, feed, table_name):
    feed.add(FIRST_BATCH)
    with pytest.raises(StreamingQueryException, match="storage is away"):
        catch_up(PublishFailureInjector(store, table_name), feed.stream)
    catch_up(Processor(Store(spark, store.root)), feed.stream)
    assert [table.read().count() for table in store.tables] == [2, 1, 1, 1]
    assert collect_minute_metrics(store) == [(time_at(), 2, 2)]
    assert collect_rows(store.progress.read(), "state_rows", "accepted_total") == [
        (1, 2)
    ]

    versions = [table.snapshot().version for table in store.tables]
    catch_up(Processor(store), feed.stream)
    assert [table.snapshot().version for table in store.tables] == versions


def test_aligned_snapshots_require_fully_written_batch(spark, store):
    messages = create_messages_df(spark, FIRST_BATCH)
    with pytest.raises(OSError):
        PublishFailureInjector(store, "metrics").run_once(messages, "load")
    with pytest.raises(ConflictError, match="between its writes"):
        store.aligned_snapshots(patience_seconds=0)
    for _ in range(2):
        Processor(store).run_once(messages, "load")
    archive_snapshot, _ = store.aligned_snapshots(patience_seconds=0)
    assert store.archive.read(archive_snapshot).count() == 2


def test_store_persists_money_rules(spark, tmp_path):
    Store(spark, str(tmp_path), MoneyRules(("Till",), nested_amounts=True)).create()
    store = Store(spark, str(tmp_path))
    orders = [
        make_event(),
        make_event(source="Till", amount=ABSENT, data={"amount": 7}),
    ]
    Processor(store).run_once(create_messages_df(spark, make_messages(orders)), "load")
    assert collect_rows(store.metrics.read(), "total_gmv_state") == [(7.0,)]
    with pytest.raises(ValueError, match="was created with"):
        Store(spark, str(tmp_path), MoneyRules())


def test_batch_without_valid_messages_writes_no_states(spark, store):
    Processor(store).run_once(
        create_messages_df(spark, make_messages([None, "{}"])), "junk"
    )
    assert not store.metrics.snapshot().parts
    summary = operations.progress_by_topic(store.progress.read())
    assert collect_rows(summary) == [("order_topic", 2, 0, 1, 1, 0, 0, 1, 0)]


def test_new_consumer_reads_only_unconsumed_messages(spark, store, feed):
    """Each run uses a new checkpoint, so batch IDs restart at 0."""
    rewound_commits = create_df(
        spark, [commit(9, time_at(1)), commit(2, time_at(2))], schemas.OFFSET_COMMITS
    )
    feed.add(
        make_messages([make_event()] * 4)
        + [make_message(make_event(), 7, partition_id=1)]
    )

    def resume_from_group_offsets(checkpoint):
        commits = rewound_commits.unionByName(
            operations.progress_as_commits(store.progress.read())
        )
        stream = filter_unconsumed(
            feed.stream, get_group_offsets(commits, "metrics-processor")
        )
        catch_up(Processor(store, clock=lambda: time_at(60)), stream, checkpoint)
        return store.archive.read().count()

    assert resume_from_group_offsets("first") == 3
    assert resume_from_group_offsets("second") == 3
    feed.add([make_message(make_event(), 8, partition_id=1)])
    assert resume_from_group_offsets("third") == 4


def test_readers_see_only_complete_batches_during_ingestion_and_compaction(store, feed):
    batch_size = 7
    batch_count = 5
    observed_counts = []
    for number in range(batch_count):
        feed.add(
            make_messages(
                [make_event(event_id=f"e{number}")] * batch_size, number * batch_size
            )
        )
    query = Processor(store).start(
        feed.stream, StreamSettings(f"{store.root}/checkpoint")
    )
    is_terminated = False
    while not is_terminated:
        is_terminated = query.awaitTermination(0.1)
        metrics = store.metrics.read()
        gather_recent(store)
        observed_counts.append(
            sum(count for (count,) in collect_rows(metrics, "total_events_state"))
        )
    assert observed_counts == sorted(observed_counts) and all(
        count % batch_size == 0 for count in observed_counts
    )
    assert collect_minute_metrics(store) == [(time_at(), batch_size * batch_count, 1)]
    assert store.archive.read().count() == store.progress.read().count() == batch_count


def test_load_test_measures_latency_of_all_messages_at_given_rate(spark, odd_dir):
    batches = collect_records(
        ingestion.stream_end_to_end_latency(spark, odd_dir, rate=50)
    )
    assert sum(batch["message_count"] for batch in batches) == 400
    for batch in batches:
        assert 0 < batch["min_latency_s"] <= batch["max_latency_s"] < 300
        assert batch["meets_latency_target"] == (batch["max_latency_s"] < 5)
        assert batch["meets_throughput_target"] == (batch["stored_per_second"] >= 100)
    send_times = [
        batch[column]
        for batch in batches
        for column in ("first_sent_at", "last_sent_at")
    ]
    assert (max(send_times) - min(send_times)).total_seconds() >= 7


def test_load_test_sends_increasing_bursts_after_steady_phase(spark, odd_dir):
    latency_df = ingestion.stream_end_to_end_latency(
        spark, odd_dir, rate=4, steady_seconds=5
    )
    batches = collect_records(latency_df.orderBy("batch_number"))
    assert sum(batch["message_count"] for batch in batches) == 400
    assert max(batch["message_count"] for batch in batches) >= 40
    assert all(
        0 < batch["min_latency_s"] <= batch["max_latency_s"] for batch in batches
    )
    assert batches[-1]["first_sent_at"] >= batches[-2]["queryable_at"]
