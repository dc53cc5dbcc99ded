"""Tests for the number of tasks, state stores and files per batch, in both cluster and local mode."""

import pytest

from shoptally import schemas
from shoptally.session import SHUFFLE_PARTITIONS, overridden
from shoptally.streaming.kpis import ChannelKpiTable, RefundAlerts, SlidingWindowKpis
from shoptally.streaming.matching import OrderPaymentMatches
from shoptally.streaming.processor import Processor
from shoptally.streaming.runner import StreamSettings
from shoptally.streaming.users import UserSessions, UserTotals
from tests.builders import (
    StreamFeeder,
    make_archive_row,
    make_event,
    make_message,
    create_messages_df,
    state,
)


@pytest.fixture
def cores(spark, monkeypatch):
    """Simulate a cluster session with far more shuffle partitions than cores and yield the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with overridden(spark, {SHUFFLE_PARTITIONS: str(4 * num_cores)}):
        yield num_cores


def create_caught_up_stream(spark, base_dir, view_type, schema, rows):
    feeder = StreamFeeder(spark, base_dir, schema)
    view = view_type(spark, str(base_dir / "view"))
    feeder.add(rows)
    query = view.start(feeder.stream, StreamSettings(str(base_dir / "checkpoint")))
    query.awaitTermination()
    return query


@pytest.mark.parametrize(
    ("view_type", "schema", "row"),
    [
        (ChannelKpiTable, schemas.ID_LIST_STATES, state()),
        (RefundAlerts, schemas.ID_LIST_STATES, state()),
        (OrderPaymentMatches, schemas.MESSAGES, make_message(make_event())),
        (UserTotals, schemas.ARCHIVE, make_archive_row()),
        (SlidingWindowKpis, schemas.ARCHIVE, make_archive_row()),
    ],
)
def test_state_store_has_one_partition_per_core(
    spark, tmp_path, cores, view_type, schema, row
):
    query = create_caught_up_stream(spark, tmp_path, view_type, schema, [row])
    assert query.lastProgress.stateOperators[0].numShufflePartitions == cores


def test_cached_batch_has_one_partition_per_core(spark, tmp_path, cores, monkeypatch):
    partition_counts = []

    def record_partition_count(df, *_, **__):
        partition_counts.append(df.rdd.getNumPartitions())
        return []

    monkeypatch.setattr("shoptally.streaming.users.time_spans", record_partition_count)
    create_caught_up_stream(
        spark, tmp_path, UserSessions, schemas.ARCHIVE, [make_archive_row()]
    )
    assert partition_counts == [cores]


def test_partition_count_is_configurable(spark, tmp_path, cores):
    with overridden(spark, {"spark.shoptally.streamPartitions": str(cores + 1)}):
        query = create_caught_up_stream(
            spark, tmp_path, RefundAlerts, schemas.ID_LIST_STATES, [state()]
        )
    assert query.lastProgress.stateOperators[0].numShufflePartitions == cores + 1


def test_small_message_batch_triggers_few_spark_jobs(spark, store):
    sc = spark.sparkContext
    messages_df = create_messages_df(spark, [make_message(make_event())])
    sc.setLocalProperty("spark.jobGroup.id", store.root)
    try:
        Processor(store).run_once(messages_df, label="small")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(store.root)) <= 7
