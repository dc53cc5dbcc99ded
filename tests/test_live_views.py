"""Micro-batch tests for live views. The query restarts from its checkpoint for every batch."""

import pytest
from pyspark.errors import StreamingQueryException

from shoptally import schemas
from shoptally.functions.clock import overlaps
from shoptally.sources.table import MonthlyTable
from shoptally.streaming.deduplicated import DeduplicatedMetrics
from shoptally.streaming.kpis import ChannelKpiTable, RefundAlerts, SlidingWindowKpis
from shoptally.streaming.live import time_spans
from shoptally.streaming.matching import OrderPaymentMatches
from shoptally.streaming.runner import StreamSettings
from shoptally.streaming.users import UserSessions, UserTotals
from tests.builders import (
    StreamFeeder,
    create_archive_df,
    make_archive_row,
    time_at,
    make_event,
    make_message,
    make_messages,
    state,
)
from tests.compare import collect_rows


class LiveViewHarness:
    """Test harness that feeds micro-batches to a live view and collects its output."""

    def __init__(self, spark, folder, view_type, schema, *columns):
        self.feed = StreamFeeder(spark, folder, schema)
        self.columns = columns
        self.open = lambda: view_type(spark, str(folder / "view"))
        self.settings = StreamSettings(str(folder / "checkpoint"))

    def after(self, *rows):
        """Process the rows and return the view's contents."""
        self.feed.add(rows)
        return self.resumed()

    def after_a_crash(self, *rows, is_stored=True):
        """Process the rows with a simulated failure, restart, and return the view's contents.

        The first attempt fails just after its final write if ``is_stored``, otherwise just before.
        """
        self.feed.add(rows)
        view = self.open()
        original_upsert = view.table.upsert

        def failing_upsert(changes, batch):
            if is_stored:
                original_upsert(changes, batch)
            raise OSError("executor lost")

        view.table.upsert = failing_upsert
        with pytest.raises(StreamingQueryException, match="executor lost"):
            view.start(self.feed.stream, self.settings).awaitTermination()
        return self.resumed()

    def resumed(self):
        self.open().start(self.feed.stream, self.settings).awaitTermination()
        return self.shown()

    def compacted(self):
        self.open().gather()
        rows_before_compact = self.shown()
        self.open().compact()
        assert self.shown() == rows_before_compact
        return rows_before_compact

    def shown(self):
        return sorted(collect_rows(self.open().read(), *self.columns))


def test_corrections_retract_earlier_versions(spark, tmp_path):
    columns = ("dimension_channel", "total_events_count", "total_gmv_sum")
    view = LiveViewHarness(
        spark, tmp_path, DeduplicatedMetrics, schemas.MESSAGES, *columns
    )
    event_without_id = make_event(event_id=None, amount=0.25)
    incorrect = make_event(amount=1e18)
    corrected = make_event(amount=1.0, dimension_channel="App")

    assert view.after(
        make_message(incorrect, 5), make_message(event_without_id, 6)
    ) == [("Web", 2, 1e18)]
    recovered_rows = view.after_a_crash(
        make_message(corrected, 8), make_message(event_without_id, 9), is_stored=False
    )
    assert recovered_rows == view.compacted() == [("App", 1, 1.0), ("Web", 2, 0.5)]
    assert view.after(make_message(incorrect, 7)) == recovered_rows
    view.after_a_crash(make_message(make_event(amount=2.0), 10))
    assert view.compacted() == [("Web", 3, 2.5)]


def test_channel_kpis_aggregate_across_event_types(spark, tmp_path):
    columns = ("dimension_channel", "total_events_count", "unique_users_count")
    view = LiveViewHarness(
        spark, tmp_path, ChannelKpiTable, schemas.ID_LIST_STATES, *columns
    )
    assert view.after(state(users="ab"), state(channel="App")) == [
        ("App", 1, 1),
        ("Web", 1, 2),
    ]
    payment = state(users="c", event_type="payment")
    assert view.after_a_crash(payment, is_stored=False) == [
        ("App", 1, 1),
        ("Web", 2, 2),
    ]
    view.compacted()
    assert view.after(state(users="bz")) == [("App", 1, 1), ("Web", 3, 3)]


def test_event_updates_five_sliding_windows_regardless_of_lateness(spark, tmp_path):
    columns = ("window_start", "event_count", "unique_users_count")
    view = LiveViewHarness(
        spark, tmp_path, SlidingWindowKpis, schemas.ARCHIVE, *columns
    )
    view.after(
        make_archive_row(event_time=time_at(60)),
        make_archive_row(event_time=time_at(days=90)),
    )
    recovered_rows = view.after_a_crash(make_archive_row(event_time=time_at(59)))
    assert recovered_rows[:6] == [
        (time_at(minutes=m), 2 if -4 < m < 1 else 1, 1) for m in range(-4, 2)
    ]


def test_alerts_are_raised_retracted_and_raised_again(spark, tmp_path):
    view = LiveViewHarness(
        spark, tmp_path, RefundAlerts, schemas.ID_LIST_STATES, "refunds", "gmv"
    )
    refund = state(refund_sum_state=12.5, refunded_order_count_state=1)
    assert view.after(refund) == []
    assert view.after_a_crash(refund) == view.compacted() == [(25.0, 0.0)]
    assert view.after(state(time_at(minutes=59), gmv=100.0)) == view.compacted() == []
    assert view.after(state(gmv=-0.01)) == [(25.0, 99.99)]


def test_payments_match_within_deadline_regardless_of_arrival_order(spark, tmp_path):
    columns = ("order_id", "seconds_to_pay")
    view = LiveViewHarness(
        spark, tmp_path, OrderPaymentMatches, schemas.MESSAGES, *columns
    )

    def make_payment(order_id, second, status=None):
        fields = {
            "order_id": order_id,
            "event_time": time_at(second),
            "data": {"status": status},
        }
        return make_event(event_type="payment", **fields)

    orders = [
        make_event(order_id=order_id, event_time=time_at(1799))
        for order_id in ("a", "b", "c", "a", "None")
    ]
    ineligible_payments = [
        make_payment("b", 3600),
        make_payment("b", 1798),
        make_payment("c", 1800, "failed"),
    ]
    assert (
        view.after(*make_messages([make_payment("a", 3599), *ineligible_payments]))
        == []
    )
    assert view.after_a_crash(*make_messages(orders)) == [
        ("a", 1800),
        ("b", None),
        ("c", None),
    ]
    late_payments = [make_payment("a", 1799, "success"), make_payment("c", 2000)]
    assert view.after(*make_messages(late_payments)) == [
        ("a", 0),
        ("b", None),
        ("c", 201),
    ]


def test_older_event_does_not_overwrite_last_channel(spark, tmp_path):
    columns = ("event_count", "gmv", "first_event_time", "last_channel")
    view = LiveViewHarness(spark, tmp_path, UserTotals, schemas.ARCHIVE, *columns)
    assert view.after(make_archive_row(), make_archive_row(user_id="None")) == [
        (1, 10.0, time_at(), "Web")
    ]
    view.compacted()
    older_event = make_archive_row(
        time_at(9), event_time=time_at(days=-60), dimension_channel="Zoo"
    )
    assert (
        view.after_a_crash(older_event)
        == view.compacted()
        == [(2, 20.0, time_at(days=-60), "Web")]
    )


def test_late_events_extend_and_merge_sessions(spark, tmp_path):
    columns = ("session_start", "session_end", "event_count")
    view = LiveViewHarness(spark, tmp_path, UserSessions, schemas.ARCHIVE, *columns)

    def april_time(second):
        return time_at(second, hours=12)

    def make_rows(*seconds):
        return [make_archive_row(event_time=april_time(second)) for second in seconds]

    separate_sessions = [
        (april_time(0), april_time(1800), 2),
        (april_time(3601), april_time(3601), 1),
    ]
    assert view.after(*make_rows(0, 1800, 3601)) == separate_sessions
    assert view.after_a_crash(*make_rows(1801, 0)) == [
        (april_time(0), april_time(3601), 5)
    ]
    assert (
        view.after(*make_rows(-1800))
        == view.compacted()
        == [(april_time(-1800), april_time(3601), 6)]
    )
    assert view.after(*make_rows(5401)) == [(april_time(-1800), april_time(5401), 7)]


def test_existing_table_rejects_new_checkpoint_to_avoid_double_counting(
    spark, tmp_path
):
    view = LiveViewHarness(
        spark, tmp_path, UserSessions, schemas.ARCHIVE, "event_count"
    )
    view.after(make_archive_row())
    view.settings = StreamSettings(str(tmp_path / "another checkpoint"))
    with pytest.raises(StreamingQueryException, match="another checkpoint; start"):
        view.resumed()
    assert view.shown() == [(1,)]


def test_time_spans_exclude_largest_gaps_between_batch_timestamps(spark):
    def create_events_df(*day_offsets):
        return create_archive_df(
            spark,
            [make_archive_row(event_time=time_at(days=day)) for day in day_offsets],
        )

    span_filter = overlaps(
        time_spans(create_events_df(-50, -48, -20, 0), "event_time", max_spans=3),
        "event_time",
    )
    matched_rows = collect_rows(
        create_events_df(-51, -50, -49, -48, -30, -20, -1, 0, 1).filter(span_filter),
        "event_time",
    )
    assert matched_rows == [(time_at(days=day),) for day in (-50, -49, -48, -20, 0)]


@pytest.mark.parametrize(
    ("view_type", "schema", "row_at"),
    [
        (UserSessions, schemas.ARCHIVE, lambda time: make_archive_row(event_time=time)),
        (
            DeduplicatedMetrics,
            schemas.MESSAGES,
            lambda time: make_message(make_event(event_time=time)),
        ),
        (ChannelKpiTable, schemas.ID_LIST_STATES, state),
    ],
)
def test_batch_prunes_earlier_month_partitions(
    spark, tmp_path, monkeypatch, view_type, schema, row_at
):
    view = LiveViewHarness(spark, tmp_path, view_type, schema)
    view.after(row_at(time_at(days=-70)), row_at(time_at()))
    original_read = MonthlyTable.read
    months_read = set()

    def read_and_record_months(table, snapshot=None):
        months_read.update(part.month for part in (snapshot or table.snapshot()).parts)
        return original_read(table, snapshot)

    monkeypatch.setattr(MonthlyTable, "read", read_and_record_months)
    view.feed.add([row_at(time_at(60))])
    view.open().start(view.feed.stream, view.settings).awaitTermination()
    assert months_read == {202603}
