"""Tests for reports and maintenance scenarios on small inputs with hand-computed expected results."""

from datetime import date

from shoptally.plans import maintenance
from shoptally.reports import archive, kpis, operations, orders, quality, series
from tests.builders import (
    create_archive_df,
    make_archive_row,
    time_at,
    make_event,
    make_message,
    create_messages_df,
    make_messages,
    state,
    create_states_df,
    write_dataset,
)
from tests.compare import assert_same_rows

MARCH_31 = date(2026, 3, 31)
MIDNIGHT = time_at(hours=12)
LAST_MINUTE = time_at(-60, hours=12)


def test_rollup_splits_at_midnight_and_counts_distinct_users(spark):
    states = [
        state(gmv=5.0),
        state(LAST_MINUTE, users=["u1", "u2"]),
        state(MIDNIGHT, gmv=7.0),
    ]
    rollup_df = kpis.rollup(create_states_df(spark, states), ["day", "month"])
    assert_same_rows(
        rollup_df.select(
            "grain", "period_start", "total_gmv_sum", "unique_users_count"
        ),
        [
            ("day", time_at(hours=-12), 5.0, 2),
            ("month", time_at(days=-30, hours=-12), 5.0, 2),
            *((grain, MIDNIGHT, 7.0, 1) for grain in ("day", "month")),
        ],
    )


def test_asterisk_channel_is_not_treated_as_subtotal(spark):
    subtotals_df = kpis.daily_subtotals(
        create_states_df(spark, [state(channel="*"), state(events=4)])
    )
    assert subtotals_df.count() == 12
    assert_same_rows(
        subtotals_df.filter("rolled_up >= 6").select(
            "rolled_up", "dimension_channel", "total_events_count", "unique_users_count"
        ),
        [(6, "*", 1, 1), (6, "Web", 4, 1), (7, "*", 5, 1)],
    )


def test_distinct_shortfall_is_reported_only_when_no_event_type_has_all_ids(spark):
    states = [
        *[state(users=["a", "b"])] * 2,
        state(users=["b", "c", None], event_type="payment"),
        state(channel="App", users=["a", "b"]),
        state(channel="App", users=["a"], event_type="payment"),
    ]
    shortfall_df = kpis.distinct_shortfall(create_states_df(spark, states))
    assert_same_rows(shortfall_df, [(time_at(), "Web", 2, 3, 1, 1)])


def test_merging_identical_states_sums_metrics_and_deduplicates_ids(spark):
    states = [
        *[state(events=2, gmv=1.5)] * 2,
        state(users=[], unique_orders_state=[], gmv=-1.0),
    ]
    assert_same_rows(
        kpis.merged_metrics(create_states_df(spark, states)),
        [(time_at(), "order_topic", "order", "Web", 3, 5, 2.0, 0.0, 0, 1, 1)],
    )


def test_trailing_totals_span_block_boundaries_in_long_series(spark):
    states = [
        state(gmv=1.0),
        state(time_at(hours=700), gmv=4.0),
        state(time_at(hours=724), gmv=10.0),
        state(channel="App"),
    ]
    hourly_df = series.dense_hourly_series(create_states_df(spark, states))
    assert (
        hourly_df.count()
        == hourly_df.select(hourly_df.columns[:2]).distinct().count()
        == 2 * 725
    )
    selected_hours_df = hourly_df.filter(
        hourly_df.hour_start.isin([time_at(hours=n) for n in (23, 723, 724)])
    )
    assert_same_rows(
        selected_hours_df.filter("dimension_channel = 'Web'").drop("dimension_channel"),
        [
            (time_at(hours=23), 0, 0.0, 1, 1.0, None, None),
            (time_at(hours=723), 0, 0.0, 1, 4.0, 0.0, None),
            (time_at(hours=724), 1, 10.0, 1, 10.0, 4.0, 2.5),
        ],
    )


def test_day_to_date_totals_reset_at_midnight(spark):
    states = [
        *[state(gmv=2.0)] * 2,
        state(LAST_MINUTE, users=["u1", ""]),
        state(MIDNIGHT),
    ]
    assert_same_rows(
        series.day_to_date(create_states_df(spark, states)),
        [
            (time_at(), "Web", 2, 4.0, 0.0, 1, 1),
            (LAST_MINUTE, "Web", 3, 4.0, 0.0, 2, 1),
            (MIDNIGHT, "Web", 1, 0.0, 0.0, 1, 1),
        ],
    )


def test_ingest_lag_of_exactly_five_seconds_is_late(spark):
    rows = [
        make_archive_row(time_at(30), event_time=time_at(30 - lag))
        for lag in (-1, 0, 4, 5, 100)
    ]
    assert_same_rows(
        operations.ingest_lag(create_archive_df(spark, rows)),
        [(time_at(), "order_topic", 5, 1, 2, 2, 4, 100, 100, 100)],
    )


def test_payment_failure_rate_excludes_pending_and_unknown_statuses(spark):
    outcomes = [
        ("success", 100),
        ("success", 200),
        ("failed", 900),
        ("pending", None),
        ("OK", "7"),
    ]
    rows = [
        make_archive_row(
            event_id=str(i),
            event_type="payment",
            data={"status": status, "duration_ms": duration_ms},
        )
        for i, (status, duration_ms) in enumerate(outcomes)
    ]
    assert_same_rows(
        orders.payment_outcomes(create_archive_df(spark, rows + rows[:1])),
        [(time_at(), "Web", 5, 2, 1, 1, 1, 1 / 3, 400.0, 900.0)],
    )


def test_payment_before_order_does_not_produce_negative_latency(spark):
    def make_funnel_event(order_id, event_type, offset_seconds):
        fields = {
            "order_id": order_id,
            "event_type": event_type,
            "event_time": time_at(offset_seconds),
        }
        return make_archive_row(event_id=order_id + event_type, **fields)

    rows = [
        *(make_funnel_event(order_id, "order", 0) for order_id in "abc"),
        make_funnel_event("a", "payment", 30),
        make_funnel_event("b", "payment", -500),
        make_funnel_event("b", "payment_refund", 90),
    ]
    assert_same_rows(
        orders.checkout_funnel(create_archive_df(spark, rows)),
        [(MARCH_31, "Web", 3, 2, 2, 1, 10.0, 30.0, 1, 2 / 3)],
    )


def test_event_details_returns_nulls_and_zero_amounts_on_type_mismatch(spark):
    data = {"amount": 3, "items_count": 2.0, "duration_ms": 1.5, "status": 7}
    rows = [make_archive_row(), make_archive_row(time_at(1), amount="12", data=data)]
    assert_same_rows(
        archive.event_details(create_archive_df(spark, rows)),
        [
            (
                "e1",
                time_at(),
                "order",
                "o1",
                "LowLoadTest",
                None,
                3.0,
                2,
                None,
                None,
                0.0,
                0.0,
            )
        ],
    )


def test_schema_drift_reports_each_field_once_per_json_type(spark):
    # The last payload is deliberately corrupted.
    payloads = ['{"a": 1}', '{"a": "1", "data": {"a": null}}', '{"a": 2.5}', '{"a": ']
    rows = [
        make_archive_row(time_at(second), payload_json=payload)
        for second, payload in enumerate(payloads)
    ]
    assert_same_rows(
        quality.schema_drift(create_archive_df(spark, rows)).drop("event_source"),
        [
            ("top", "a", "number", 2, time_at(0), time_at(2)),
            ("top", "a", "string", 1, time_at(1), time_at(1)),
            ("top", "data", "object", 1, time_at(1), time_at(1)),
            ("data", "a", "null", 1, time_at(1), time_at(1)),
        ],
    )


def test_field_completeness_counts_each_issue_independently(spark):
    rows = [
        make_archive_row(event_id="", user_id="None", dimension_channel="Unknown"),
        make_archive_row(
            event_id=None, order_id="", dimension_channel="web", event_type="payment"
        ),
        make_archive_row(event_source="payment_topic", event_type="Order"),
    ]
    assert_same_rows(
        quality.field_completeness(create_archive_df(spark, rows)),
        [
            (MARCH_31, "order_topic", 2, 2, 1, 1, 1, 1, 0, 1),
            (MARCH_31, "payment_topic", 1, 0, 0, 0, 0, 0, 1, 0),
        ],
    )


def test_late_restatements_start_five_seconds_after_window_end(spark):
    rows = [
        make_archive_row(time_at(64)),
        make_archive_row(time_at(65), user_id="u2"),
        make_archive_row(dimension_channel="App"),
    ]
    assert_same_rows(
        quality.late_restatements(create_archive_df(spark, rows)),
        [(time_at(), "Web", 1, 2, 10.0, 20.0, 1, 2, time_at(65))],
    )


def test_event_id_counts_as_reused_only_when_event_times_differ(spark):
    rows = [
        *[make_archive_row(), make_archive_row(event_id="copied")] * 2,
        make_archive_row(event_time=time_at(1), user_id="u2"),
        *(
            make_archive_row(event_id=None, event_time=time_at(second))
            for second in (0, 1)
        ),
    ]
    reused_ids_df = quality.reused_event_ids(create_archive_df(spark, rows))
    assert_same_rows(reused_ids_df, [("e1", 3, 2, time_at(), time_at(1), 2)])


def test_lateness_cutoff_losses_use_first_arrival_and_latest_amount(spark):
    rows = [
        make_archive_row(time_at(6)),
        make_archive_row(time_at(999), amount=25.0),
        make_archive_row(time_at(5), event_id="on the cutoff"),
        *[make_archive_row(time_at(61), event_id=None)] * 2,
    ]
    assert_same_rows(
        quality.lateness_cutoff_losses(create_archive_df(spark, rows), cutoffs=[60, 5]),
        [("order_topic", 5, 3, 0.75, 45.0), ("order_topic", 60, 2, 0.5, 20.0)],
    )


def test_duplicate_inflation_separates_redeliveries_from_superseded_versions(spark):
    corrected_row = make_archive_row(time_at(9), amount=4.0, dimension_channel="App")
    rows = [
        make_archive_row(),
        corrected_row,
        corrected_row,
        *[make_archive_row(event_id=None)] * 2,
    ]
    assert_same_rows(
        quality.duplicate_inflation(create_archive_df(spark, rows)),
        [
            (MARCH_31, "Web", 3, 2, 0, 1, 30.0, 20.0),
            (MARCH_31, "App", 2, 1, 1, 0, 8.0, 4.0),
        ],
    )


def test_tail_returns_latest_offsets_per_partition(spark):
    rows = [
        *make_messages([make_event(), make_event(), "{}"]),
        make_message(None, 0, partition_id=1),
    ]
    tail_df = operations.tail_partitions(create_messages_df(spark, rows), count=2)
    assert_same_rows(
        tail_df.select("partition_id", "msg_offset", "reason"),
        [(0, 1, None), (0, 2, "missing_time"), (1, 0, "bad_json")],
    )


def test_rejections_are_grouped_by_arrival_hour(spark):
    rows = make_messages(
        [
            make_event(),
            None,
            make_event(event_time="soon"),
            make_event(amount="9"),
            "{}",
        ],
        3596,
    )
    assert_same_rows(
        operations.rejection_trend(create_messages_df(spark, rows)).drop("topic"),
        [(time_at(), 4, 1, 0, 1, 1, 0.75), (time_at(hours=1), 1, 0, 1, 0, 0, 1.0)],
    )


def test_compaction_during_ingest_deduplicates_archive_only(spark, tmp_path):
    messages = make_messages(
        [make_event(), make_event(event_id="e2", amount=5.0)],
        broker_time=time_at(days=4),
    )
    tables = {"raw_events": [make_archive_row()], "metrics_minutely": [state(gmv=10.0)]}
    dataset_dir = write_dataset(
        tmp_path, order_topic=[*messages, make_message(make_event(), 9)], **tables
    )
    hourly_df = maintenance.compact_during_live_ingest(spark, dataset_dir)
    assert_same_rows(hourly_df, [(time_at(), 2, 3, 25.0, 0.0)])
