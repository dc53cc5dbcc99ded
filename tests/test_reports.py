"""Test report edge cases against hand-calculated results."""

from datetime import date

from shoptally.reports import (
    archive,
    operations,
    orders,
    quality,
    reconciliation,
    series,
    users,
)
from shoptally.rules import MoneyRules
from shoptally.schemas import OFFSET_COMMITS
from tests.builders import (
    ABSENT,
    create_archive_df,
    make_archive_row,
    time_at,
    commit,
    make_event,
    create_df,
    make_message,
    create_messages_df,
    make_messages,
    state,
    create_states_df,
)
from tests.compare import assert_same_rows, collect_rows


def make_archive_row_without_id(event_type="order", **fields):
    """Build an archive row with a null event ID, so it is never deduplicated."""
    return make_archive_row(event_id=None, event_type=event_type, **fields)


def test_each_settlement_status(spark):
    def make_order_events(order_id, status=None, refunds=()):
        payment = make_archive_row_without_id(
            "payment", order_id=order_id, data={"status": status}
        )
        refund_rows = [
            make_archive_row_without_id(
                "payment_refund", order_id=order_id, amount=amount
            )
            for amount in refunds
        ]
        return [make_archive_row_without_id(order_id=order_id), payment, *refund_rows]

    rows = [
        *make_order_events("no_order")[1:],
        *make_order_events("unpaid", "pending", refunds=[10]),
        *make_order_events("paid"),
        *make_order_events("partly_refunded", refunds=[9.99]),
        *make_order_events("refunded", refunds=[4, 6.004]),
        *make_order_events("over_refunded", refunds=[10.01]),
        *make_order_events("None"),
        make_archive_row_without_id("order_cancelled", order_id="only cancelled"),
    ]
    statuses = collect_rows(
        orders.settlement(create_archive_df(spark, rows)), "order_id", "settlement"
    )
    assert len(statuses) == 6 and all(
        order_id == status for order_id, status in statuses
    )


def test_refunds_are_attributed_to_earliest_then_highest_value_order_event(spark):
    refund = make_archive_row_without_id(
        "payment_refund",
        event_time=time_at(days=9),
        dimension_channel="Phone",
        amount=5,
    )
    candidates = [(0, 10, "Aisle"), (0, 20, "Web"), (0, 20, "App"), (1, 99, "Aisle")]
    rows = [
        make_archive_row_without_id(
            event_time=time_at(s), amount=a, dimension_channel=c
        )
        for s, a, c in candidates
    ]
    report = orders.refunds_by_order_hour(
        create_archive_df(spark, [*rows, refund, refund])
    )
    assert collect_rows(report) == [(time_at(), "App", 1, 20.0, 1, 10.0, 1.0, 0.5)]


def test_gmv_ranking_breaks_ties_by_user_id_bytes(spark):
    purchases = [
        ("😀", 0.1),
        ("😀", 0.2),
        ("￮", 0.3),
        ("Z", 0.295),
        ("a", -1),
        ("None", 50),
        ("b", -2),
    ]
    archive_df = create_archive_df(
        spark,
        [
            make_archive_row_without_id(user_id=user, amount=amount)
            for user, amount in purchases
        ],
    )
    ranking = sorted(
        collect_rows(
            users.top_by_gmv(archive_df, count=4), "user_rank", "user_id", "gmv"
        )
    )
    assert ranking == [(1, "Z", 0.3), (2, "￮", 0.3), (3, "😀", 0.3), (4, "a", -1.0)]


def test_user_links_are_transitive_and_ignore_placeholders_and_old_versions(spark):
    pairs = [
        ("d", "1"),
        ("c", "1"),
        ("c", "2"),
        ("b", "2"),
        ("b", "3"),
        ("b", ""),
        ("a", ""),
    ]
    rows = [
        make_archive_row_without_id(user_id=user, order_id=order)
        for user, order in pairs
    ]
    rows += [
        make_archive_row_without_id(user_id="None", order_id=order)
        for order in ("1", "4")
    ]
    rows += [
        make_archive_row(user_id="a", order_id="1"),
        make_archive_row(time_at(5), user_id="a", order_id="4"),
    ]
    assert_same_rows(
        users.linked_groups(create_archive_df(spark, rows)),
        [("a", "a", 1, 1), *[(user, "b", 3, 3) for user in "bcd"]],
    )


def test_cohorts_use_utc_day_boundaries(spark):
    visits = [
        ("a", time_at(-1, hours=12)),
        ("a", time_at(hours=12)),
        ("a", time_at(hours=13)),
        ("b", time_at()),
    ]
    archive_df = create_archive_df(
        spark,
        [
            make_archive_row_without_id(user_id=user, event_time=time)
            for user, time in visits
        ],
    )
    cohort_date = date(2026, 3, 31)
    expected = [(cohort_date, 0, 2, 2, 2, 1.0), (cohort_date, 1, 2, 1, 2, 0.5)]
    assert_same_rows(users.cohort_retention(archive_df), expected)


def test_reverted_content_creates_new_revision(spark):
    rows = [
        make_archive_row(time_at(second), amount=amount)
        for second, amount in enumerate([1, 1, "2", 1])
    ]
    rows += [
        make_archive_row(time_at(second), event_id="only resent") for second in range(3)
    ]
    history = archive.correction_history(create_archive_df(spark, rows * 2))
    assert_same_rows(
        history.select("revision_number", "valid_from", "valid_to", "amount"),
        [
            (1, time_at(0), time_at(2), 1.0),
            (2, time_at(2), time_at(3), None),
            (3, time_at(3), None, 1.0),
        ],
    )


def test_superseded_rows_inflate_their_original_channel(spark):
    corrections = [
        make_archive_row(time_at(second), dimension_channel="App", amount=7)
        for second in (1, 2, 2)
    ]
    report = quality.duplicate_inflation(
        create_archive_df(spark, [make_archive_row(), *corrections])
    )
    expected = [("Web", 1, 0, 0, 1, 10.0, 0.0), ("App", 3, 1, 2, 0, 21.0, 7.0)]
    assert_same_rows(report.drop("event_date"), expected)


def test_uncounted_gmv_depends_on_money_rules(spark):
    nested_amount_row = make_archive_row_without_id(amount=ABSENT, data={"amount": 3})
    archive_df = create_archive_df(
        spark, [make_archive_row_without_id(source="Till"), nested_amount_row]
    )

    def get_value_by_outcome(rules):
        return dict(
            collect_rows(
                quality.uncounted_gmv(archive_df, rules), "outcome", "order_value"
            )
        )

    assert get_value_by_outcome(MoneyRules()) == {
        "source_not_listed": 10,
        "nested_amount_only": 3,
    }
    assert get_value_by_outcome(MoneyRules(None, nested_amounts=True)) == {
        "counted": 13
    }


def test_traffic_gap_requires_thirty_minutes_and_excludes_boundary_events(spark):
    web_states = [state(time_at(minutes=minute)) for minute in (690, 720, 751)]
    app_counts = {720: 1, 721: 20, 750: 300, 751: 4000}
    app_states = [
        state(time_at(minutes=minute), "App", events)
        for minute, events in app_counts.items()
    ]
    gaps = series.silent_periods(create_states_df(spark, web_states + app_states))
    assert collect_rows(gaps) == [
        ("Web", time_at(minutes=721), time_at(minutes=751), 30, 320)
    ]


def test_spike_must_exceed_five_deviations(spark):
    counts = [10, 10, 10, 10, 15, 16]
    rows = [
        state(time_at(minutes=minute), events=count)
        for minute, count in enumerate(counts)
    ]
    spikes = series.traffic_spikes(create_states_df(spark, rows))
    assert collect_rows(spikes) == [(time_at(minutes=5), "Web", 16, 10.0, 0.0, 6.0)]


def test_peak_throughput_breaks_ties_by_earliest_second(spark):
    rows = (
        [make_archive_row(time_at(9))] * 100
        + [make_archive_row(time_at(3))] * 100
        + [make_archive_row(time_at(1))] * 99
    )
    report = operations.throughput(create_archive_df(spark, rows))
    assert collect_rows(report) == [(time_at(), 299, 299 / 3600, 3, 2, 100, time_at(3))]


def test_consumer_lag_counts_messages_and_handles_offset_rewind(spark):
    messages = [
        make_message("", 1),
        make_message("", 5, broker_time=time_at(0.9)),
        make_message("", 60),
    ]
    commits = create_df(
        spark, [commit(61, time_at(days=-1)), commit(2), commit(3)], OFFSET_COMMITS
    )
    lag = operations.consumer_lag(create_messages_df(spark, messages), commits)
    assert [row[3:] for row in collect_rows(lag)] == [(3, 61, 2, time_at(0.9), 59)]
    assert [row[3:] for row in collect_rows(operations.consumer_rewinds(commits))] == [
        (time_at(), 61, 3, 58)
    ]


def test_only_consumed_messages_with_event_ids_are_reported_missing(spark):
    event_ids = ["e1", "lost", "lost", None, "unread"]
    messages = create_messages_df(
        spark, make_messages(make_event(event_id=event_id) for event_id in event_ids)
    )
    commits = create_df(spark, [commit(4)], OFFSET_COMMITS)
    archive_df = create_archive_df(spark, [make_archive_row()])
    unarchived_df = reconciliation.find_unarchived_messages(
        messages, commits, archive_df
    )
    assert_same_rows(
        unarchived_df.select("msg_offset", "event_id"), [(1, "lost"), (2, "lost")]
    )
