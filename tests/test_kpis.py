"""KPI tests on a small dataset with hand-calculated expected values."""

import pytest
from pyspark.sql.functions import col

from shoptally.functions.clock import utc
from shoptally.operators.messages import to_archive_rows, parse_valid_events
from shoptally.operators.states import build_event_states, merge_states
from shoptally.reports import archive, kpis
from shoptally.rules import Corrections, MoneyRules
from tests.builders import (
    ABSENT,
    time_at,
    make_event,
    make_message,
    create_messages_df,
    make_messages,
    state,
    create_states_df,
)
from tests.compare import assert_same_rows, collect_rows

_FIELDS = ("event_id", "event_time", "event_type", "user_id", "order_id", "amount")
_NO_CHANNEL = {"dimension_channel": ABSENT}
_DAY_EVENTS = [
    ("e1", "2025-10-15T10:05:30Z", "order", 100, "O1", 100.0, {}),
    (
        "e2",
        "2025-10-15T18:05:45+08:00",
        "order",
        "100",
        "O2",
        200.0,
        {"source": "HighLoadTest"},
    ),
    ("e3", "2025-10-15T10:05:59.999999", "order", 101, "O3", 50.0, {"source": "Other"}),
    ("e4", "2025-10-15T10:05:50Z", "payment", 102, "O1", 100.0, {}),
    (
        "e5",
        "2025-10-15T10:05:55Z",
        "payment_refund",
        103,
        "O1",
        30.0,
        {"source": ABSENT},
    ),
    ("e6", "2025-10-15T10:06Z", "payment_refund", 100, "O2", 20.0, {}),
    (
        "e7",
        "2025-10-15T10:06:10Z",
        "order",
        *[ABSENT] * 3,
        {**_NO_CHANNEL, "data": {"amount": 70}},
    ),
    ("e8", "2025-10-15T10:06:20Z", "order", None, ABSENT, ABSENT, _NO_CHANNEL),
    ("e9", ABSENT, "order", 104, "O4", 5.0, {}),
    ("e10", "10:05:30", "order", 104, "O5", 5.0, {}),
    ("e1", "2025-10-15T10:05:30.500Z", "order", 100, "O1", 100.0, {}),
    ("e1", "2025-10-01T07:59:59+08:00", "order", 100, "O1", 10.0, {}),
]

BUSY = utc("2025-10-15 10:05")
NEXT = utc("2025-10-15 10:06")
LATE = utc("2025-09-30 23:59")

# Values: event count, GMV, refund amount, refund count, unique orders, unique users, refund ratios.
EXPECTED_LIVE_VIEW = {
    (NEXT, "Unknown"): (2, 0.0, 0.0, 0, 1, 2, 0.0, 0.0),
    (NEXT, "Web"): (1, 0.0, 20.0, 1, 1, 1, 0.0, 1.0),
    (BUSY, "Web"): (6, 400.0, 30.0, 1, 3, 2, 0.075, 1 / 6),
    (LATE, "Web"): (1, 10.0, 0.0, 0, 1, 1, 0.0, 0.0),
}
EXPECTED_CHANGES_BY_RULE = {
    "nested_amounts": {(NEXT, "Unknown"): (2, 70.0, 0.0, 0, 1, 2, 0.0, 0.0)},
    "skip_missing_ids": {(NEXT, "Unknown"): (2, 0.0, 0.0, 0, 0, 0, 0.0, 0.0)},
    "all_sources": {(BUSY, "Web"): (6, 450.0, 30.0, 1, 3, 2, 1 / 15, 1 / 6)},
    "deduplicate": {(BUSY, "Web"): (5, 300.0, 30.0, 1, 3, 2, 0.1, 0.2)},
    "true_distinct": {(BUSY, "Web"): (6, 400.0, 30.0, 1, 3, 4, 0.075, 1 / 6)},
}


@pytest.fixture(scope="module")
def day(spark):
    payloads = [
        make_event(**dict(zip(_FIELDS, values)), **overrides)
        for *values, overrides in _DAY_EVENTS
    ]
    topics = [
        "order_topic" if payload["event_type"] == "order" else "payment_topic"
        for payload in payloads
    ]
    messages = [
        make_message(payload, offset, topic=topics[offset])
        for offset, payload in enumerate(payloads)
    ]
    return parse_valid_events(create_messages_df(spark, messages))


@pytest.fixture(scope="module", params=["listed", "sketched"])
def day_states(request, day):
    states_df = build_event_states(day)
    return states_df if request.param == "listed" else merge_states(states_df)


def as_rows(metrics_by_key):
    return [(*key, *metrics) for key, metrics in metrics_by_key.items()]


def test_channel_kpis_returns_expected_rows_newest_first(day_states):
    assert collect_rows(kpis.channel_kpis(day_states)) == as_rows(EXPECTED_LIVE_VIEW)


@pytest.mark.parametrize("switch", EXPECTED_CHANGES_BY_RULE)
def test_each_correction_applies_independently(day, switch):
    archive_df = to_archive_rows(day, col("broker_time"))
    corrected_df = kpis.archive_channel_kpis(archive_df, Corrections(**{switch: True}))
    assert_same_rows(
        corrected_df, as_rows(EXPECTED_LIVE_VIEW | EXPECTED_CHANGES_BY_RULE[switch])
    )


def test_counts_unique_users_across_channels_and_event_types(day_states):
    expected = [(NEXT, 3), (BUSY, 4), (LATE, 1)]
    assert collect_rows(kpis.unique_users_per_minute(day_states)) == expected
    assert collect_rows(kpis.latest_unique_users(day_states, limit=2)) == expected[:2]
    assert collect_rows(kpis.latest_unique_users(day_states, limit=10**12)) == expected


def test_rejects_limit_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        kpis.latest_unique_users(create_states_df(spark, []), limit=0)


def test_archive_counts_and_sample(day):
    archive_df = to_archive_rows(day, col("broker_time"))
    assert collect_rows(archive.row_count(archive_df)) == [(10,)]
    assert collect_rows(archive.event_count(archive_df)) == [(9,)]
    all_rows = collect_rows(archive_df, "dimension_channel", "event_source")
    sample = collect_rows(archive.sample(archive_df))
    assert len(sample) == 5
    assert all(sample.count(pair) <= all_rows.count(pair) for pair in sample)


def test_gmv_excludes_orders_without_source_unless_all_sources_enabled(spark):
    orders = [(30, "a", "O1", 100.0), (45, "a", "O2", 200.0), (70, "b", "O3", 50.0)]
    payloads = [
        make_event(
            event_time=time_at(second),
            user_id=user_id,
            order_id=order_id,
            amount=amount,
            source=ABSENT,
        )
        for second, user_id, order_id, amount in orders
    ]
    events_df = parse_valid_events(create_messages_df(spark, make_messages(payloads)))
    columns = (
        "total_events_count",
        "total_gmv_sum",
        "unique_users_count",
        "unique_orders_count",
    )

    def collect_kpis(rules):
        return collect_rows(
            kpis.channel_kpis(build_event_states(events_df, rules)), *columns
        )

    assert collect_kpis(MoneyRules()) == [(1, 0, 1, 1), (2, 0, 1, 2)]
    assert collect_kpis(MoneyRules(gmv_sources=None)) == [(1, 50, 1, 1), (2, 300, 1, 2)]


def test_ratios_are_zero_for_non_positive_denominators(spark):
    rows = [
        state(events=0, gmv=-5.0, refund_sum_state=3.0, refunded_order_count_state=1)
    ]
    kpis_df = kpis.channel_kpis(create_states_df(spark, rows))
    assert collect_rows(
        kpis_df, "gmv_refund_rate_ratio", "order_refund_rate_ratio"
    ) == [(0, 0)]
