"""Registry of live views by name, each with the function that builds its input from messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptally.operators.messages import to_archive_rows, parse_valid_events
from shoptally.operators.states import build_event_states
from shoptally.rules import MoneyRules
from shoptally.streaming.deduplicated import DeduplicatedMetrics
from shoptally.streaming.kpis import ChannelKpiTable, RefundAlerts, SlidingWindowKpis
from shoptally.streaming.live import LiveView
from shoptally.streaming.matching import OrderPaymentMatches
from shoptally.streaming.users import UserSessions, UserTotals


def _as_messages(messages: DataFrame, rules: MoneyRules) -> DataFrame:
    return messages


def _as_archive_rows(messages: DataFrame, rules: MoneyRules) -> DataFrame:
    return to_archive_rows(parse_valid_events(messages, rules), col("broker_time"))


def _as_states(messages: DataFrame, rules: MoneyRules) -> DataFrame:
    return build_event_states(parse_valid_events(messages, rules), rules)


LIVE_VIEWS: dict[
    str, tuple[type[LiveView], Callable[[DataFrame, MoneyRules], DataFrame]]
] = {
    "deduplicated-metrics": (DeduplicatedMetrics, _as_messages),
    "order-payments": (OrderPaymentMatches, _as_messages),
    "channel-kpis": (ChannelKpiTable, _as_states),
    "refund-alerts": (RefundAlerts, _as_states),
    "sliding-kpis": (SlidingWindowKpis, _as_archive_rows),
    "user-totals": (UserTotals, _as_archive_rows),
    "user-sessions": (UserSessions, _as_archive_rows),
}
