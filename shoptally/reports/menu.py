"""Registry of reports that run directly on a store, keyed by name."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from shoptally.functions.clock import MINUTE, floor_time
from shoptally.reports import (
    archive,
    audiences,
    kpis,
    operations,
    orders,
    quality,
    reconciliation,
    series,
    users,
)
from shoptally.rules import ALL_CORRECTIONS, MoneyRules
from shoptally.sources.store import Store

StoreReport = Callable[[Store], DataFrame]


def _archive_report(report: Callable[[DataFrame], DataFrame]) -> StoreReport:
    return lambda store: report(store.marked_archive())


def _archive_report_with_rules(
    report: Callable[[DataFrame, MoneyRules], DataFrame],
) -> StoreReport:
    return lambda store: report(store.marked_archive(), store.rules)


def _metrics_report(report: Callable[[DataFrame], DataFrame]) -> StoreReport:
    return lambda store: report(store.metrics.read())


def _progress_report(report: Callable[[DataFrame], DataFrame]) -> StoreReport:
    return lambda store: report(store.progress.read())


def _day_to_date(store: Store) -> DataFrame:
    """Build the day-to-date report from aligned archive and metric snapshots.

    Distinguishing new from returning users requires user IDs, which only the archive retains.
    """
    events, states = store.aligned_snapshots()
    visits = store.archive.read(events).withColumn(
        "time_window", floor_time("event_time", MINUTE)
    )
    return series.day_to_date(store.metrics.read(states), visits)


def _reconcile(store: Store) -> DataFrame:
    events, states = store.aligned_snapshots()
    return reconciliation.reconcile(
        store.marked_archive(events), store.metrics.read(states), store.rules
    )


STORE_REPORTS: dict[str, StoreReport] = {
    "channel-kpis": _metrics_report(kpis.channel_kpis),
    "corrected-kpis": _archive_report(
        partial(kpis.archive_channel_kpis, corrections=ALL_CORRECTIONS)
    ),
    "merged-metrics": _metrics_report(kpis.merged_metrics),
    "users-per-minute": _metrics_report(kpis.unique_users_per_minute),
    "rollup": _metrics_report(kpis.rollup),
    "subtotals": _metrics_report(kpis.daily_subtotals),
    "distinct-shortfall": _metrics_report(kpis.distinct_shortfall),
    "hourly-series": _metrics_report(series.dense_hourly_series),
    "day-to-date": _day_to_date,
    "spikes": _metrics_report(series.traffic_spikes),
    "silences": _metrics_report(series.silent_periods),
    "active-users": _metrics_report(audiences.trailing_active_users),
    "channel-overlap": _metrics_report(audiences.channel_overlap),
    "row-count": _archive_report(archive.row_count),
    "event-count": _archive_report(archive.event_count),
    "sample": _archive_report(archive.sample),
    "event-details": _archive_report(archive.event_details),
    "corrections": _archive_report(archive.correction_history),
    "settlement": _archive_report(orders.settlement),
    "refund-rates": _archive_report(orders.refunds_by_order_hour),
    "funnel": _archive_report(orders.checkout_funnel),
    "payments": _archive_report(orders.payment_outcomes),
    "order-values": _archive_report(orders.order_value_quantiles),
    "top-users": _archive_report_with_rules(users.top_by_gmv),
    "retention": _archive_report(users.cohort_retention),
    "heavy-hitters": _archive_report(users.heavy_hitters),
    "linked-users": _archive_report(users.linked_groups),
    "completeness": _archive_report(quality.field_completeness),
    "schema-drift": _archive_report(quality.schema_drift),
    "duplicates": _archive_report_with_rules(quality.duplicate_inflation),
    "reused-ids": _archive_report(quality.reused_event_ids),
    "uncounted-gmv": _archive_report_with_rules(quality.uncounted_gmv),
    "restatements": _archive_report_with_rules(quality.late_restatements),
    "cutoff-losses": _archive_report_with_rules(quality.lateness_cutoff_losses),
    "reconciliation": _reconcile,
    "ingest-lag": _archive_report(operations.ingest_lag),
    "throughput": _archive_report(operations.throughput),
    "progress": _progress_report(operations.progress_by_topic),
    "positions": _progress_report(operations.progress_as_commits),
    "latency": _progress_report(operations.batch_latency),
    "quarantine": lambda store: store.quarantine.read(),
}
