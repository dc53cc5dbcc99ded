"""Correct stored data by backfilling months, repairing drift or reprocessing a time range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptally.functions.clock import MINUTE, TimeRange, month_key, month_span, overlaps
from shoptally.functions.payload import with_payload
from shoptally.operators.joins import broadcast_if_small
from shoptally.operators.messages import to_archive_rows, parse_valid_events
from shoptally.operators.states import archive_states, merge_states
from shoptally.operators.versions import get_latest_messages
from shoptally.reports.reconciliation import (
    COMPARED_SUMS,
    find_drifted_minutes,
    compare_totals,
)
from shoptally.sources.store import Store
from shoptally.sources.table import Snapshot
from shoptally.workspace import materialize


def backfill_metrics(
    store: Store, months: Sequence[int], archive: DataFrame | None = None
) -> None:
    """Rebuild metrics for the given yyyyMM months from the archive's latest event versions.

    Pass ``archive`` to override the store's archive, for example to rebuild directly from a backup.
    """
    store.metrics.replace(*_get_stored_and_rebuilt_states(store, months, archive))


def repair_metrics(
    store: Store, months: Sequence[int] | None = None, archive: DataFrame | None = None
) -> DataFrame:
    """Rebuild minutes whose metrics do not match the archive in the given months (default: all).

    Return each repaired minute's totals before and after. Months without drift are not rewritten.
    """
    metrics, rebuilt = _get_stored_and_rebuilt_states(store, months, archive)
    rebuilt = materialize(rebuilt)
    drifted_minutes = materialize(
        find_drifted_minutes(rebuilt, store.metrics.read(metrics))
    )

    drifted_months = (
        drifted_minutes.select(month_key("time_window")).distinct().collect()
    )
    old = new = metrics.in_months(row[0] for row in drifted_months)
    minutes = broadcast_if_small(drifted_minutes)
    if drifted_months:
        unchanged = store.metrics.read(old).join(minutes, "time_window", "left_anti")
        repaired = rebuilt.join(minutes, "time_window", "left_semi")
        new = store.metrics.replace(
            old, unchanged.unionByName(repaired, allowMissingColumns=True)
        )

    versions = {"before": store.metrics.read(old), "after": store.metrics.read(new)}
    totals = compare_totals(versions, ["time_window"]).join(
        minutes, "time_window", "left_semi"
    )
    return totals.select(
        "time_window",
        *[
            col(f"{v}_{name}").alias(f"{name}_{v}")
            for name in COMPARED_SUMS
            for v in versions
        ],
    )


def reprocess_range(store: Store, messages: DataFrame, time_range: TimeRange) -> None:
    """Overwrite an event-time range in the archive and metrics using each event's latest message.

    ``messages`` must cover the entire range, since any events it omits are lost. It should not
    include messages the processor has yet to consume. If the job fails between the two table
    writes, rerun it.
    """
    if time_range.start.timestamp() % MINUTE or time_range.end.timestamp() % MINUTE:
        raise ValueError(
            "states cover whole minutes, so the range must start and end on one"
        )
    archive, metrics = _begin_metrics_rewrite(store, time_range.months())
    in_range = time_range.holds("event_time")

    latest_events = get_latest_messages(
        parse_valid_events(messages, store.rules).filter(in_range)
    )
    unchanged_rows = store.archive.read(archive).filter(~in_range)
    new_snapshot = store.archive.replace(
        archive,
        unchanged_rows.unionByName(to_archive_rows(latest_events, col("broker_time"))),
    )

    states = store.states_of(
        with_payload(store.archive.read(new_snapshot).filter(in_range))
    )
    unchanged_states = store.metrics.read(metrics).filter(
        ~time_range.holds("time_window")
    )
    store.metrics.replace(
        metrics, unchanged_states.unionByName(states, allowMissingColumns=True)
    )


def _get_stored_and_rebuilt_states(
    store: Store, months: Sequence[int] | None, archive: DataFrame | None
) -> tuple[Snapshot, DataFrame]:
    """Return the metrics snapshot for ``months`` and the states recomputed from the archive."""
    archive_snapshot, metrics = _begin_metrics_rewrite(store, months)
    if archive is None:
        archive = store.marked_archive(archive_snapshot)
    elif months is not None:
        archive = archive.filter(overlaps(map(month_span, months), "event_time"))
    return metrics, merge_states(
        archive_states(archive, store.rules, store.extensions())
    )


def _begin_metrics_rewrite(
    store: Store, months: Sequence[int] | None
) -> tuple[Snapshot, Snapshot]:
    """Return archive and metrics snapshots for ``months``, reserving the metrics for a rewrite."""
    archive, metrics = (
        snapshot.in_months(months) for snapshot in store.aligned_snapshots()
    )
    store.metrics.reserve(metrics)
    return archive, metrics
