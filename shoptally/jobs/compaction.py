"""Compact ingested data into fewer rows and files.

Compaction replaces only the parts it has read, so the processor can append concurrently.
"""

import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptally.operators.states import merge_states
from shoptally.operators.versions import latest_versions
from shoptally.sources.store import Store
from shoptally.sources.table import ConflictError

log = logging.getLogger(__name__)


def compact_archive(store: Store, months: Iterable[int] | None = None) -> None:
    """Deduplicate events to their latest version in the given yyyyMM months (default: all)."""
    store.archive.compact(latest_versions, months)


def compact_metrics(store: Store, months: Iterable[int] | None = None) -> None:
    """Merge aggregate states into one per key in the given yyyyMM months (default: all)."""
    store.metrics.compact(merge_states, months)


def compact_store(store: Store, months: Sequence[int] | None = None) -> None:
    """Compact all four tables. The quarantine and the progress log keep every row."""
    compact_archive(store, months)
    compact_metrics(store, months)
    for table in (store.quarantine, store.progress):
        table.compact(_rebalance, months)


def gather_recent(store: Store) -> None:
    """Incrementally compact the small files from recent batches in all four tables.

    The cost scales with the new data, whereas full compaction rewrites entire months. Run this
    often and full compaction occasionally. Until a full compaction, multiple versions of an event
    may remain across the outputs of different runs.
    """
    store.archive.gather(latest_versions)
    store.metrics.gather(merge_states)
    for table in (store.quarantine, store.progress):
        table.gather(_rebalance)


def compact_while_streaming(
    compact_fn: Callable[[], None], query: StreamingQuery, interval_seconds: float
) -> None:
    """Call ``compact_fn`` at intervals of ``interval_seconds`` until ``query`` terminates."""
    while not query.awaitTermination(interval_seconds):
        try:
            compact_fn()
        except ConflictError as error:
            log.info("gathering put off until after the next pause: %s", error)


def _rebalance(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")
