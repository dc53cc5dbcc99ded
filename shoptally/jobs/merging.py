"""Batch jobs that merge messages into either the archive or the metrics table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptally.jobs.compaction import compact_archive
from shoptally.operators.messages import to_archive_rows, parse_valid_events
from shoptally.sources.store import Store
from shoptally.sources.table import Batch, Snapshot


def upsert_into_archive(store: Store, messages: DataFrame, label: str) -> None:
    """Insert new events, apply newer versions and ignore stale ones.

    Messages are versioned by broker timestamp, so replaying an old message never overwrites a
    correction. Reruns with the same label are idempotent, even for events without an ID.
    """
    updates = to_archive_rows(
        parse_valid_events(messages, store.rules), col("broker_time")
    )
    store.archive.append(updates, Batch(f"upsert/{label}"))
    compact_archive(store)


def merge_into_metrics(store: Store, messages: DataFrame, label: str) -> Snapshot:
    """Aggregate valid messages by event-time minute and return a snapshot of the appended states.

    Late data is always accepted, and existing states are neither read nor rewritten. Reruns with
    the same label are idempotent.
    """
    states = store.states_of(parse_valid_events(messages, store.rules))
    return store.metrics.append(states, Batch(f"merge/{label}"))
