"""Deduplication of events to their latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, struct, when

from shoptally.functions import payload
from shoptally.schemas import ARCHIVE, EVENT_KEY

# Versions are ranked by time, latest first. The remaining columns are deterministic tie-breakers.
ARCHIVE_ORDER = tuple(name for name in ARCHIVE.names if name not in EVENT_KEY)
MESSAGE_ORDER = ("broker_time", "topic", "partition_id", "msg_offset")

# An optional column that marks archive rows as the only version of their event.
IS_COMPACTED = "is_compacted"


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by the ``order`` columns descending.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key
    and a hot key cannot overload a task.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    ranked_df = rows.withColumn("_rank", row_number().over(window))
    return ranked_df.filter(col("_rank") == 1).drop("_rank")


def latest_versions(rows: DataFrame, order: Sequence[str] = ARCHIVE_ORDER) -> DataFrame:
    """Return the latest row for each event id and event time.

    Rows with a null id or marked ``IS_COMPACTED`` bypass deduplication and skip the shuffle.
    """
    needs_dedup = col("event_id").isNotNull()
    if IS_COMPACTED in rows.columns:
        needs_dedup &= ~col(IS_COMPACTED)
    latest_df = deduplicate_by_key(rows.filter(needs_dedup), EVENT_KEY, order)
    return latest_df.unionByName(rows.filter(~needs_dedup))


def get_latest_messages(valid_df: DataFrame) -> DataFrame:
    """Return the latest message for each event, by broker time.

    Messages without an event id are keyed by topic position, so the input is decoded only once.
    """
    fallback_key = when(col("event_id").isNull(), struct(*MESSAGE_ORDER))
    keyed_df = valid_df.withColumn("_position", fallback_key)
    return deduplicate_by_key(keyed_df, (*EVENT_KEY, "_position"), MESSAGE_ORDER).drop(
        "_position"
    )


def get_current_events(archive: DataFrame, *event_types: str) -> DataFrame:
    """Return current events with parsed payloads, optionally filtered to ``event_types``.

    A correction can change an event's type, so deduplication runs before the type filter.
    """
    if not event_types:
        return payload.with_payload(latest_versions(archive))
    latest_df = latest_versions(payload.prune_payloads(archive, *event_types))
    return payload.with_payload(latest_df.filter(col("event_type").isin(*event_types)))


def get_current_headers(archive: DataFrame) -> DataFrame:
    """Return current events without the payload column, which is pruned from the scan."""
    order = ARCHIVE_ORDER[: ARCHIVE_ORDER.index(payload.TEXT)]
    return latest_versions(archive.drop(payload.TEXT, "is_deleted"), order)
