"""Repair and reprocess quarantined messages without re-reading the source topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, btrim, col, lit, struct, to_json, when

from shoptally.functions import payload
from shoptally.functions.clock import SECOND, floor_time, utc_now
from shoptally.operators.messages import (
    LOSSLESS_JSON_OPTIONS,
    to_archive_rows,
    decode,
    parse_valid_events,
)
from shoptally.rules import MoneyRules
from shoptally.schemas import MESSAGES
from shoptally.sources.store import INGEST_WRITER, Store
from shoptally.sources.table import Batch, Snapshot
from shoptally.workspace import cached

_WRITER = f"{INGEST_WRITER}-recovery"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_ID_FIELDS = ("event_id", "order_id", "user_id")


def recover_quarantine(store: Store) -> Snapshot:
    """Move messages that are valid after ``repair_messages`` to the archive and metrics tables.

    The batch ID is the quarantine version being processed. An interrupted run resumes from that
    same version, so each message is appended or removed exactly once per table. Returns a snapshot
    of the new archive parts. Run only one recovery at a time; the processor may keep running.
    """
    store.create()
    last_batch = Batch(_WRITER, store.archive.snapshot().last_batches.get(_WRITER, -1))
    source_snapshot = store.quarantine.snapshot()
    if not source_snapshot.holds(last_batch):
        source_snapshot = store.quarantine.snapshot_at(last_batch.number)
    batch = Batch(_WRITER, source_snapshot.version)

    quarantined_df = store.quarantine.read(source_snapshot).select(
        *MESSAGES.names, struct("*").alias("original")
    )
    with cached(
        parse_valid_events(repair_messages(quarantined_df, store.rules), store.rules)
    ) as events:
        if events.isEmpty():
            return store.archive.snapshot().in_months([])
        appended_snapshot = store.archive.append(
            to_archive_rows(events, lit(utc_now())), batch
        )
        store.metrics.append(store.states_of(events), batch)
        latest_snapshot = store.quarantine.snapshot()
        remaining_df = store.quarantine.read(latest_snapshot).exceptAll(
            events.select("original.*")
        )
        store.quarantine.replace(latest_snapshot, remaining_df, batch=batch)
    return appended_snapshot


def repair_messages(messages: DataFrame, rules: MoneyRules) -> DataFrame:
    """Fill missing or invalid event times from broker time and cast quoted amounts to numbers."""
    broker_time_json = to_json(
        array(floor_time("broker_time", SECOND)), LOSSLESS_JSON_OPTIONS
    )
    amount = payload.get_string("amount")
    updates = {
        "event_time": when(
            col("event_time").isNull(), btrim(broker_time_json, lit('["]'))
        ),
        "amount": when(amount.rlike(_DECIMAL_PATTERN), amount.try_cast("double")),
        # IDs this large would lose precision if re-serialized as numbers.
        **{
            name: when(F.abs(payload.number(name)) >= 1e38, col(name))
            for name in _ID_FIELDS
        },
    }
    repaired_payload = payload.to_json_with_updates(updates).cast("binary")
    return (
        decode(messages, rules)
        .withColumn("msg_value", repaired_payload)
        .select(messages.columns)
    )
