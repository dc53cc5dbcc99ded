"""Streaming per-minute metrics that deduplicate events and apply their corrections."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, floor, lit, log, struct

from shoptally.functions import events
from shoptally.functions.clock import MINUTE, floor_time
from shoptally.operators.messages import parse_valid_events
from shoptally.operators.states import merge_states, totals
from shoptally.operators.versions import MESSAGE_ORDER, get_latest_messages
from shoptally.schemas import (
    DOUBLE,
    EVENT_KEY,
    FULL_KEY,
    LONG,
    STRING,
    TIMESTAMP,
    struct_of,
)
from shoptally.sources.table import Batch, TableLayout, MonthlyTable
from shoptally.streaming.live import LiveView, time_spans
from shoptally.workspace import cached

_VERSION_COLUMNS = (*MESSAGE_ORDER, "event_type", "dimension_channel", "gmv", "refund")

_ADJUSTMENTS_LAYOUT = TableLayout(
    struct_of(
        time_window=TIMESTAMP,
        event_source=STRING,
        event_type=STRING,
        dimension_channel=STRING,
        magnitude=LONG,
        total_events_state=LONG,
        total_gmv_state=DOUBLE,
        refund_sum_state=DOUBLE,
        refunded_order_count_state=LONG,
    ),
    "time_window",
    FULL_KEY,
)


class DeduplicatedMetrics(LiveView):
    """Per-minute metrics over the latest version of each event, computed from a message stream.

    ``table`` stores the current version of each event. When a newer one arrives, the batch appends
    to ``adjustments`` a negative state retracting the old version and a positive one for the new.

    States are bucketed by the order of magnitude of their amounts. Otherwise a mistyped 1e18 would
    permanently lose that minute's cents to floating-point rounding, even after it is corrected.
    """

    layout = TableLayout(
        struct_of(
            event_id=STRING,
            event_time=TIMESTAMP,
            broker_time=TIMESTAMP,
            topic=STRING,
            partition_id=LONG,
            msg_offset=LONG,
            event_type=STRING,
            dimension_channel=STRING,
            gmv=DOUBLE,
            refund=DOUBLE,
        ),
        "event_time",
        ("event_time", "event_id"),
    )

    @cached_property
    def adjustments(self) -> MonthlyTable:
        return MonthlyTable(self.spark, f"{self.path}/adjustments", _ADJUSTMENTS_LAYOUT)

    def transform(self, stream: DataFrame) -> DataFrame:
        amount_columns = {
            "gmv": events.gmv(self.rules),
            "refund": events.refund(self.rules),
        }
        return (
            parse_valid_events(stream, self.rules)
            .withColumns(amount_columns)
            .select(*EVENT_KEY, *_VERSION_COLUMNS)
        )

    def write(self, df: DataFrame, batch: Batch) -> None:
        """Write adjustments first and event versions last, so a retry detects the same changes."""
        if self.table.changes.snapshot().holds(batch):
            return
        has_id = col("event_id").isNotNull()
        with cached(get_latest_messages(df)) as incoming_df:
            spans = time_spans(incoming_df, "event_time")
            existing_df = self.table.lookup(
                incoming_df.filter(has_id).select(*EVENT_KEY), spans
            )
            with cached(_get_version_changes(incoming_df, existing_df)) as changes_df:
                self.adjustments.append(_compute_adjustments(changes_df), batch)
                self.table.upsert(
                    changes_df.filter(has_id).select(*EVENT_KEY, "new.*"), batch
                )

    def read(self) -> DataFrame:
        return totals(_merge_adjustments(self.adjustments.read()), FULL_KEY)

    def gather(self) -> None:
        super().gather()
        self.adjustments.gather(merge_states)

    def compact(self) -> None:
        super().compact()
        self.adjustments.compact(_merge_adjustments)


def _get_version_changes(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the ``new`` version of each inserted or updated event, and its ``old`` one if any."""
    new_df = incoming_df.select(*EVENT_KEY, struct(*_VERSION_COLUMNS).alias("new"))
    old_df = existing_df.select(*EVENT_KEY, struct(*_VERSION_COLUMNS).alias("old"))
    has_id = col("event_id").isNotNull()
    is_newer = col("old").isNull() | (col("new") > col("old"))
    changes_df = (
        new_df.filter(has_id).join(old_df, list(EVENT_KEY), "left").filter(is_newer)
    )
    return changes_df.unionByName(new_df.filter(~has_id), allowMissingColumns=True)


def _compute_adjustments(changes_df: DataFrame) -> DataFrame:
    signed_version = explode(create_map(lit(1), "new", lit(-1), "old")).alias(
        "sign", "version"
    )
    versions_df = (
        changes_df.select("event_time", signed_version)
        .filter(col("version").isNotNull())
        .select("event_time", "sign", "version.*")
    )
    sign = col("sign").cast("long")
    states_df = versions_df.select(
        floor_time("event_time", MINUTE).alias("time_window"),
        col("topic").alias("event_source"),
        "event_type",
        "dimension_channel",
        floor(log(1000.0, F.abs(col("gmv") + col("refund")))).alias("magnitude"),
        sign.alias("total_events_state"),
        (sign * col("gmv")).alias("total_gmv_state"),
        (sign * col("refund")).alias("refund_sum_state"),
        (sign * events.is_refund().cast("long")).alias("refunded_order_count_state"),
    )
    return merge_states(states_df)


def _merge_adjustments(adjustments: DataFrame) -> DataFrame:
    """Merge adjustments, dropping states whose events have all been retracted."""
    return merge_states(adjustments).filter(col("total_events_state") > 0)
