"""Streaming KPI tables.

Each is a streaming aggregation in update mode: rows are partially aggregated before the shuffle,
the state store keeps one bounded-size row per key, and only keys updated by a batch are written.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shoptally.functions import events, sketches
from shoptally.functions.clock import HOUR, floor_time
from shoptally.functions.numbers import ratio
from shoptally.operators.states import finalize_states, merge_states
from shoptally.reports.kpis import rollup_to_channel, with_refund_ratios
from shoptally.schemas import (
    CHANNEL_KEY,
    DOUBLE,
    FULL_KEY,
    LONG,
    STRING,
    TIMESTAMP,
    struct_of,
)
from shoptally.sources.table import Batch, TableLayout
from shoptally.streaming.live import KeyedTable, LiveView, time_spans
from shoptally.workspace import cached

_TOTAL_COLUMN_TYPES = {
    "total_events_count": LONG,
    "total_gmv_sum": DOUBLE,
    "total_refund_sum": DOUBLE,
    "total_refunded_order_count": LONG,
    "unique_orders_count": LONG,
    "unique_users_count": LONG,
}


class ChannelKpiTable(LiveView):
    """Materialized channel KPI view, computed from a stream of metric states.

    Each row depends on all topics and event types for its minute and channel, even unchanged ones.
    Their totals are therefore kept in a second table, which stores finalized values and stays small.
    """

    layout = TableLayout(
        struct_of(
            time_window=TIMESTAMP,
            dimension_channel=STRING,
            **_TOTAL_COLUMN_TYPES,
            gmv_refund_rate_ratio=DOUBLE,
            order_refund_rate_ratio=DOUBLE,
        ),
        "time_window",
        CHANNEL_KEY,
    )
    _per_type_layout = TableLayout(
        struct_of(
            time_window=TIMESTAMP,
            event_source=STRING,
            event_type=STRING,
            dimension_channel=STRING,
            **_TOTAL_COLUMN_TYPES,
        ),
        "time_window",
        FULL_KEY,
    )

    @cached_property
    def _per_type(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/per_type", self._per_type_layout)

    def transform(self, stream: DataFrame) -> DataFrame:
        return finalize_states(merge_states(stream, FULL_KEY))

    def write(self, df: DataFrame, batch: Batch) -> None:
        with cached(df) as updates_df:
            self._per_type.upsert(updates_df, batch)
            spans = time_spans(updates_df, "time_window")
            affected_df = self._per_type.lookup(updates_df.select(*CHANNEL_KEY), spans)
            self.table.upsert(with_refund_ratios(rollup_to_channel(affected_df)), batch)

    def gather(self) -> None:
        super().gather()
        self._per_type.gather()

    def compact(self) -> None:
        super().compact()
        self._per_type.compact()


@dataclass
class SlidingWindowKpis(LiveView):
    """Per-channel totals over windows that slide by one minute, computed from archive rows."""

    layout = TableLayout(
        struct_of(
            window_start=TIMESTAMP,
            window_end=TIMESTAMP,
            dimension_channel=STRING,
            event_count=LONG,
            gmv=DOUBLE,
            refunds=DOUBLE,
            unique_users_count=LONG,
        ),
        "window_start",
        ("window_start", "dimension_channel"),
    )

    window_minutes: int = 5

    def transform(self, stream: DataFrame) -> DataFrame:
        window = F.window("event_time", f"{self.window_minutes} minutes", "1 minute")
        amounts_df = events.with_money(stream, self.rules)
        windowed_df = amounts_df.groupBy(window, "dimension_channel").agg(
            count("*").alias("event_count"),
            F.sum("gmv").alias("gmv"),
            F.sum("refunds").alias("refunds"),
            sketches.estimate_distinct(sketches.sketch_agg("user_id")).alias(
                "unique_users_count"
            ),
        )
        window_bounds = {
            "window_start": col("window.start"),
            "window_end": col("window.end"),
        }
        return windowed_df.withColumns(window_bounds).drop("window")


@dataclass
class RefundAlerts(LiveView):
    """Hourly alerts for channels whose refunds exceed a share of GMV, computed from metric states.

    An alert is retracted when late-arriving orders bring the ratio back within the threshold.
    """

    layout = TableLayout(
        struct_of(
            hour_start=TIMESTAMP,
            dimension_channel=STRING,
            refund_events=LONG,
            refunds=DOUBLE,
            gmv=DOUBLE,
            refund_ratio=DOUBLE,
        ),
        "hour_start",
        ("hour_start", "dimension_channel"),
    )

    max_share: float = 0.25
    min_refund_events: int = 2

    def transform(self, stream: DataFrame) -> DataFrame:
        hour_start = floor_time("time_window", HOUR).alias("hour_start")
        hourly_df = stream.groupBy(hour_start, "dimension_channel").agg(
            F.sum("refunded_order_count_state").alias("refund_events"),
            F.round(F.sum("refund_sum_state"), 2).alias("refunds"),
            F.round(F.sum("total_gmv_state"), 2).alias("gmv"),
        )
        meets_min_events = col("refund_events") >= self.min_refund_events
        exceeds_max_share = col("refunds") > col("gmv") * self.max_share
        return hourly_df.withColumns(
            {
                "refund_ratio": ratio("refunds", "gmv"),
                "is_removed": ~(meets_min_events & exceeds_max_share),
            }
        )
