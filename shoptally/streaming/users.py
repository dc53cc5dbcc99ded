"""Per-user live views built from a stream of archive rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
)

from shoptally.functions import events
from shoptally.functions.clock import floor_time, seconds_between
from shoptally.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct_of
from shoptally.sources.table import Batch, TableLayout
from shoptally.streaming.live import LiveView, time_spans
from shoptally.workspace import cached

_SESSION_COUNTS = ("event_count", "order_events", "payment_events", "refund_events")


class UserTotals(LiveView):
    """Per-user event counts, GMV, refunds, first and last event times, and latest channel."""

    layout = TableLayout(
        struct_of(
            user_id=STRING,
            event_count=LONG,
            order_events=LONG,
            gmv=DOUBLE,
            refunds=DOUBLE,
            first_event_time=TIMESTAMP,
            last_event_time=TIMESTAMP,
            last_channel=STRING,
        ),
        "first_event_time",
        ("user_id",),
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest_event = F.max(struct("event_time", "ingest_time", "dimension_channel"))
        return (
            events.with_money(
                stream_df.filter(events.is_known_id("user_id")), self.rules
            )
            .groupBy("user_id")
            .agg(
                count("*").alias("event_count"),
                count_if(events.is_order()).alias("order_events"),
                F.sum("gmv").alias("gmv"),
                F.sum("refunds").alias("refunds"),
                F.min("event_time").alias("first_event_time"),
                latest_event["event_time"].alias("last_event_time"),
                latest_event["dimension_channel"].alias("last_channel"),
            )
        )


@dataclass
class UserSessions(LiveView):
    """Sessionizes each user's events with an inactivity gap of ``gap_seconds``.

    Spark's session windows either drop late rows or re-emit every session in each batch. Instead,
    each batch is aggregated into partial sessions, which are merged with the same users' stored
    sessions. A partial session covers one time bucket of ``gap_seconds``, so it never spans two
    sessions, and even a hot key has at most one per bucket. Sessions are partitioned by end time,
    so a batch never reads a month before its oldest event, however long ago a session began.
    """

    layout = TableLayout(
        struct_of(
            user_id=STRING,
            session_start=TIMESTAMP,
            session_end=TIMESTAMP,
            **dict.fromkeys(_SESSION_COUNTS, LONG),
        ),
        "session_end",
        ("session_end", "user_id"),
    )

    gap_seconds: int = 1800

    def transform(self, stream_df: DataFrame) -> DataFrame:
        user_events_df = stream_df.filter(events.is_known_id("user_id"))
        return user_events_df.select("user_id", "event_time", "event_type")

    def write(self, df: DataFrame, batch_id: Batch) -> None:
        if self.table.changes.snapshot().holds(batch_id):
            return
        with cached(self._pieces(df)) as partial_df:
            # A partial session is shorter than the gap, so it can only merge with sessions less
            # than two gaps from its start.
            spans = time_spans(
                partial_df, "session_start", margin_seconds=2 * self.gap_seconds
            )
            stored_df = self.table.lookup(
                partial_df.select("user_id"), spans, start="session_start"
            )
            self.table.upsert(self._changes(partial_df, stored_df), batch_id)

    def _pieces(self, df: DataFrame) -> DataFrame:
        bucket = floor_time("event_time", self.gap_seconds).alias("slot")
        partial_df = df.groupBy("user_id", bucket).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("event_count"),
            count_if(events.is_order()).alias("order_events"),
            count_if(events.is_payment()).alias("payment_events"),
            count_if(events.is_refund()).alias("refund_events"),
        )
        return partial_df.drop("slot")

    def _changes(self, partial_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus tombstones for the stored ones they supersede."""
        combined_df = partial_df.withColumn("is_new", lit(True)).unionByName(
            stored_df.withColumn("is_new", lit(False))
        )
        user_window = Window.partitionBy("user_id").orderBy("session_start", "is_new")
        prev_max_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_seconds = seconds_between(prev_max_end, "session_start")
        sessionized_df = combined_df.withColumn(
            "is_first", coalesce(idle_seconds > self.gap_seconds, lit(True))
        ).withColumn("session", count_if("is_first").over(user_window))

        session_window = Window.partitionBy("user_id", "session")
        is_last = (
            row_number().over(session_window.orderBy(desc("session_end"), "is_new"))
            == 1
        )
        merged_df = sessionized_df.withColumns(
            {
                "session_start": F.min("session_start").over(session_window),
                **{name: F.sum(name).over(session_window) for name in _SESSION_COUNTS},
                "has_changed": F.max("is_new").over(session_window),
                "is_removed": ~is_last,
            }
        )
        return merged_df.filter(
            col("has_changed") & ~(col("is_removed") & col("is_new"))
        )
