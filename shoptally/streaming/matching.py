"""Streaming order-to-payment matching."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    explode,
    floor,
    timestamp_seconds,
    unix_seconds,
    when,
)

from shoptally.functions import events
from shoptally.operators.messages import parse_valid_events
from shoptally.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, struct_of
from shoptally.sources.table import TableLayout
from shoptally.streaming.live import LiveView


@dataclass
class OrderPaymentMatches(LiveView):
    """Matches each order in a message stream to its first payment within the deadline.

    A stream-stream join would pair every order with every payment of the same id, and could report
    unpaid orders only by dropping late payments. Instead, event time is split into buckets of
    ``deadline_seconds``. The state for an order id and bucket holds the distinct epoch seconds of
    orders in that bucket and of payments in that bucket or the next. This bounds it to
    ``3 * deadline_seconds`` entries, regardless of how many messages share the id.
    """

    layout = TableLayout(
        struct_of(
            order_id=STRING,
            ordered_at=TIMESTAMP,
            paid_at=TIMESTAMP,
            seconds_to_pay=LONG,
            is_paid=BOOLEAN,
        ),
        "ordered_at",
        ("ordered_at", "order_id"),
    )

    deadline_seconds: int = 1800

    def transform(self, stream_df: DataFrame) -> DataFrame:
        deadline = self.deadline_seconds
        is_order = events.is_order()
        epoch_seconds = unix_seconds("event_time")
        bucket = floor(epoch_seconds / deadline)
        buckets = when(is_order, array(bucket)).when(
            events.is_settling_payment(), array(bucket - 1, bucket)
        )
        event_times_df = (
            parse_valid_events(stream_df, self.rules)
            .filter(events.is_known_id("order_id"))
            .withColumn("slot", explode(buckets))
            .groupBy("order_id", "slot")
            .agg(
                collect_set(when(is_order, epoch_seconds)).alias("orders"),
                collect_set(when(~is_order, epoch_seconds)).alias("payments"),
            )
        )
        ordered_at = col("ordered")
        paid_at = col("paid")
        on_time_payments = F.filter(
            "payments", lambda ts: ts.between(ordered_at, ordered_at + deadline)
        )
        return (
            event_times_df.select(
                "order_id", "payments", explode("orders").alias("ordered")
            )
            .withColumn("paid", array_min(on_time_payments))
            .select(
                "order_id",
                timestamp_seconds(ordered_at).alias("ordered_at"),
                timestamp_seconds(paid_at).alias("paid_at"),
                (paid_at - ordered_at).alias("seconds_to_pay"),
                paid_at.isNotNull().alias("is_paid"),
            )
        )
