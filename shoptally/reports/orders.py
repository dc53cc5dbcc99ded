"""Order, payment and refund reports built from the archive's current events.

Orders are combined with their payments and refunds in a single aggregation by order id. Avoiding
a join prevents fan-out from multiple refunds and lets hot keys be pre-aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from shoptally.functions import events, payload
from shoptally.functions.clock import HOUR, floor_time, seconds_between, utc_date
from shoptally.functions.numbers import HALF_CENT, ratio
from shoptally.operators.running import percentile_agg, with_ranks
from shoptally.operators.versions import get_current_events
from shoptally.rules import ORDER, PAYMENT, REFUND

_PAYMENT_STATUSES = ("success", "failed", "pending")


def order_facts(events_df: DataFrame) -> DataFrame:
    """Return one row per known order id with its first order event and payment and refund metrics.

    Ties between order events in the same second are broken by highest value, then lowest channel.
    """
    known_order_events = events_df.filter(events.is_known_id("order_id")).select(
        "order_id",
        "event_time",
        "event_type",
        "dimension_channel",
        events.value().alias("value"),
        events.is_settling_payment().alias("settles"),
    )
    sort_key = struct("event_time", -col("value"), "dimension_channel", "value")
    first_order = F.min(when(events.is_order(), sort_key))
    return known_order_events.groupBy("order_id").agg(
        first_order["event_time"].alias("ordered_at"),
        first_order["dimension_channel"].alias("dimension_channel"),
        first_order["value"].alias("order_value"),
        count_if(events.is_payment()).alias("payment_attempts"),
        F.min(when(col("settles"), col("event_time"))).alias("paid_at"),
        count_if(events.is_refund()).alias("refund_events"),
        F.sum(when(events.is_refund(), col("value")).otherwise(0.0)).alias(
            "refunded_value"
        ),
    )


def settlement(archive: DataFrame) -> DataFrame:
    """Classify each order as unpaid, paid, refunded or inconsistent."""
    excess_refund = col("refunded_value") - col("order_value")
    status = (
        when(col("ordered_at").isNull(), "no_order")
        .when(col("paid_at").isNull(), "unpaid")
        .when(col("refund_events") == 0, "paid")
        .when(excess_refund > HALF_CENT, "over_refunded")
        .when(excess_refund < -HALF_CENT, "partly_refunded")
        .otherwise("refunded")
    )
    facts = order_facts(get_current_events(archive, ORDER, PAYMENT, REFUND))
    return facts.withColumn("settlement", status).drop(
        "dimension_channel", "refund_events"
    )


def refunds_by_order_hour(archive: DataFrame) -> DataFrame:
    """Compute refund rates, attributing each refund to the hour and channel of its order."""
    facts = order_facts(get_current_events(archive, ORDER, REFUND))
    hourly_totals = (
        facts.filter(col("ordered_at").isNotNull())
        .groupBy(
            floor_time("ordered_at", HOUR).alias("order_hour"), "dimension_channel"
        )
        .agg(
            count("*").alias("order_count"),
            F.sum("order_value").alias("order_value"),
            count_if(col("refund_events") > 0).alias("refunded_orders"),
            F.sum("refunded_value").alias("refunded_value"),
        )
    )
    return hourly_totals.withColumns(
        {
            "refunded_order_share": ratio("refunded_orders", "order_count"),
            "refunded_value_share": ratio("refunded_value", "order_value"),
        }
    )


def checkout_funnel(archive: DataFrame) -> DataFrame:
    """Count placed, attempted, paid and unrefunded paid orders per order date and channel.

    Orders paid before their order timestamp are excluded from time to pay and counted separately.
    """
    facts = order_facts(get_current_events(archive, ORDER, PAYMENT, REFUND))
    is_paid = col("paid_at").isNotNull()
    seconds_to_pay = seconds_between("ordered_at", "paid_at")
    daily_funnel = (
        facts.filter(col("ordered_at").isNotNull())
        .groupBy(utc_date("ordered_at").alias("order_date"), "dimension_channel")
        .agg(
            count("*").alias("placed_orders"),
            count_if(col("payment_attempts") > 0).alias("attempted_orders"),
            count_if(is_paid).alias("paid_orders"),
            count_if(is_paid & (col("refund_events") == 0)).alias("kept_orders"),
            F.sum(when(is_paid, 0.0).otherwise(col("order_value"))).alias(
                "unpaid_value"
            ),
            avg(when(seconds_to_pay >= 0, seconds_to_pay)).alias("mean_seconds_to_pay"),
            count_if(seconds_to_pay < 0).alias("paid_before_ordered"),
        )
    )
    return daily_funnel.withColumn("paid_share", ratio("paid_orders", "placed_orders"))


def payment_outcomes(archive: DataFrame) -> DataFrame:
    """Return payment counts by status, with mean and exact p95 duration, per hour and channel."""
    keys = ["event_hour", "dimension_channel"]
    status = col("status")
    counts = {
        "payment_count": count("*"),
        **{f"{name}_count": count_if(status == name) for name in _PAYMENT_STATUSES},
        "other_count": count_if(status.isNull() | ~status.isin(*_PAYMENT_STATUSES)),
    }
    histogram = (
        get_current_events(archive, PAYMENT)
        .select(
            floor_time("event_time", HOUR).alias("event_hour"),
            "dimension_channel",
            payload.get_string("data.status").alias("status"),
            payload.number("data.duration_ms").alias("duration"),
        )
        .groupBy(*keys, "duration")
        .agg(
            count("duration").alias("timed"),
            *[c.alias(name) for name, c in counts.items()],
        )
    )
    failed = F.sum("failed_count")
    completed = F.sum("failed_count") + F.sum("success_count")
    total_duration = F.sum(col("duration") * col("timed"))
    return (
        with_ranks(histogram, keys, "duration", "timed")
        .groupBy(keys)
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            try_divide(failed, completed).alias("failure_rate"),
            try_divide(total_duration, F.sum("timed")).alias("mean_duration_ms"),
            percentile_agg("duration", 95).alias("p95_duration_ms"),
        )
    )


def order_value_quantiles(archive: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of order payload amounts per day and channel."""
    percentiles = (50, 90, 99)
    order_values = get_current_events(archive, ORDER).select(
        utc_date("event_time").alias("event_date"),
        "dimension_channel",
        events.payload_amount().alias("value"),
    )
    quantiles = percentile_approx(
        "value", [p / 100 for p in percentiles], int(1 / rank_error)
    )
    daily_stats = order_values.groupBy("event_date", "dimension_channel").agg(
        count("value").alias("order_events"),
        F.min("value").alias("min_value"),
        *[quantiles[index].alias(f"p{p}_value") for index, p in enumerate(percentiles)],
        F.max("value").alias("max_value"),
    )
    return daily_stats.filter(col("order_events") > 0)
