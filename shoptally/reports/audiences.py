"""Approximate audience counts over long periods, using bounded-size theta sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    least,
    lit,
    pmod,
    sequence,
    theta_difference,
    theta_intersection,
    when,
)

from shoptally.functions import sketches
from shoptally.functions.clock import (
    HOUR,
    floor_time,
    month_key,
    period_start,
    utc_date,
)
from shoptally.operators.levels import aggregate_by_levels
from shoptally.operators.states import ORDERS, merge_states, drop_id_columns
from shoptally.rules import MISSING_IDS
from shoptally.schemas import BINARY, CHANNEL_KEY, LONG, STRING, TIMESTAMP, struct_of
from shoptally.sources.table import TableLayout
from shoptally.workspace import materialize

# Sketches are exact up to 32,768 IDs, have 0.6% standard error beyond, and use at most 256 KiB.
SUMMARY_LG = 15

_SALTS_PER_MONTH = 16

SUMMARY_LAYOUT = TableLayout(
    struct_of(
        time_window=TIMESTAMP,
        dimension_channel=STRING,
        total_events_state=LONG,
        unique_users_sketch=BINARY,
        unique_orders_sketch=BINARY,
    ),
    "time_window",
    CHANNEL_KEY,
)


def hourly_summaries(states: DataFrame, lg: int = SUMMARY_LG) -> DataFrame:
    """Build one mergeable state per hour and channel; more can be appended for the same hour."""
    hourly_states = states.withColumn("time_window", floor_time("time_window", HOUR))
    return merge_states(hourly_states, CHANNEL_KEY, lg).select(
        SUMMARY_LAYOUT.schema.names
    )


def distinct_rollup(
    summaries: DataFrame, grains: Sequence[str] = ("day", "month")
) -> DataFrame:
    """Roll up event counts and approximate distinct users and orders by period and channel."""
    levels = [
        {
            "grain": lit(grain),
            "period_start": period_start("time_window", grain),
            "dimension_channel": col("dimension_channel"),
        }
        for grain in dict.fromkeys(grains)
    ]
    return aggregate_by_levels(summaries, CHANNEL_KEY, levels).select(
        *levels[0],
        "total_events_count",
        col("unique_users_count").alias("unique_users_estimate"),
        col("unique_orders_count").alias("unique_orders_estimate"),
    )


def _build_user_sketches(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``event_count`` and a ``users`` sketch of known user IDs per key.

    Missing-ID placeholders are removed with a sketch set difference, which also works on states
    that no longer store their raw IDs.
    """
    placeholders = states.sparkSession.range(1).select(explode(lit(list(MISSING_IDS))))
    placeholder_sketch = placeholders.agg(sketches.sketch_agg("col")).scalar()
    return merge_states(drop_id_columns(states, ORDERS), keys).select(
        *keys,
        col("total_events_state").alias("event_count"),
        theta_difference("unique_users_sketch", placeholder_sketch).alias("users"),
    )


def trailing_active_users(
    states: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate active users over the trailing ``spans`` calendar days for each day with data."""
    daily = _build_user_sketches(
        states.withColumn("day", utc_date("time_window")), ["day"]
    )
    age = col("age")
    exploded_df = daily.withColumn(
        "age", explode(sequence(lit(0), lit(max(spans) - 1)))
    )

    def estimate_active_users(span: int) -> Column:
        return sketches.estimate_distinct(
            sketches.union_agg(when(age < span, col("users")))
        )

    trailing_df = exploded_df.groupBy(date_add("day", age).alias("event_date")).agg(
        F.sum(when(age == 0, col("event_count"))).alias("event_count"),
        *[estimate_active_users(span).alias(f"users_{span}d") for span in spans],
    )
    return trailing_df.filter(col("event_count").isNotNull())


def channel_overlap(states: DataFrame) -> DataFrame:
    """Estimate monthly user union and intersection sizes for each pair of channels with users.

    Each channel is pre-aggregated to one sketch per month, avoiding a user-level join, so the
    self-join yields exactly the report's rows. The join key is salted to handle skew, since one
    month may hold most pairs.
    """
    monthly_states = states.withColumn("event_month", month_key("time_window"))
    audiences = materialize(
        _build_user_sketches(monthly_states, ["event_month", "dimension_channel"])
        .select(
            "event_month",
            "dimension_channel",
            "users",
            sketches.estimate_distinct("users").alias("n"),
        )
        .filter(col("n") > 0)
    )
    left_df = audiences.toDF(
        "event_month", "channel_a", "sketch_a", "users_a"
    ).withColumn("share", pmod(F.hash("channel_a"), lit(_SALTS_PER_MONTH)))
    right_df = audiences.toDF(
        "event_month", "channel_b", "sketch_b", "users_b"
    ).withColumn("share", explode(sequence(lit(0), lit(_SALTS_PER_MONTH - 1))))
    intersection_size = sketches.estimate_distinct(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        left_df.join(right_df, ["event_month", "share"])
        .filter(col("channel_a") < col("channel_b"))
        .select(
            "event_month",
            "channel_a",
            "channel_b",
            "users_a",
            "users_b",
            sketches.estimate_distinct(sketches.union("sketch_a", "sketch_b")).alias(
                "users_either"
            ),
            least(intersection_size, "users_a", "users_b").alias("users_both"),
        )
    )
