"""KPIs from metric states: the channel view, unique users, and roll-ups."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, struct, unix_seconds, when

from shoptally.functions.clock import MINUTE, overlaps, period_start, utc_date
from shoptally.functions.numbers import ratio
from shoptally.operators.levels import aggregate_by_levels
from shoptally.operators.states import (
    ORDERS,
    archive_states,
    finalize_states,
    merge_states,
    totals,
    drop_id_columns,
    remove_missing_ids,
)
from shoptally.rules import Corrections
from shoptally.schemas import CHANNEL_KEY, FULL_KEY
from shoptally.sources.table import MonthlyTable

GRAINS = ("minute", "hour", "day", "month")
_DIMENSIONS = FULL_KEY[1:]
_DISTINCT_COUNTS = ("unique_orders_count", "unique_users_count")
_LOOKBACK_GROWTH_FACTOR = 16

# Spark allocates memory in proportion to a top-k limit, so cap larger limits at the row count.
_LARGE_LIMIT = 100_000


def channel_kpis(states: DataFrame, true_distinct: bool = False) -> DataFrame:
    """Compute totals, distinct counts and refund ratios per minute and channel, newest first.

    By default, a distinct count is the maximum over the channel's (topic, event type) groups,
    which is a lower bound. With ``true_distinct``, it is computed across all groups.
    """
    if true_distinct:
        channel_totals = totals(states, CHANNEL_KEY)
    else:
        channel_totals = rollup_to_channel(totals(states, FULL_KEY))
    return with_refund_ratios(channel_totals).orderBy(
        desc("time_window"), "dimension_channel"
    )


def rollup_to_channel(totals_df: DataFrame) -> DataFrame:
    """Roll up full-key totals by minute and channel: max for distinct counts, sum otherwise."""
    metrics = [name for name in totals_df.columns if name not in FULL_KEY]
    return totals_df.groupBy(*CHANNEL_KEY).agg(
        *[
            (F.max if name in _DISTINCT_COUNTS else F.sum)(name).alias(name)
            for name in metrics
        ]
    )


def with_refund_ratios(df: DataFrame) -> DataFrame:
    """Add the ratios of refund amount to GMV and of refund events to events of all types."""
    return df.withColumns(
        {
            "gmv_refund_rate_ratio": ratio("total_refund_sum", "total_gmv_sum"),
            "order_refund_rate_ratio": ratio(
                "total_refunded_order_count", "total_events_count"
            ),
        }
    )


def archive_channel_kpis(archive: DataFrame, corrections: Corrections) -> DataFrame:
    """Recompute the channel KPIs from the archive with the given corrections."""
    states = archive_states(
        archive, corrections.money, deduplicate=corrections.deduplicate
    )
    if corrections.skip_missing_ids:
        states = remove_missing_ids(states)
    return channel_kpis(states, corrections.true_distinct)


def merged_metrics(states: DataFrame) -> DataFrame:
    """Return metrics as if fully compacted; ``state_rows`` counts the stored rows per key."""
    merged = totals(states.select(lit(1).cast("long").alias("stored_rows_state"), "*"))
    return merged.withColumnRenamed("stored_rows_sum", "state_rows")


def unique_users_per_minute(states: DataFrame) -> DataFrame:
    """Count distinct users per minute, newest first. Only bounded-size sketches are shuffled."""
    minute_totals = finalize_states(
        merge_states(drop_id_columns(states, ORDERS), ["time_window"])
    )
    return _sort_by_minute_desc(minute_totals)


def latest_unique_users(states: DataFrame, limit: int = 10) -> DataFrame:
    """Count distinct users for each of the latest ``limit`` minutes that have data.

    The lookback from the latest timestamp grows exponentially. Each step filters on a literal
    bound so that predicate pushdown can skip older data.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    epoch_seconds = unix_seconds("time_window")
    min_ts, max_ts = states.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    recent = states
    lookback = limit * MINUTE * _LOOKBACK_GROWTH_FACTOR
    while max_ts is not None and max_ts - lookback > min_ts:
        lookback_df = states.filter(
            overlaps([(max_ts - lookback, max_ts)], "time_window")
        )
        if _count_distinct_minutes(lookback_df) >= limit:
            recent = lookback_df
            break
        lookback *= _LOOKBACK_GROWTH_FACTOR
    if limit > _LARGE_LIMIT:
        limit = min(limit, _count_distinct_minutes(recent))
    return _sort_by_minute_desc(
        totals(drop_id_columns(recent, ORDERS), ["time_window"])
    ).limit(limit)


def latest_stored_unique_users(metrics: MonthlyTable, limit: int = 10) -> DataFrame:
    """Run ``latest_unique_users`` on a stored table, listing only the latest month partitions."""
    snapshot = metrics.snapshot()
    months = []
    minute_count = 0
    for month in sorted({part.month for part in snapshot.parts}, reverse=True):
        if minute_count < limit:
            minute_count += _count_distinct_minutes(
                metrics.read(snapshot.in_months([month]))
            )
            months.append(month)
    return latest_unique_users(metrics.read(snapshot.in_months(months)), limit)


def _count_distinct_minutes(states: DataFrame) -> int:
    return states.select("time_window").distinct().count()


def _sort_by_minute_desc(df: DataFrame) -> DataFrame:
    user_counts = df.select(
        col("time_window").alias("minute_window"), "unique_users_count"
    )
    return user_counts.orderBy(desc("minute_window"))


def rollup(
    states: DataFrame,
    grains: Sequence[str] = ("hour", "day", "month"),
    dimensions: Sequence[str] = ("dimension_channel",),
) -> DataFrame:
    """Roll up KPIs by ``dimensions`` at each time grain, with true distinct counts."""
    finest_grain = min(grains, key=GRAINS.index)
    period_df = states.withColumn(
        "time_window", period_start("time_window", finest_grain)
    )
    levels = [
        {
            "grain": lit(grain),
            "period_start": period_start("time_window", grain),
            **{name: col(name) for name in dimensions},
        }
        for grain in dict.fromkeys(grains)
    ]
    return with_refund_ratios(
        aggregate_by_levels(period_df, ["time_window", *dimensions], levels)
    )


def daily_subtotals(states: DataFrame) -> DataFrame:
    """Compute a daily cube of totals over topic, event type and channel.

    Rolled-up dimensions show '*'. ``rolled_up`` is a grouping ID bitmask (topic = 4,
    event type = 2, channel = 1) that distinguishes this placeholder from a literal '*' value.
    """
    daily_states = drop_id_columns(states, ORDERS).withColumn(
        "event_date", utc_date("time_window")
    )
    grouping_sets = product(*[(col(name), lit("*")) for name in _DIMENSIONS])
    levels = [
        {
            "event_date": col("event_date"),
            "rolled_up": lit(grouping_id),
            **dict(zip(_DIMENSIONS, dimension_exprs)),
        }
        for grouping_id, dimension_exprs in enumerate(grouping_sets)
    ]
    return aggregate_by_levels(daily_states, ["event_date", *_DIMENSIONS], levels)


def distinct_shortfall(states: DataFrame) -> DataFrame:
    """Find the minutes and channels where ``channel_kpis`` undercounts distinct users or orders."""
    subgroup_key = when(col("is_viewed"), struct("event_source", "event_type"))
    exploded_df = states.withColumn("is_viewed", explode(lit([True, False])))
    totals_df = totals(
        exploded_df.withColumn("own_type", subgroup_key), [*CHANNEL_KEY, "own_type"]
    )
    conditions = {"view": col("own_type").isNotNull(), "true": col("own_type").isNull()}
    count_exprs = [
        F.max(when(condition, col(f"unique_{entity}_count"))).alias(
            f"{method}_{entity}"
        )
        for entity in ("users", "orders")
        for method, condition in conditions.items()
    ]
    channel_counts = totals_df.groupBy(*CHANNEL_KEY).agg(*count_exprs)
    return channel_counts.filter("true_users > view_users OR true_orders > view_orders")
