"""Per-channel time series built from metric states.

States are aggregated per minute or hour before any window function runs, so window partition
size depends on the time range rather than on traffic volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    median,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from shoptally.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    utc_date,
)
from shoptally.functions.numbers import HALF_CENT
from shoptally.operators.running import with_running_total
from shoptally.operators.states import require_id_lists
from shoptally.schemas import CHANNEL_KEY
from shoptally.session import get_shuffle_partitions
from shoptally.workspace import materialize

_HOURS_PER_DAY = DAY // HOUR
_HOURS_PER_BLOCK = 30 * _HOURS_PER_DAY


def hourly_totals(states: DataFrame) -> DataFrame:
    """Return ``event_count`` and ``gmv`` for each channel and hour that has states."""
    hour = floor_time("time_window", HOUR).alias("hour_start")
    return states.groupBy("dimension_channel", hour).agg(
        F.sum("total_events_state").alias("event_count"),
        F.sum("total_gmv_state").alias("gmv"),
    )


def _minute_counts(states: DataFrame) -> DataFrame:
    return states.groupBy(*CHANNEL_KEY).agg(
        F.sum("total_events_state").alias("event_count")
    )


def dense_hourly_series(states: DataFrame) -> DataFrame:
    """Build a gap-filled hourly series per channel with rolling 24h totals and day-over-day GMV.

    A single outlier date can extend the series over centuries, so it is partitioned into blocks
    that are processed independently, each with a one-day lookback.
    """
    first, last = (
        floor(unix_seconds(agg("time_window")) / HOUR) for agg in (F.min, F.max)
    )
    hour_range = states.agg(struct(first.alias("first"), last.alias("last"))).scalar()
    block_starts = sequence("span.first", "span.last", lit(_HOURS_PER_BLOCK))
    block_hours = sequence(
        greatest(col("block") - _HOURS_PER_DAY, "span.first"),
        least(col("block") + (_HOURS_PER_BLOCK - 1), "span.last"),
    )
    time_spine = (
        states.select("dimension_channel")
        .distinct()
        .withColumn("span", hour_range)
        .withColumn("block", explode(block_starts))
        .repartition(
            get_shuffle_partitions(states.sparkSession), "dimension_channel", "block"
        )
        .select("dimension_channel", "block", explode(block_hours).alias("hour"))
        .withColumn("hour_start", timestamp_seconds(col("hour") * HOUR))
    )
    series = time_spine.join(
        hourly_totals(states), ["dimension_channel", "hour_start"], "left"
    )
    block_window = Window.partitionBy("dimension_channel", "block").orderBy("hour")
    rolling_window = block_window.rowsBetween(1 - _HOURS_PER_DAY, 0)
    window_exprs = {
        "events_24h": F.sum("event_count").over(rolling_window),
        "gmv_24h": F.sum("gmv").over(rolling_window),
        "gmv_day_before": lag("gmv", _HOURS_PER_DAY).over(block_window),
    }
    prev_day_gmv = col("gmv_day_before")
    return (
        series.withColumns(
            {name: coalesce(name, lit(0)) for name in ("event_count", "gmv")}
        )
        .withColumns(window_exprs)
        .withColumn(
            "gmv_day_ratio", when(prev_day_gmv > HALF_CENT, col("gmv") / prev_day_gmv)
        )
        .filter(col("hour") >= col("block"))
        .drop("block", "hour")
    )


def day_to_date(states: DataFrame, visits: DataFrame | None = None) -> DataFrame:
    """Compute running totals since midnight UTC for each active minute and channel.

    Each user is counted in the minute they first appear, which turns the running distinct count
    into a running sum. This requires user ids, either from the states' id lists or from
    ``visits``, which holds ``user_id`` rows per minute and channel.
    """
    if visits is None:
        require_id_lists(states)
        visits = states.withColumn("user_id", explode("unique_users_state"))
    event_date = utc_date("time_window")
    first_visits = (
        visits.select(*CHANNEL_KEY, "user_id")
        .filter(col("user_id").isNotNull())
        .groupBy(event_date, "dimension_channel", "user_id")
        .agg(F.min("time_window").alias("time_window"))
        .select(*CHANNEL_KEY, lit(True).alias("is_new_user"))
    )
    sums = {
        "events_to_date": "total_events_state",
        "gmv_to_date": "total_gmv_state",
        "refunds_to_date": "refund_sum_state",
    }
    minute_totals = (
        states.select(*CHANNEL_KEY, *sums.values())
        .unionByName(first_visits, allowMissingColumns=True)
        .groupBy(*CHANNEL_KEY)
        .agg(
            *[F.sum(c).alias(c) for c in sums.values()],
            count("is_new_user").alias("new_users"),
        )
    )
    day_window = Window.partitionBy(event_date, "dimension_channel").orderBy(
        "time_window"
    )
    running_sums = {**sums, "users_to_date": "new_users"}
    return minute_totals.select(
        *CHANNEL_KEY,
        *[
            F.sum(source).over(day_window).alias(name)
            for name, source in running_sums.items()
        ],
        "new_users",
    )


def traffic_spikes(states: DataFrame, min_score: float = 5) -> DataFrame:
    """Find minutes over ``min_score`` median absolute deviations above the channel's daily median.

    Unlike the mean and standard deviation, medians are robust to the spikes being detected.
    """
    day_window = Window.partitionBy("event_date", "dimension_channel")
    deviation = col("event_count") - col("median_count")
    return (
        _minute_counts(states)
        .withColumn("event_date", utc_date("time_window"))
        .withColumn("median_count", median("event_count").over(day_window))
        .withColumn("median_deviation", median(F.abs(deviation)).over(day_window))
        .withColumn("spike_score", deviation / greatest("median_deviation", lit(1.0)))
        .filter(col("spike_score") > min_score)
        .drop("event_date")
    )


def silent_periods(states: DataFrame, min_minutes: int = 30) -> DataFrame:
    """Find gaps in each channel's activity and count other channels' events during each gap.

    The count is the difference in a global running total between the gap's endpoints, which avoids
    a range join. The total is partitioned by day, so the single-partition step gets one row per day.
    """
    active_minutes = materialize(_minute_counts(states))
    totals = active_minutes.groupBy("time_window").agg(
        F.sum("event_count").alias("minute_total")
    )
    event_date = utc_date("time_window")
    running_totals = with_running_total(
        totals, [], "time_window", "minute_total", band=event_date
    )
    window = Window.partitionBy("dimension_channel").orderBy("time_window")
    gap_start = timestamp_seconds(
        unix_seconds(lag("time_window").over(window)) + MINUTE
    )
    events_before = col("running_total") - col("minute_total")
    gaps = active_minutes.join(running_totals, "time_window").select(
        "dimension_channel",
        gap_start.alias("silent_from"),
        col("time_window").alias("resumed_at"),
        floor(seconds_between(gap_start, "time_window") / MINUTE).alias(
            "silent_minutes"
        ),
        (events_before - lag("running_total").over(window)).alias("other_events"),
    )
    return gaps.filter(col("silent_minutes") >= min_minutes)
