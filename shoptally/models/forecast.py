"""Next-day traffic forecast."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    timestamp_seconds,
    when,
)

from shoptally.functions.clock import DAY, HOUR, TimeRange, seconds_between
from shoptally.functions.numbers import finite
from shoptally.reports.series import hourly_totals


def forecast_day(
    states: DataFrame, start: datetime, history_days: int = 7
) -> DataFrame:
    """Return forecast and actual events and GMV per channel for the 24 hours from ``start``.

    Each forecast is the trimmed mean of the same hour on the preceding days, starting when the
    channel first appeared. Trimming excludes one-off spikes and outages while preserving daily
    seasonality. States from ``start`` onward are used only as actuals, never as training data.
    """
    if start.timestamp() % HOUR:
        raise ValueError("a forecast starts on a whole UTC hour")
    time_range = TimeRange(
        start - timedelta(days=history_days), start + timedelta(days=1)
    )
    hours = sequence(
        *(lit(int(t.timestamp())) for t in (time_range.start, time_range.end)),
        lit(HOUR)
    )
    time_spine = (
        states.filter(col("time_window") < lit(start))
        .groupBy("dimension_channel")
        .agg(F.min("time_window").alias("first_seen"))
        .withColumn("hour", explode(hours))
        .withColumn("hour_start", timestamp_seconds("hour"))
        .filter(
            time_range.holds("hour_start")
            & (seconds_between("hour_start", "first_seen") < HOUR)
        )
    )
    actuals = hourly_totals(states.filter(time_range.holds("time_window")))
    series = time_spine.join(
        actuals, ["dimension_channel", "hour_start"], "left"
    ).withColumns(
        {
            "actual_events": coalesce("event_count", lit(0)),
            "actual_gmv": coalesce("gmv", lit(0.0)),
        }
    )
    is_history = col("hour_start") < lit(start)
    hour_of_day_window = Window.partitionBy("dimension_channel", pmod("hour", lit(DAY)))

    def collect_history(column: str) -> Column:
        value = when(is_history, finite(col(column).cast("double")))
        return sort_array(collect_list(value).over(hour_of_day_window))

    return (
        series.withColumn("past_events", collect_history("actual_events"))
        .withColumn("past_gmv", collect_history("actual_gmv"))
        .filter(~is_history)
        .select(
            "dimension_channel",
            "hour_start",
            _trimmed_mean("past_events").alias("forecast_events"),
            _trimmed_mean("past_gmv").alias("forecast_gmv"),
            "actual_events",
            "actual_gmv",
        )
    )


def _trimmed_mean(sorted_column: str) -> Column:
    """Average a sorted array, dropping its min and max if it has at least three values.

    Negative results are clamped to 0.
    """
    count = size(sorted_column)
    trimmed = when(count > 2, F.slice(sorted_column, 2, count - 2)).otherwise(
        col(sorted_column)
    )
    mean = aggregate(trimmed, lit(0.0), lambda acc, x: acc + x / size(trimmed))
    return greatest(mean, lit(0.0))
