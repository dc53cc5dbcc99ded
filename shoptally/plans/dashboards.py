"""Dashboard queries over the metric table and the archive."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.reports import archive, audiences, kpis, series
from shoptally.rules import ALL_CORRECTIONS, Corrections
from shoptally.sources.dataset import Dataset
from shoptally.sources.table import MonthlyTable
from shoptally.workspace import new_temp_path


def channel_kpis_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI view: totals, distinct counts and refund ratios per minute and channel."""
    return kpis.channel_kpis(Dataset(spark, data_dir).states())


def corrected_channel_kpis(
    spark: SparkSession, data_dir: str, corrections: Corrections = ALL_CORRECTIONS
) -> DataFrame:
    """Recompute the KPI view from the archive, correcting the live view's known inaccuracies."""
    return kpis.archive_channel_kpis(Dataset(spark, data_dir).archive(), corrections)


def full_key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final metrics per minute, topic, event type and channel, merging states on read."""
    return kpis.merged_metrics(Dataset(spark, data_dir).states())


def unique_users_latest_minutes(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Count distinct users in each of the latest ``limit`` minutes that have data."""
    return kpis.latest_unique_users(Dataset(spark, data_dir).states(), limit)


def unique_users_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per minute over the full history."""
    return kpis.unique_users_per_minute(Dataset(spark, data_dir).states())


def raw_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive rows, including all event versions."""
    return archive.row_count(Dataset(spark, data_dir).archive())


def current_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated archive events; unlike the row count, this is unaffected by compaction."""
    return archive.event_count(Dataset(spark, data_dir).archive())


def raw_event_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel and topic of five arbitrary archive rows."""
    return archive.sample(Dataset(spark, data_dir).archive())


def kpi_rollup_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up channel KPIs by hour, day and month, recomputing distinct counts at each grain."""
    return kpis.rollup(Dataset(spark, data_dir).states())


def kpi_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drill-down totals for every combination of topic, event type and channel."""
    return kpis.daily_subtotals(Dataset(spark, data_dir).states())


def dense_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series per channel, with 24-hour totals and prior-day values."""
    return series.dense_hourly_series(Dataset(spark, data_dir).states())


def day_to_date_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-date events, amounts and distinct users per active minute and channel."""
    return series.day_to_date(Dataset(spark, data_dir).states())


def traffic_spike_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a channel's traffic far exceeded its baseline for that day."""
    return series.traffic_spikes(Dataset(spark, data_dir).states())


def silent_channel_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of 30 minutes or more in a channel's events, with other channels' activity."""
    return series.silent_periods(Dataset(spark, data_dir).states())


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches, then roll them up into daily and monthly user and order estimates."""
    summaries = MonthlyTable(
        spark, new_temp_path(spark, "summaries"), audiences.SUMMARY_LAYOUT
    )
    summaries.append(audiences.hourly_summaries(Dataset(spark, data_dir).states()))
    return audiences.distinct_rollup(summaries.read())


def approx_trailing_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day."""
    return audiences.trailing_active_users(Dataset(spark, data_dir).states())


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly user overlap between each pair of channels."""
    return audiences.channel_overlap(Dataset(spark, data_dir).states())
