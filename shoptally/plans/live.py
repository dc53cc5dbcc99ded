"""Streaming plans that replay the exported tables into a live view and read it once caught up."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.sources.dataset import Dataset
from shoptally.streaming.deduplicated import DeduplicatedMetrics
from shoptally.streaming.kpis import ChannelKpiTable, RefundAlerts, SlidingWindowKpis
from shoptally.streaming.live import LiveView
from shoptally.streaming.matching import OrderPaymentMatches
from shoptally.streaming.runner import StreamSettings
from shoptally.streaming.users import UserSessions, UserTotals
from shoptally.workspace import new_temp_path


def _catch_up_and_read(view_cls: type[LiveView], stream: DataFrame) -> DataFrame:
    spark = stream.sparkSession
    output_dir = new_temp_path(spark, "live")
    view = view_cls(spark, output_dir)
    view.start(stream, StreamSettings(f"{output_dir}/_checkpoint")).awaitTermination()
    return view.read()


def stream_deduplicated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute metrics over deduplicated events, applying corrections as they arrive."""
    return _catch_up_and_read(
        DeduplicatedMetrics, Dataset(spark, data_dir).message_stream()
    )


def stream_kpi_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the channel KPI view as a table, upserting rows as states arrive."""
    return _catch_up_and_read(ChannelKpiTable, Dataset(spark, data_dir).state_stream())


def stream_sliding_window_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and distinct users per channel in five-minute windows sliding every minute."""
    return _catch_up_and_read(
        SlidingWindowKpis, Dataset(spark, data_dir).archive_stream()
    )


def stream_refund_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for hours in which a channel's refunds exceeded 25% of its GMV."""
    return _catch_up_and_read(RefundAlerts, Dataset(spark, data_dir).state_stream())


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order to the payment that settled it within 30 minutes, if any."""
    return _catch_up_and_read(
        OrderPaymentMatches, Dataset(spark, data_dir).message_stream()
    )


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile per user: activity, amounts, first and last event, and latest channel."""
    return _catch_up_and_read(UserTotals, Dataset(spark, data_dir).archive_stream())


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events using a 30-minute inactivity gap."""
    return _catch_up_and_read(UserSessions, Dataset(spark, data_dir).archive_stream())
