"""Ingestion health and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.reports import kpis, operations, quality, reconciliation
from shoptally.sources.dataset import Dataset


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event-to-archive lag per minute and topic against the latency target."""
    return operations.ingest_lag(Dataset(spark, data_dir).archive())


def throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly mean and peak events stored per second against the throughput target."""
    return operations.throughput(Dataset(spark, data_dir).archive())


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per group and partition, in messages and seconds."""
    dataset = Dataset(spark, data_dir)
    return operations.consumer_lag(dataset.messages(), dataset.commits())


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a consumer group's offset, which explain replayed batches."""
    return operations.consumer_rewinds(Dataset(spark, data_dir).commits())


def topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five messages per partition to check that valid events are arriving."""
    return operations.tail_partitions(Dataset(spark, data_dir).messages())


def rejection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly message rejection rate per topic to detect faulty producers."""
    return operations.rejection_trend(Dataset(spark, data_dir).messages())


def consumed_but_unarchived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that the processor committed but that are missing from the archive."""
    data = Dataset(spark, data_dir)
    return reconciliation.find_unarchived_messages(
        data.messages(), data.commits(), data.archive()
    )


def reconcile_archive_and_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose stored metrics do not match the deduplicated archive."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile(dataset.archive(), dataset.states())


def view_distinct_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the KPI view undercounts distinct users or orders."""
    return kpis.distinct_shortfall(Dataset(spark, data_dir).states())


def duplicate_inflation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event count and GMV inflation from duplicate and stale rows, per day and channel."""
    return quality.duplicate_inflation(Dataset(spark, data_dir).archive())


def reused_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs stored with multiple event times, which deduplication never merges."""
    return quality.reused_event_ids(Dataset(spark, data_dir).archive())


def uncounted_gmv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order value excluded from GMV, with reasons, per day and channel."""
    return quality.uncounted_gmv(Dataset(spark, data_dir).archive())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload keys and JSON types with their first and last arrival times."""
    return quality.schema_drift(Dataset(spark, data_dir).archive())


def field_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing IDs, unexpected channels and types, and events on the wrong topic per day."""
    return quality.field_completeness(Dataset(spark, data_dir).archive())


def late_event_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report minutes restated after they should have been final on dashboards, with the deltas."""
    return quality.late_restatements(Dataset(spark, data_dir).archive())


def lateness_cutoff_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events and GMV that would be dropped at each lateness cutoff."""
    return quality.lateness_cutoff_losses(Dataset(spark, data_dir).archive())
