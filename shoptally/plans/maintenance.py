"""Maintenance jobs, each run on a stored copy of the exported tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, lit

from shoptally.extensions import Dimension, Extension, Measure
from shoptally.functions.clock import HOUR, MINUTE, TimeRange, floor_time, utc
from shoptally.jobs import backup, compaction, erasure, merging, rebuilding, recovery
from shoptally.operators.states import finalize_states, totals, drop_id_columns
from shoptally.plans.stores import catch_up_settings, create_store
from shoptally.reports.kpis import channel_kpis
from shoptally.schemas import CHANNEL_KEY, FULL_KEY
from shoptally.sources.dataset import Dataset
from shoptally.sources.store import Store
from shoptally.streaming.drills import compaction_drill
from shoptally.streaming.processor import Processor
from shoptally.workspace import new_temp_path

# Job defaults. The exported tables were built from messages that arrived before CUTOVER_TIME.
CUTOVER_TIME = utc("2026-04-03")
BACKFILL_MONTHS = (202603,)
REPROCESSED_RANGE = TimeRange(utc("2026-04-02 12:00"), CUTOVER_TIME)
MONTH_END_RANGE = TimeRange(utc("2026-03-31 23:00"), utc("2026-04-01 01:00"))
REGION = Dimension("region", field="region", default="N/A")
SHIPPING = Measure("shipping", field="shipping_fee")
ERASED_USERS = ("48524", "48835")


def compact_archive_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive, keeping only the latest version of each event."""
    store = create_store(spark, archive=Dataset(spark, data_dir).archive())
    compaction.compact_archive(store)
    return store.archive.read()


def compact_metric_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the metric table to one mergeable state per key and return the finalized metrics."""
    store = create_store(spark, states=Dataset(spark, data_dir).states())
    compaction.compact_metrics(store)
    return finalize_states(store.metrics.read())


def compact_during_live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both tables concurrently with ingestion of newer messages and dashboard reads.

    The resulting hourly totals match those from ingesting first and compacting once.
    """
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, dataset.archive(), dataset.states())
    new_messages = _filter_arrived_since(dataset.message_stream(), CUTOVER_TIME)
    compaction_drill(store, new_messages, catch_up_settings(store).checkpoint)
    return _summarize_store_by_hour(store)


def upsert_messages_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert messages into the archive: add new events, apply newer versions, skip stale ones."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, archive=dataset.archive())
    merging.upsert_into_archive(store, dataset.messages(), label="topics")
    return store.archive.read()


def merge_late_events_into_metrics(
    spark: SparkSession, data_dir: str, since: datetime = CUTOVER_TIME
) -> DataFrame:
    """Merge late messages by event minute and return totals and added event counts per key."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, states=dataset.states())
    existing_states = store.metrics.read()
    new_messages = _filter_arrived_since(dataset.messages(), since)
    added = merging.merge_into_metrics(store, new_messages, label="late")
    old_df = existing_states.selectExpr("0L AS added_state", "*")
    new_df = store.metrics.read(added).selectExpr(
        "total_events_state AS added_state", "*"
    )
    return totals(old_df.unionByName(new_df)).withColumnRenamed(
        "added_sum", "added_events"
    )


def add_region_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension = REGION
) -> DataFrame:
    """Add region to the metric key, ingest newer messages, and aggregate old and new states."""
    return totals(drop_id_columns(_build_extended_states(spark, data_dir, dimension)))


def add_shipping_measure(
    spark: SparkSession, data_dir: str, measure: Measure = SHIPPING
) -> DataFrame:
    """Add shipping fees to the metric table, ingest newer messages, and return channel KPIs."""
    kpis_df = channel_kpis(_build_extended_states(spark, data_dir, measure))
    measure_col = f"total_{measure.name}_sum"
    return kpis_df.select(
        *CHANNEL_KEY, "total_events_count", "total_gmv_sum", measure_col
    )


def backfill_metrics_from_archive(
    spark: SparkSession, data_dir: str, months: Sequence[int] = BACKFILL_MONTHS
) -> DataFrame:
    """Backfill the given months of the metric table from the deduplicated archive."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, states=dataset.states())
    rebuilding.backfill_metrics(store, months, dataset.archive())
    return totals(store.metrics.read())


def repair_drifted_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the minutes whose metrics differ from the archive, and report each change."""
    data = Dataset(spark, data_dir)
    return rebuilding.repair_metrics(
        create_store(spark, states=data.states()), archive=data.archive()
    )


def reprocess_range_from_topics(
    spark: SparkSession, data_dir: str, times: TimeRange = REPROCESSED_RANGE
) -> DataFrame:
    """Reprocess a time range of both tables from the topics and return their hourly totals."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, dataset.archive(), dataset.states())
    rebuilding.reprocess_range(store, dataset.messages(), times)
    return _summarize_store_by_hour(store, "dimension_channel")


def archive_backup_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as JSON Lines and restore it into an empty store from those files."""
    backup_dir = new_temp_path(spark, "backup")
    store = create_store(spark)
    backup.export_archive(Dataset(spark, data_dir).archive(), backup_dir)
    backup.restore_archive(store, backup_dir)
    return store.archive.read()


def archive_range_read(
    spark: SparkSession, data_dir: str, times: TimeRange = MONTH_END_RANGE
) -> DataFrame:
    """Partition the archive by month and read a time range using partition pruning."""
    store = create_store(spark, archive=Dataset(spark, data_dir).archive())
    df = store.archive.read_range(times, with_month=True).drop(
        "payload_json", "is_deleted"
    )
    return df.select("event_month", *df.drop("event_month").columns)


def recover_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both topics, retry quarantined messages, and summarize tables by topic and hour."""
    store = create_store(spark)
    stream = Dataset(spark, data_dir).message_stream()
    Processor(store).start(stream, catch_up_settings(store)).awaitTermination()
    recovered = recovery.recover_quarantine(store)

    def by_hour(
        df: DataFrame, topic_col: str, time_col: str, *state_exprs: str
    ) -> DataFrame:
        keyed = df.withColumns(
            {"topic": F.col(topic_col), "hour_start": floor_time(time_col, HOUR)}
        )
        return keyed.selectExpr("topic", "hour_start", *state_exprs)

    state_cols = ("total_events_state", "total_gmv_state", "refund_sum_state")
    hourly_dfs = [
        by_hour(
            store.archive.read(), "event_source", "event_time", "1 AS archived_state"
        ),
        by_hour(
            store.archive.read(recovered),
            "event_source",
            "event_time",
            "1 AS recovered_state",
        ),
        by_hour(
            store.quarantine.read(), "topic", "broker_time", "1 AS quarantined_state"
        ),
        by_hour(store.metrics.read(), "event_source", "time_window", *state_cols),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), hourly_dfs
    )
    renames = {
        f"{name}_sum": f"{name}_rows"
        for name in ("archived", "recovered", "quarantined")
    }
    return totals(combined_df).fillna(0).withColumnsRenamed(renames)


def erase_users_from_store(
    spark: SparkSession, data_dir: str, user_ids: Sequence[str] = ERASED_USERS
) -> DataFrame:
    """Delete the given users' events, rebuild affected states, and return totals for every key."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, dataset.archive(), dataset.states())
    user_id_col = explode(lit(list(user_ids)).cast("array<string>")).alias("user_id")
    erasure.erase_users(store, spark.range(1, numPartitions=1).select(user_id_col))
    archive_counts = (
        store.archive.read()
        .withColumn("time_window", floor_time("event_time", MINUTE))
        .groupBy(*FULL_KEY)
        .agg(count("*").alias("archived_rows"))
    )
    return archive_counts.join(
        totals(store.metrics.read()), list(FULL_KEY), "full"
    ).fillna(0)


def _filter_arrived_since(messages: DataFrame, since: datetime) -> DataFrame:
    return messages.filter(F.col("broker_time") >= lit(since))


def _build_extended_states(
    spark: SparkSession, data_dir: str, extension: Extension
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, states=dataset.states())
    store.extend(extension)
    new_messages = _filter_arrived_since(dataset.messages(), CUTOVER_TIME)
    merging.merge_into_metrics(store, new_messages, label="late")
    return store.metrics.read()


def _summarize_store_by_hour(store: Store, *dimensions: str) -> DataFrame:
    """Return archive row counts and metric totals by hour and ``dimensions``, defaulting to 0."""
    archived = store.archive.read().select(
        F.col("event_time").alias("time_window"),
        *dimensions,
        lit(1).alias("archived_state"),
    )
    combined = archived.unionByName(
        drop_id_columns(store.metrics.read()), allowMissingColumns=True
    )
    hourly_df = combined.withColumn("event_hour", floor_time("time_window", HOUR))
    state_cols = {
        "archived_rows": "archived_state",
        "total_events_count": "total_events_state",
        "total_gmv_sum": "total_gmv_state",
        "total_refund_sum": "refund_sum_state",
    }
    return hourly_df.groupBy("event_hour", *dimensions).agg(
        *[
            coalesce(F.sum(col), lit(0)).alias(alias)
            for alias, col in state_cols.items()
        ]
    )
