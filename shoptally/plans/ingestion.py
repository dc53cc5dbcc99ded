"""Ingestion plans: table setup, publishing, cleansing and stream processing."""

from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shoptally.functions.clock import HOUR, MINUTE, floor_time, month_key, utc
from shoptally.operators import messages
from shoptally.operators.offsets import get_group_offsets, filter_unconsumed
from shoptally.operators.states import archive_states, totals
from shoptally.plans.stores import catch_up_settings, create_store
from shoptally.reports import operations
from shoptally.reports.kpis import unique_users_per_minute
from shoptally.reports.reconciliation import compare_totals
from shoptally.rules import PROCESSOR_GROUP
from shoptally.schemas import FULL_KEY
from shoptally.sources.brokers import FolderBroker
from shoptally.sources.catalog import ARCHIVE_NAME, KPI_VIEW_NAME, METRICS_NAME, Catalog
from shoptally.sources.dataset import Dataset
from shoptally.sources.store import Store
from shoptally.streaming.drills import (
    SEND_RATE,
    STEADY_SECONDS,
    load_drill,
    restart_drill,
)
from shoptally.streaming.processor import Processor
from shoptally.workspace import materialize, new_temp_path

SHOP_TOPICS = ("shop_orders", "shop_payments")
SECOND_WAVE_START = utc("2026-04-06 12:00:30")


def _new_catalog(spark: SparkSession) -> Catalog:
    catalog = Catalog(create_store(spark), f"shoptally_{uuid4().hex}")
    catalog.setup()
    return catalog


def setup_tables_and_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create both tables and the KPI view, load data, rerun setup, and count rows by month."""
    dataset = Dataset(spark, data_dir)
    catalog = _new_catalog(spark)
    catalog.store.load(dataset.archive(), dataset.states())
    catalog.setup()
    month_columns = {
        ARCHIVE_NAME: col("event_month"),
        METRICS_NAME: col("event_month"),
        KPI_VIEW_NAME: month_key("time_window"),
    }
    counts = [
        catalog.relation(name)
        .groupBy(lit(name).alias("relation_name"), month.alias("event_month"))
        .agg(count("*").alias("row_count"))
        for name, month in month_columns.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_events_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the producer records as JSON messages, then read them back and decode them."""
    broker = FolderBroker(spark, new_temp_path(spark, "topics"))
    broker.publish(messages.encode_records(Dataset(spark, data_dir).producer_records()))
    return messages.decode_records(broker.read()).select(
        "topic",
        "message_json",
        "event_id",
        "event_time",
        "user_id",
        "amount",
        col("event_data.amount").alias("data_amount"),
    )


def cleanse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid messages into typed events with UTC timestamps, normalised ids and payloads."""
    return messages.parse_valid_events(Dataset(spark, data_dir).messages()).select(
        "event_source",
        "partition_id",
        "msg_offset",
        "event_id",
        "event_time",
        floor_time("event_time", MINUTE).alias("time_window"),
        month_key("event_time").alias("event_month"),
        "event_type",
        "order_id",
        "user_id",
        "dimension_channel",
        "payload_json",
    )


def quarantine_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their topic position, reject reason and raw bytes."""
    store = create_store(spark)
    decoded_df = messages.decode(Dataset(spark, data_dir).messages())
    store.quarantine.append(messages.filter_rejected(decoded_df))
    return store.quarantine.read()


def topics_to_channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline as one batch, from topics through both tables to the SQL KPI view."""
    catalog = _new_catalog(spark)
    Processor(catalog.store).run_once(
        Dataset(spark, data_dir).messages(), label="topics"
    )
    return catalog.relation(KPI_VIEW_NAME)


def ingest_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics into a store and return archive row counts and metrics per key."""
    store = create_store(spark)
    stream = Dataset(spark, data_dir).message_stream()
    Processor(store).start(stream, catch_up_settings(store)).awaitTermination()
    archive_counts = (
        store.archive.read()
        .withColumn("time_window", floor_time("event_time", MINUTE))
        .groupBy(*FULL_KEY)
        .agg(count("*").alias("archived_rows"))
    )
    return archive_counts.join(totals(store.metrics.read()), list(FULL_KEY), "full")


def ingest_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure between the two table writes, restart, and reconcile by hour and topic."""
    store = create_store(spark)
    stream = Dataset(spark, data_dir).message_stream()
    restart_drill(store, stream, catch_up_settings(store).checkpoint)
    table_states = {
        "archived": archive_states(store.archive.read(), deduplicate=False),
        "metric": store.metrics.read(),
    }
    hour = floor_time("time_window", HOUR)
    hourly_states = {
        name: df.withColumn("event_hour", hour) for name, df in table_states.items()
    }
    return compare_totals(hourly_states, ["event_hour", "event_source"]).drop(
        "archived_events", "archived_refunds", "metric_rows"
    )


def ingest_resume_from_offsets(
    spark: SparkSession, data_dir: str, group_id: str = PROCESSOR_GROUP
) -> DataFrame:
    """Resume from a stopped consumer's offsets and report counts and offsets per partition."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark)
    starting_offsets = get_group_offsets(dataset.commits(), group_id)
    stream = filter_unconsumed(dataset.message_stream(), starting_offsets)
    Processor(store).start(stream, catch_up_settings(store)).awaitTermination()
    return operations.resume_summary(
        dataset.messages(), starting_offsets, store.progress.read()
    )


def ingest_progress_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics into a store and aggregate its progress log by topic."""
    store = create_store(spark)
    stream = Dataset(spark, data_dir).message_stream()
    Processor(store).start(stream, catch_up_settings(store)).awaitTermination()
    return operations.progress_by_topic(store.progress.read())


def stream_end_to_end_latency(
    spark: SparkSession,
    data_dir: str,
    rate: float = SEND_RATE,
    steady_seconds: float = STEADY_SECONDS,
) -> DataFrame:
    """Replay all messages to a running processor and measure send-to-queryable latency per batch.

    Messages are sent at ``rate`` per second for up to ``steady_seconds``, then as fast as the
    processor can consume them. Each row reports whether the batch met the latency target and
    whether the run so far has met the throughput target.
    """
    store = create_store(spark)
    messages_df = Dataset(spark, data_dir).messages()
    load_drill(
        store, messages_df, catch_up_settings(store).checkpoint, rate, steady_seconds
    )
    return operations.batch_latency(store.progress.read()).drop("writer")


def watch_live_ingest_in_sql(
    spark: SparkSession, data_dir: str, second_wave: datetime = SECOND_WAVE_START
) -> DataFrame:
    """Publish and ingest records in two waves, querying the catalog tables after each.

    The processor opens the store by path and restarts between waves. The catalog is set up once,
    before anything is published, and is never refreshed.
    """
    catalog = _new_catalog(spark)
    records = Dataset(spark, data_dir).producer_records()
    broker = FolderBroker(spark, new_temp_path(spark, "topics"), SHOP_TOPICS)
    is_first_wave = (col("event_time") < lit(second_wave)).eqNullSafe(True)
    snapshots = []
    for wave, wave_filter in enumerate((is_first_wave, ~is_first_wave), start=1):
        broker.publish(
            messages.encode_records(records.filter(wave_filter), *SHOP_TOPICS)
        )
        store = Store(spark, catalog.store.root)
        commits = operations.progress_as_commits(store.progress.read())
        stream = broker.stream(group=get_group_offsets(commits, PROCESSOR_GROUP))
        Processor(store).start(stream, catch_up_settings(store)).awaitTermination()
        snapshots.append(
            materialize(
                _read_minute_metrics(catalog).select(lit(wave).alias("wave"), "*")
            )
        )
    return reduce(DataFrame.unionByName, snapshots)


def _read_minute_metrics(catalog: Catalog) -> DataFrame:
    counts = [
        count_if(col("event_source") == topic).alias(f"{topic}_rows")
        for topic in SHOP_TOPICS
    ]
    minute = floor_time("event_time", MINUTE).alias("time_window")
    archive_counts = catalog.relation(ARCHIVE_NAME).groupBy(minute).agg(*counts)
    sums = [
        F.sum(c).alias(c)
        for c in ("total_events_count", "total_gmv_sum", "total_refund_sum")
    ]
    kpi_totals = catalog.relation(KPI_VIEW_NAME).groupBy("time_window").agg(*sums)
    user_counts = unique_users_per_minute(catalog.relation(METRICS_NAME))
    return archive_counts.join(kpi_totals, "time_window", "full").join(
        user_counts.withColumnRenamed("minute_window", "time_window"),
        "time_window",
        "full",
    )
