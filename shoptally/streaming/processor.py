"""Ingestion of topic messages into the archive and metrics tables."""

import json
import logging
import time
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    from_json,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from shoptally.functions import payload
from shoptally.functions.clock import utc_now
from shoptally.operators.messages import (
    REJECT_REASONS,
    filter_accepted,
    to_archive_rows,
    decode,
    filter_rejected,
)
from shoptally.operators.states import event_state_columns, merge_states
from shoptally.schemas import ID_LIST_STATES, PARTITION_KEY, PROGRESS
from shoptally.session import PARQUET_SETTINGS, run_in_parallel, overridden
from shoptally.sources.store import INGEST_WRITER, Store
from shoptally.sources.table import Batch, MonthlyTable, Snapshot
from shoptally.streaming.runner import StreamSettings, start_stream
from shoptally.workspace import cached

log = logging.getLogger(__name__)

_BYTES_PER_WRITE_TASK = 8 * 1024 * 1024
_BYTES_PER_MESSAGE = 100


class Processor:
    """Writes each message into a store exactly once.

    Each batch is parsed once. Its quarantine, archive and metrics files are staged in parallel
    and committed in that order, followed by the progress log. Any error fails the whole batch,
    and retries are idempotent: each table skips batches it has already committed.

    Processing is stateless across batches. A late event just appends a partial aggregate for its
    event-time minute, so there is no watermark and late data is never dropped.
    """

    def __init__(self, store: Store, clock: Callable[[], datetime] = utc_now):
        self.store = store
        self.clock = clock
        self._accepted_totals: dict[str, int] = {}

    def start(self, messages_df: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start consuming a stream of messages."""
        self.store.create()
        return start_stream(
            self._prepare(messages_df), self._process, INGEST_WRITER, settings
        )

    def run_once(self, messages_df: DataFrame, label: str) -> None:
        """Process messages as a single batch. Reruns with the same label are idempotent."""
        self.store.create()
        self._process(self._prepare(messages_df), Batch(f"{INGEST_WRITER}/{label}"))

    def publish(self, table: MonthlyTable, staged: Snapshot, batch_id: Batch) -> None:
        """Commit a batch's staged files to one table, making them visible to readers."""
        table.publish(staged, batch_id)

    def _prepare(self, messages_df: DataFrame) -> DataFrame:
        """Decode messages and add per-event state columns. Only invalid ones keep raw bytes."""
        rules = self.store.rules
        raw_bytes = when(col("reason").isNotNull(), col("msg_value"))
        columns = {**event_state_columns(rules), "msg_value": raw_bytes}
        return decode(messages_df, rules).withColumns(columns)

    def _process(self, prepared_df: DataFrame, batch_id: Batch) -> None:
        store = self.store
        if store.progress.snapshot().holds(batch_id):
            return
        extra_columns = {
            extension.column: extension.value() for extension in store.extensions()
        }
        with cached(prepared_df.withColumns(extra_columns).drop(payload.PARSED)) as df:
            topic_stats = [
                row.asDict(recursive=True)
                for row in _count_messages_by_topic(df).collect()
            ]
            if not topic_stats:
                return
            start_time = time.monotonic()
            outputs = self._outputs(
                df, [*ID_LIST_STATES.names, *extra_columns], topic_stats
            )
            writes = [
                partial(table.stage, output_df) for table, output_df in outputs.items()
            ]
            with overridden(df.sparkSession, PARQUET_SETTINGS):
                staged = dict(zip(outputs, run_in_parallel(store.spark, writes)))
        for table, files in staged.items():
            self.publish(table, files, batch_id)
        self._log_progress(
            batch_id,
            topic_stats,
            staged.get(store.metrics),
            time.monotonic() - start_time,
        )

    def _outputs(
        self, df: DataFrame, state_columns: list[str], topic_stats: list[dict]
    ) -> dict[MonthlyTable, DataFrame]:
        """Return each table's new rows, if any. A small batch runs as one task with no shuffle."""
        read_count = sum(stats["read_count"] for stats in topic_stats)
        accepted_count = sum(stats["accepted_count"] for stats in topic_stats)
        df = df.coalesce(_estimate_write_tasks(topic_stats))
        store = self.store
        events_df = filter_accepted(df)
        outputs = {}
        if accepted_count < read_count:
            outputs[store.quarantine] = filter_rejected(df)
        if accepted_count:
            outputs[store.archive] = to_archive_rows(events_df, lit(self.clock()))
            outputs[store.metrics] = merge_states(events_df.select(state_columns))
        return outputs

    def _log_progress(
        self,
        batch_id: Batch,
        topic_stats: list[dict],
        staged_metrics: Snapshot | None,
        write_seconds: float,
    ) -> None:
        store, queryable_at = self.store, self.clock()
        # An Observation would avoid this read, but in Spark 4.1 it leaves the session unable to
        # send a fitted MLlib model to the executors.
        state_row_counts = {}
        if staged_metrics:
            metrics_df = store.metrics.read(staged_metrics).coalesce(
                _estimate_write_tasks(topic_stats)
            )
            state_row_counts = dict(
                metrics_df.groupBy("event_source").count().collect()
            )
        accepted_count = sum(stats["accepted_count"] for stats in topic_stats)
        total = self._accepted_before(batch_id) + accepted_count
        records = [
            {
                **stats,
                "writer": batch_id.writer,
                "batch_number": batch_id.number,
                "state_rows": state_row_counts.get(stats["topic"], 0),
                "accepted_total": total,
                "write_seconds": write_seconds,
                "queryable_at": queryable_at,
            }
            for stats in topic_stats
        ]
        staged = store.progress.stage(_build_progress_df(store.spark, records))
        self.publish(store.progress, staged, batch_id)
        self._accepted_totals[batch_id.writer] = total
        log.info(
            "batch %d: accepted %d events, %d in total",
            batch_id.number,
            accepted_count,
            total,
        )

    def _accepted_before(self, batch_id: Batch) -> int:
        """Return the writer's running total, from the progress log after startup or a failure."""
        total = self._accepted_totals.pop(batch_id.writer, None)
        if (
            total is None
            and batch_id.writer in self.store.progress.snapshot().last_batches
        ):
            progress_df = self.store.progress.read().filter(
                col("writer") == batch_id.writer
            )
            total = progress_df.agg(F.max("accepted_total")).first()[0]
        return total or 0


def _estimate_write_tasks(topic_stats: list[dict]) -> int:
    return ceil(sum(stats["bytes"] for stats in topic_stats) / _BYTES_PER_WRITE_TASK)


def _count_messages_by_topic(decoded_df: DataFrame) -> DataFrame:
    """Return one row per topic with message counts by outcome and each partition's next offset.

    Each task pre-aggregates its own messages. The few partial results are merged in a single task.
    """
    reason = col("reason")
    size = coalesce(octet_length(payload.TEXT), octet_length("msg_value"), lit(0))
    counters = {
        "bytes": F.sum(size + _BYTES_PER_MESSAGE),
        "read_count": count("*"),
        "accepted_count": count_if(reason.isNull()),
        **{f"{name}_count": count_if(reason == name) for name in REJECT_REASONS},
    }
    partition_stats_df = decoded_df.groupBy(*PARTITION_KEY).agg(
        *[counter.alias(name) for name, counter in counters.items()],
        F.min("broker_time").alias("oldest_broker_time"),
        F.max("broker_time").alias("newest_broker_time"),
        (F.max("msg_offset") + 1).alias("next_offset"),
    )
    partition_progress = struct(
        "partition_id", "read_count", "accepted_count", "next_offset"
    )
    return (
        partition_stats_df.coalesce(1)
        .groupBy("topic")
        .agg(
            *[F.sum(name).alias(name) for name in counters],
            F.min("oldest_broker_time").alias("oldest_broker_time"),
            F.max("newest_broker_time").alias("newest_broker_time"),
            sort_array(collect_list(partition_progress)).alias("partitions"),
        )
    )


def _build_progress_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Build a small DataFrame from a literal; ``createDataFrame`` would start Python workers."""
    records_json = json.dumps(
        records, default=lambda ts: ts.astimezone(timezone.utc).isoformat()
    )
    parsed = from_json(lit(records_json), ArrayType(PROGRESS), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))
