"""Helpers for starting a streaming query with a ``foreachBatch`` sink."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptally.session import (
    PARQUET_SETTINGS,
    SHUFFLE_PARTITIONS,
    overridden,
    get_shuffle_partitions,
)
from shoptally.sources.table import Batch

# Late events are never dropped, so keyed state never expires. RocksDB keeps it on disk, and
# changelog checkpointing makes checkpoint cost scale with the batch rather than the whole state.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

PARTITIONS_SETTING = "spark.shoptally.streamPartitions"

_STREAM_ID_PROPERTY = "sql.streaming.queryId"

# A query copies the session config when it starts, so only one may override it at a time.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: shared directory for the query's offsets and state. Reuse it to resume.
        interval_seconds: trigger interval. None processes all available data and then stops.
    """

    checkpoint: str
    interval_seconds: float | None = None


def start_stream(
    df: DataFrame,
    write_fn: Callable[[DataFrame, Batch], None],
    name: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Call ``write_fn`` with each batch's new or updated rows; offsets are committed afterwards.

    A retried batch gets the same ``Batch``. Its writer name includes the query id stored in the
    checkpoint, because a new checkpoint restarts batch numbering at 0.
    """
    sc = df.sparkSession.sparkContext

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        write_fn(
            batch_df,
            Batch(f"{name}/{sc.getLocalProperty(_STREAM_ID_PROPERTY)}", batch_number),
        )

    if settings.interval_seconds is None:
        trigger = {"availableNow": True}
    else:
        trigger = {
            "processingTime": f"{int(settings.interval_seconds * 1000)} milliseconds"
        }
    writer = (
        df.writeStream.outputMode("update").foreachBatch(write_batch).trigger(**trigger)
    )
    with _START_LOCK, overridden(df.sparkSession, _sql_settings(df.sparkSession)):
        return writer.option("checkpointLocation", settings.checkpoint).start()


def _sql_settings(spark: SparkSession) -> dict[str, str]:
    """Return the SQL config for a stream, by default with at most one shuffle partition per core.

    State store and cached batch partitions are never coalesced. However small, each one adds a
    task, a state checkpoint and a file per month to every batch; later lookups must open the files.
    """
    default_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    num_partitions = spark.conf.get(PARTITIONS_SETTING, str(default_partitions))
    return {**STATE_SETTINGS, **PARQUET_SETTINGS, SHUFFLE_PARTITIONS: num_partitions}
