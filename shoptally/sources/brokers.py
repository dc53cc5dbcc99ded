"""Message brokers for reading and publishing topics, backed by Kafka or the file system.

Both return messages matching ``schemas.MESSAGES`` and publish ``topic`` and ``msg_value``.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shoptally import schemas
from shoptally.functions.clock import utc_now
from shoptally.operators.offsets import collect_offsets, filter_unconsumed
from shoptally.rules import TOPICS
from shoptally.sources.files import Folder

BATCH_SIZE = 5_000

# Spark's sentinel value for the earliest available Kafka offset.
_EARLIEST_OFFSET = -2

# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_OFFSETS_PER_PUBLICATION = 2**33
_MESSAGES_PER_FILE = 500

_FILE_SCHEMA = StructType(
    [column for column in schemas.MESSAGES if column.name != "topic"]
)


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka-backed broker. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Attributes:
        options: connector options, such as ``startingOffsets`` or ``kafka.*`` settings.
        partitions: number of partitions per topic. Only needed to resume from a consumer group
            with no committed offset for the highest-numbered partition.
    """

    spark: SparkSession
    servers: str
    topics: Sequence[str] = TOPICS
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 1

    def read_options(self, batch_size: int | None = None) -> dict[str, str]:
        """Build the reader options. ``minPartitions`` splits a hot topic partition across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **({"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}),
            **self.options,
        }

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream_options(
        self, batch_size: int, group: DataFrame | None
    ) -> dict[str, str]:
        options = {"startingOffsets": "earliest", **self.read_options(batch_size)}
        if group is not None:
            partition_counts = dict.fromkeys(self.topics, self.partitions)
            options["startingOffsets"] = format_starting_offsets(
                group, partition_counts
            )
        return options

    def stream(
        self, batch_size: int = BATCH_SIZE, group: DataFrame | None = None
    ) -> DataFrame:
        """Stream messages from the offsets in ``group``, at most ``batch_size`` per micro-batch."""
        options = self.stream_options(batch_size, group)
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish unkeyed messages. Delivery is at-least-once, as retried tasks resend messages."""
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        records = messages.select("topic", col("msg_value").alias("value"))
        records.write.format("kafka").options(**options).save()


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return records.select(
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("broker_time"),
        col("value").alias("msg_value"),
    )


def format_starting_offsets(
    group: DataFrame, partition_counts: Mapping[str, int]
) -> str:
    """Format a consumer group's offsets as ``startingOffsets``, which must list every partition.

    Partitions without a committed offset start from the earliest offset.
    """
    group_offsets = collect_offsets(group)
    offsets = {}
    for topic, count in partition_counts.items():
        committed = group_offsets.get(topic, {})
        partitions = range(max(count, max(committed, default=0) + 1))
        offsets[topic] = {p: committed.get(p, _EARLIEST_OFFSET) for p in partitions}
    return json.dumps(offsets)


@dataclass(frozen=True)
class FolderBroker:
    """Broker storing topics as Parquet folders under ``root``. Supports one publisher at a time."""

    spark: SparkSession
    root: str
    topics: Sequence[str] = TOPICS

    def create(self) -> None:
        """Create any missing topics."""
        for topic in self.topics:
            Folder(self.spark, self._path(topic)).create()

    def read(self) -> DataFrame:
        """Read all messages. Fails on a missing topic so a wrong path is not treated as empty."""
        return self._all_topics(self.spark.read)

    def stream(
        self, batch_size: int = BATCH_SIZE, group: DataFrame | None = None
    ) -> DataFrame:
        """Stream messages from the offsets in ``group``, at most ``batch_size`` per micro-batch."""
        min_size = _MESSAGES_PER_FILE * len(self.topics)
        if batch_size < min_size:
            raise ValueError(
                f"a batch takes whole files, so it needs room for {min_size} messages"
            )
        self.create()
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", batch_size // min_size
        )
        messages = self._all_topics(reader)
        return messages if group is None else filter_unconsumed(messages, group)

    def publish(self, messages: DataFrame) -> None:
        """Append messages, reserving a new offset range per call and using a partition per task."""
        self.create()
        folder = Folder(self.spark, self.root)
        marker_path = "_publications/{}".format
        publication_id = folder.last_number(marker_path) + 1
        while not folder.publish_text(marker_path(publication_id), ""):
            publication_id += 1
        base_offset = publication_id * _OFFSETS_PER_PUBLICATION
        row_index = monotonically_increasing_id() % _OFFSETS_PER_PUBLICATION
        records = messages.select(
            "topic",
            spark_partition_id().cast("long").alias("partition_id"),
            (row_index + base_offset).alias("msg_offset"),
            lit(utc_now()).alias("broker_time"),
            "msg_value",
        )
        writer = records.write.option("maxRecordsPerFile", _MESSAGES_PER_FILE)
        writer.mode("append").partitionBy("topic").parquet(self.root)

    def _path(self, topic: str) -> str:
        return f"{self.root}/topic={topic}"

    def _all_topics(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        def read_topic(topic: str) -> DataFrame:
            df = reader.schema(_FILE_SCHEMA).parquet(self._path(topic))
            return df.select(lit(topic).alias("topic"), "*")

        return reduce(DataFrame.unionByName, map(read_topic, self.topics))


def open_broker(
    spark: SparkSession, address: str, topics: Sequence[str] = TOPICS
) -> KafkaBroker | FolderBroker:
    """Return a Kafka broker for ``kafka://servers?option=value&...``, otherwise a folder broker."""
    url = urlsplit(address)
    topics = tuple(dict.fromkeys(topics))
    if url.scheme == "kafka":
        return KafkaBroker(spark, url.netloc, topics, dict(parse_qsl(url.query)))
    return FolderBroker(spark, address, topics)
