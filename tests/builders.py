"""Test data builders. All events, users and orders are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptally import schemas
from shoptally.functions.clock import utc
from shoptally.sources.dataset import TABLE_SCHEMAS

ABSENT = object()
NOON = utc("2026-03-31 12:00")


def time_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``NOON`` (2026-03-31 12:00 UTC)."""
    return NOON + timedelta(seconds=seconds, **timedelta_kwargs)


def make_event(**fields) -> dict:
    """Build an order with a GMV of 10. ``fields`` override or add keys; ``ABSENT`` omits one."""
    defaults = {
        "event_id": "e1",
        "event_time": NOON,
        "event_type": "order",
        "dimension_channel": "Web",
        "user_id": "u1",
        "order_id": "o1",
        "amount": 10.0,
        "source": "LowLoadTest",
    }
    return {
        key: value
        for key, value in {**defaults, **fields}.items()
        if value is not ABSENT
    }


def as_json(payload: dict) -> str:
    return json.dumps(payload, default=datetime.isoformat)


def make_message(value, offset: int = 0, **columns) -> dict:
    """Build a message from an event, text, bytes or None. Broker time increases with the offset."""
    value = as_json(value) if isinstance(value, dict) else value
    return {
        "topic": "order_topic",
        "partition_id": 0,
        "msg_offset": offset,
        "broker_time": time_at(offset),
        "msg_value": value.encode() if isinstance(value, str) else value,
        **columns,
    }


def make_messages(values: Iterable, first_offset: int = 0, **columns) -> list[dict]:
    return [
        make_message(value, offset, **columns)
        for offset, value in enumerate(values, first_offset)
    ]


def make_archive_row(
    ingest_time=None, event_source="order_topic", payload_json=None, **fields
) -> dict:
    """Build the archive row for ``make_event(**fields)``. Ingest time defaults to event time."""
    event = make_event(**fields)
    return {
        **{name: event.get(name) for name in schemas.ARCHIVE.names},
        "ingest_time": ingest_time or event["event_time"],
        "event_source": event_source,
        "payload_json": as_json(event) if payload_json is None else payload_json,
        "is_deleted": 0,
    }


def state(
    minute=NOON, channel="Web", events=1, gmv=0.0, users=("u1",), **columns
) -> dict:
    return {
        "time_window": minute,
        "event_source": "order_topic",
        "event_type": "order",
        "dimension_channel": channel,
        "total_events_state": events,
        "total_gmv_state": gmv,
        "unique_users_state": list(users),
        "unique_orders_state": ["o1"],
        "refund_sum_state": 0.0,
        "refunded_order_count_state": 0,
        **columns,
    }


def commit(next_offset: int, time: datetime = NOON, **columns) -> dict:
    offset_key = {
        "group_id": "metrics-processor",
        "topic": "order_topic",
        "partition_id": 0,
    }
    return {**offset_key, "next_offset": next_offset, "commit_time": time, **columns}


def _arrow(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(_arrow(rows, schema), schema)


def create_messages_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.MESSAGES)


def create_archive_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.ARCHIVE)


def create_states_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.ID_LIST_STATES)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write each dataset table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(_arrow(tables.get(name, []), schema), folder / f"{name}.parquet")
    return str(folder)


class StreamFeeder:
    """A file-based streaming source to which a test adds one micro-batch at a time."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType):
        self.folder = folder / "feed"
        self.schema = schema
        self.batches = 0
        self.folder.mkdir()
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        self.stream = reader.parquet(str(self.folder))

    def add(self, rows: Iterable[dict]) -> None:
        self.batches += 1
        temp_path = self.folder / f".{self.batches}"
        pq.write_table(_arrow(rows, self.schema), temp_path)
        temp_path.rename(self.folder / f"{self.batches}.parquet")
