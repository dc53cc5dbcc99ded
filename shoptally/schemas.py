"""Explicit table schemas and keys. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a schema from column names and types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PARTITION_KEY = ("topic", "partition_id")
EVENT_KEY = ("event_id", "event_time")
FULL_KEY = ("time_window", "event_source", "event_type", "dimension_channel")
CHANNEL_KEY = ("time_window", "dimension_channel")

MESSAGES = struct_of(
    topic=STRING,
    partition_id=LONG,
    msg_offset=LONG,
    broker_time=TIMESTAMP,
    msg_value=BINARY,
)

QUARANTINE = struct_of(
    topic=STRING,
    partition_id=LONG,
    msg_offset=LONG,
    broker_time=TIMESTAMP,
    reason=STRING,
    msg_value=BINARY,
)

ARCHIVE = struct_of(
    event_id=STRING,
    event_time=TIMESTAMP,
    ingest_time=TIMESTAMP,
    event_source=STRING,
    event_type=STRING,
    order_id=STRING,
    user_id=STRING,
    dimension_channel=STRING,
    payload_json=STRING,
    is_deleted=ShortType(),
)

# Format for exchanging metric states with other systems, with ids stored as explicit lists.
ID_LIST_STATES = struct_of(
    time_window=TIMESTAMP,
    event_source=STRING,
    event_type=STRING,
    dimension_channel=STRING,
    total_events_state=LONG,
    total_gmv_state=DOUBLE,
    unique_users_state=ArrayType(STRING),
    unique_orders_state=ArrayType(STRING),
    refund_sum_state=DOUBLE,
    refunded_order_count_state=LONG,
)

# Imported states keep their id lists. States built here populate bounded-size sketches instead.
STORED_STATES = StructType(
    [
        *ID_LIST_STATES,
        *struct_of(unique_users_sketch=BINARY, unique_orders_sketch=BINARY),
    ]
)

OFFSET_COMMITS = struct_of(
    group_id=STRING,
    topic=STRING,
    partition_id=LONG,
    next_offset=LONG,
    commit_time=TIMESTAMP,
)

PRODUCER_RECORDS = struct_of(
    event_id=STRING,
    event_time=TIMESTAMP,
    user_id=LONG,
    order_id=STRING,
    event_type=STRING,
    dimension_channel=STRING,
    amount=DOUBLE,
    event_data=struct_of(
        amount=DOUBLE, items_count=INT, duration_ms=INT, status=STRING
    ),
    source_tag=STRING,
)

# One row per processed batch and topic.
PROGRESS = struct_of(
    writer=STRING,
    batch_number=LONG,
    topic=STRING,
    read_count=LONG,
    accepted_count=LONG,
    bad_json_count=LONG,
    missing_time_count=LONG,
    bad_time_count=LONG,
    bad_amount_count=LONG,
    state_rows=LONG,
    accepted_total=LONG,
    write_seconds=DOUBLE,
    oldest_broker_time=TIMESTAMP,
    newest_broker_time=TIMESTAMP,
    queryable_at=TIMESTAMP,
    partitions=ArrayType(
        struct_of(
            partition_id=LONG, read_count=LONG, accepted_count=LONG, next_offset=LONG
        )
    ),
)
