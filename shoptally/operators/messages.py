"""Conversion between topic messages and typed events: decoding, validation and encoding.

All transformations are shuffle-free and support both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from shoptally import schemas
from shoptally.functions import events, payload
from shoptally.functions.clock import SECOND, floor_time, parse_event_time
from shoptally.functions.numbers import finite
from shoptally.rules import (
    ABSENT_ID,
    NULL_LABEL,
    ORDER_TOPIC,
    PAYMENT,
    PAYMENT_TOPIC,
    DEFAULT_MONEY_RULES,
    UNKNOWN_CHANNEL,
    MoneyRules,
)

REJECT_REASONS = ("bad_json", "missing_time", "bad_time", "bad_amount")

# Preserve nulls and microsecond precision, and use UTC regardless of the session time zone.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Maps producer record columns to their JSON keys in a message, where the names differ.
_MESSAGE_KEYS = {"event_data": "data", "source_tag": "source"}


def decode(messages: DataFrame, rules: MoneyRules = DEFAULT_MONEY_RULES) -> DataFrame:
    """Add the event fields, parsed payload and reject ``reason`` to each message.

    The reason is null for valid messages. Malformed content never fails the job.
    """
    text = try_validate_utf8(col("msg_value").cast("string"))
    parsed_df = payload.with_payload(messages.withColumn(payload.TEXT, text))
    events_df = parsed_df.withColumn(
        "time_text", payload.field("event_time", "string")
    ).withColumns(
        {
            "event_id": payload.get_as_text("event_id"),
            "event_time": parse_event_time(col("time_text")),
            "event_source": col("topic"),
            "event_type": payload.label("event_type", absent=NULL_LABEL),
            "order_id": payload.label("order_id", absent=ABSENT_ID),
            "user_id": payload.label("user_id", absent=ABSENT_ID),
            "dimension_channel": payload.label(
                "dimension_channel", absent=UNKNOWN_CHANNEL
            ),
        }
    )
    needs_amount = events.is_refund() | (
        events.is_order() & events.has_gmv_source(rules)
    )
    has_bad_amount = (
        payload.field("amount").isNotNull() & payload.number("amount").isNull()
    )
    reason = (
        when(col(payload.PARSED).isNull(), "bad_json")
        .when(coalesce("time_text", lit("")) == "", "missing_time")
        .when(col("event_time").isNull(), "bad_time")
        .when(needs_amount & has_bad_amount, "bad_amount")
    )
    validated_df = events_df.withColumn("reason", reason).drop("time_text")
    return payload.with_pushdown_barrier(validated_df, "event_time", "reason")


def filter_accepted(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(col("reason").isNull()).drop("reason", "msg_value")


def filter_rejected(decoded_df: DataFrame) -> DataFrame:
    """Return invalid messages with their topic position, reject reason and raw bytes."""
    return decoded_df.filter(col("reason").isNotNull()).select(schemas.QUARANTINE.names)


def parse_valid_events(
    messages: DataFrame, rules: MoneyRules = DEFAULT_MONEY_RULES
) -> DataFrame:
    """Return valid messages as events, with their topic position and parsed payload."""
    return filter_accepted(decode(messages, rules))


def to_archive_rows(valid_df: DataFrame, ingest_time: Column) -> DataFrame:
    """Convert events to archive rows, versioned by ``ingest_time`` truncated to seconds."""
    audit = {
        "ingest_time": floor_time(ingest_time, SECOND),
        "is_deleted": lit(0).cast("short"),
    }
    return valid_df.withColumns(audit).select(schemas.ARCHIVE.names)


def encode_records(
    records: DataFrame,
    order_topic: str = ORDER_TOPIC,
    payment_topic: str = PAYMENT_TOPIC,
) -> DataFrame:
    """Serialize producer records to ``topic`` and ``msg_value`` columns.

    All payment event types are routed to ``payment_topic``. NaN and infinity become null because
    JSON cannot represent them.
    """
    event_data = col("event_data")
    sanitized_df = records.withColumns(
        {
            "amount": finite(col("amount")),
            "event_data": event_data.withField("amount", finite(event_data["amount"])),
        }
    )
    columns = schemas.PRODUCER_RECORDS.names
    body = struct(*[col(name).alias(_MESSAGE_KEYS.get(name, name)) for name in columns])
    topic = when(col("event_type").startswith(PAYMENT), payment_topic).otherwise(
        order_topic
    )
    return sanitized_df.select(
        topic.alias("topic"),
        to_json(body, LOSSLESS_JSON_OPTIONS).cast("binary").alias("msg_value"),
    )


def decode_records(messages: DataFrame) -> DataFrame:
    """Deserialize ``encode_records`` output, keeping ``topic`` and the JSON as ``message_json``."""
    body_schema = schemas.struct_of(
        **{
            _MESSAGE_KEYS.get(f.name, f.name): f.dataType
            for f in schemas.PRODUCER_RECORDS
        }
    )
    json_df = messages.select(
        "topic", col("msg_value").cast("string").alias("message_json")
    )
    return (
        json_df.withColumn(
            "body", from_json("message_json", body_schema, LOSSLESS_JSON_OPTIONS)
        )
        .select("topic", "message_json", "body.*")
        .withColumnsRenamed({key: column for column, key in _MESSAGE_KEYS.items()})
    )
