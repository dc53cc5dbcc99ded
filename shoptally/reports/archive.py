"""Reports for inspecting the event archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lag, lead, row_number

from shoptally.functions import events, payload
from shoptally.operators.versions import (
    ARCHIVE_ORDER,
    get_current_events,
    deduplicate_by_key,
)
from shoptally.schemas import DOUBLE, EVENT_KEY, LONG, STRING, TIMESTAMP, struct_of
from shoptally.sources.table import TableLayout

DETAILS_LAYOUT = TableLayout(
    struct_of(
        event_id=STRING,
        event_time=TIMESTAMP,
        event_type=STRING,
        order_id=STRING,
        source_tag=STRING,
        amount=DOUBLE,
        data_amount=DOUBLE,
        items_count=LONG,
        duration_ms=LONG,
        payment_status=STRING,
        gmv_amount=DOUBLE,
        refund_amount=DOUBLE,
    ),
    "event_time",
    EVENT_KEY,
)


def row_count(archive: DataFrame) -> DataFrame:
    """Count stored rows, including versions not yet removed by compaction."""
    return archive.agg(count("*").alias("total_count"))


def event_count(archive: DataFrame) -> DataFrame:
    """Count distinct events by event key. Rows with a null ID are counted individually."""
    keys_df = archive.select(*EVENT_KEY)
    has_id = col("event_id").isNotNull()
    return row_count(
        keys_df.filter(has_id).distinct().unionByName(keys_df.filter(~has_id))
    )


def sample(archive: DataFrame, size: int = 5) -> DataFrame:
    """Return the channel and topic of ``size`` arbitrary rows to check that both are populated."""
    return archive.select("dimension_channel", "event_source").limit(size)


def event_details(archive: DataFrame) -> DataFrame:
    """Return current events with payload fields as typed columns; type mismatches become null."""
    return get_current_events(archive).select(
        *EVENT_KEY,
        "event_type",
        "order_id",
        payload.get_string("source").alias("source_tag"),
        payload.number("amount").alias("amount"),
        payload.number("data.amount").alias("data_amount"),
        payload.get_long("data.items_count").alias("items_count"),
        payload.get_long("data.duration_ms").alias("duration_ms"),
        payload.get_string("data.status").alias("payment_status"),
        events.gmv().alias("gmv_amount"),
        events.refund().alias("refund_amount"),
    )


def correction_history(archive: DataFrame) -> DataFrame:
    """Return each payload revision of every corrected event, with its validity interval.

    Rows are first deduplicated by event and ingest second, so each window partition is bounded
    by the number of distinct ingest seconds rather than the number of duplicates.
    """
    with_id_df = archive.filter(col("event_id").isNotNull())
    versions = deduplicate_by_key(
        with_id_df, (*EVENT_KEY, "ingest_time"), ARCHIVE_ORDER[1:]
    )
    event_window = Window.partitionBy(*EVENT_KEY).orderBy("ingest_time")
    revisions = (
        versions.withColumn("previous", lag(payload.TEXT).over(event_window))
        .filter(~col("previous").eqNullSafe(col(payload.TEXT)))
        .withColumn("revision_number", row_number().over(event_window))
        .withColumn("valid_to", lead("ingest_time").over(event_window))
        .filter((col("revision_number") > 1) | col("valid_to").isNotNull())
    )
    return payload.with_payload(revisions).select(
        *EVENT_KEY,
        "revision_number",
        col("ingest_time").alias("valid_from"),
        "valid_to",
        "dimension_channel",
        payload.number("amount").alias("amount"),
    )
