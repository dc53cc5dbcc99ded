"""Reports on data quality issues in the archived events and their impact on the KPIs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    first,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from shoptally.functions import events, payload
from shoptally.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    utc_date,
)
from shoptally.operators.versions import ARCHIVE_ORDER, get_current_events
from shoptally.rules import (
    CHANNELS,
    LATENCY_TARGET,
    NULL_LABEL,
    ORDER,
    ORDER_TOPIC,
    PAYMENT_TOPIC,
    DEFAULT_MONEY_RULES,
    UNKNOWN_CHANNEL,
    MoneyRules,
)
from shoptally.schemas import CHANNEL_KEY, EVENT_KEY


def field_completeness(archive: DataFrame) -> DataFrame:
    """Count the stored rows that fail each data quality check, per ingest date and topic."""
    channel = col("dimension_channel")
    is_channel_missing = channel.isin(UNKNOWN_CHANNEL, NULL_LABEL, "")
    expected_topic = when(events.is_order(), ORDER_TOPIC).when(
        events.is_payment() | events.is_refund(), PAYMENT_TOPIC
    )
    violations = {
        "no_event_id": coalesce("event_id", lit("")) == "",
        "no_user_id": ~events.is_known_id("user_id"),
        "no_order_id": ~events.is_known_id("order_id"),
        "no_channel": is_channel_missing,
        "odd_channel": ~is_channel_missing & ~channel.isin(*CHANNELS),
        "odd_type": expected_topic.isNull(),
        "wrong_topic": col("event_source") != expected_topic,
    }
    return archive.groupBy(
        utc_date("ingest_time").alias("ingest_date"), "event_source"
    ).agg(
        count("*").alias("row_count"),
        *[count_if(condition).alias(name) for name, condition in violations.items()],
    )


def schema_drift(archive: DataFrame) -> DataFrame:
    """List top-level and ``data`` payload fields by JSON type, with first and last seen times."""
    levels = create_map(
        lit("top"), payload.get_fields(), lit("data"), payload.get_fields("data")
    )
    metadata_cols = ("event_source", "ingest_time")
    fields = (
        payload.with_payload(archive)
        .select(*metadata_cols, explode(levels).alias("field_level", "fields"))
        .select(
            *metadata_cols,
            "field_level",
            explode("fields").alias("field_name", "value"),
        )
        .withColumn("json_type", payload.json_type(col("value")))
    )
    return fields.groupBy("event_source", "field_level", "field_name", "json_type").agg(
        count("*").alias("row_count"),
        F.min("ingest_time").alias("first_seen"),
        F.max("ingest_time").alias("last_seen"),
    )


def duplicate_inflation(
    archive: DataFrame, rules: MoneyRules = DEFAULT_MONEY_RULES
) -> DataFrame:
    """Measure row and GMV inflation from duplicates and superseded versions per day and channel.

    Duplicates are pre-aggregated in each task, so the window ranks one row per event and content.
    """
    versions = (
        archive.groupBy(*EVENT_KEY, payload.TEXT, "event_type", "dimension_channel")
        .agg(count("*").alias("copies"), F.max(struct(*ARCHIVE_ORDER)).alias("version"))
        .withColumn("own_key", when(col("event_id").isNull(), xxhash64("version")))
    )
    version_window = Window.partitionBy(*EVENT_KEY, "own_key").orderBy(desc("version"))
    copies = col("copies")
    payload_text = col(f"version.{payload.TEXT}")
    is_latest = row_number().over(version_window) == 1
    ranked = events.with_money(versions, rules).withColumns(
        {
            "current": when(col("event_id").isNull(), copies).otherwise(
                is_latest.cast("int")
            ),
            "is_same_text": payload_text == first(payload_text).over(version_window),
        }
    )
    current_rows = col("current")
    is_same_text = col("is_same_text")
    redundant_rows = copies - current_rows
    measures = {
        "stored_rows": copies,
        "current_rows": current_rows,
        "redelivered_rows": when(is_same_text, redundant_rows).otherwise(0),
        "superseded_rows": when(is_same_text, 0).otherwise(redundant_rows),
        "stored_gmv": copies * col("gmv"),
        "current_gmv": when(current_rows > 0, current_rows * col("gmv")).otherwise(0.0),
    }
    grouped = ranked.groupBy(
        utc_date("event_time").alias("event_date"), "dimension_channel"
    )
    return grouped.agg(*[F.sum(value).alias(name) for name, value in measures.items()])


def reused_event_ids(archive: DataFrame) -> DataFrame:
    """Find event ids stored with multiple event times, which deduplication will never merge."""
    with_id = archive.filter(col("event_id").isNotNull())
    reused_ids = (
        with_id.groupBy("event_id")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("event_time").alias("distinct_times"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
        .filter(col("distinct_times") > 1)
    )
    user_counts = with_id.groupBy("event_id").agg(
        count_distinct("user_id").alias("distinct_users")
    )
    return reused_ids.join(user_counts, "event_id")


def uncounted_gmv(
    archive: DataFrame, rules: MoneyRules = DEFAULT_MONEY_RULES
) -> DataFrame:
    """Aggregate current orders by day, channel and GMV outcome (counted, or why excluded)."""
    outcome = (
        when(~events.has_gmv_source(rules), "source_not_listed")
        .when(events.effective_amount(rules).isNotNull(), "counted")
        .when(payload.number("data.amount").isNotNull(), "nested_amount_only")
        .otherwise("no_amount")
    )
    event_date = utc_date("event_time").alias("event_date")
    return (
        get_current_events(archive, ORDER)
        .groupBy(event_date, "dimension_channel", outcome.alias("outcome"))
        .agg(
            count("*").alias("order_events"), F.sum(events.value()).alias("order_value")
        )
    )


def late_restatements(
    archive: DataFrame,
    rules: MoneyRules = DEFAULT_MONEY_RULES,
    grace_seconds: int = LATENCY_TARGET,
) -> DataFrame:
    """Find minutes, per channel, that received events ``grace_seconds`` or more after ending."""
    minute = floor_time("event_time", MINUTE)
    is_timely = col("is_timely")
    flagged_events = events.with_money(archive, rules).withColumns(
        {
            "time_window": minute,
            "is_timely": seconds_between(minute, "ingest_time")
            < MINUTE + grace_seconds,
        }
    )
    agg_exprs = {
        "timely_events": count_if(is_timely),
        "final_events": count("*"),
        "timely_gmv": F.sum(when(is_timely, col("gmv")).otherwise(0.0)),
        "final_gmv": F.sum("gmv"),
    }
    user_totals = flagged_events.groupBy(*CHANNEL_KEY, "user_id").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()],
        F.max("ingest_time").alias("settled_at"),
    )
    minute_totals = user_totals.groupBy(*CHANNEL_KEY).agg(
        *[F.sum(name).alias(name) for name in agg_exprs],
        count_if(col("timely_events") > 0).alias("timely_users"),
        count("*").alias("final_users"),
        F.max("settled_at").alias("settled_at"),
    )
    return minute_totals.filter(col("final_events") > col("timely_events"))


def lateness_cutoff_losses(
    archive: DataFrame,
    rules: MoneyRules = DEFAULT_MONEY_RULES,
    cutoffs: Sequence[int] = (LATENCY_TARGET, MINUTE, HOUR, DAY, 30 * DAY),
) -> DataFrame:
    """Compute the events and GMV that each lateness cutoff, in seconds, would drop per topic.

    Use this to choose a watermark or how long to wait before closing a period. An event's lateness
    comes from its first stored version and its GMV from its current version.
    """
    version = struct(*ARCHIVE_ORDER)
    is_id_null = col("event_id").isNull()
    current_events = (
        payload.prune_payloads(archive, ORDER)
        .groupBy(*EVENT_KEY, when(is_id_null, version))
        .agg(
            F.max(version).alias("version"),
            seconds_between("event_time", F.min("ingest_time")).alias("lateness"),
            when(is_id_null, count("*")).otherwise(1).alias("events"),
        )
        .select("version.*", "lateness", "events")
    )

    def build_loss_struct(cutoff: int) -> Column:
        def sum_dropped(measure: Column) -> Column:
            return F.sum(when(col("lateness") > cutoff, measure).otherwise(0))

        return struct(
            lit(cutoff).alias("cutoff_seconds"),
            sum_dropped(col("events")).alias("lost_events"),
            (sum_dropped(col("events")) / F.sum("events")).alias("lost_event_share"),
            sum_dropped(col("events") * col("gmv")).alias("lost_gmv"),
        )

    losses = array(*map(build_loss_struct, sorted(set(cutoffs)))).alias("losses")
    topic_losses = (
        events.with_money(current_events, rules).groupBy("event_source").agg(losses)
    )
    return topic_losses.select("event_source", inline("losses"))
