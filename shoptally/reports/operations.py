"""Ingestion health reports: lag, throughput, consumer offsets and progress."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    unix_micros,
    when,
)

from shoptally.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    utc_date,
)
from shoptally.operators.joins import broadcast_if_small
from shoptally.operators.messages import REJECT_REASONS, decode
from shoptally.operators.offsets import get_committed_offsets
from shoptally.operators.running import percentile_agg, with_ranks
from shoptally.rules import LATENCY_TARGET, PROCESSOR_GROUP, THROUGHPUT_TARGET
from shoptally.schemas import OFFSET_COMMITS, PARTITION_KEY
from shoptally.workspace import materialize

_MICROS_PER_SECOND = 1_000_000


def ingest_lag(archive: DataFrame, target_seconds: int = LATENCY_TARGET) -> DataFrame:
    """Compute event-to-archive lag per ingest minute and topic, with exact percentiles."""
    keys = ["ingest_minute", "event_source"]
    lag = col("lag")
    histogram = archive.groupBy(
        floor_time("ingest_time", MINUTE).alias("ingest_minute"),
        "event_source",
        seconds_between("event_time", "ingest_time").alias("lag"),
    ).agg(F.count("*").alias("rows"))
    lag_buckets = {
        "early_count": lag < 0,
        "on_time_count": (lag >= 0) & (lag < target_seconds),
        "late_count": lag >= target_seconds,
    }
    return (
        with_ranks(histogram, keys, "lag", "rows")
        .groupBy(keys)
        .agg(
            F.sum("rows").alias("row_count"),
            *[
                F.sum(col("rows") * cond.cast("int")).alias(n)
                for n, cond in lag_buckets.items()
            ],
            *[percentile_agg("lag", p).alias(f"p{p}_lag_s") for p in (50, 95, 99)],
            F.max(lag).alias("max_lag_s"),
        )
    )


def throughput(
    archive: DataFrame, target_per_second: int = THROUGHPUT_TARGET
) -> DataFrame:
    """Compute the mean and peak rows stored per second for each ingest hour."""
    per_second_counts = archive.groupBy("ingest_time").agg(F.count("*").alias("rows"))
    peak_sort_key = struct(-col("rows"), "ingest_time")
    return per_second_counts.groupBy(
        floor_time("ingest_time", HOUR).alias("ingest_hour")
    ).agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") / HOUR).alias("mean_per_second"),
        F.count("*").alias("active_seconds"),
        count_if(col("rows") >= target_per_second).alias("seconds_at_target"),
        F.max("rows").alias("peak_per_second"),
        F.min(peak_sort_key)["ingest_time"].alias("peak_second"),
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag on every partition of the topics it has commits for.

    Offsets have gaps, so unread messages are counted instead of subtracting offsets. Map-side
    aggregation reduces each task's messages to one row per group and partition before the shuffle.
    """
    keys = ["group_id", *PARTITION_KEY]
    topics = commits.select("group_id", "topic").distinct()
    partitions = messages.select(*PARTITION_KEY).distinct()
    offsets = topics.join(partitions, "topic").join(
        get_committed_offsets(commits), keys, "left"
    )
    committed_offset = col("committed_offset")
    is_unread = committed_offset.isNull() | (col("msg_offset") >= committed_offset)
    oldest_unread = F.min(when(is_unread, col("broker_time")))
    lag_micros = unix_micros(F.max("broker_time")) - unix_micros(oldest_unread)
    return (
        messages.join(broadcast_if_small(materialize(offsets)), list(PARTITION_KEY))
        .groupBy(*keys, committed_offset)
        .agg(
            (F.max("msg_offset") + 1).alias("end_offset"),
            count_if(is_unread).alias("unread_count"),
            oldest_unread.alias("oldest_unread_time"),
            coalesce(floor(lag_micros / _MICROS_PER_SECOND), lit(0)).alias(
                "lag_seconds"
            ),
        )
    )


def consumer_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that rewound a consumer group's offset, causing messages to be double-counted.

    Each commit is compared with the previous one that day, and each day's first commit with the
    preceding day's last, so no task has to sort a topic partition's full history.
    """
    keys = ["group_id", *PARTITION_KEY]
    offsets = commits.groupBy(*keys, "commit_time").agg(
        F.max("next_offset").alias("to_offset")
    )
    dated_offsets = offsets.withColumn("day", utc_date("commit_time"))
    intraday_window = Window.partitionBy(*keys, "day").orderBy("commit_time")
    cross_day_window = Window.partitionBy(*keys).orderBy("day")
    intraday_df = dated_offsets.withColumn(
        "from_offset", F.lag("to_offset").over(intraday_window)
    )
    cross_day_df = (
        dated_offsets.groupBy(*keys, "day")
        .agg(
            F.min("commit_time").alias("commit_time"),
            min_by("to_offset", "commit_time").alias("to_offset"),
            max_by("to_offset", "commit_time").alias("last_offset"),
        )
        .withColumn("from_offset", F.lag("last_offset").over(cross_day_window))
        .drop("last_offset")
    )
    distance = col("from_offset") - col("to_offset")
    return (
        intraday_df.unionByName(cross_day_df)
        .filter(distance > 0)
        .select(
            *keys,
            "commit_time",
            "from_offset",
            "to_offset",
            distance.alias("rewound_offsets"),
        )
    )


def tail_partitions(messages: DataFrame, count: int = 5) -> DataFrame:
    """Return the last ``count`` messages per partition as text, with any rejection reason."""
    window = Window.partitionBy(*PARTITION_KEY).orderBy(desc("msg_offset"))
    tail = messages.withColumn("place", row_number().over(window)).filter(
        f"place <= {count:d}"
    )
    return decode(tail).select(
        *PARTITION_KEY, "msg_offset", "broker_time", "reason", "payload_json"
    )


def rejection_trend(messages: DataFrame) -> DataFrame:
    """Compute the rejection rate and counts by reason for each arrival hour and topic."""
    reason = col("reason")
    hour = floor_time("broker_time", HOUR).alias("arrival_hour")
    return (
        decode(messages)
        .groupBy(hour, "topic")
        .agg(
            F.count("*").alias("message_count"),
            *[
                count_if(reason == name).alias(f"{name}_count")
                for name in REJECT_REASONS
            ],
            (F.count(reason) / F.count("*")).alias("rejected_share"),
        )
    )


def progress_by_topic(progress: DataFrame) -> DataFrame:
    """Aggregate the processor's progress log by topic."""
    count_cols = [
        "read_count",
        "accepted_count",
        *[f"{reason}_count" for reason in REJECT_REASONS],
    ]
    return progress.groupBy("topic").agg(
        *[F.sum(name).alias(name) for name in count_cols],
        F.count("*").alias("batch_count"),
        F.sum("state_rows").alias("state_rows"),
    )


def progress_by_partition(progress: DataFrame) -> DataFrame:
    """Aggregate the processor's progress log by topic partition."""
    entries = progress.select("topic", "queryable_at", inline("partitions"))
    return entries.groupBy(*PARTITION_KEY).agg(
        F.sum("read_count").alias("read_count"),
        F.sum("accepted_count").alias("accepted_count"),
        F.max("next_offset").alias("next_offset"),
        F.max("queryable_at").alias("commit_time"),
    )


def progress_as_commits(
    progress: DataFrame, group_id: str = PROCESSOR_GROUP
) -> DataFrame:
    """Convert processor offsets to a commit log for ``consumer_lag`` or a replacement consumer."""
    commits = progress_by_partition(progress).withColumn("group_id", lit(group_id))
    return commits.select(OFFSET_COMMITS.names)


def resume_summary(
    messages: DataFrame, start_offsets: DataFrame, progress: DataFrame
) -> DataFrame:
    """Report a resumed processor's start offset, read counts and current offset per partition."""
    join_keys = list(PARTITION_KEY)
    partitions = (
        messages.select(join_keys).distinct().join(start_offsets, join_keys, "left")
    )
    return (
        partitions.join(progress_by_partition(progress), join_keys, "left")
        .fillna({"read_count": 0, "accepted_count": 0})
        .select(
            *join_keys,
            col("committed_offset").alias("start_offset"),
            "read_count",
            "accepted_count",
            (col("read_count") - col("accepted_count")).alias("rejected_count"),
            coalesce("next_offset", "committed_offset").alias("committed_offset"),
        )
    )


def batch_latency(
    progress: DataFrame,
    target_seconds: float = LATENCY_TARGET,
    target_per_second: float = THROUGHPUT_TARGET,
) -> DataFrame:
    """Compute per-batch latency from broker to queryable metric, and cumulative throughput."""
    batches = progress.groupBy("writer", "batch_number").agg(
        F.sum("read_count").alias("message_count"),
        F.min("oldest_broker_time").alias("first_sent_at"),
        F.max("newest_broker_time").alias("last_sent_at"),
        F.max("queryable_at").alias("queryable_at"),
    )
    window = Window.partitionBy("writer").orderBy("batch_number")
    cum_count = F.sum("message_count").over(window)
    start_ts = F.min("first_sent_at").over(window)

    def elapsed_secs(start: Column | str, end: str) -> Column:
        return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND

    return batches.withColumns(
        {
            "min_latency_s": elapsed_secs("last_sent_at", "queryable_at"),
            "max_latency_s": elapsed_secs("first_sent_at", "queryable_at"),
            "sent_per_second": try_divide(
                cum_count, elapsed_secs(start_ts, "last_sent_at")
            ),
            "stored_per_second": try_divide(
                cum_count, elapsed_secs(start_ts, "queryable_at")
            ),
            "meets_latency_target": elapsed_secs("first_sent_at", "queryable_at")
            < target_seconds,
        }
    ).withColumn(
        "meets_throughput_target", col("stored_per_second") >= target_per_second
    )
