"""Consumer group offsets and offset-based message filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from shoptally.operators.joins import broadcast_if_small
from shoptally.schemas import PARTITION_KEY
from shoptally.workspace import materialize


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the most recent ``committed_offset`` per group and partition, even after a rewind."""
    latest_offset = F.max(struct("commit_time", "next_offset"))["next_offset"]
    return commits.groupBy("group_id", *PARTITION_KEY).agg(
        latest_offset.alias("committed_offset")
    )


def get_group_offsets(commits: DataFrame, group_id: str) -> DataFrame:
    """Snapshot a group's committed offsets for joining to messages, broadcasting them if small."""
    offsets = get_committed_offsets(commits.filter(col("group_id") == group_id)).drop(
        "group_id"
    )
    return broadcast_if_small(materialize(offsets))


def collect_offsets(offsets_df: DataFrame) -> dict[str, dict[int, int]]:
    """Collect a group's offsets, one row per partition, as ``{topic: {partition: offset}}``."""
    offsets: dict[str, dict[int, int]] = {}
    for topic, partition, offset in offsets_df.select(
        *PARTITION_KEY, "committed_offset"
    ).collect():
        offsets.setdefault(topic, {})[partition] = offset
    return offsets


def filter_unconsumed(messages: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return messages at or after the committed offset, or in a partition with no commit.

    Offsets are inlined as literals so that predicate pushdown lets a file scan skip earlier data.
    """
    offsets = collect_offsets(offsets_df)
    is_unconsumed = ~col("topic").isin(*offsets)
    for topic, partitions in offsets.items():
        predicates = [
            f"partition_id = {p:d} AND msg_offset >= {o:d}"
            for p, o in partitions.items()
        ]
        offset_filter = expr(" OR ".join(predicates)) | ~col("partition_id").isin(
            *partitions
        )
        is_unconsumed |= (col("topic") == topic) & offset_filter
    return messages.filter(is_unconsumed)


def filter_consumed(messages: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return messages before the group's committed offsets."""
    joined_df = messages.join(offsets_df, list(PARTITION_KEY))
    return joined_df.filter(col("msg_offset") < col("committed_offset")).select(
        messages.columns
    )
