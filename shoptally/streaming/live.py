"""Materialized tables that are updated incrementally from a stream."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from heapq import nlargest
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptally.functions.clock import months_between, overlaps, utc_date
from shoptally.operators.joins import broadcast_if_small
from shoptally.operators.versions import deduplicate_by_key
from shoptally.rules import DEFAULT_MONEY_RULES, MoneyRules
from shoptally.schemas import BOOLEAN, LONG, struct_of
from shoptally.sources.table import Batch, TableLayout, MonthlyTable
from shoptally.streaming.runner import StreamSettings, start_stream

_CHANGE_COLUMNS = struct_of(version=LONG, is_removed=BOOLEAN)


class KeyedTable:
    """A merge-on-read table whose primary key is the layout's sort key.

    Upserts append only the changed rows and reads return the latest version of each key, so a
    batch never touches unaffected month partitions. Only a single writer is supported.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.layout = layout
        changelog_layout = layout._replace(
            schema=StructType([*layout.schema, *_CHANGE_COLUMNS])
        )
        self.changes = MonthlyTable(spark, path, changelog_layout)

    def upsert(self, df: DataFrame, batch_id: Batch) -> None:
        """Insert or replace rows. A row marked ``is_removed`` is a tombstone that deletes its key.

        To support deletes, the key must include the time column. ``df`` is evaluated even if the
        batch is already committed, because evaluation is what makes a stream save its state.
        """
        version = lit(self.changes.snapshot().version + 1).cast("long")
        self.changes.publish(
            self.changes.stage(df.withColumn("version", version)), batch_id
        )

    def read(self) -> DataFrame:
        return self._present(self.changes.read()).select(self.layout.schema.names)

    def lookup(
        self,
        keys_df: DataFrame,
        spans: Sequence[tuple[int, int]],
        start: str | None = None,
    ) -> DataFrame:
        """Return the rows within the time ``spans`` that match the key columns in ``keys_df``.

        ``keys_df`` may hold a subset of the key columns. Month partitions outside the spans are
        pruned before file listing. With ``start``, each row covers the interval from that column
        to the table's time column, so later months are read too; a key's start may only decrease.
        """
        snapshot = self.changes.snapshot()
        end = self.layout.time_column
        months = {month for span in spans for month in months_between(*span)}
        if start and months:
            months = {
                part.month for part in snapshot.parts if part.month >= min(months)
            }
        overlaps_spans = overlaps(spans, start or end, end)
        candidates_df = self.changes.read(snapshot.in_months(months)).filter(
            overlaps_spans
        )
        matched_df = candidates_df.join(
            broadcast_if_small(keys_df), keys_df.columns, "left_semi"
        )
        return self._present(matched_df).select(self.layout.schema.names)

    def gather(self) -> None:
        """Compact recent changes. Tombstones are retained because they may mask older rows."""
        self.changes.gather(self._newest)

    def compact(self) -> None:
        """Drop all superseded and deleted rows."""
        self.changes.compact(self._present)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(changes_df, self.layout.sort_key, ["version"])

    def _present(self, changes_df: DataFrame) -> DataFrame:
        return self._newest(changes_df).filter(~col("is_removed").eqNullSafe(True))


def time_spans(
    df: DataFrame, column: str, margin_seconds: int = 0, max_spans: int = 16
) -> list[tuple[int, int]]:
    """Return up to ``max_spans`` inclusive epoch-second ranges covering all times in ``column``.

    Ranges are split at the largest gaps between one day's last timestamp and a later day's first,
    so that a few very late rows do not force a lookup to scan all the weeks in between.
    """
    epoch_seconds = unix_seconds(column)
    daily_bounds_df = df.groupBy(utc_date(column)).agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    )
    daily_bounds = sorted((start, end) for _, start, end in daily_bounds_df.collect())
    if not daily_bounds:
        return []
    gaps = [(earlier[1], later[0]) for earlier, later in pairwise(daily_bounds)]
    largest_gaps = nlargest(max_spans - 1, gaps, key=lambda gap: gap[1] - gap[0])
    starts = sorted([daily_bounds[0][0], *(gap_end for _, gap_end in largest_gaps)])
    ends = sorted([daily_bounds[-1][1], *(gap_start for gap_start, _ in largest_gaps)])
    return [
        (start - margin_seconds, end + margin_seconds)
        for start, end in zip(starts, ends)
    ]


@dataclass
class LiveView(ABC):
    """A materialized view stored at ``path`` and updated after every micro-batch.

    Rows may arrive out of order and arbitrarily late. Restarting from the same checkpoint causes
    no data loss or duplicates.
    """

    layout: ClassVar[TableLayout]

    spark: SparkSession
    path: str
    rules: MoneyRules = DEFAULT_MONEY_RULES

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/rows", self.layout)

    def start(self, stream_df: DataFrame, settings: StreamSettings) -> StreamingQuery:
        def check_owner_and_write(df: DataFrame, batch_id: Batch) -> None:
            if self.table.changes.snapshot().last_batches.keys() - {batch_id.writer}:
                raise ValueError(
                    "this table belongs to another checkpoint; start a new table"
                )
            self.write(df, batch_id)

        return start_stream(
            self.transform(stream_df), check_owner_and_write, "live", settings
        )

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformation; its new or updated rows are passed to ``write``."""

    def write(self, df: DataFrame, batch_id: Batch) -> None:
        self.table.upsert(df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def gather(self) -> None:
        """Compact the small files of recent batches. Cheap, and safe while the stream runs."""
        self.table.gather()

    def compact(self) -> None:
        """Rewrite changed month partitions without obsolete rows. Safe while the stream runs."""
        self.table.compact()
