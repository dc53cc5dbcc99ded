"""Month-partitioned Parquet tables with atomic commits.

Spark writes each change to a new directory. A small manifest then lists the directories that make
up the table::

    _manifests/000000000007.json
    write_id=append-1f0c/event_month=202603/part-00000.parquet

Readers only see data listed in a manifest, so failed writes are invisible and rewrites do not
affect running queries. Files are never overwritten; ``retired_folders`` lists cleanup candidates.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from shoptally.functions.clock import TimeRange, month_key
from shoptally.schemas import INT, STRING, struct_of
from shoptally.session import PARQUET_SETTINGS, overridden
from shoptally.sources.files import Folder

FOLDER_COLUMNS = struct_of(write_id=STRING, event_month=INT)
_MANIFESTS_DIR = "_manifests"

CompactionFn = Callable[[DataFrame], DataFrame]


class ConflictError(RuntimeError):
    """A concurrent job modified data this job read. Nothing was committed, so retrying is safe."""


class TableLayout(NamedTuple):
    """A table's schema, time column for monthly partitioning, and sort order within files."""

    schema: StructType
    time_column: str
    sort_key: tuple[str, ...]


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically per writer."""

    writer: str
    number: int = 0


class Part(NamedTuple):
    """A partition containing the rows that one write added to one month."""

    write_id: str
    month: int

    @property
    def kind(self) -> str:
        """The operation that wrote this part, such as 'append' or 'compact'."""
        return self.write_id.partition("-")[0]

    @property
    def folder(self) -> str:
        return f"write_id={self.write_id}/event_month={self.month}"


@dataclass(frozen=True)
class Snapshot:
    """A table, or a subset of its parts, at a specific version.

    Attributes:
        fresh: the appended parts not yet reserved or replaced by a rewrite.
        last_batches: the highest committed batch number for each writer.
    """

    version: int
    schema: StructType
    parts: frozenset[Part] = frozenset()
    fresh: frozenset[Part] = frozenset()
    last_batches: Mapping[str, int] = field(default_factory=dict)

    def in_months(self, months: Iterable[int] | None) -> "Snapshot":
        """Filter the snapshot to the given months; None keeps all months."""
        if months is None:
            return self
        month_set = set(months)
        return replace(
            self, parts=frozenset(p for p in self.parts if p.month in month_set)
        )

    def uncompacted_months(self) -> set[int]:
        """Return the months that have changed since their last compaction."""
        return {part.month for part in self.parts if part.kind != "compact"}

    def holds(self, batch: Batch) -> bool:
        return self.last_batches.get(batch.writer, -1) >= batch.number

    def after(self, batch: Batch | None) -> "Snapshot":
        return replace(
            self, last_batches={**self.last_batches, **dict([batch] if batch else [])}
        )


class MonthlyTable:
    """A month-partitioned table at ``path``. Reads return no rows until the first write."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.on_change: Callable[[], None] | None = None
        self._folder = Folder(spark, path)
        self._seen = Snapshot(0, layout.schema)
        # Suffix added to every write ID so this instance can identify the directories it wrote.
        self._own_mark = uuid4().hex[:16]

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Manifests are listed only if the oldest have been deleted."""
        snapshot, folder = self._seen, self._folder
        version = folder.last_number(_manifest_name, snapshot.version)
        if not folder.has(_manifest_name(version)):
            latest_manifest = folder.last_name(f"{_MANIFESTS_DIR}/*.json")
            version = (
                int(latest_manifest.removesuffix(".json"))
                if latest_manifest
                else version
            )
        if version != snapshot.version:
            self._seen = snapshot = self.snapshot_at(version)
        return snapshot

    def snapshot_at(self, version: int) -> Snapshot:
        return _parse_manifest(self._folder.read_text(_manifest_name(version)))

    def read(
        self, snapshot: Snapshot | None = None, with_month: bool = False
    ) -> DataFrame:
        """Read a snapshot, defaulting to the latest."""
        snapshot = snapshot or self.snapshot()
        reader = self.spark.read.schema(StructType([*snapshot.schema, *FOLDER_COLUMNS]))
        if snapshot.parts:
            reader = reader.option("basePath", self.path)
        df = reader.parquet(
            *[f"{self.path}/{part.folder}" for part in sorted(snapshot.parts)]
        )
        defaults = {
            c.name: c.metadata["default"] for c in snapshot.schema if c.metadata
        }
        df = df.fillna(defaults) if defaults else df
        return df.drop("write_id") if with_month else df.drop(*FOLDER_COLUMNS.names)

    def read_range(self, time_range: TimeRange, with_month: bool = False) -> DataFrame:
        """Read the rows in a time range, pruning other months before listing files."""
        df = self.read(self.snapshot().in_months(time_range.months()), with_month)
        return df.filter(time_range.holds(self.layout.time_column))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._commit(lambda current: None if current.version else current)

    def add_column(self, column: StructField) -> None:
        """Add a column to the schema. Existing rows read as the ``default`` in its metadata."""

        def evolve_schema(current: Snapshot) -> Snapshot | None:
            if column.name not in current.schema.names:
                return replace(current, schema=StructType([*current.schema, column]))
            if current.schema[column.name] != column:
                raise ValueError(f"column {column.name} exists with another definition")
            return None

        self._commit(evolve_schema)

    def append(self, df: DataFrame, batch: Batch | None = None) -> Snapshot:
        """Append rows unless ``batch`` is already committed. Return the added parts."""
        if batch and (current := self.snapshot()).holds(batch):
            return current.in_months([])
        return self.publish(self.stage(df), batch)

    def reserve(self, base: Snapshot) -> None:
        """Exclude these parts from ``gather``, whose frequent runs would abort any long rewrite."""

        def reserve_parts(current: Snapshot) -> Snapshot | None:
            self._require(base.parts <= current.parts)
            return (
                replace(current, fresh=current.fresh - base.parts)
                if current.fresh & base.parts
                else None
            )

        self._commit(reserve_parts)

    def replace(
        self,
        base: Snapshot,
        df: DataFrame,
        kind: str = "replace",
        batch: Batch | None = None,
    ) -> Snapshot:
        """Replace ``base``, a snapshot of whole months, with ``df``, preserving later appends."""
        self.reserve(base)
        staged = self.stage(df, kind)

        def swap_parts(current: Snapshot) -> Snapshot:
            concurrent_parts = (
                current.in_months(part.month for part in staged.parts).parts
                - base.parts
            )
            self._require(
                base.parts <= current.parts
                and all(part.kind != "replace" for part in concurrent_parts)
            )
            return replace(
                current.after(batch), parts=current.parts - base.parts | staged.parts
            )

        self._commit(swap_parts)
        return staged

    def compact(
        self, compaction_fn: CompactionFn, months: Iterable[int] | None = None
    ) -> None:
        """Rewrite each uncompacted month by applying ``compaction_fn`` to all its rows."""
        selected = self.snapshot().in_months(months)
        base = selected.in_months(selected.uncompacted_months())
        if base.parts:
            self.replace(base, compaction_fn(self.read(base)), kind="compact")

    def gather(self, compaction_fn: CompactionFn) -> None:
        """Run a minor compaction: rewrite newly appended parts without reading older ones."""
        base = self.snapshot()
        if not (input_parts := base.fresh):
            return
        staged = self.stage(
            compaction_fn(self.read(replace(base, parts=input_parts))), kind="gather"
        )

        def swap_parts(current: Snapshot) -> Snapshot:
            self._require(input_parts <= current.fresh)
            return replace(
                current,
                parts=current.parts - input_parts | staged.parts,
                fresh=current.fresh - input_parts,
            )

        self._commit(swap_parts)

    def stage(self, df: DataFrame, kind: str = "append") -> Snapshot:
        """Write rows that stay invisible until ``publish``. Missing columns are filled with null.

        Each task sorts and writes its own partition. Shuffling by month would skew nearly all of
        a streaming micro-batch onto one task.
        """
        current = self.snapshot()
        write_id = f"{kind}-{uuid4().hex[:16]}{self._own_mark}"
        output_path = f"{self.path}/write_id={write_id}"
        sorted_df = (
            _conform_to_schema(df, current.schema)
            .withColumn("event_month", self._month)
            .sortWithinPartitions("event_month", *self.layout.sort_key)
        )
        with overridden(df.sparkSession, PARQUET_SETTINGS):
            sorted_df.write.partitionBy("event_month").parquet(output_path)
        return replace(current, parts=self._parts_of(write_id))

    def publish(self, staged: Snapshot, batch: Batch | None = None) -> Snapshot:
        """Commit staged parts unless ``batch`` is already committed. Return the added parts."""

        def add_parts(current: Snapshot) -> Snapshot | None:
            if batch and current.holds(batch):
                return None
            parts = current.parts | staged.parts
            fresh = current.fresh | staged.parts
            return replace(current.after(batch), parts=parts, fresh=fresh)

        return staged if self._commit(add_parts) else staged.in_months([])

    def retired_folders(self) -> list[str]:
        """List unreferenced directories: replaced parts and in-progress or failed writes.

        A directory is safe to delete once it has been listed longer than any query or write takes.
        """
        return [f"{self.path}/{part.folder}" for part in self._retired("*")]

    def discard_own_retired(self) -> None:
        """Delete unreferenced directories this instance wrote. Do not call while it is writing."""
        for part in self._retired(f"*{self._own_mark}"):
            self._folder.discard(part.folder)

    def _retired(self, write_id_pattern: str) -> list[Part]:
        names = self._folder.names(f"write_id={write_id_pattern}")
        written_parts = {
            part for name in names for part in self._parts_of(name.partition("=")[2])
        }
        return sorted(written_parts - self.snapshot().parts)

    @cached_property
    def _month(self) -> Column:
        return month_key(self.layout.time_column)

    def _parts_of(self, write_id: str) -> frozenset[Part]:
        names = self._folder.names(f"write_id={write_id}/event_month=*")
        return frozenset(Part(write_id, int(name.partition("=")[2])) for name in names)

    def _require(self, is_unchanged: bool) -> None:
        if not is_unchanged:
            raise ConflictError(
                f"another job is rewriting the same months of {self.path}"
            )

    def _commit(self, update_fn: Callable[[Snapshot], Snapshot | None]) -> bool:
        """Apply ``update_fn`` to the latest snapshot and commit the result as the next version.

        Retry if another writer commits first. Return False if ``update_fn`` returns None.
        """
        while (updated := update_fn(self.snapshot())) is not None:
            updated = replace(updated, version=updated.version + 1)
            if self._folder.publish_text(
                _manifest_name(updated.version), _serialize_manifest(updated)
            ):
                self._seen = updated
                break
        if self.on_change:
            self.on_change()
        return updated is not None


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    actual_types = dict(df.dtypes)
    expected_types = {column.name: column.dataType.simpleString() for column in schema}
    for name, data_type in expected_types.items():
        if actual_types.get(name, data_type) != data_type:
            raise TypeError(f"expected {name}:{data_type}, got {actual_types[name]}")
    return df.selectExpr(
        *[
            f"`{n}`" if n in actual_types else f"CAST(NULL AS {t}) AS `{n}`"
            for n, t in expected_types.items()
        ]
    )


def _manifest_name(version: int) -> str:
    return f"{_MANIFESTS_DIR}/{version:012d}.json"


def _serialize_manifest(snapshot: Snapshot) -> str:
    parts = {"parts": sorted(snapshot.parts), "fresh": sorted(snapshot.fresh)}
    return json.dumps(
        {**vars(snapshot), "schema": snapshot.schema.jsonValue(), **parts}
    )


def _parse_manifest(text: str) -> Snapshot:
    manifest = json.loads(text)
    parts = {
        name: frozenset(map(Part._make, manifest[name])) for name in ("parts", "fresh")
    }
    return Snapshot(
        **{**manifest, "schema": StructType.fromJson(manifest["schema"]), **parts}
    )
