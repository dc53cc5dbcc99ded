"""Table storage for a single deployment."""

import json
import time
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptally import schemas
from shoptally.extensions import Extension, get_extensions
from shoptally.operators.states import build_event_states, merge_states
from shoptally.operators.versions import IS_COMPACTED
from shoptally.rules import DEFAULT_MONEY_RULES, MoneyRules
from shoptally.session import PARQUET_SETTINGS, run_in_parallel, overridden
from shoptally.sources.catalog import Catalog
from shoptally.sources.files import Folder
from shoptally.sources.table import (
    Batch,
    ConflictError,
    TableLayout,
    MonthlyTable,
    Snapshot,
)

ARCHIVE_LAYOUT = TableLayout(schemas.ARCHIVE, "event_time", schemas.EVENT_KEY)
METRICS_LAYOUT = TableLayout(schemas.STORED_STATES, "time_window", schemas.FULL_KEY)
QUARANTINE_LAYOUT = TableLayout(
    schemas.QUARANTINE, "broker_time", (*schemas.PARTITION_KEY, "msg_offset")
)
PROGRESS_LAYOUT = TableLayout(
    schemas.PROGRESS, "queryable_at", ("writer", "batch_number", "topic")
)

# Writers with this name prefix commit each batch to the archive first, then to the metrics table.
INGEST_WRITER = "ingest"

_RULES_FILE = "_rules.json"
_DATABASES = "_databases"


class Store:
    """The four tables under ``root``.

    Attributes:
        archive: all accepted events. Versions of the same event accumulate until compaction.
        metrics: metric states per minute, topic, event type and channel.
        quarantine: all rejected messages, with the rejection reason and raw bytes.
        progress: the processor's counts and offsets per batch.
        rules: the rules for computing monetary amounts. They are fixed at store creation so that
            all jobs build comparable states; pass None to use the stored rules.
    """

    def __init__(self, spark: SparkSession, root: str, rules: MoneyRules | None = None):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = str(self._folder)
        self.rules = self._checked(rules)
        self.archive = MonthlyTable(spark, f"{self.root}/raw_events", ARCHIVE_LAYOUT)
        self.metrics = MonthlyTable(
            spark, f"{self.root}/metrics_minutely", METRICS_LAYOUT
        )
        self.quarantine = MonthlyTable(
            spark, f"{self.root}/quarantine", QUARANTINE_LAYOUT
        )
        self.progress = MonthlyTable(spark, f"{self.root}/progress", PROGRESS_LAYOUT)
        self._catalogs: dict[str, Catalog] = {}
        for table in (self.archive, self.metrics):
            table.on_change = partial(self._refresh_catalogs, table)

    @property
    def tables(self) -> tuple[MonthlyTable, ...]:
        return self.archive, self.metrics, self.quarantine, self.progress

    def exists(self) -> bool:
        return any(table.snapshot().version for table in self.tables)

    def create(self) -> None:
        """Create any missing tables."""
        self._folder.publish_text(_RULES_FILE, json.dumps(asdict(self.rules)))
        self._checked(self.rules)
        for table in self.tables:
            table.create()

    def load(
        self,
        archive: DataFrame | None,
        states: DataFrame | None,
        batch: Batch | None = None,
    ) -> None:
        """Append exported rows unchanged to the archive, the metrics table or both."""
        df_by_table = {self.archive: archive, self.metrics: states}
        tasks = [
            partial(t.append, df, batch)
            for t, df in df_by_table.items()
            if df is not None
        ]
        with overridden(self.spark, PARQUET_SETTINGS):
            run_in_parallel(self.spark, tasks)

    def record_catalog(self, catalog: Catalog) -> None:
        """Register a catalog database so this store's writers, in any process, keep it in sync."""
        self._folder.publish_text(f"{_DATABASES}/{catalog.database}", "")
        self._catalogs[catalog.database] = catalog

    def extend(self, extension: Extension) -> None:
        """Add a dimension or measure without rewriting existing states.

        A running processor populates it from its next batch; historical data needs a backfill.
        """
        self.metrics.add_column(extension.stored_field())

    def extensions(self) -> list[Extension]:
        return get_extensions(self.metrics.snapshot().schema)

    def marked_archive(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the archive, flagging compacted months so reports can skip deduplicating them."""
        snapshot = snapshot or self.archive.snapshot()
        is_compacted = ~col("event_month").isin(*snapshot.uncompacted_months())
        df = self.archive.read(snapshot, with_month=True)
        return df.withColumn(IS_COMPACTED, is_compacted).drop("event_month")

    def states_of(self, events_df: DataFrame) -> DataFrame:
        """Aggregate parsed events into this store's metric states, one per key."""
        return merge_states(
            build_event_states(events_df, self.rules, self.extensions())
        )

    def aligned_snapshots(
        self, patience_seconds: float = 60
    ) -> tuple[Snapshot, Snapshot]:
        """Return archive and metrics snapshots once every archived ingest batch is in both.

        Rebuilding metrics while a batch is only in the archive would double-count that batch once
        its states are committed.
        """
        deadline = time.monotonic() + patience_seconds
        while True:
            metrics = self.metrics.snapshot()
            archive = self.archive.snapshot()
            archived_batches = map(Batch._make, archive.last_batches.items())
            if all(
                metrics.holds(b)
                for b in archived_batches
                if b.writer.startswith(INGEST_WRITER)
            ):
                return archive, metrics
            if time.monotonic() >= deadline:
                raise ConflictError(
                    "the processor stopped between its writes; restart it first"
                )
            time.sleep(0.1)

    def _refresh_catalogs(self, table: MonthlyTable) -> None:
        for database in self._folder.names(f"{_DATABASES}/[A-Za-z]*"):
            self._catalogs.setdefault(database, Catalog(self, database)).follow(table)

    def _checked(self, rules: MoneyRules | None) -> MoneyRules:
        if not self._folder.has(_RULES_FILE):
            return rules or DEFAULT_MONEY_RULES
        config = json.loads(self._folder.read_text(_RULES_FILE))
        sources = config["gmv_sources"]
        stored_rules = MoneyRules(
            None if sources is None else tuple(sources), config["nested_amounts"]
        )
        if rules not in (None, stored_rules):
            raise ValueError(f"{self.root} was created with {stored_rules}")
        return stored_rules
