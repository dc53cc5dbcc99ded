"""Archive backup and restore in JSON Lines, to retain history outside the topics and the store."""

import json
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, isnull

from shoptally import schemas
from shoptally.functions.clock import month_key
from shoptally.operators.messages import LOSSLESS_JSON_OPTIONS
from shoptally.sources.files import Folder
from shoptally.sources.store import Store
from shoptally.sources.table import Batch

_SUMMARY_FILE = "_summary.json"


class BackupError(RuntimeError):
    """Raised when a backup is incomplete or fails row count validation."""


def export_archive(
    archive: DataFrame, backup_dir: str, compression: str = "none"
) -> None:
    """Export all rows, partitioned by event month. ``backup_dir`` must not already exist."""
    df = archive.select(
        *schemas.ARCHIVE.names, month_key("event_time").alias("event_month")
    )
    writer = df.write.options(**LOSSLESS_JSON_OPTIONS, compression=compression)
    writer.partitionBy("event_month").json(backup_dir)
    summary = json.dumps({"rows": archive.count()})
    Folder(archive.sparkSession, backup_dir).publish_text(_SUMMARY_FILE, summary)


def read_backup(spark: SparkSession, backup_dir: str) -> DataFrame:
    """Read a backup, failing the job on malformed records or missing required fields."""
    reader = spark.read.schema(schemas.ARCHIVE).options(mode="FAILFAST", timeZone="UTC")
    df = reader.json(backup_dir).select(schemas.ARCHIVE.names)
    required_columns = [name for name in schemas.ARCHIVE.names if name != "event_id"]
    is_incomplete = reduce(or_, map(isnull, required_columns))
    return df.filter(
        assert_true(~is_incomplete, "a backup line lacks a field").isNull()
    )


def restore_archive(store: Store, backup_dir: str) -> None:
    """Append a backup to the archive atomically and idempotently."""
    folder = Folder(store.spark, backup_dir)
    if not folder.has(_SUMMARY_FILE):
        raise BackupError(f"{backup_dir} is not a finished backup")
    expected = json.loads(folder.read_text(_SUMMARY_FILE))["rows"]
    staged = store.archive.stage(read_backup(store.spark, backup_dir))
    actual = store.archive.read(staged).count()
    if actual != expected:
        raise BackupError(
            f"{backup_dir} holds {actual} rows, but {expected} were exported"
        )
    store.archive.publish(staged, Batch(f"restore/{backup_dir}"))
