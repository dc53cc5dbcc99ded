"""Temporary storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoptally.session import is_local, overridden
from shoptally.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, shuffle files stay on the executors' disks until garbage collection runs.
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if shared_dir := configured_dir or spark.sparkContext.getCheckpointDir():
        return shared_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def new_temp_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, retained until the application exits."""
    parent = get_shared_folder(spark).rstrip("/")
    return f"{parent}/{Folder(spark, parent).make_temporary()}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back to truncate lineage.

    Parquet files give the optimizer an actual size. A checkpoint keeps its plan's size estimate,
    and in iterative joins those estimates multiply until query planning hangs.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "step")
    with overridden(spark, _DROP_SHUFFLE_FILES):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
