"""Spark session configuration and utilities.

These settings affect performance only, so any session produces the same results.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

PARQUET_SETTINGS = {
    # The default, INT96, has no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Pushed-down filters otherwise use the hybrid Julian calendar, which skips ten days in 1582.
    "spark.sql.datetime.java8API.enabled": "true",
}

SESSION_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A single batch roughly fills the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column costs more than processing a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("shoptally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [
        key for key, value in settings.items() if original_settings[key] != value
    ]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if original_settings[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_settings[key])


def run_in_parallel(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and wait for all of them to finish.

    Actions inherit the caller's job group, so stopping a stream also cancels them.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
