"""Temporary stores for running plans."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.sources.store import Store
from shoptally.streaming.runner import StreamSettings
from shoptally.workspace import new_temp_path


def create_store(
    spark: SparkSession,
    archive: DataFrame | None = None,
    states: DataFrame | None = None,
) -> Store:
    """Create a store in the shared directory and load the given rows without merging them."""
    store = Store(spark, new_temp_path(spark, "store"))
    store.load(archive, states)
    return store


def catch_up_settings(store: Store) -> StreamSettings:
    """Return stream settings that process all available data and then stop."""
    return StreamSettings(checkpoint=f"{store.root}/_checkpoint")
