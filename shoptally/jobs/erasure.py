"""Apply user deletion requests to the archive and metrics tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, theta_intersection

from shoptally.functions import sketches
from shoptally.functions.clock import MINUTE, floor_time, month_key
from shoptally.functions.payload import with_payload
from shoptally.operators.joins import broadcast_if_small
from shoptally.schemas import FULL_KEY
from shoptally.sources.store import Store
from shoptally.workspace import materialize

_KEY_COLUMNS = list(FULL_KEY)


def erase_users(store: Store, users: DataFrame) -> list[str]:
    """Delete all archive rows for each ``user_id`` and rebuild metrics for the affected keys.

    Only affected months are rewritten. Metrics are updated first because a retry needs the archive
    rows to identify which keys to rebuild. The quarantine, topics and backups are not searched.

    Replaced files are deleted if this ``store`` instance wrote them. Folders from earlier runs are
    only retired and their paths returned; erasure is not complete until their owner deletes them.
    """
    users = broadcast_if_small(materialize(users.select("user_id").distinct()))
    archive, metrics = store.aligned_snapshots()
    store.archive.reserve(archive)
    store.metrics.reserve(metrics)

    def read_events(months: list[int] | None, join_type: str) -> DataFrame:
        df = store.archive.read(archive.in_months(months)).join(
            users, "user_id", join_type
        )
        return df.withColumn("time_window", floor_time("event_time", MINUTE))

    archive_keys = materialize(
        read_events(None, "left_semi").select(_KEY_COLUMNS).distinct()
    )
    affected_keys = materialize(
        archive_keys.union(
            _find_keys_with_users(store.metrics.read(metrics), users)
        ).distinct()
    )
    if months := _collect_months(affected_keys):
        keys = broadcast_if_small(affected_keys)
        snapshot = metrics.in_months(months)
        remaining_events = read_events(months, "left_anti").join(
            keys, _KEY_COLUMNS, "left_semi"
        )
        rebuilt = store.states_of(with_payload(remaining_events))
        unchanged = store.metrics.read(snapshot).join(keys, _KEY_COLUMNS, "left_anti")
        store.metrics.replace(
            snapshot, unchanged.unionByName(rebuilt, allowMissingColumns=True)
        )
    if months := _collect_months(archive_keys):
        store.archive.replace(
            archive.in_months(months), read_events(months, "left_anti")
        )

    for table in (store.archive, store.metrics):
        table.discard_own_retired()
    return store.archive.retired_folders() + store.metrics.retired_folders()


def _find_keys_with_users(states: DataFrame, users: DataFrame) -> DataFrame:
    """Return the keys of states whose user ID array or sketch contains any of ``users``."""
    state_users = states.select(
        *_KEY_COLUMNS, explode("unique_users_state").alias("user_id")
    )
    exact_lg = max(users.count().bit_length(), sketches.STATE_LG_NOM_ENTRIES)
    users_sketch = users.agg(sketches.sketch_agg("user_id", exact_lg)).scalar()
    in_sketch = (
        sketches.estimate_distinct(
            theta_intersection("unique_users_sketch", users_sketch)
        )
        > 0
    )
    array_matches = state_users.join(users, "user_id", "left_semi")
    return array_matches.select(_KEY_COLUMNS).union(
        states.filter(in_sketch).select(_KEY_COLUMNS)
    )


def _collect_months(keys: DataFrame) -> list[int]:
    return [
        month for (month,) in keys.select(month_key("time_window")).distinct().collect()
    ]
