"""Metric states: partial aggregates that give the same totals however they are split or merged.

Column roles follow a naming convention:

* ``unique_*_state`` holds a list of ids and ``unique_*_sketch`` a distinct-count sketch. A state's
  ids are the union of both; either column may be null or missing.
* Every other ``*_state`` column is a sum.
* The remaining columns form the grouping key.

States with only id lists give exact distinct counts. Merging converts lists to sketches, because
the list for a hot key can grow without bound.
"""

from collections.abc import Sequence
from functools import partial, reduce
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    posexplode_outer,
    size,
    when,
    xxhash64,
)

from shoptally.extensions import Extension
from shoptally.functions import events, payload, sketches
from shoptally.functions.clock import MINUTE, floor_time
from shoptally.operators.versions import latest_versions
from shoptally.rules import MISSING_IDS, ORDER, REFUND, DEFAULT_MONEY_RULES, MoneyRules
from shoptally.session import get_shuffle_partitions

ORDERS = "unique_orders"
USERS = "unique_users"
_ID_KINDS = (ORDERS, USERS)
_ID_FORMATS = ("state", "sketch")

# Maps the built-in sum columns to their output column names.
TOTAL_NAMES = {
    "total_events_state": "total_events_count",
    "total_gmv_state": "total_gmv_sum",
    "refund_sum_state": "total_refund_sum",
    "refunded_order_count_state": "total_refunded_order_count",
}

# Below this task count, the partial sketches for one key total at most a few dozen MiB.
_MIN_TASKS_TO_SALT = 32


def event_state_columns(rules: MoneyRules = DEFAULT_MONEY_RULES) -> dict[str, Column]:
    """Return the expressions that compute an event's state from its columns and parsed payload."""
    return {
        "time_window": floor_time("event_time", MINUTE),
        "event_source": col("event_source"),
        "event_type": col("event_type"),
        "dimension_channel": col("dimension_channel"),
        "total_events_state": lit(1).cast("long"),
        "total_gmv_state": events.gmv(rules),
        "unique_users_state": array("user_id"),
        "unique_orders_state": array("order_id"),
        "refund_sum_state": events.refund(rules),
        "refunded_order_count_state": events.is_refund().cast("long"),
    }


def build_event_states(
    parsed_df: DataFrame,
    rules: MoneyRules = DEFAULT_MONEY_RULES,
    extensions: Sequence[Extension] = (),
) -> DataFrame:
    """Build one state per event, with ids stored as lists."""
    columns = event_state_columns(rules) | {
        ext.column: ext.value() for ext in extensions
    }
    return parsed_df.withColumns(columns).select(*columns)


def archive_states(
    archive: DataFrame,
    rules: MoneyRules = DEFAULT_MONEY_RULES,
    extensions: Sequence[Extension] = (),
    deduplicate: bool = True,
) -> DataFrame:
    """Build one state per current event, or per archive row if ``deduplicate`` is false."""
    df = archive if extensions else payload.prune_payloads(archive, ORDER, REFUND)
    df = latest_versions(df) if deduplicate else df
    return build_event_states(payload.with_payload(df), rules, extensions)


def merge_states(
    states: DataFrame,
    keys: Sequence[str] | None = None,
    lg: int = sketches.STATE_LG_NOM_ENTRIES,
) -> DataFrame:
    """Aggregate states into one mergeable state per key; ``keys`` defaults to all key columns.

    Each task emits sketches of bounded size. On a cluster, even these would overload the single
    task that merges a hot key, so states are first pre-aggregated by a salted key.
    """
    keys = get_key_columns(states) if keys is None else keys
    if (salt_count := _get_salt_count(states)) > 1:
        id_columns = [name for name in states.columns if name.startswith(_ID_KINDS)]
        salted_df = states.withColumn(
            "_share", pmod(xxhash64(*id_columns), lit(salt_count))
        )
        states = _merge(salted_df, [*keys, "_share"], lg)
    return _merge(states, keys, lg)


def finalize_states(states: DataFrame) -> DataFrame:
    """Convert the output of ``merge_states`` to final sums and estimated distinct counts."""
    return states.select(
        *get_key_columns(states),
        *[
            col(name).alias(get_total_column_name(name))
            for name in get_sum_columns(states)
        ],
        *[
            sketches.estimate_distinct(f"{kind}_sketch").alias(f"{kind}_count")
            for kind in get_id_kinds(states)
        ],
    )


def totals(states: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Compute sums and distinct counts per key; ``keys`` defaults to all key columns.

    Counts are exact if all ids are stored as lists. The id is then part of the first shuffle key,
    which spreads a high-traffic minute across all tasks.
    """
    keys = get_key_columns(states) if keys is None else keys
    if not has_only_id_lists(states):
        return finalize_states(merge_states(states, keys))
    # Concatenate the lists before exploding, giving one row per id with no further expansion.
    id_kinds = get_id_kinds(states)
    sum_columns = get_sum_columns(states)
    id_lists = [coalesce(f"{kind}_state", array()) for kind in id_kinds]
    df = states.select("*", size(id_lists[0]).alias("_split")).select(
        "*", posexplode_outer(concat(*id_lists)).alias("_position", "_id")
    )
    is_first = coalesce("_position", lit(0)) == 0
    kind_index = (col("_position") >= col("_split")).cast("int").alias("_kind")
    sum_aggs = [F.sum(when(is_first, col(name))).alias(name) for name in sum_columns]
    id_keys = [*keys, kind_index, "_id"]
    per_id_df = (
        df.groupBy(id_keys).agg(*sum_aggs)
        if sum_columns
        else df.select(id_keys).distinct()
    )
    return per_id_df.groupBy(*keys).agg(
        *[F.sum(name).alias(get_total_column_name(name)) for name in sum_columns],
        *[
            count(when(col("_kind") == index, col("_id"))).alias(f"{name}_count")
            for index, name in enumerate(id_kinds)
        ],
    )


def drop_id_columns(states: DataFrame, *kinds: str) -> DataFrame:
    """Drop the id columns of the given kinds (all by default) so they are pruned from the scan."""
    return states.drop(
        *[f"{kind}_{fmt}" for kind in kinds or _ID_KINDS for fmt in _ID_FORMATS]
    )


def remove_missing_ids(states: DataFrame) -> DataFrame:
    """Remove the placeholders for missing ids from the id lists."""
    require_id_lists(states)
    id_columns = [f"{kind}_state" for kind in get_id_kinds(states)]
    missing_ids = lit(list(MISSING_IDS))
    return states.withColumns(
        {name: array_except(name, missing_ids) for name in id_columns}
    )


def has_only_id_lists(states: DataFrame) -> bool:
    """Return whether the states have at least one id list column and no id sketch columns."""
    return bool(get_id_kinds(states)) and not get_id_kinds(states, ["sketch"])


def require_id_lists(states: DataFrame) -> None:
    if not has_only_id_lists(states):
        raise ValueError(
            "this needs the ids themselves: build the states with archive_states"
        )


def get_key_columns(states: DataFrame) -> list[str]:
    return [name for name in states.columns if not name.endswith(("_state", "_sketch"))]


def get_sum_columns(states: DataFrame) -> list[str]:
    id_columns = [f"{kind}_state" for kind in _ID_KINDS]
    return [
        name
        for name in states.columns
        if name.endswith("_state") and name not in id_columns
    ]


def get_id_kinds(states: DataFrame, formats: Sequence[str] = _ID_FORMATS) -> list[str]:
    """Return the id kinds (``ORDERS``, ``USERS``) present in any of the given formats."""
    columns = states.columns
    return [
        kind for kind in _ID_KINDS if any(f"{kind}_{fmt}" in columns for fmt in formats)
    ]


def get_total_column_name(sum_column: str) -> str:
    return TOTAL_NAMES.get(sum_column, sum_column.removesuffix("_state") + "_sum")


def _get_salt_count(states: DataFrame) -> int:
    """Return the number of salts per key, where 1 means no salting.

    Sum-only states are tiny and streaming micro-batches are bounded, so neither is salted.
    """
    if states.isStreaming or not get_id_kinds(states):
        return 1
    num_partitions = get_shuffle_partitions(states.sparkSession)
    return isqrt(num_partitions) if num_partitions >= _MIN_TASKS_TO_SALT else 1


def _merge(states: DataFrame, keys: Sequence[str], lg: int) -> DataFrame:
    def merge_ids(kind: str) -> Column:
        sketch_aggs = []
        if kind in get_id_kinds(states, ["state"]):
            sketch_aggs.append(sketches.sketch_agg(f"_ids.{kind}", lg))
        if kind in get_id_kinds(states, ["sketch"]):
            sketch_aggs.append(sketches.union_agg(f"{kind}_sketch", lg))
        return reduce(partial(sketches.union, lg=lg), sketch_aggs).alias(
            f"{kind}_sketch"
        )

    sum_aggs = [F.sum(name).alias(name) for name in get_sum_columns(states)]
    return (
        _explode_id_lists(states)
        .groupBy(*keys)
        .agg(*sum_aggs, *map(merge_ids, get_id_kinds(states)))
    )


def _explode_id_lists(states: DataFrame) -> DataFrame:
    """Zip and explode the id lists into rows with one id of each kind in the ``_ids`` struct.

    Only a state's first row keeps its sums and sketches, so a single aggregation can merge all
    columns without double counting.
    """
    if not (list_kinds := get_id_kinds(states, ["state"])):
        return states
    id_lists = [coalesce(f"{kind}_state", array()).alias(kind) for kind in list_kinds]
    df = states.select(
        "*", posexplode_outer(arrays_zip(*id_lists)).alias("_position", "_ids")
    )
    is_first = coalesce("_position", lit(0)) == 0
    agg_columns = [
        *get_sum_columns(states),
        *(f"{k}_sketch" for k in get_id_kinds(states, ["sketch"])),
    ]
    return df.withColumns({name: when(is_first, col(name)) for name in agg_columns})
