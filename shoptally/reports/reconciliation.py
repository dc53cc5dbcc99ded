"""Reconciliation checks between the topics, the archive and the metrics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from shoptally.functions.numbers import money_differs
from shoptally.operators.joins import broadcast_if_small
from shoptally.operators.messages import parse_valid_events
from shoptally.operators.offsets import filter_consumed, get_group_offsets
from shoptally.operators.states import archive_states
from shoptally.rules import PROCESSOR_GROUP, DEFAULT_MONEY_RULES, MoneyRules
from shoptally.schemas import EVENT_KEY, FULL_KEY, PARTITION_KEY
from shoptally.workspace import materialize

COMPARED_SUMS = {
    "events": "total_events_state",
    "gmv": "total_gmv_state",
    "refunds": "refund_sum_state",
}


def compare_totals(sides: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return ``<side>_rows``, ``_events``, ``_gmv`` and ``_refunds`` per key, or 0 if absent.

    A single aggregation over the union replaces per-side aggregations and an outer join.
    """
    tagged_dfs = [
        states.select(*keys, *COMPARED_SUMS.values(), lit(side).alias("side"))
        for side, states in sides.items()
    ]
    agg_exprs = []
    for side in sides:
        is_side = col("side") == side
        agg_exprs.append(count_if(is_side).alias(f"{side}_rows"))
        for name, state_col in COMPARED_SUMS.items():
            total = F.sum(when(is_side, col(state_col)).otherwise(0))
            agg_exprs.append(total.alias(f"{side}_{name}"))
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*keys).agg(*agg_exprs)


def _count_differs() -> Column:
    return col("archive_events") != col("metric_events")


def _amount_differs() -> Column:
    gmv, refunds = (
        money_differs(f"archive_{n}", f"metric_{n}") for n in ("gmv", "refunds")
    )
    return gmv | refunds


def reconcile(
    archive: DataFrame, states: DataFrame, rules: MoneyRules = DEFAULT_MONEY_RULES
) -> DataFrame:
    """Find and classify mismatches between states and the archive's current events per full key."""
    finding = (
        when(col("metric_rows") == 0, "missing_in_metrics")
        .when(col("archive_rows") == 0, "missing_in_archive")
        .when(_count_differs(), "count_differs")
        .when(_amount_differs(), "amount_differs")
    )
    sides = {"archive": archive_states(archive, rules), "metric": states}
    totals = compare_totals(sides, FULL_KEY).select(
        *FULL_KEY,
        finding.alias("finding"),
        *[f"{side}_{name}" for name in COMPARED_SUMS for side in sides],
    )
    return totals.filter(col("finding").isNotNull())


def find_drifted_minutes(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the minutes in which the expected and stored states differ for any full key."""
    totals = compare_totals({"archive": expected, "metric": stored}, FULL_KEY)
    return (
        totals.filter(_count_differs() | _amount_differs())
        .select("time_window")
        .distinct()
    )


def find_unarchived_messages(
    messages: DataFrame,
    commits: DataFrame,
    archive: DataFrame,
    group_id: str = PROCESSOR_GROUP,
) -> DataFrame:
    """Return valid messages consumed by a group whose events are missing from the archive.

    Messages without an event id cannot be traced. Both sides are deduplicated on the event key
    before the anti join, so a heavily duplicated event does not cause skew.
    """
    keys = list(EVENT_KEY)
    consumed = materialize(
        parse_valid_events(
            filter_consumed(messages, get_group_offsets(commits, group_id))
        )
        .filter(col("event_id").isNotNull())
        .select(*PARTITION_KEY, "msg_offset", "broker_time", *keys, "event_type")
    )
    missing = (
        consumed.select(keys)
        .distinct()
        .join(archive.select(keys).distinct(), keys, "left_anti")
    )
    missing = broadcast_if_small(materialize(missing))
    return consumed.join(missing, keys, "left_semi").select(consumed.columns)
