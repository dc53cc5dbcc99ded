"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from shoptally.cli import PLANS
from shoptally.functions.clock import utc
from shoptally.jobs.compaction import compact_archive
from shoptally.jobs.rebuilding import backfill_metrics
from shoptally.operators.joins import BROADCAST_SETTING, broadcast_if_small
from shoptally.operators.messages import parse_valid_events
from shoptally.operators.offsets import get_group_offsets, filter_unconsumed
from shoptally.operators.versions import (
    get_current_headers,
    latest_versions,
    get_latest_messages,
)
from shoptally.plans import dashboards, maintenance, monitoring
from shoptally.reports import kpis, series, users
from shoptally.session import SHUFFLE_PARTITIONS, overridden
from shoptally.sources.dataset import Dataset
from tests.builders import (
    create_archive_df,
    make_archive_row,
    time_at,
    state,
    create_states_df,
)
from tests.compare import assert_same_rows

READING_PLANS = [
    name
    for name, plan in PLANS.items()
    if plan.__module__ in (dashboards.__name__, monitoring.__name__)
]


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture
def explain(spark, capsys):
    def get_physical_plan(df):
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", READING_PLANS)
def test_plans_avoid_python_udfs_cross_joins_and_collect_aggregates(
    spark, odd_dir, explain, name
):
    plan = explain(PLANS[name](spark, odd_dir))
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|collect_(list|set)", plan
    )


def test_filters_do_not_reparse_json(data, explain):
    events_df = parse_valid_events(data.messages()).where(
        maintenance.REPROCESSED_RANGE.holds("event_time")
    )
    plan = explain(get_latest_messages(events_df.where(col("user_id") != "")))
    assert plan.count("parseJson") <= plan.count("FileScan") == 2
    assert not re.search(r"Filter .*(parseJson|RLIKE)", plan)


def test_latest_versions_partially_deduplicates_before_single_shuffle(data, explain):
    post_shuffle, pre_shuffle = explain(latest_versions(data.archive())).split(
        "Exchange"
    )
    assert (
        re.search(r"WindowGroupLimit .*Partial", pre_shuffle)
        and "Window " in post_shuffle
    )


def test_compacted_partitions_are_not_reshuffled(store, data, explain):
    store.archive.append(data.archive())
    for months, expect_shuffle in (([202603], True), (None, False)):
        compact_archive(store, months)
        latest_df = latest_versions(store.marked_archive()).select(
            data.archive().columns
        )
        assert ("Exchange" in explain(latest_df)) == expect_shuffle
        assert_same_rows(latest_df, latest_versions(data.archive()))


def test_header_query_prunes_payload_column(data, explain):
    assert "payload_json" not in explain(get_current_headers(data.archive()))


def test_kpi_view_scans_states_once(data, explain):
    assert explain(kpis.channel_kpis(data.states())).count("FileScan") == 1


def test_unique_users_query_reads_only_two_columns(data, explain):
    plan = explain(kpis.unique_users_per_minute(data.states()))
    [columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.sub(r"#\d+", "", columns) == "time_window,unique_users_state"


def test_extra_rollup_grains_add_no_shuffles(data, explain):
    daily_plan, all_grains_plan = (
        explain(kpis.rollup(data.states(), grains)) for grains in (["day"], kpis.GRAINS)
    )
    assert all_grains_plan.count("Exchange") <= daily_plan.count("Exchange")
    assert not re.search(r"Exchange hashpartitioning\(grain.*unique_", all_grains_plan)


def test_broadcasts_only_within_size_threshold(spark, data, explain):
    keys_df = data.archive().select("order_id")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        under_limit_plan, over_limit_plan = (
            explain(
                data.archive().join(
                    broadcast_if_small(keys_df, limit), "order_id", "left_semi"
                )
            )
            for limit in (10**6, 10**3)
        )
    assert (
        "BroadcastHashJoin" in under_limit_plan and "Broadcast" not in over_limit_plan
    )


@pytest.mark.parametrize(
    "name",
    ["lateness_cutoff_losses", "duplicate_inflation_report", "view_distinct_shortfall"],
)
def test_audits_scan_source_table_once(spark, odd_dir, explain, name):
    plan = explain(PLANS[name](spark, odd_dir))
    assert (
        plan.count("FileScan") == 1
        and plan.count("Exchange") <= 3
        and "Expand" not in plan
    )


def test_backfill_pushes_down_month_filter(store, data, explain, monkeypatch):
    plans = []
    monkeypatch.setattr(
        store.metrics, "replace", lambda _, df: plans.append(explain(df))
    )
    backfill_metrics(store, [202603], data.archive())
    assert re.search(r"PushedFilters: .*LessThan\(event_time,2026-04-01", plans[0])


def test_latest_unique_users_pushes_down_time_filter_and_prunes_partitions(
    spark, store, explain
):
    minutes = [time_at(days=-70), time_at(days=-20), time_at(), time_at(60)]
    store.metrics.append(create_states_df(spark, map(state, minutes)))
    latest_df = kpis.latest_stored_unique_users(store.metrics, limit=2)
    assert "GreaterThanOrEqual(time_window,2026-03-31" in explain(latest_df)
    assert all("event_month=202603" in path for path in latest_df.inputFiles())
    all_minutes_df = kpis.latest_stored_unique_users(store.metrics, limit=9)
    assert_same_rows(all_minutes_df, [(minute, 1) for minute in minutes])


def test_filter_unconsumed_pushes_down_offset_filter(data, explain):
    plan = explain(
        filter_unconsumed(
            data.messages(), get_group_offsets(data.commits(), "metrics-processor")
        )
    )
    assert "GreaterThanOrEqual(msg_offset" in plan and "Join" not in plan


@pytest.fixture
def largest_share(spark):
    """Yield a function returning (largest partition's row fraction, total rows), with AQE off."""
    settings = {
        SHUFFLE_PARTITIONS: "16",
        BROADCAST_SETTING: "0",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    def measure_skew(df):
        partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
        return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
            partition_ids
        ), len(partition_ids)

    with overridden(spark, settings):
        yield measure_skew


def test_outlier_timestamp_does_not_skew_hourly_series_partitions(spark, largest_share):
    states_df = create_states_df(spark, [state(utc("1970-01-01")), state()])
    max_fraction, hour_count = largest_share(series.dense_hourly_series(states_df))
    assert max_fraction < 0.15 and hour_count == time_at().timestamp() // 3600 + 1


def test_large_user_group_does_not_skew_partitions(spark, largest_share):
    rows = [make_archive_row(event_id=str(i), user_id=str(i)) for i in range(4000)]
    max_fraction, member_count = largest_share(
        users.linked_groups(create_archive_df(spark, rows))
    )
    assert max_fraction < 0.3 and member_count == 4000
