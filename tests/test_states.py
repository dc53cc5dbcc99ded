"""Test that aggregate states give the same results however they are split, merged or represented."""

import pytest
from pyspark.sql.functions import col

from shoptally.operators.states import merge_states, totals
from shoptally.reports import audiences, kpis, series
from shoptally.session import SHUFFLE_PARTITIONS, overridden
from shoptally.sources.dataset import Dataset
from tests.builders import time_at, state, create_states_df
from tests.compare import assert_same_rows, collect_records, collect_rows


@pytest.fixture(scope="module")
def listed(spark, odd_dir):
    return Dataset(spark, odd_dir).states()


def make_state_with_users(start, stop, **overrides):
    return state(users=map(str, range(start, stop)), **overrides)


def test_repeated_merge_preserves_totals(listed):
    assert_same_rows(totals(merge_states(merge_states(listed))), totals(listed))


@pytest.mark.parametrize(
    "report",
    [
        kpis.channel_kpis,
        kpis.unique_users_per_minute,
        kpis.rollup,
        kpis.daily_subtotals,
        kpis.distinct_shortfall,
        audiences.trailing_active_users,
        audiences.channel_overlap,
    ],
)
def test_partial_merge_preserves_report_results(listed, report):
    should_merge = col("total_events_state") == 1
    partially_merged_df = merge_states(listed.filter(should_merge)).unionByName(
        listed.filter(~should_merge), allowMissingColumns=True
    )
    assert_same_rows(report(partially_merged_df), report(listed))


def test_salted_merge_preserves_totals_with_default_shuffle_partitions(
    spark, listed, capsys
):
    with overridden(spark, {SHUFFLE_PARTITIONS: "200"}):
        salted_df = merge_states(listed)
    salted_df.explain()
    assert "_share" in capsys.readouterr().out
    assert_same_rows(totals(salted_df), totals(listed))


def test_placeholders_count_as_ids_but_nulls_do_not(spark):
    rows = [
        state(channel="a", users=["", "None", None, ""]),
        state(channel="b", users=[]),
    ]
    totals_df = totals(merge_states(create_states_df(spark, rows)))
    assert dict(collect_rows(totals_df, "dimension_channel", "unique_users_count")) == {
        "a": 2,
        "b": 0,
    }


def test_high_cardinality_sketch_stays_bounded_and_accurate(spark):
    rows = [
        make_state_with_users(0, 200_000),
        make_state_with_users(100_000, 300_000),
        make_state_with_users(0, 60_000, channel="calm"),
    ]
    merged_df = merge_states(create_states_df(spark, rows))
    counts = dict(
        collect_rows(totals(merged_df), "dimension_channel", "unique_users_count")
    )
    assert counts == {"Web": pytest.approx(300_000, rel=0.02), "calm": 60_000}
    assert all(
        len(sketch) < 600_000
        for (sketch,) in collect_rows(merged_df, "unique_users_sketch")
    )


def test_large_audiences_are_estimated_within_three_percent(spark):
    rows = [
        make_state_with_users(0, 150_000, minute=time_at(days=-7)),
        make_state_with_users(100_000, 200_000),
        make_state_with_users(150_000, 250_000, channel="App"),
        state(users=["", "None"], channel="Nobody"),
    ]
    states = create_states_df(spark, rows)

    def approx_counts(*counts):
        return pytest.approx(counts, rel=0.03)

    [overlap] = collect_rows(audiences.channel_overlap(states))
    assert overlap[1:3] == ("App", "Web")
    assert overlap[3:] == approx_counts(100_000, 200_000, 250_000, 50_000)

    assert max(collect_rows(audiences.trailing_active_users(states)))[
        2:
    ] == approx_counts(150e3, 150e3, 250e3)

    monthly_df = audiences.distinct_rollup(
        audiences.hourly_summaries(states), ["month"]
    )
    user_counts = {
        row["dimension_channel"]: row["unique_users_estimate"]
        for row in collect_records(monthly_df)
    }
    assert (
        user_counts["Web"],
        user_counts["App"],
        user_counts["Nobody"],
    ) == approx_counts(200_000, 100_000, 2)


def test_reports_requiring_raw_ids_reject_sketches(listed):
    with pytest.raises(ValueError, match="ids themselves"):
        series.day_to_date(merge_states(listed))
