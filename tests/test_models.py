"""Evaluate the models on held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, when

from shoptally.models import forecast, risk, segments
from shoptally.plans import analysis
from shoptally.sources.dataset import Dataset
from tests.builders import (
    create_archive_df,
    make_archive_row,
    time_at,
    state,
    create_states_df,
)
from tests.compare import assert_same_rows, collect_records, collect_rows


def area_under_curve(scores, labels):
    positives = scores[labels]
    negatives = np.sort(scores[~labels])
    negatives_below = (
        sum(np.searchsorted(negatives, positives, side) for side in ("left", "right"))
        / 2
    )
    return negatives_below.mean() / len(negatives)


@pytest.mark.parametrize(
    ("plan", "least_area"),
    [(analysis.payment_failure_scores, 0.63), (analysis.refund_risk_scores, 0.60)],
)
def test_scores_meet_minimum_auc_and_are_calibrated(spark, data_root, plan, least_area):
    *_, scores, labels = map(
        np.array, zip(*collect_rows(plan(spark, str(data_root / "sf0.1"))))
    )
    assert len(scores) >= 2000
    assert area_under_curve(scores, labels) >= least_area
    assert abs(scores.mean() - labels.mean()) <= 0.04


@pytest.mark.parametrize(
    "model", [risk.payment_failure_scores, risk.refund_risk_scores]
)
def test_scores_have_no_label_leakage(spark, odd_dir, model):
    cutoff = analysis.SCORING_CUTOFF
    archive = (
        Dataset(spark, odd_dir).archive().dropDuplicates(["event_id", "event_time"])
    )
    archive = create_archive_df(spark, collect_records(archive))
    is_holdout = col("event_time") >= lit(cutoff)
    success_payload = replace("payload_json", lit('"failed"'), lit('"success"'))
    relabeled_df = archive.filter(
        ~(is_holdout & (col("event_type") == "payment_refund"))
    ).withColumn(
        "payload_json", when(is_holdout, success_payload).otherwise(col("payload_json"))
    )
    original_scores, relabeled_scores = (
        collect_rows(model(df, cutoff)) for df in (archive, relabeled_df)
    )
    assert any(row[3] for row in original_scores) and all(
        0 <= row[2] <= 1 for row in original_scores
    )
    assert_same_rows(
        [row[:3] for row in original_scores], [row[:3] for row in relabeled_scores]
    )


def test_training_data_without_refunds_gives_constant_low_score(spark):
    orders = [
        make_archive_row(event_id=f"e{n}", order_id=f"o{n}", event_time=time_at(n))
        for n in range(10)
    ]
    scores = risk.refund_risk_scores(
        create_archive_df(spark, orders), cutoff=time_at(8)
    )
    assert_same_rows(
        scores, [("o8", time_at(8), 0.1, False), ("o9", time_at(9), 0.1, False)]
    )


@pytest.mark.parametrize("per_hour", [40, 200])
def test_training_uses_all_past_attempts_regardless_of_hourly_volume(spark, per_hour):
    def make_attempts(hour, failure_rate):
        defaults = {"event_type": "payment", "event_time": time_at(hours=hour)}
        failure_count = int(failure_rate * per_hour)
        results = [
            {"status": "failed" if n < failure_count else "success"}
            for n in range(per_hour)
        ]
        return [
            make_archive_row(event_id=str(n), data=data, **defaults)
            for n, data in enumerate(results)
        ]

    rows = (
        make_attempts(-3, 0.1)
        + make_attempts(-2, 1)
        + make_attempts(-1, 0.1)
        + make_attempts(0, 1)
    )
    scores = risk.payment_failure_scores(
        create_archive_df(spark, rows), cutoff=time_at()
    )
    assert (
        collect_rows(scores, "failure_probability")
        == [(pytest.approx(0.4, abs=0.01),)] * per_hour
    )


def test_forecast_outperforms_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    forecast_day = analysis.FORECAST_DAY
    hourly_rows = collect_records(analysis.forecast_hourly_traffic(spark, data_dir))
    age_seconds = lit(forecast_day).cast("long") - col("time_window").cast("long")
    prior_week_df = (
        Dataset(spark, data_dir).states().filter(age_seconds.between(1, 7 * 86400))
    )
    for name, column in (("events", "total_events_state"), ("gmv", "total_gmv_state")):
        baseline = dict(
            collect_rows(
                prior_week_df.groupBy("dimension_channel").agg(F.sum(column) / 168)
            )
        )
        forecast_error = sum(
            abs(row[f"forecast_{name}"] - row[f"actual_{name}"]) for row in hourly_rows
        )
        baseline_error = sum(
            abs(baseline[row["dimension_channel"]] - row[f"actual_{name}"])
            for row in hourly_rows
        )
        assert forecast_error <= 0.5 * baseline_error


def test_forecast_captures_seasonality_and_ignores_outliers_and_future_data(spark):
    daily = [state(time_at(days=-day), events=10, gmv=-5.0) for day in range(1, 6)]
    outlier = state(time_at(days=-2, hours=1), events=900, gmv=float("inf"))
    future = [state(events=77), state(channel="Newcomer")]
    result = forecast.forecast_day(
        create_states_df(spark, [*daily, outlier, *future]), time_at(hours=-12)
    )
    values_by_hour = {row[1]: row[2:] for row in collect_rows(result)}
    assert result.count() == 24
    assert values_by_hour.pop(time_at()) == pytest.approx((10, 0, 77, 0))
    assert set(values_by_hour.values()) == {(0, 0, 0, 0)}


def test_segments_meet_minimum_explained_variance(spark, data_root):
    result = analysis.user_spend_segments(spark, str(data_root / "sf0.01")).drop(
        "user_id"
    )
    matrix = np.array(collect_rows(result))
    features, labels = np.log1p(matrix[:, :3].clip(0)), matrix[:, 3]
    features = (features - features.mean(0)) / features.std(0)
    clusters = [features[labels == label] for label in range(4)]
    assert all(len(cluster) for cluster in clusters)
    assert (
        sum(((c - c.mean(0)) ** 2).sum() for c in clusters)
        <= 0.55 * (features**2).sum()
    )


def test_users_with_identical_features_share_a_segment(spark):
    rows = [
        make_archive_row(event_id=user, user_id=user, amount=-4)
        for user in ("a", "b", "", "None")
    ]
    rows.append(make_archive_row(user_id="c", event_time=time_at(7199)))
    a, b, c = sorted(
        collect_rows(segments.cluster_users_by_spend(create_archive_df(spark, rows)))
    )
    assert a[1:] == b[1:] and a[1:4] == (1, -4.0, 1)
    assert c[1:4] == (1, 10.0, 0) and c[4] != a[4]
