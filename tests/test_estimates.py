"""Tests that approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

from pyspark.sql.functions import col, lit, when

from shoptally.plans.analysis import heavy_hitter_users
from shoptally.reports.orders import order_value_quantiles
from shoptally.reports.users import heavy_hitters
from shoptally.sources.dataset import Dataset
from tests.builders import ABSENT, create_archive_df, make_archive_row
from tests.compare import collect_rows


def test_quantiles_are_within_rank_error_bound(spark):
    rng = Random(3)
    values = sorted(round(rng.lognormvariate(3, 1) - 5, 1) for _ in range(8000))
    rows = [
        make_archive_row(event_id=f"e{index}", amount=value)
        for index, value in enumerate(values)
    ]
    rows += rows[:500] + [
        make_archive_row(
            event_id="nested", dimension_channel="App", amount="9", data={"amount": 0}
        ),
        make_archive_row(event_id="none", dimension_channel="Kiosk", amount=ABSENT),
        make_archive_row(event_id="paid", event_type="payment", amount=1e9),
    ]
    report_df = order_value_quantiles(create_archive_df(spark, rows).repartition(4))
    app_stats, web_stats = (row[2:] for row in sorted(collect_rows(report_df)))

    assert app_stats == (1, 0, 0, 0, 0, 0)
    count, min_value, *estimates, max_value = web_stats
    assert (count, min_value, max_value) == (len(values), values[0], values[-1])
    tolerance = 0.005 * count + 1
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * count <= max_rank + tolerance
        )


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    bucket = col("id") % 1000
    user_id = (
        when(bucket < 333, "pooled")
        .when(bucket < 343, "")
        .when(bucket < 347, "just under half a percent")
        .otherwise(col("id").cast("string"))
    )
    archive_df = spark.range(300_000).select(
        lit("t").alias("event_source"), user_id.alias("user_id")
    )
    estimates = dict(
        collect_rows(heavy_hitters(archive_df), "user_id", "estimated_rows")
    )
    assert estimates.keys() == {"pooled", ""}
    assert abs(estimates["pooled"] - 99_900) <= 750 and abs(estimates[""] - 3000) <= 750


def test_heavy_hitters_match_exact_counts_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    user_counts = Counter(
        collect_rows(Dataset(spark, data_dir).archive(), "event_source", "user_id")
    )
    topic_counts = Counter(topic for topic, _ in user_counts.elements())
    actual_rows = collect_rows(heavy_hitter_users(spark, data_dir))
    for topic, user_id, estimate, topic_rows in actual_rows:
        assert (estimate, topic_rows) == (
            user_counts[topic, user_id],
            topic_counts[topic],
        )
        assert estimate >= 0.005 * topic_rows
    expected_keys = {
        key
        for key, count in user_counts.items()
        if count >= 0.01 * topic_counts[key[0]]
    }
    assert expected_keys and expected_keys <= {row[:2] for row in actual_rows}
