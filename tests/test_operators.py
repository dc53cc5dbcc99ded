"""Test the generic operators against brute-force reference implementations."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import collect_list

from shoptally.operators.components import connected_components
from shoptally.operators.running import percentile_agg, with_ranks
from shoptally.operators.versions import (
    get_current_events,
    get_current_headers,
    latest_versions,
)
from shoptally.schemas import ARCHIVE, DOUBLE, STRING, struct_of
from shoptally.sources.dataset import Dataset
from tests.builders import create_archive_df, make_archive_row, time_at, create_df
from tests.compare import assert_same_rows, collect_rows


def test_latest_versions_keeps_max_row_per_event(spark, odd_dir):
    archive = Dataset(spark, odd_dir).archive()
    rows = collect_rows(archive)
    latest_by_key = {
        row[:2]: row for row in sorted(row for row in rows if row[0] is not None)
    }
    expected = [*latest_by_key.values(), *(row for row in rows if row[0] is None)]
    assert_same_rows(latest_versions(archive.repartition(5)), expected)
    assert_same_rows(latest_versions(latest_versions(archive)), expected)
    assert_same_rows(
        get_current_headers(archive), [row[: len(ARCHIVE) - 2] for row in expected]
    )


def test_correction_can_change_event_type(spark):
    versions = create_archive_df(
        spark,
        [
            make_archive_row(),
            make_archive_row(time_at(9), event_type="order_cancelled"),
        ],
    )
    assert get_current_events(versions, "order").isEmpty()


def test_percentiles_are_exact_across_buckets(spark):
    rng = Random(1)
    groups = {
        "wide": [rng.lognormvariate(3, 4) * rng.choice([-1, 1]) for _ in range(999)],
        "narrow": [100 + rng.random() / 100 for _ in range(100)],
        "tied": [0.0, -0.0, 5.0, 5.0] * 5,
        "extreme": [-math.inf, 1e-300, 1e300, math.inf],
        "single": [7.0],
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    values = create_df(spark, rows, struct_of(key=STRING, value=DOUBLE))
    ranked_df = with_ranks(
        values.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    percentiles = (1, 50, 95, 100)
    assert_same_rows(
        ranked_df.groupBy("key").agg(
            *[percentile_agg("value", percentile) for percentile in percentiles]
        ),
        [
            (
                key,
                *(
                    sorted(group)[math.ceil(len(group) * p / 100) - 1]
                    for p in percentiles
                ),
            )
            for key, group in groups.items()
        ],
    )


_random = Random(2)
GRAPHS = {
    "empty": [(1, 1)],
    "chain": [(node, node + 1) for node in range(300)],
    "star and pairs": [(0, leaf) for leaf in range(1, 500)]
    + [(900, 901), (901, 900), (902, 903)],
    "sparse": [(_random.randrange(400), _random.randrange(400)) for _ in range(220)],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_components_match_brute_force(spark, shape):
    edges = [(str(a), str(b)) for a, b in GRAPHS[shape]]
    expected = set()
    for edge in (frozenset(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = {component for component in expected if component & edge}
        expected = expected - overlapping | {edge.union(*overlapping)}

    rows = [{"node": a, "neighbour": b} for a, b in edges]
    result = connected_components(
        create_df(spark, rows, struct_of(node=STRING, neighbour=STRING))
    )
    components = dict(
        collect_rows(result.groupBy("component").agg(collect_list("node")))
    )
    assert Counter(map(frozenset, components.values())) == Counter(expected)
    assert all(
        label in nodes and len(nodes) == len(set(nodes))
        for label, nodes in components.items()
    )


def test_long_chain_converges_to_one_component(spark):
    edges = spark.range(100_000).selectExpr("id AS node", "id + 1 AS neighbour")
    sizes = connected_components(edges).groupBy("component").count()
    assert collect_rows(sizes, "count") == [(100_001,)]
