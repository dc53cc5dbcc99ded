import random
from itertools import combinations

import numpy as np
import pytest

from shoptally.llm import linking
from shoptally.llm.linking import find_similar_groups
from shoptally.session import overridden
from tests.compare import collect_rows
from tests.llm.corpora import NO_BROADCAST_CONF, brute_force_components, table


class SameInitialSimilarity:
    """Match texts on their first byte; candidate signatures may differ in at most one byte."""

    bands, band_bytes = 4, 1

    def plausible(self, left, right):
        return np.count_nonzero(left != right, axis=1) <= 1

    def prepare(self, text):
        return text[:1]

    def similar(self, left, right):
        return left == right


def close(left, right):
    return (
        sum(left_byte != right_byte for left_byte, right_byte in zip(left[2], right[2]))
        <= 1
    )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_oversized_buckets_preserve_links_and_fetch_only_candidate_texts(
    spark, monkeypatch, settings
):
    monkeypatch.setattr("shoptally.llm.linking.BLOCK_MEMBERS", 8)
    rng = random.Random(1)
    rows = [
        (item_id, item_id, bytes(rng.choices(range(12), k=4)), rng.choice([b"a", b"b"]))
        for item_id in range(400)
    ]
    items_df = table(spark, rows, "id long, digest long, signature binary, text binary")
    fetch_calls = []

    def fetch_texts(candidates_df):
        fetch_calls.append(
            sorted(item_id for (item_id,) in collect_rows(candidates_df, "id"))
        )
        return candidates_df.select("id", "text")

    with overridden(spark, settings):
        groups = dict(
            collect_rows(
                find_similar_groups(items_df, fetch_texts, SameInitialSimilarity()),
                "id",
                "group",
            )
        )

    labels = brute_force_components(
        rows, lambda left, right: close(left, right) and left[3] == right[3]
    )
    assert groups == {
        n: label for n, label in enumerate(labels) if labels.count(label) > 1
    }
    candidate_ids = {
        row[0] for pair in combinations(rows, 2) if close(*pair) for row in pair
    }
    assert fetch_calls == [sorted(candidate_ids)] and len(groups) < len(
        candidate_ids
    ) < 0.7 * len(rows)


def test_cluster_members_are_assigned_once_across_shared_bands(spark, monkeypatch):
    rows = [(n, n, bytes([0, 0, 0, n]), b"b" if n >= 48 else b"a") for n in range(50)]
    items_df = table(spark, rows, "id long, digest long, signature binary, text binary")
    original_map_groups = linking.map_groups
    assignment_counts = []

    def map_groups_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_map_groups(assignments_df, *args)

    monkeypatch.setattr(linking, "map_groups", map_groups_spy)
    groups_df = find_similar_groups(
        items_df,
        lambda candidates_df: candidates_df.select("id", "text"),
        SameInitialSimilarity(),
    )
    assert dict(collect_rows(groups_df, "id", "group")) == {
        n: 48 if n >= 48 else 0 for n in range(50)
    }
    # The pivot has no assignment, its 47 matches have one each, and the two non-matches two each.
    assert max(assignment_counts) == 47 + 2 * 2
