from collections import Counter
from itertools import accumulate

import pytest

from shoptally.llm.mixing import (
    MixConfig,
    mix,
    mix_report,
    weights_by_name,
    weights_round_robin,
)
from shoptally.session import SHUFFLE_PARTITIONS, overridden
from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.llm.corpora import make_edge_case_rows, table, with_clashing_columns

RECIPE = MixConfig(weights_round_robin([3, 1, 2]), budget=1.5, epochs=2)
SOURCES = ["a"] * 300 + ["B"] * 10 + ["é"] * 90 + ["z"] * 120 + [None] * 150
WEIGHTS = {"B": 3, "a": 1, "z": 2, "é": 3, None: 1}
MAX_DOC_WORDS = 9
ROWS = [
    (n, "w\t" * (1 + n % MAX_DOC_WORDS), source) for n, source in enumerate(SOURCES)
]


def create_source_documents_df(spark, rows):
    return table(spark, rows, "doc_id long, text string, source string")


def compute_expected_targets():
    word_counts = Counter()
    for _, text, source in ROWS:
        word_counts[source] += len(text.split())
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * word_counts.total() - sum(capped_targets.values())
        weights = {
            source: weight
            for source, weight in WEIGHTS.items()
            if source not in capped_targets
        }
        allocations = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        newly_capped = {
            name: 2 * word_counts[name]
            for name in allocations
            if allocations[name] > 2 * word_counts[name]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped


def test_sampling_approximates_capped_targets_and_is_deterministic(spark):
    report_df = mix_report(create_source_documents_df(spark, ROWS), RECIPE)
    records = collect_records(report_df)
    targets = compute_expected_targets()
    sampled_words = Counter()
    assert {row["source"]: row["target"] for row in records} == pytest.approx(targets)
    for row in records:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_words[row["source"]] += row["taken"]
    assert sampled_words == pytest.approx(targets, abs=2 * MAX_DOC_WORDS)
    assert -1e-6 <= sum(targets.values()) - sampled_words.total() < MAX_DOC_WORDS
    with overridden(spark, {SHUFFLE_PARTITIONS: "5"}):
        assert_same_rows(
            mix_report(
                create_source_documents_df(spark, ROWS[::-1]).repartition(3), RECIPE
            ),
            report_df,
        )


def test_mix_orders_by_virtual_finish_time_without_python_udfs(spark, capsys):
    mixed_df = mix(create_source_documents_df(spark, ROWS), RECIPE)
    records = collect_records(mixed_df)
    targets = compute_expected_targets()
    cumulative_words = Counter()
    finish_times = []
    for row in records:
        cumulative_words[row["source"]] += row["size"]
        finish_times.append(
            round(cumulative_words[row["source"]] / targets[row["source"]], 9)
        )
    assert finish_times == sorted(finish_times)
    assert [row["position"] for row in records] == [
        0,
        *accumulate(r["size"] for r in records),
    ][:-1]
    sample_order = [
        (row["epoch"], row["doc_id"]) for row in records if row["source"] == "B"
    ]
    assert [epoch for epoch, _ in sample_order] == [0] * 10 + [
        1
    ] * 10 and sample_order != sorted(sample_order)
    mixed_df.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow", "Pandas")
    )


def test_handles_edge_case_rows_unweighted_sources_and_column_name_collisions(
    spark, nothing_fits
):
    rows = [
        *((*row, None) for row in make_edge_case_rows("said twice")),
        (1, "left out", "other"),
    ]
    docs = with_clashing_columns(
        create_source_documents_df(spark, rows), "size", "slots", "queue", "position"
    )
    config = MixConfig(weights_by_name({None: 1}), budget=5, epochs=2)
    sizes = [
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows[:-1]
    ]
    assert_same_rows(
        mix_report(docs, config).select("doc_id", "size", "taken"),
        [*((doc_id, size, 2 * size) for doc_id, size in sizes), (1, 2, 0)],
    )
    assert_same_rows(
        mix(docs, config).select("doc_id", "size", "epoch", "slots"),
        [
            (doc_id, size, epoch, "mine")
            for doc_id, size in sizes
            if size
            for epoch in (0, 1)
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_handles_corpus_without_words(spark, rows):
    expected = [(1, "a", 0, 0, 0.0, 0)] * len(rows)
    assert (
        collect_rows(mix_report(create_source_documents_df(spark, rows), RECIPE))
        == expected
    )
