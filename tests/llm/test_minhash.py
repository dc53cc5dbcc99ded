import random

import numpy as np
import pytest

from shoptally.llm.arrays import mix64
from shoptally.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    near_duplicate_components,
)
from shoptally.llm.stars import star_components
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    brute_force_components,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    perturb_text,
    table,
    with_clashing_columns,
)


def brute_force_clusters(texts):
    def get_shingles(text):
        words = text.encode().lower().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    shingle_sets = [get_shingles(text) for text in texts]
    labels = brute_force_components(
        shingle_sets, lambda a, b: 100 * len(a & b) >= 75 * len(a | b)
    )
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("shoptally.llm.linking.BLOCK_MEMBERS", 16)
    original = generate_text(100, "family")
    chain = [generate_text(100, "chain")]
    near_duplicates = [
        perturb_text(original, 1 + seed % 4, seed) for seed in range(250)
    ]
    for step in range(12):
        chain.append(perturb_text(chain[-1], 2, step))
    boundary_words = generate_text(44, "edge").split()
    boundary_texts = [
        " ".join(boundary_words),
        " ".join(boundary_words[:34]),
        " ".join(boundary_words[11:]),
    ]
    short_texts = ["One two", "one\tTWO", "two one", "É a", "é a"]
    texts = [
        *near_duplicates,
        *chain,
        *boundary_texts,
        *short_texts,
        *[original.upper()[:300]] * 40,
    ]
    random.Random(0).shuffle(texts)
    result_df = near_duplicate_components(create_documents_df(spark, enumerate(texts)))
    assert_same_rows(result_df, brute_force_clusters(texts))


def test_signatures_estimate_jaccard_and_lsh_bands_find_pairs_at_threshold():
    shingle_hashes = mix64(np.arange(80 * 2000)).reshape(2000, 80)
    minhash = MinHash()
    left = minhash.signatures(list(shingle_hashes[:, :70]))
    right = minhash.signatures(list(shingle_hashes[:, 10:]))
    assert (left == right).mean() == pytest.approx(0.75, abs=0.01)
    assert (
        (left == right).reshape(2000, minhash.bands, -1).all(axis=2).any(axis=1).all()
    )


def test_star_components_labels_chain_and_hub_graphs(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(100, 900)),
        (77, 77),
    ]
    result_df = star_components(table(spark, edges * 2, "left long, right long"))
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 900), 5000], 100
    )
    assert_same_rows(result_df, expected.items())


def test_handles_edge_case_rows_and_column_name_collisions(spark, nothing_fits):
    text = generate_text(60, "twice")
    rows = [
        *make_edge_case_rows(text),
        (None, text),
        (1, generate_text(60, "second under one id")),
        (2, ""),
    ]
    result_df = near_duplicate_components(
        with_clashing_columns(create_documents_df(spark, rows), "kept")
    )
    assert_same_rows(
        result_df,
        [
            *((doc_id, 0, doc_id, True) for doc_id in (2, 901, 902, 903)),
            *[(904, 56, 904, True)] * 2,
            (None, 56, 904, False),
            (None, 56, None, True),
            (905, 56, 905, True),
            (905, 56, 1, False),
            (1, 56, 1, True),
            (906, 4, 906, True),
            (907, 29_996, 907, True),
            (908, 1, 908, True),
        ],
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text = generate_text(60, "twice")
    rows = make_edge_case_rows(text)
    docs = with_clashing_columns(
        create_documents_df(spark, [*rows, (None, text), (950, text + " more")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), set(rows))


def test_handles_empty_input(spark):
    assert collect_rows(near_duplicate_components(create_documents_df(spark, []))) == []
