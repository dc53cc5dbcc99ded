import numpy as np
import pytest

from shoptally.llm.convnet import CHUNK_BYTES, Network, fit
from shoptally.llm.quality_classifier import (
    TrainingConfig,
    filter_by_quality,
    score_quality,
    train_quality_classifier,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    generate_corrupted_text,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

SHORT_TRAINING = TrainingConfig(steps=150)
ROWS = [
    (
        doc_id,
        generate_text(60, doc_id) if doc_id % 2 else generate_corrupted_text(doc_id),
    )
    for doc_id in range(40)
]


def create_labels_df(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(weights.astype(float) for weights in Network.random(rng)))
    chunks = rng.integers(0, 256, (6, CHUNK_BYTES))
    labels = np.array([0, 1] * 3)

    def compute_loss():
        scores = network.probabilities([bytes(chunk.tolist()) for chunk in chunks])
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for weights, gradient in zip(network, network.gradients(chunks, labels)):
        delta = rng.normal(0, 1e-8, weights.shape)
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-14
        )


def test_score_uses_full_text_and_is_independent_of_batch():
    network = fit(
        [text.encode() for _, text in ROWS], [n % 2 for n, _ in ROWS], 150, seed=0
    )
    clean_text = generate_text(2000, "good").encode()
    corrupted_text = generate_corrupted_text("bad", 2000).encode()
    scores = network.probabilities(
        [clean_text + corrupted_text * 9, corrupted_text + clean_text * 9, b"ab"]
    )
    assert scores[0] < 0.5 < scores[1]
    assert network.probabilities([b"ab"]) == pytest.approx(scores[2], rel=1e-4)


def test_handles_edge_case_rows_invalid_labels_and_column_name_collisions(spark):
    rows = [*ROWS, *make_edge_case_rows(generate_corrupted_text("twice"))]
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "score", "label", "draw", "quality"
    )
    valid_labels = [(doc_id, doc_id % 2) for doc_id, _ in ROWS]
    ignored_labels = [(1, 1), (None, 0), (901, None), (906, 0), (906, 1), (5000, 0)]
    network = train_quality_classifier(
        docs, create_labels_df(spark, valid_labels + ignored_labels), SHORT_TRAINING
    )
    retrained_network = train_quality_classifier(
        docs.repartition(3), create_labels_df(spark, valid_labels), SHORT_TRAINING
    )
    assert all(map(np.array_equal, network, retrained_network))

    scored_rows = collect_rows(
        score_quality(docs, network), "doc_id", "score", "predicted"
    )
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored_rows
    )
    results = {doc_id: (score, predicted) for doc_id, score, predicted in scored_rows}
    assert results[901] == results[902]
    assert [results[doc_id][1] for doc_id in (904, 905, 907, None)] == [0, 1, 1, 1]
    assert_same_rows(
        filter_by_quality(docs, network).select("doc_id", "score"),
        [(doc_id, "mine") for doc_id, _, predicted in scored_rows if predicted],
    )


def test_predicts_prior_when_training_data_lacks_a_class(spark):
    docs = create_documents_df(spark, ROWS)
    empty_df = create_documents_df(spark, [])
    single_class_df = create_labels_df(spark, [(doc_id, 1) for doc_id in range(20)])
    subsampled_network = train_quality_classifier(
        docs, single_class_df, TrainingConfig(max_documents=3)
    )
    assert subsampled_network.probabilities([b"", b"any"]) == pytest.approx(0.8)
    network = train_quality_classifier(empty_df, create_labels_df(spark, []))
    assert network.probabilities([b"any"]) == 0.5
    assert score_quality(empty_df, network).collect() == []
