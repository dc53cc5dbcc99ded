"""Score document quality with a byte-level convolutional network.

Spark takes a bounded sample of the labelled documents and a single task trains ``convnet`` on it.
The resulting weights, a few kilobytes, are then used to score the full corpus without a shuffle.
The text is the model's only input feature.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from shoptally.llm.convnet import Network, fit
from shoptally.llm.documents import utf8, with_results
from shoptally.llm.tasks import Columns, apply_kernel, distribute_package
from shoptally.workspace import materialize

THRESHOLD = 0.5

_SCORE_SCHEMA = "score double, predicted int"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``max_documents`` and ``max_bytes`` in total.

    Whole texts are sampled by a hash of the id, so the same data and ``seed`` produce the same
    network.
    """

    max_documents: int = 4000
    max_bytes: int = 64 * 1024 * 1024
    steps: int = 1500
    seed: int = 0


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> Network:
    """Train on the documents that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Null labels, null ids and ids with conflicting labels are excluded; duplicate labels count once.
    With fewer than two classes, the model scores every text with the smoothed rate of label 1.
    """
    valid_labels = (
        labels.filter(col("quality").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("int")).alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(lit(training.seed), "doc_id"))
    )
    sampled_labels = materialize(
        valid_labels.orderBy("draw").limit(training.max_documents)
    )
    sample = docs.select("doc_id", utf8(docs["text"]).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    distribute_package(docs.sparkSession)
    sorted_sample = sample.repartition(1).sortWithinPartitions("draw", "text")
    model_rows = sorted_sample.mapInArrow(
        partial(_fit_network, training), "network binary"
    ).collect()
    # Spark launches no task for an empty sample, so there may be no result row.
    return (
        pickle.loads(model_rows[0].network)
        if model_rows
        else fit([], [], 0, training.seed)
    )


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (the label) columns.

    Every chunk of a text contributes, regardless of length. Null text is treated as empty,
    duplicate rows get the same score, and a score of exactly 0.5 predicts 1. Empty input produces
    empty output. Other columns are preserved unless they share a name with an output column.
    """
    return with_results(
        docs,
        apply_kernel(
            partial(_score_batch, network), [utf8(docs["text"])], _SCORE_SCHEMA
        ),
    )


def filter_by_quality(
    docs: DataFrame, network: Network, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    results = apply_kernel(
        partial(_score_batch, network), [utf8(docs["text"])], _SCORE_SCHEMA
    )
    return docs.filter(results["score"] >= threshold)


def _fit_network(
    training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    texts = []
    labels = []
    remaining_bytes = training.max_bytes
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            if len(text) <= remaining_bytes:
                texts.append(text)
                labels.append(label)
                remaining_bytes -= len(text)
    network = fit(texts, labels, training.steps, training.seed)
    yield pa.record_batch({"network": [pickle.dumps(network)]})


def _score_batch(network: Network, texts: list[bytes]) -> Columns:
    scores = network.probabilities(texts)
    return {"score": scores, "predicted": (scores >= THRESHOLD).astype(int)}
