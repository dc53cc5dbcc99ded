"""A small byte-level convolutional network with backpropagation, implemented in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer to produce a logit. The text's probability is
the sigmoid of its mean chunk logit.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shoptally.llm.arrays import lengths_to_offsets, sequence_indices, concat_ranges

CHUNK_BYTES = 96
FILTER_BYTES = 6
# Chunks overlap by more than the filter width, so no pattern is missed at a chunk boundary.
STRIDE_BYTES = CHUNK_BYTES - 8

_PADDING = 256
_EMBEDDING, _FILTERS, _HIDDEN = 4, 32, 32
_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1
_CHUNKS_PER_BATCH = 512

_TEXTS_PER_CLASS, _CHUNKS_PER_TEXT = 16, 3
_LEARNING_RATE = 0.01
_MOMENT_DECAYS = (0.9, 0.999)


class Network(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> "Network":
        def init_layer(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        weights = (
            rng.normal(0, 0.5, (_PADDING + 1, _EMBEDDING)),
            init_layer(FILTER_BYTES * _EMBEDDING, _FILTERS),
            init_layer(_FILTERS + 1, _HIDDEN),
            np.zeros(_HIDDEN),
            init_layer(_HIDDEN),
            np.zeros(1),
        )
        return cls(*(tensor.astype(np.float32) for tensor in weights))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict one probability per text from all its bytes. An empty text is one empty chunk."""
        corpus = _Corpus(texts)
        max_starts = np.maximum(corpus.lengths - CHUNK_BYTES, 0)
        chunk_counts = 1 + -(-max_starts // STRIDE_BYTES)
        text_indices = sequence_indices(chunk_counts)
        starts = STRIDE_BYTES * concat_ranges(0, chunk_counts)
        # Shift the last chunk back so that it is also full length.
        starts = np.minimum(starts, max_starts[text_indices])
        logits = np.empty(len(text_indices))
        for batch_start in range(0, len(text_indices), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            chunks = corpus.chunks(text_indices[batch], starts[batch])
            logits[batch] = self._head(self._max_pooled(chunks), chunks)[-1]
        return _sigmoid(np.bincount(text_indices, logits) / chunk_counts)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute mean log loss gradients, given an equal number of consecutive chunks per text."""
        embedded = self.embedding[chunks].reshape(len(chunks), -1)
        windows = np.lib.stride_tricks.sliding_window_view(
            embedded, len(self.filters), axis=1
        )
        windows = windows[:, ::_EMBEDDING].reshape(-1, len(self.filters))
        responses = (self.filters.T @ windows.T).reshape(
            _FILTERS, len(chunks), _POSITIONS
        )
        max_positions = responses.argmax(axis=2)
        pooled = np.take_along_axis(responses, max_positions[..., None], axis=2)[
            ..., 0
        ].T
        features, activations, logits = self._head(pooled, chunks)

        errors = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        d_logits = np.repeat(errors, len(chunks) // len(labels)).astype(
            logits.dtype
        ) / len(chunks)
        d_preactivations = np.outer(d_logits, self.output) * (activations > 0)
        d_pooled = (self.hidden @ d_preactivations.T)[:_FILTERS]

        # Max pooling propagates gradients only to the window with each filter's maximum response.
        chunk_indices = np.arange(len(chunks))
        d_filters = np.einsum(
            "fcw,fc->wf", windows[chunk_indices * _POSITIONS + max_positions], d_pooled
        )
        d_embedding = np.zeros_like(self.embedding)
        filter_offsets = np.arange(_FILTERS)[:, None] * len(self.embedding)
        for shift, taps in enumerate(
            self.filters.reshape(FILTER_BYTES, _EMBEDDING, _FILTERS)
        ):
            bins = filter_offsets + chunks[chunk_indices, max_positions + shift]
            byte_gradients = np.bincount(
                bins.ravel(), d_pooled.ravel(), _FILTERS * len(self.embedding)
            )
            d_embedding += (taps @ byte_gradients.reshape(_FILTERS, -1)).T
        d_hidden = (features.T @ d_preactivations, d_preactivations.sum(axis=0))
        d_output = (activations.T @ d_logits, d_logits.sum(keepdims=True))
        return Network(d_embedding, d_filters, *d_hidden, *d_output)

    def _max_pooled(self, chunks: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        pooled = np.full((len(chunks), _FILTERS), -np.inf, embedded.dtype)
        for start in range(0, _POSITIONS * _EMBEDDING, _EMBEDDING):
            responses = embedded[:, start : start + len(self.filters)] @ self.filters
            np.maximum(pooled, responses, out=pooled)
        return pooled

    def _head(self, pooled: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
        fill_ratio = (chunks != _PADDING).mean(axis=1, dtype=pooled.dtype)
        features = np.column_stack([pooled, fill_ratio])
        activations = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        return features, activations, activations @ self.output + self.output_bias


def fit(
    texts: Sequence[bytes], labels: Sequence[int], steps: int, seed: int
) -> Network:
    """Train with Adam on chunks sampled at random offsets in the texts.

    Batches are class-balanced, and the prior log-odds are added to the output bias after training.
    If either class has no examples, the network predicts the smoothed prior for every text.
    """
    rng = np.random.default_rng(seed)
    corpus = _Corpus(texts)
    network = Network.random(rng)
    class_indices = [np.flatnonzero(np.equal(labels, label)) for label in (0, 1)]
    if not all(map(len, class_indices)):
        network.output[:], steps = 0, 0

    moments = [np.zeros((2, *weights.shape), np.float32) for weights in network]
    for step in range(1, steps + 1):
        sampled = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_CLASS) for indices in class_indices]
        )
        text_indices = np.repeat(sampled, _CHUNKS_PER_TEXT)
        starts = rng.integers(
            np.maximum(corpus.lengths[text_indices] - CHUNK_BYTES, 0) + 1
        )
        batch_labels = np.repeat([0, 1], _TEXTS_PER_CLASS)
        gradients = network.gradients(corpus.chunks(text_indices, starts), batch_labels)
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weights, gradient, moment in zip(network, gradients, moments):
            weights -= learning_rate * _adam_direction(gradient, moment, step)
    network.output_bias[:] += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network


def _adam_direction(gradient: np.ndarray, moments: np.ndarray, step: int) -> np.ndarray:
    for moment, decay, sample in zip(moments, _MOMENT_DECAYS, (gradient, gradient**2)):
        moment += (1 - decay) * (sample - moment)
    m_hat, v_hat = (
        moment / (1 - decay**step) for moment, decay in zip(moments, _MOMENT_DECAYS)
    )
    return m_hat / (np.sqrt(v_hat) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


class _Corpus:
    def __init__(self, texts: Sequence[bytes]):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self._offsets = lengths_to_offsets(self.lengths)
        buffer = np.frombuffer(b"".join([*texts, bytes(CHUNK_BYTES)]), np.uint8)
        self._windows = np.lib.stride_tricks.sliding_window_view(buffer, CHUNK_BYTES)

    def chunks(self, text_indices: np.ndarray, starts: np.ndarray) -> np.ndarray:
        chunks = self._windows[self._offsets[text_indices] + starts].astype(np.int64)
        chunks[
            np.arange(CHUNK_BYTES) >= (self.lengths[text_indices] - starts)[:, None]
        ] = _PADDING
        return chunks
