"""Byte-level convolutional network for text quality scoring.

Each text is split into overlapping chunks. Convolution, max pooling and a hidden layer produce
one logit per chunk, and the sigmoid of the mean logit gives the document's probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from isotherm.llm.batches import map_texts
from isotherm.llm.logistic import sigmoid
from isotherm.llm.samples import sample_labelled_texts

CHUNK_BYTES = 128
FILTER_BYTES = 5

# Chunks overlap just enough for every filter window to fit entirely within one chunk.
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
# This byte never occurs in UTF-8.
_PADDING = b"\xff"
_NUM_FILTERS = 32
_HIDDEN_UNITS = 16
_CHUNKS_PER_BLOCK = 32

_MAX_CHUNKS_PER_DOC = 32
_DOCS_PER_STEP = 32
_CHUNKS_PER_DOC_AND_STEP = 4
_LEARNING_RATE = 0.02


class Weights(NamedTuple):
    """Network parameters. ``filters[position, byte]`` holds each filter's weight for a byte at that window position."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class QualityNetwork:
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 8000,
        steps: int = 500,
        seed: int = 0,
    ) -> "QualityNetwork":
        """Train on the ``quality`` label (0 or 1) of a sample of at most ``max_documents`` labelled documents.

        Each document contributes up to 32 evenly spaced chunks, which caps the sample at 4 KB per
        document. Null labels are ignored. If there are no labels, every text scores 0.5.
        """
        examples = sample_labelled_texts(docs, labels, "quality", max_documents)
        chunks = map_texts(col("text"), lambda: _sample_chunks, "binary")
        collected = sorted(
            (bytes(data), label)
            for data, label in examples.select(chunks, "label").collect()
        )
        rng = np.random.default_rng(seed)
        weights = initial_weights(rng)
        if collected:
            _train(weights, _training_batches(collected, rng), steps)
        return cls(weights)

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, using all its bytes. Null text is scored as empty."""
        return map_texts(text, lambda: self._scores, "double")

    def _scores(self, texts: list[str]) -> pa.Array:
        doc_chunks = [chunks_of(text) for text in texts]
        chunk_counts = np.array(list(map(len, doc_chunks)))
        chunks = np.concatenate(doc_chunks)
        blocks = np.split(
            chunks, range(_CHUNKS_PER_BLOCK, len(chunks), _CHUNKS_PER_BLOCK)
        )
        pooled = np.concatenate(
            [_convolve(self.weights, block).max(axis=0) for block in blocks]
        )
        _, logits = _forward_dense_layers(self.weights, pooled.astype(np.float64))
        return pa.array(
            sigmoid(
                np.add.reduceat(logits, np.cumsum(chunk_counts) - chunk_counts)
                / chunk_counts
            )
        )


def chunks_of(text: str) -> np.ndarray:
    """Split a text into overlapping byte chunks, one per row.

    The last chunk is aligned to the end of the text, so only texts shorter than one chunk are padded.
    """
    data = np.frombuffer(text.encode().ljust(CHUNK_BYTES, _PADDING), np.uint8)
    last_start = len(data) - CHUNK_BYTES
    return sliding_window_view(data, CHUNK_BYTES)[
        np.append(np.arange(0, last_start, _STRIDE), last_start)
    ]


def initial_weights(rng: np.random.Generator) -> Weights:
    """Return random filter and hidden weights, with the biases and output layer set to zero."""
    layers = (
        rng.normal(0, 0.1, (FILTER_BYTES, 256, _NUM_FILTERS)),
        rng.normal(0, _NUM_FILTERS**-0.5, (_NUM_FILTERS, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    )
    return Weights(*(layer.astype(np.float32) for layer in layers))


def loss_and_gradients(
    weights: Weights, chunks: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss and its gradients. ``chunks`` has shape (documents, chunks, bytes)."""
    chunks_per_doc = chunks.shape[1]
    chunks = chunks.reshape(-1, CHUNK_BYTES)
    activations = _convolve(weights, chunks)
    max_indices = activations.argmax(axis=0)
    pooled = activations.max(axis=0)
    hidden, chunk_logits = _forward_dense_layers(weights, pooled)
    logits = chunk_logits.reshape(-1, chunks_per_doc).mean(axis=1)

    d_chunks = np.repeat(sigmoid(logits) - labels, chunks_per_doc) / len(chunks)
    d_hidden = np.outer(d_chunks, weights.output) * (1 - hidden**2)
    d_pooled = d_hidden @ weights.hidden.T
    d_filters = np.empty_like(weights.filters)
    for position in range(FILTER_BYTES):
        input_bytes = np.take_along_axis(chunks, max_indices + position, axis=1).astype(
            np.intp
        )
        indices = input_bytes * _NUM_FILTERS + np.arange(_NUM_FILTERS)
        d_filters[position] = np.bincount(
            indices.ravel(), d_pooled.ravel(), 256 * _NUM_FILTERS
        ).reshape(256, _NUM_FILTERS)

    loss = np.mean(np.logaddexp(0, logits) - labels * logits)
    return loss, Weights(
        d_filters,
        pooled.T @ d_hidden,
        d_hidden.sum(axis=0),
        d_chunks @ hidden,
        d_chunks.sum()[None],
    )


def _convolve(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Return the filter activations with shape (windows, chunks, filters)."""
    columns = chunks.T.astype(np.intp, order="C")
    activations = weights.filters[0].take(columns[:_STRIDE], axis=0)
    for position in range(1, FILTER_BYTES):
        activations += weights.filters[position].take(
            columns[position : position + _STRIDE], axis=0
        )
    return activations


def _forward_dense_layers(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(pooled @ weights.hidden + weights.hidden_bias)
    return hidden, hidden @ weights.output + weights.output_bias


def _sample_chunks(texts: list[str]) -> pa.Array:
    doc_chunks = map(chunks_of, texts)
    return pa.array(
        [
            chunks[:: -(-len(chunks) // _MAX_CHUNKS_PER_DOC)].tobytes()
            for chunks in doc_chunks
        ],
        pa.binary(),
    )


def _training_batches(
    examples: list[tuple[bytes, int]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random mini-batches indefinitely. A few random chunks per document approximate its mean over all chunks."""
    chunk_buffers, labels = zip(*examples)
    chunks = np.frombuffer(b"".join(chunk_buffers), np.uint8).reshape(-1, CHUNK_BYTES)
    chunk_counts = np.array(list(map(len, chunk_buffers))) // CHUNK_BYTES
    doc_offsets = np.cumsum(chunk_counts) - chunk_counts
    labels = np.array(labels)
    while True:
        doc_indices = rng.integers(len(labels), size=_DOCS_PER_STEP)
        chunk_indices = rng.integers(
            chunk_counts[doc_indices, None],
            size=(_DOCS_PER_STEP, _CHUNKS_PER_DOC_AND_STEP),
        )
        yield chunks[doc_offsets[doc_indices, None] + chunk_indices], labels[
            doc_indices
        ]


def _train(
    weights: Weights, batches: Iterator[tuple[np.ndarray, np.ndarray]], steps: int
) -> None:
    """Update the weights in place using Adam with linear learning rate decay to zero."""
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in weights] for _ in range(2)
    )
    for step, batch in zip(range(1, steps + 1), batches):
        _, gradients = loss_and_gradients(weights, *batch)
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for layer, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
