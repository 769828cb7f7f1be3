"""A small convolutional text classifier (Kim, "Convolutional neural networks for sentence
classification", 2014) over hashed word embeddings, implemented in NumPy."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from changewake.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from changewake.llm.words import HashedWords

# A word vector is the sum of three embedding rows: two for the word, so that a single hash collision
# does not conflate two words, and one for its stem, which generalizes to unseen word forms.
ROWS_PER_WORD = 3
TABLE_ROWS = 1 << 19
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# Activations kept per filter (k-max pooling), to distinguish an isolated match from repeated ones.
POOLING_TOP_K = 3

_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.3
# Document frequency at which word dropout is 50%. Dropout simulates the unseen words in new texts.
_HALF_HIDDEN_USERS = 1


def embedding_rows(words: HashedWords) -> np.ndarray:
    """Return `ROWS_PER_WORD` embedding table indices per word. Row 0 is reserved for padding."""
    hashes = np.stack(
        [words.hashes, words.hashes >> np.uint64(32), mix64(~words.stems)], axis=1
    )
    return np.maximum(hashes & np.uint64(TABLE_ROWS - 1), 1).astype(np.int32)


def score(
    weights: dict[str, np.ndarray], rows: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the probability of label 1 for each text in ``rows``, given word counts ``lengths``."""
    padded, starts = _pad(rows, lengths)
    pooled, _ = _max_pool(_convolve(weights, padded)[1], starts)
    return _output_layer(weights, pooled)[1]


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    epochs: int = 3,
    min_steps: int = 200,
) -> dict[str, np.ndarray]:
    """Fit weights deterministically on ``texts``, each encoded with `embedding_rows`.

    The filters and output layer use Adam, and the few embeddings selected by max pooling use plain
    SGD. Unless both classes are present, the returned weights score every text as 0.
    """
    rng = np.random.default_rng(0)
    doc_freqs = np.zeros((2, TABLE_ROWS), np.float32)
    for rows, label in zip(texts, labels):
        doc_freqs[label, rows.ravel()] += 1
    dropout = _HALF_HIDDEN_USERS / (_HALF_HIDDEN_USERS + doc_freqs.sum(0))
    weights = _init_weights(doc_freqs, rng)
    if len(np.unique(labels)) < 2:
        return weights | {
            "output": 0 * weights["output"],
            "intercept": np.array([-np.inf]),
        }

    steps = max(epochs * len(texts) // _BATCH_SIZE, min_steps)
    passes = steps * _BATCH_SIZE // len(texts) + 1
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(passes)])
    moments: dict[str, tuple] = {}
    for step, batch in enumerate(order[: steps * _BATCH_SIZE].reshape(steps, -1), 1):
        rows = np.concatenate([texts[i] for i in batch])
        rows[rng.random(len(rows)) < dropout[rows[:, 0]]] = 0
        lengths = np.array([len(texts[i]) for i in batch])
        dense_grads, indices, sparse_grads = compute_gradients(
            weights, rows, lengths, labels[batch]
        )
        decay = 1 - (step - 1) / steps
        for name, gradient in dense_grads.items():
            mean, mean_sq = moments.get(name, (0, 0))
            mean = 0.9 * mean + 0.1 * gradient
            mean_sq = 0.99 * mean_sq + 0.01 * gradient**2
            moments[name] = mean, mean_sq
            direction = (
                mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
            weights[name] -= _LEARNING_RATE * decay * direction
        np.subtract.at(
            weights["table"],
            indices,
            (_EMBEDDING_LEARNING_RATE * decay * sparse_grads).astype("f4"),
        )
    return weights


def compute_gradients(
    weights: dict[str, np.ndarray],
    rows: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Return mean log loss gradients as (dense gradients, embedding indices, their gradients)."""
    padded, starts = _pad(rows, lengths)
    windows, activations = _convolve(weights, padded)
    pooled, top_positions = _max_pool(activations, starts)
    features, scores = _output_layer(weights, pooled)
    error = (scores - labels) / len(labels)
    feature_grads = error[:, None, None] * weights["output"] * (features > 0)
    dense_grads = {
        "intercept": error.sum(keepdims=True),
        "output": np.einsum("t,tpf->pf", error, features),
        "biases": feature_grads.sum((0, 1)),
        "filters": np.einsum("tpf,tpfw->fw", feature_grads, windows[top_positions])
        * _build_filter_mask(),
    }
    indices = padded[top_positions[..., None] + np.arange(max(KERNEL_WIDTHS))].ravel()
    word_grads = (feature_grads[..., None] * weights["filters"]).reshape(
        -1, EMBEDDING_DIM
    )
    return (
        dense_grads,
        indices[indices > 0],
        np.repeat(word_grads, ROWS_PER_WORD, axis=0)[indices > 0],
    )


def _build_filter_mask() -> np.ndarray:
    """Return a mask that zeroes each filter beyond its width, as all are stored at the maximum."""
    filter_sizes = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH) * EMBEDDING_DIM
    return np.arange(max(KERNEL_WIDTHS) * EMBEDDING_DIM) < filter_sizes[:, None]


def _init_weights(
    doc_freqs: np.ndarray, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Initialize weights, seeding one dimension of each embedding with its smoothed positive rate.

    Max pooling backpropagates to only a few positions per filter, so random initialization would
    need many epochs to find the few predictive words in a long text. The positive count is reduced
    by one so that the network cannot memorize a text by its unique words.
    """
    table = np.zeros((TABLE_ROWS, EMBEDDING_DIM), np.float32)
    table[:, 0] = (np.maximum(doc_freqs[1] - 1, 0) / (doc_freqs.sum(0) + 1)) ** 2
    filters = rng.normal(0, 0.1, _build_filter_mask().shape)
    filters[:, 0] += 0.5
    return {
        "table": table,
        "filters": (filters * _build_filter_mask()).astype(np.float32),
        "biases": np.full(len(filters), 0.1),
        "output": rng.normal(0.2, 0.1, (POOLING_TOP_K, len(filters))) / POOLING_TOP_K,
        "intercept": np.array([-3.0]),
    }


def _pad(rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text so that no window spans two texts and an empty text still has a window."""
    gap = max(KERNEL_WIDTHS) - 1
    starts = lengths_to_offsets(lengths + gap + 1)
    padded = np.zeros((starts[-1] + gap, ROWS_PER_WORD), np.int32)
    padded[concat_ranges(starts[:-1] + gap, lengths)] = rows
    return padded, starts


def _convolve(
    weights: dict[str, np.ndarray], padded: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    vectors = sum(weights["table"].take(rows, axis=0) for rows in padded.T)
    num_windows = len(padded) - max(KERNEL_WIDTHS) + 1
    windows = np.hstack(
        [vectors[i : i + num_windows] for i in range(max(KERNEL_WIDTHS))]
    )
    return windows, weights["filters"] @ windows.T


def _max_pool(
    activations: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k activations and positions, shaped (text, k, filter). Padding yields 0."""
    filters = np.arange(len(activations))
    pooled = np.zeros((len(starts) - 1, POOLING_TOP_K, len(filters)))
    top_positions = np.zeros(pooled.shape, np.intp)
    for k in range(POOLING_TOP_K):
        positions = np.array(
            [
                start + activations[:, start:stop].argmax(1)
                for start, stop in pairwise(starts)
            ]
        )
        pooled[:, k], activations[filters, positions] = (
            activations[filters, positions],
            0,
        )
        top_positions[:, k] = np.where(
            pooled[:, k] > 0, positions, starts[1:, None] - 1
        )
    return pooled, top_positions


def _output_layer(
    weights: dict[str, np.ndarray], pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(pooled + weights["biases"], 0)
    logits = np.einsum("tpf,pf->t", features, weights["output"]) + weights["intercept"]
    return features, 0.5 + 0.5 * np.tanh(logits / 2)
