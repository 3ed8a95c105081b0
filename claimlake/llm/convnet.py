"""A small convolutional text classifier in NumPy, based on Kim, "CNNs for Sentence Classification" (2014).

Each word vector is the sum of the hashed embeddings of the word and its stem. The model applies convolution
filters of several widths, global max pooling and a logistic output layer. Because of the max pooling, a
discriminative phrase contributes equally regardless of text length.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from claimlake.llm.common.arrays import (
    lengths_to_bounds,
    mix64,
    sequence_indices,
    concat_ranges,
)
from claimlake.llm.common.texts import LOWER_CASE, Texts

BUCKET_BITS = 23
MAX_EMBEDDINGS = 2**16 - 1
STEM_BYTES = 4
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

_PADDING = max(WIDTHS) - 1
_WORDS_PER_BATCH = 1 << 14
_BATCH_SIZE = 32
_NORMALIZATION_TABLE = LOWER_CASE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)


def hashed_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return word and stem hash buckets, ignoring ASCII case and punctuation, and the per-text word bounds."""
    normalized = texts.translated(_NORMALIZATION_TABLE)
    words = normalized.words()
    stem_hashes = mix64(
        normalized.leading(
            words.starts, np.minimum(words.ends - words.starts, STEM_BYTES)
        )
    )
    buckets = np.column_stack([normalized.hashes(words), stem_hashes]) >> np.uint64(
        65 - BUCKET_BITS
    )
    # Words map to even buckets and stems to odd buckets.
    return 2 * buckets.astype(np.int32) + np.array([0, 1], np.int32), words.bounds


class Weights(NamedTuple):
    """Model parameters. ``embeddings[i + 1]`` embeds ``buckets[i]``; row 0 is zero, for unknown buckets and padding."""

    buckets: np.ndarray
    embeddings: np.ndarray
    taps: np.ndarray
    biases: np.ndarray
    votes: np.ndarray
    intercept: np.ndarray


class ConvNet:
    """A text classifier built from :class:`Weights`, which take about 2 MB regardless of the training data."""

    def __init__(self, *weights: np.ndarray):
        self.weights = Weights(*weights)
        self._rows = np.zeros(1 << BUCKET_BITS, np.uint16)
        self._rows[self.weights.buckets] = np.arange(1, len(self.weights.buckets) + 1)

    def scores(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability of each text. Long texts are max-pooled incrementally."""
        indices, bounds = self.padded_rows(buckets, bounds)
        pooled = np.full(
            (len(self.weights.biases), len(bounds) - 1), -np.inf, np.float32
        )
        for start in range(0, bounds[-1], _WORDS_PER_BATCH):
            stop = min(start + _WORDS_PER_BATCH, bounds[-1])
            feature_maps = self.responses(
                self.vectors(indices[start : stop + _PADDING])
            )
            doc_slice = slice(
                sequence_indices(bounds, start), sequence_indices(bounds, stop - 1) + 1
            )
            batch_max = np.maximum.reduceat(
                feature_maps, np.maximum(bounds[doc_slice] - start, 0), axis=1
            )
            pooled[:, doc_slice] = np.maximum(pooled[:, doc_slice], batch_max)
        return self.classify(pooled)[1]

    def padded_rows(
        self, buckets: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding indices, padded so that no filter spans two texts, and the updated bounds."""
        lengths = np.diff(bounds)
        padded_bounds = lengths_to_bounds(lengths + _PADDING)
        indices = np.zeros((padded_bounds[-1] + _PADDING, 2), np.uint16)
        indices[concat_ranges(padded_bounds[:-1] + _PADDING, lengths)] = (
            self._rows.take(buckets)
        )
        return indices, padded_bounds

    def vectors(self, indices: np.ndarray) -> np.ndarray:
        """Sum the word and stem embeddings of each word."""
        return self.weights.embeddings.take(
            indices[:, 0], axis=0
        ) + self.weights.embeddings.take(indices[:, 1], axis=0)

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Compute feature maps by applying each filter to the window starting at each position."""
        num_positions = len(vectors) - _PADDING
        products = self.weights.taps @ vectors.T
        feature_maps = np.zeros((len(self.weights.biases), num_positions), np.float32)
        for filters, taps, offset in _filter_layout():
            feature_maps[filters] += products[taps, offset : offset + num_positions]
        return feature_maps

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pooled features after bias and ReLU, and each text's positive-class probability."""
        features = np.maximum(pooled + self.weights.biases[:, None], 0)
        logits = (
            self.weights.votes.astype(np.float64) @ features + self.weights.intercept
        )
        return features, np.exp(-np.logaddexp(0, -logits))


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, steps: int = 600, seed: int = 0
) -> Weights:
    """Fit all weights with Adam on the logistic loss. ``texts`` holds each text's buckets; ``labels`` are 0 or 1.

    Max pooling propagates gradients to only a few words, so a randomly initialised model would memorise rare
    words before finding the discriminative ones. Two embedding dimensions are therefore initialised to the
    log-count ratios of the word and its stem, using leave-one-out counts during training. If either class is
    missing, the returned model scores every text 0.5.
    """
    rng = np.random.default_rng(seed)
    if len(set(labels.tolist())) < 2:
        untrained = _init_weights(np.zeros(0, np.int32), rng)
        return untrained._replace(
            votes=0 * untrained.votes, intercept=0 * untrained.intercept
        )
    buckets, count_features, leave_one_out_features = _compute_count_features(
        texts, labels
    )
    model = ConvNet(*_init_weights(buckets, rng))
    params = model.weights[1:]
    learning_rates = (0.002, 0.01, 0.03, 0.01, 0.03)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    docs_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [
                rng.choice(docs, _BATCH_SIZE * n // 4)
                for docs, n in zip(docs_by_label, (3, 1))
            ]
        )
        grads = _compute_gradients(
            model, [texts[doc] for doc in batch], labels[batch], leave_one_out_features
        )
        lr_scale = (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for param, m, v, lr, (rows, grad) in zip(
            params, first_moments, second_moments, learning_rates, grads
        ):
            m[rows] += 0.1 * (grad - m[rows])
            v[rows] += 0.001 * (grad**2 - v[rows])
            param[rows] -= lr * lr_scale * m[rows] / (np.sqrt(v[rows]) + 1e-4)
    return model.weights._replace(embeddings=model.weights.embeddings + count_features)


def _filter_layout() -> Iterator[tuple[slice, slice, int]]:
    """Yield the filter slice, ``taps`` row slice and word offset for each kernel position of each filter width."""
    tap_slices = (
        slice(start, start + FILTERS_PER_WIDTH)
        for start in range(0, 1 << 16, FILTERS_PER_WIDTH)
    )
    for width_index, width in enumerate(WIDTHS):
        for offset in range(width):
            yield slice(
                width_index * FILTERS_PER_WIDTH, (width_index + 1) * FILTERS_PER_WIDTH
            ), next(tap_slices), offset


def _init_weights(buckets: np.ndarray, rng: np.random.Generator) -> Weights:
    num_filters = len(WIDTHS) * FILTERS_PER_WIDTH
    embeddings = rng.normal(0, 0.05, (len(buckets) + 1, DIMENSIONS))
    embeddings[0] = 0
    taps = rng.normal(0, 0.3, (sum(WIDTHS) * FILTERS_PER_WIDTH, DIMENSIONS))
    taps[:, :2] = np.abs(taps[:, :2])
    params = (
        embeddings,
        taps,
        np.zeros(num_filters),
        np.full(num_filters, 0.1),
        np.array([-3.0]),
    )
    return Weights(buckets, *(param.astype(np.float32) for param in params))


def _compute_count_features(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the buckets to embed, their log-count ratio features, and the leave-one-out features for each label."""
    doc_buckets = [np.unique_counts(text).values for text in texts]
    is_positive = np.repeat(labels == 1, [len(buckets) for buckets in doc_buckets])
    all_buckets = np.concatenate(doc_buckets)
    buckets, doc_freq = np.unique_counts(all_buckets)
    pos_buckets, counts = np.unique_counts(all_buckets[is_positive])
    pos_counts = np.zeros(len(buckets))
    pos_counts[np.searchsorted(buckets, pos_buckets)] = counts
    pos_rate = (is_positive.sum() + 1) / (len(is_positive) + 2)
    # Upweight minority-class documents, so that words specific to that class are pruned last.
    selected = np.argsort(
        -(pos_counts / pos_rate + (doc_freq - pos_counts) / (1 - pos_rate)),
        kind="stable",
    )
    selected = selected[doc_freq[selected] > 1][:MAX_EMBEDDINGS]
    buckets, pos_counts, neg_counts = (
        buckets[selected],
        pos_counts[selected],
        (doc_freq - pos_counts)[selected],
    )

    def build_ratio_table(
        pos_counts: np.ndarray, neg_counts: np.ndarray, smoothing: float = 8
    ) -> np.ndarray:
        ratios = (pos_counts.clip(0) / pos_rate + smoothing) / (
            neg_counts.clip(0) / (1 - pos_rate) + smoothing
        )
        table = np.zeros((len(buckets) + 1, DIMENSIONS), np.float32)
        table[np.arange(1, len(table)), buckets % 2] = np.log(ratios).clip(0)
        return table

    leave_one_out = np.stack(
        [
            build_ratio_table(pos_counts, neg_counts - 1),
            build_ratio_table(pos_counts - 1, neg_counts),
        ]
    )
    return buckets, build_ratio_table(pos_counts, neg_counts), leave_one_out


def _compute_gradients(
    model: ConvNet,
    texts: list[np.ndarray],
    labels: np.ndarray,
    count_features: np.ndarray,
) -> list[tuple]:
    """Return the rows to update and their gradient on this batch, for each trainable parameter."""
    weights = model.weights
    indices, bounds = model.padded_rows(
        np.concatenate(texts), lengths_to_bounds([len(text) for text in texts])
    )
    label_offsets = len(weights.embeddings) * np.pad(
        np.repeat(labels, np.diff(bounds)), (0, _PADDING)
    ).astype(np.int64)
    log_ratios = count_features.reshape(-1, DIMENSIONS)
    vectors = (
        model.vectors(indices)
        + log_ratios.take(label_offsets + indices[:, 0], 0)
        + log_ratios.take(label_offsets + indices[:, 1], 0)
    )
    feature_maps = model.responses(vectors)
    max_positions = np.column_stack(
        [
            start + feature_maps[:, start:end].argmax(axis=1)
            for start, end in zip(bounds, bounds[1:])
        ]
    )
    features, probabilities = model.classify(
        np.take_along_axis(feature_maps, max_positions, axis=1)
    )

    grad_logits = (probabilities - labels) / len(labels)
    grad_pooled = np.outer(weights.votes, grad_logits) * (features > 0)
    grad_taps = np.zeros_like(weights.taps)
    word_positions = []
    grad_words = []
    for filters, taps, offset in _filter_layout():
        grad_taps[taps] = np.einsum(
            "ft,ftd->fd", grad_pooled[filters], vectors[max_positions[filters] + offset]
        )
        word_positions.append(max_positions[filters].ravel() + offset)
        grad_words.append(
            (grad_pooled[filters, :, None] * weights.taps[taps, None]).reshape(
                -1, DIMENSIONS
            )
        )
    active_rows, inverse_indices = np.unique_inverse(
        indices[np.concatenate(word_positions)]
    )
    grad_embeddings = np.zeros((len(active_rows), DIMENSIONS))
    np.add.at(grad_embeddings, inverse_indices, np.concatenate(grad_words)[:, None])
    grad_embeddings[active_rows == 0] = 0
    dense_grads = (
        grad_taps,
        grad_pooled.sum(axis=1),
        features @ grad_logits,
        grad_logits.sum(),
    )
    return [
        (active_rows, grad_embeddings),
        *((slice(None), grad) for grad in dense_grads),
    ]
