"""A byte-level convolutional network for classifying full-length texts.

Learned filters are applied at every position, and their activations are max-pooled over chunks with 50%
overlap. The probability is computed from two pooled features per filter: the maximum over chunks detects
a local defect, and the mean measures how defective or repetitive the text is overall.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lakelearn.llm.batches import lengths_to_offsets, concat_ranges, utf8_bytes

NUM_FILTERS = 32
FILTER_BYTES = 4

# A chunk is two strides long. Strides are convolved in batches small enough to fit in the CPU cache.
STRIDE_BYTES = 64
STRIDES_PER_BATCH = 64

# Each padding position has a distinct symbol so that short texts do not look repetitive.
BYTE_VALUES = 256
NUM_SYMBOLS = BYTE_VALUES + STRIDE_BYTES + FILTER_BYTES

BATCH_TEXTS = 16
CENTRING_SAMPLE_SIZE = 256

# Rates for filters, weights and bias. A higher filter rate would overfit a small training sample.
LEARNING_RATES = (0.01, 0.03, 0.03)

# Boosts the weight gradient component shared by all filters, which needs fewer examples to learn.
SHARED_LR_MULTIPLIER = 8


class _Strides:
    """Texts split into strides, at least one per text. A stride and its ``partner`` form a chunk."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8_bytes(texts)
        self.counts = np.maximum(-(-np.diff(offsets) // STRIDE_BYTES), 1)
        self.firsts = lengths_to_offsets(self.counts)[:-1]
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.partner = np.arange(len(self.text)) + 1
        self.partner[self.firsts + self.counts - 1] = self.firsts + np.maximum(
            self.counts - 2, 0
        )
        self._data = np.append(data, np.uint8(0))
        self._starts = offsets[self.text] + concat_ranges(0, self.counts) * STRIDE_BYTES
        self._ends = offsets[self.text + 1]

    def symbols(self, stride_ids: np.ndarray | slice, shifts: np.ndarray) -> np.ndarray:
        positions = self._starts[stride_ids] + shifts
        pad_offsets = positions - self._ends[stride_ids]
        return np.where(
            pad_offsets < 0,
            self._data.take(positions, mode="clip"),
            BYTE_VALUES + pad_offsets,
        )

    def pool(self, stride_max: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pool per-stride maxima into per-chunk maxima and per-text max and mean features."""
        chunk_max = np.maximum(stride_max, stride_max[self.partner])
        means = (
            np.add.reduceat(chunk_max, self.firsts, dtype=float) / self.counts[:, None]
        )
        return chunk_max, np.stack(
            [np.maximum.reduceat(chunk_max, self.firsts), means], axis=1
        )


class ByteCNN(NamedTuple):
    """Byte-level CNN. ``filters`` is indexed by (offset, symbol, filter); ``weights`` has one entry per feature."""

    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> ByteCNN:
        """Minimize log loss with Adam. If a class is missing, the model predicts the smoothed positive rate."""
        rng = np.random.default_rng(seed)
        positives = np.flatnonzero(labels == 1)
        negatives = np.flatnonzero(labels == 0)
        filters = rng.normal(0, 0.1, (FILTER_BYTES, NUM_SYMBOLS, NUM_FILTERS)).astype(
            np.float32
        )
        network = cls(filters, np.zeros((2, NUM_FILTERS)), np.zeros(1))

        def sample_balanced(size: int) -> np.ndarray:
            return np.concatenate(
                [rng.choice(rows, size // 2) for rows in (positives, negatives)]
            )

        if len(positives) and len(negatives):
            moment1 = [np.zeros_like(param) for param in network]
            moment2 = [np.zeros_like(param) for param in network]
            for step in range(1, steps + 1):
                batch = sample_balanced(BATCH_TEXTS)
                lr_scale = min(1, 2 * (1 - (step - 1) / steps))
                grads = network.gradients(texts.take(batch), labels[batch])
                grads[1][:] += SHARED_LR_MULTIPLIER * grads[1].mean(
                    axis=1, keepdims=True
                )
                for param, grad, m, v, lr in zip(
                    network, grads, moment1, moment2, LEARNING_RATES
                ):
                    m += 0.1 * (grad - m)
                    v += 0.01 * (grad**2 - v)
                    param -= (
                        lr_scale
                        * lr
                        * m
                        / (1 - 0.9**step)
                        / (np.sqrt(v / (1 - 0.99**step)) + 1e-5)
                    )
            feature_means = network.summaries(
                texts.take(sample_balanced(CENTRING_SAMPLE_SIZE))
            ).mean(axis=0)
            network.bias[:] -= (feature_means * network.weights).sum()
        # Training batches were class-balanced, so add the prior log odds back to the bias.
        network.bias[:] += np.log((len(positives) + 1) / (len(negatives) + 1))
        return network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self._judge(self.summaries(texts))

    def summaries(self, texts: pa.Array) -> np.ndarray:
        """Return each text's pooled features: the max and mean over its chunks for each filter."""
        strides = _Strides(texts)
        return strides.pool(
            np.concatenate(
                [activations.max(axis=0) for activations in self._responses(strides)]
            )
        )[1]

    def gradients(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute mean log loss gradients, centring features per batch so their mean does not dominate.

        Max pooling backpropagates each gradient to a single argmax position.
        """
        strides = _Strides(texts)
        argmax = []
        stride_max = []
        stride_offsets = np.arange(STRIDE_BYTES, dtype=np.uint8)[:, None, None]
        for activations in self._responses(strides):
            stride_max.append(activations.max(axis=0))
            argmax.append(
                ((activations == stride_max[-1]) * stride_offsets).max(axis=0)
            )
        argmax = np.concatenate(argmax)
        stride_max = np.concatenate(stride_max)
        chunk_max, features = strides.pool(stride_max)
        errors = (self._judge(features - features.mean(axis=0)) - labels) / len(labels)
        grad_bias = errors.sum(keepdims=True)
        errors = errors - errors.mean()

        is_max = chunk_max == features[strides.text, 0]
        tie_counts = np.add.reduceat(is_max, strides.firsts, dtype=int)[strides.text]
        grad_chunks = (
            self.weights[0] * is_max / tie_counts
            + self.weights[1] / strides.counts[strides.text, None]
        )
        grad_strides = grad_chunks * (stride_max == chunk_max)
        np.add.at(grad_strides, strides.partner, grad_chunks - grad_strides)
        grad_strides *= errors[strides.text, None]

        grad_filters = np.empty_like(self.filters)
        stride_ids = np.arange(len(stride_max))[:, None]
        for shift in range(FILTER_BYTES):
            flat_indices = strides.symbols(
                stride_ids, argmax + shift
            ) * NUM_FILTERS + np.arange(NUM_FILTERS)
            grad_filters[shift].flat = np.bincount(
                flat_indices.ravel(), grad_strides.ravel(), NUM_SYMBOLS * NUM_FILTERS
            )
        return grad_filters, np.tensordot(errors, features, 1), grad_bias

    def _responses(self, strides: _Strides) -> Iterator[np.ndarray]:
        """Yield batches of activations indexed by (position in stride, stride, filter)."""
        shifts = np.arange(STRIDE_BYTES + FILTER_BYTES - 1)[:, None]
        for start in range(0, len(strides.text), STRIDES_PER_BATCH):
            symbols = strides.symbols(slice(start, start + STRIDES_PER_BATCH), shifts)
            activations = self.filters[0].take(symbols[:STRIDE_BYTES], axis=0)
            for shift in range(1, FILTER_BYTES):
                activations += self.filters[shift].take(
                    symbols[shift : shift + STRIDE_BYTES], axis=0
                )
            yield activations

    def _judge(self, features: np.ndarray) -> np.ndarray:
        logits = (features * self.weights).sum(axis=(1, 2)) + self.bias
        return np.exp(-np.logaddexp(0, -logits))
