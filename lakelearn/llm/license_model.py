"""Multinomial logistic regression over paragraph word n-grams, with a calibrated unknown class."""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa

from lakelearn.llm.batches import utf8_bytes
from lakelearn.llm.license_texts import NOTICE_PREFIXES, HARD_NEGATIVES
from lakelearn.llm.words import (
    find_words,
    make_fold_table,
    ngram_hashes,
    sorted_distinct,
)

PUNCTUATION_FOLD_TABLE = make_fold_table(string.whitespace + string.punctuation)
NGRAM_WIDTHS = (1, 2)
FILTER_SLOTS = 1 << 18
ROWS_PER_BATCH = 8192

UNKNOWN = 0
VARIANTS_PER_TEMPLATE = 40
TRAINING_STEPS = 150
L2_PENALTY = 2e-5


class LicenseModel:
    """Classify paragraphs as one of the license families in ``templates`` or as unknown.

    The model is trained on augmented templates, with ``background`` paragraphs of ordinary text as
    negatives. 20% of the examples are held out to calibrate the temperature and the unknown class offset.
    Features are binary and limited to template n-grams, so a long paragraph does not dilute the signal
    from a notice.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        background: Sequence[str],
        seed: int = 0,
    ):
        self.families = ["unknown", *templates]
        labeled = [
            (text, family)
            for family, texts in enumerate(templates.values(), 1)
            for text in texts
        ]
        ngrams = list(_ngrams(*_encode_paragraphs([text for text, _ in labeled])))
        self._vocabulary = sorted_distinct(
            np.concatenate([hashes for _, hashes in ngrams])
        )
        self._may_be_known = np.zeros(FILTER_SLOTS, bool)
        self._may_be_known[self._vocabulary % FILTER_SLOTS] = True
        self._template_families = np.array([family for _, family in labeled])
        self._templates = self._presence([text for text, _ in labeled])

        # The background sample is unlabeled, so exclude paragraphs that resemble a template from the negatives.
        max_similarities = self._similarities(self._presence(background)).max(axis=1)
        negatives = [
            text
            for text, similarity in zip(background, max_similarities)
            if similarity < 0.5
        ]
        texts, labels = zip(
            *_generate_examples(labeled, negatives, random.Random(seed))
        )
        features = self._presence(texts)
        targets = np.eye(len(self.families), dtype=np.float32)[list(labels)]
        holdout_mask = np.arange(len(texts)) % 5 == 0
        weights, bias = _fit(features[~holdout_mask], targets[~holdout_mask])
        temperature, offset = _calibrate(
            features[holdout_mask] @ weights + bias, targets[holdout_mask]
        )
        self._weights = weights / temperature
        self._bias = bias / temperature + offset

    def features(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return CSR row offsets and feature indices for the paragraphs delimited by ``offsets``."""
        flat_indices = []
        vocab_size = len(self._vocabulary)
        for row_ids, hashes in _ngrams(data, offsets):
            hits = np.flatnonzero(self._may_be_known[hashes & (FILTER_SLOTS - 1)])
            features = np.searchsorted(self._vocabulary, hashes[hits]) % vocab_size
            flat_indices.append(
                (row_ids[hits] * vocab_size + features)[
                    self._vocabulary[features] == hashes[hits]
                ]
            )
        row_ids, features = np.divmod(
            sorted_distinct(np.concatenate(flat_indices)), vocab_size
        )
        return np.searchsorted(row_ids, np.arange(len(offsets))), features

    def probabilities(
        self, row_offsets: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return the class probabilities for each sparse row."""
        logits = np.tile(self._bias, (len(row_offsets) - 1, 1))
        nonempty_rows = np.flatnonzero(np.diff(row_offsets))
        logits[nonempty_rows] += np.add.reduceat(
            self._weights[features], row_offsets[nonempty_rows]
        )
        return _softmax(logits)

    def flagged(self, row_offsets: np.ndarray, features: np.ndarray) -> Iterator[int]:
        """Yield the indices of sparse rows whose predicted class is a license family."""
        for start in range(0, len(row_offsets) - 1, ROWS_PER_BATCH):
            offsets = row_offsets[start : start + ROWS_PER_BATCH + 1]
            classes = self.probabilities(
                offsets - offsets[0], features[offsets[0] : offsets[-1]]
            ).argmax(axis=1)
            yield from start + np.flatnonzero(classes != UNKNOWN)

    def identify(self, features: np.ndarray) -> Iterator[tuple[str, float, float]]:
        """Yield ``(family, probability, similarity)`` for each license family detected in a paragraph.

        Similarity is the fraction of the best-matching template's n-grams found in the paragraph. Those
        n-grams are removed after each match so that other families in the paragraph can be detected.
        """
        presence = np.bincount(features, minlength=len(self._vocabulary)).astype(
            np.float32
        )
        similarities = self._similarities(presence)
        seen = {UNKNOWN}
        while True:
            probabilities = self.probabilities(np.array([0, len(features)]), features)[
                0
            ]
            family = int(probabilities.argmax())
            if family in seen:
                return
            seen.add(family)
            # Break ties between fully matched templates in favor of the longest, which covers the most n-grams.
            scores = similarities + 1e-4 * self._templates.sum(axis=1)
            best_template = np.where(
                self._template_families == family, scores, -1
            ).argmax()
            yield self.families[family], float(probabilities[family]), float(
                similarities[best_template]
            )
            features = features[self._templates[best_template, features] == 0]

    def _presence(self, texts: Sequence[str]) -> np.ndarray:
        row_offsets, features = self.features(*_encode_paragraphs(texts))
        presence = np.zeros((len(texts), len(self._vocabulary)), np.float32)
        presence[np.repeat(np.arange(len(texts)), np.diff(row_offsets)), features] = 1
        return presence

    def _similarities(self, presence: np.ndarray) -> np.ndarray:
        return presence @ self._templates.T / self._templates.sum(axis=1)


def _encode_paragraphs(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    return utf8_bytes(pa.array(texts, pa.string()))


def _ngrams(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield paragraph indices and n-gram hashes for each width, skipping n-grams that span paragraphs."""
    words = find_words(data, offsets, PUNCTUATION_FOLD_TABLE)
    paragraph_ids = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(words.starts, offsets))
    )
    for width in NGRAM_WIDTHS:
        hashes = ngram_hashes(words.hashes, width).view(np.int64)
        same_paragraph = paragraph_ids[: len(hashes)] == paragraph_ids[width - 1 :]
        yield paragraph_ids[: len(hashes)][same_paragraph], hashes[same_paragraph]


def _generate_examples(
    labeled: list[tuple[str, int]], negatives: list[str], rng: random.Random
) -> Iterator[tuple[str, int]]:
    """Yield training examples, augmenting notices with word dropout, prefixes and surrounding text."""
    for text, family in [*labeled, *((text, UNKNOWN) for text in HARD_NEGATIVES)]:
        for _ in range(VARIANTS_PER_TEMPLATE):
            words = text.split()
            if len(words) > 8 and rng.random() < 0.5:
                words = [
                    word for word in words if word[0].isupper() or rng.random() > 0.15
                ]
            if words[:1] == ["under"]:
                words.insert(0, rng.choice(NOTICE_PREFIXES))
            if negatives and rng.random() < 0.5:
                words.insert(rng.choice([0, len(words)]), rng.choice(negatives))
            yield " ".join(words), family
    yield from ((text, UNKNOWN) for text in [*negatives, *[""] * VARIANTS_PER_TEMPLATE])


def _fit(features: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the L2-regularized log loss using gradient descent with momentum."""
    features = np.hstack([features, np.ones((len(features), 1), np.float32)])
    weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(TRAINING_STEPS):
        errors = (_softmax(features @ weights) - targets) / len(targets)
        velocity = 0.95 * velocity - 2 * (features.T @ errors + L2_PENALTY * weights)
        weights += velocity
    return weights[:-1], weights[-1]


def _calibrate(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the temperature and unknown class offset by log loss. Platt smoothing limits overconfidence."""
    smoothed_targets = (targets * len(targets) + 1) / (len(targets) + targets.shape[1])
    offsets = np.linspace(-4, 4, 17)[:, None] * (np.arange(targets.shape[1]) == UNKNOWN)

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        return -(
            smoothed_targets * np.log(_softmax(logits / params[0] + params[1]) + 1e-300)
        ).sum()

    return min(product(np.geomspace(0.25, 4, 17).tolist(), offsets), key=log_loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
