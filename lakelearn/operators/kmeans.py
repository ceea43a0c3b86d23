"""K-means for dense vectors. Each iteration is one pass in which tasks return only per-centre sums.

Unlike MLlib's estimator, this can start from given centres, resume from a stored summary, fit
several values of k in the same passes, and stop based on the fraction of reassigned rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lakelearn.functions.matrices import (
    TIE_RESOLUTION,
    find_nearest,
    group_sums,
    squared_norms,
)
from lakelearn.operators.batches import VectorBatches
from lakelearn.operators.centroids import Centroids
from lakelearn.settings import KMEANS_STEPS

MICRO_CLUSTERS_PER_CLUSTER = 24
RESTARTS = 6
MAX_MERGE_STEPS = 200


@dataclass(frozen=True)
class Clustering:
    """A model that assigns vectors to the nearest of ``centres``, with per-cluster statistics in ``clusters``."""

    centres: np.ndarray
    clusters: Centroids

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each training vector's cluster label and squared distance to that cluster's mean."""
        labels = find_nearest(points, self.centres)
        return labels, squared_norms(points - self.clusters.means[labels])


@dataclass(frozen=True)
class MicroClusters:
    """Small disjoint clusters that cover all vectors, each summarized by its size and mean.

    They replace the full data during centre initialization, and can be merged without rereading
    it (Guha et al., "Clustering Data Streams: Theory and Practice", 2003).
    """

    sizes: np.ndarray
    means: np.ndarray

    @classmethod
    def of(cls, vectors: VectorBatches, n_clusters: int) -> MicroClusters | None:
        """Group the vectors around ``n_clusters`` sampled seeds in two passes. Returns None for empty input."""
        seeds = vectors.reduce(
            lambda points: _distinct_sample(points, n_clusters),
            lambda a, b: _distinct_sample(np.vstack([a, b]), n_clusters),
        )
        if seeds is None:
            return None
        sizes, offset_sums, _ = vectors.sum(
            lambda points: _cluster_totals(points, seeds, find_nearest(points, seeds))
        )
        return cls(
            sizes[sizes > 0], _update_centres(seeds, sizes, offset_sums)[sizes > 0]
        )

    def __add__(self, other: MicroClusters) -> MicroClusters:
        return MicroClusters(
            np.concatenate([self.sizes, other.sizes]),
            np.vstack([self.means, other.means]),
        )

    def merged(self, n_clusters: int, restarts: int = RESTARTS) -> MicroClusters:
        """Merge into at most ``n_clusters`` clusters, using the best of ``restarts`` weighted k-means++ runs."""
        if len(self.sizes) <= n_clusters:
            return self
        rng = np.random.default_rng(0)
        runs = (self._settle(self._scattered(n_clusters, rng)) for _ in range(restarts))
        return min(runs, key=lambda run: run[0])[1]

    def _scattered(self, n_clusters: int, rng: np.random.Generator) -> np.ndarray:
        centres = []
        min_sq_distances = np.inf
        weights = self.sizes
        while len(centres) < n_clusters and 0 < weights.sum() < np.inf:
            centres.append(
                self.means[rng.choice(len(weights), p=weights / weights.sum())]
            )
            min_sq_distances = np.minimum(
                min_sq_distances, squared_norms(self.means - centres[-1])
            )
            weights = self.sizes * min_sq_distances
        return np.array(centres)

    def _settle(self, centres: np.ndarray) -> tuple[float, MicroClusters]:
        labels = None
        for _ in range(MAX_MERGE_STEPS):
            labels, prev_labels = find_nearest(self.means, centres), labels
            sizes = np.bincount(labels, self.sizes, len(centres)).astype(np.int64)
            offset_sums = group_sums(
                (self.means - centres[labels]) * self.sizes[:, None],
                labels,
                len(centres),
            )
            centres = _update_centres(centres, sizes, offset_sums)
            if np.array_equal(labels, prev_labels):
                break
        cost = self.sizes @ squared_norms(self.means - centres[labels])
        return cost, MicroClusters(sizes[sizes > 0], centres[sizes > 0])


def fit_kmeans(
    vectors: VectorBatches, ks: Sequence[int], tolerance: float = 0.02
) -> dict[int, Clustering]:
    """Fit one clustering per value in ``ks`` in shared passes. Returns an empty dict for empty input.

    A clustering has converged when the fraction of vectors closer to another cluster's mean than to
    their own is at most ``tolerance``.
    """
    summary = MicroClusters.of(vectors, MICRO_CLUSTERS_PER_CLUSTER * max(ks))
    if summary is None:
        return {}
    models: dict[int, Clustering] = {}
    pending = {k: summary.merged(k).means for k in ks}
    max_steps = KMEANS_STEPS.of(vectors.frame.sparkSession)
    for _ in range(max_steps):
        candidates = [
            (centres, models[k].centres if k in models else None)
            for k, centres in pending.items()
        ]
        for k, (n_reassigned, totals) in zip(
            list(pending), _evaluate_centres(vectors, candidates)
        ):
            centres = pending.pop(k)
            if k not in models or n_reassigned > tolerance * summary.sizes.sum():
                models[k] = _build_clustering(centres, *totals)
                pending[k] = models[k].clusters.means
        if not pending:
            break
    else:
        KMEANS_STEPS.warn_reached("K-means", max_steps)
    return models


def refine_centres(
    vectors: VectorBatches, centres: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``steps`` Lloyd iterations and return the centres and the last iteration's cluster sizes.

    Distances equal to 6 decimals are ties and go to the lower index. Empty clusters keep their centre.
    """
    sizes = np.zeros(len(centres), dtype=np.int64)
    for _ in range(steps):
        totals = vectors.sum(
            lambda points, current=centres: _cluster_totals(
                points, current, find_nearest(points, current, TIE_RESOLUTION)
            )
        )
        if totals is None:
            break
        sizes, offset_sums, _ = totals
        centres = _update_centres(centres, sizes, offset_sums)
    return centres, sizes


def mean_silhouettes(
    vectors: VectorBatches, models: dict[int, Clustering]
) -> dict[int, float]:
    """Compute each clustering's mean silhouette score over all vectors in one pass."""
    sums = vectors.sum(
        lambda points: [
            model.clusters.silhouettes(
                points, find_nearest(points, model.centres)
            ).sum()
            for model in models.values()
        ]
    )
    return {
        k: float(total / model.clusters.sizes.sum())
        for (k, model), total in zip(models.items(), sums or [])
    }


def _evaluate_centres(
    vectors: VectorBatches, candidates: list[tuple[np.ndarray, np.ndarray | None]]
) -> list:
    """Return the reassignment count and new cluster totals for each pair of new and previous centres."""

    def evaluate_batch(
        points: np.ndarray, centres: np.ndarray, prev_centres: np.ndarray | None
    ) -> tuple:
        labels = find_nearest(points, centres)
        n_reassigned = (
            0
            if prev_centres is None
            else np.count_nonzero(labels != find_nearest(points, prev_centres))
        )
        return n_reassigned, _cluster_totals(points, centres, labels)

    return vectors.sum(
        lambda points: [evaluate_batch(points, *candidate) for candidate in candidates]
    )


def _cluster_totals(
    points: np.ndarray, centres: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each cluster's point count, sum of offsets and sum of squared offsets.

    Using offsets from the centre preserves precision when the coordinates are large.
    """
    offsets = points - centres[labels]
    n_clusters = len(centres)
    sizes = np.bincount(labels, minlength=n_clusters)
    return (
        sizes,
        group_sums(offsets, labels, n_clusters),
        np.bincount(labels, squared_norms(offsets), n_clusters),
    )


def _update_centres(
    centres: np.ndarray, sizes: np.ndarray, offset_sums: np.ndarray
) -> np.ndarray:
    return centres + offset_sums / np.maximum(sizes, 1)[:, None]


def _build_clustering(
    centres: np.ndarray, sizes: np.ndarray, offset_sums: np.ndarray, sq_sums: np.ndarray
) -> Clustering:
    centres, offset_sums, sq_sums, sizes = (
        values[sizes > 0] for values in (centres, offset_sums, sq_sums, sizes)
    )
    means = _update_centres(centres, sizes, offset_sums)
    scatter = np.maximum(sq_sums / sizes - squared_norms(means - centres), 0.0)
    return Clustering(centres, Centroids(np.arange(len(sizes)), sizes, means, scatter))


def _distinct_sample(points: np.ndarray, sample_size: int) -> np.ndarray:
    """Return the ``sample_size`` distinct rows with the smallest hashes. The sample is unaffected by
    duplicates or by how the rows are batched."""
    multipliers = (
        np.random.default_rng(0).integers(
            1 << 63, size=points.shape[1], dtype=np.uint64
        )
        * 2
        + 1
    )
    bits = (points + 0.0).view(np.uint64)
    for _ in range(2):
        bits = (bits ^ (bits >> 32)) * multipliers
    return points[np.unique(bits.sum(axis=1), return_index=True)[1][:sample_size]]
