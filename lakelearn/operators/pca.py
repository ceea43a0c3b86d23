"""Principal component analysis from a covariance matrix computed in a single pass."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakelearn.functions.matrices import squared_norms
from lakelearn.operators.batches import VectorBatches


@dataclass(frozen=True)
class PrincipalComponents:
    """PCA of ``(vector - mean) * scale``. Rows of ``components`` are unit vectors, by descending ``variances``."""

    mean: np.ndarray
    deviation: np.ndarray
    scale: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, vectors: VectorBatches, n_components: int, standardize: bool = False
    ) -> PrincipalComponents | None:
        """Fit the top ``n_components`` components, each signed so that its largest-magnitude entry is positive.

        With ``standardize``, each feature is first divided by its sample standard deviation, and
        constant features become 0. Returns None for empty input.
        """
        moments = vectors.reduce(_moments, _merge_moments)
        if moments is None:
            return None
        n, origin, offset, scatter = moments
        covariance = scatter / max(n - 1, 1)
        std = np.sqrt(np.diag(covariance))
        scale = np.ones_like(std)
        if standardize:
            scale = np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
        covariance = covariance * np.outer(scale, scale)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        components = eigenvectors.T[::-1][:n_components]
        magnitudes = np.abs(components)
        first_largest = np.argmax(
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - 1e-12, axis=1
        )
        components = (
            components
            * np.sign(components[np.arange(len(components)), first_largest])[:, None]
        )
        variances = np.maximum(eigenvalues[::-1][:n_components], 0.0)
        return cls(
            origin + offset,
            std,
            scale,
            components,
            variances,
            float(np.trace(covariance)),
        )

    def project(self, points: np.ndarray) -> np.ndarray:
        """Project the points onto the principal components."""
        return ((points - self.mean) * self.scale) @ self.components.T

    def decompose(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's projected coordinates and squared reconstruction error."""
        coordinates = self.project(points)
        return coordinates, squared_norms(
            (points - self.mean) * self.scale - coordinates @ self.components
        )


def _moments(points: np.ndarray) -> tuple:
    """Return the count, the origin (the first point), the mean's offset from it, and the scatter matrix.

    Shifting by a data point preserves precision for large values and keeps constant features exactly 0.
    """
    shifted = points - points[0]
    offset = shifted.mean(axis=0)
    centred = shifted - offset
    return len(points), points[0].copy(), offset, centred.T @ centred


def _merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    (n, origin, offset, scatter), (m, other_origin, other_offset, other_scatter) = (
        left,
        right,
    )
    delta = (other_origin - origin) + (other_offset - offset)
    return (
        n + m,
        origin,
        offset + delta * (m / (n + m)),
        scatter + other_scatter + np.outer(delta, delta) * (n * m / (n + m)),
    )
