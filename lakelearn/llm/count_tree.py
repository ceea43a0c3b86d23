"""An R-tree of count vectors for finding candidate sets that may meet a Jaccard threshold.

Each set's tokens are hashed into buckets, and the bucket counts form its point in the tree. The
intersection size of two sets is at most the sum of their element-wise minima. A bounding box's upper
corner bounds that sum for all its points, so a search can prune entire boxes (Zhang et al., 2017).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

LEAF_POINTS = 16
FAN_OUT = 4


class BoundingBox(NamedTuple):
    members: np.ndarray
    upper_corner: np.ndarray
    smallest: int
    largest: int
    children: list[BoundingBox]


def count_vector(tokens: np.ndarray, num_buckets: int) -> np.ndarray:
    return np.bincount(tokens % num_buckets, minlength=num_buckets)


class CountTree:
    """An index over equal-length count vectors of non-empty sets."""

    def __init__(self, points: Sequence[np.ndarray], threshold: Fraction):
        self._points = np.array(points, np.int32)
        self._threshold = threshold
        self._sizes = self._points.sum(axis=1)
        self._root = self._pack(np.arange(len(points)))

    def candidates(
        self, pair_filter: Callable[[int, np.ndarray], np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index with its lower-indexed candidates, best first. Skip sets with no candidates.

        ``pair_filter`` takes a set index and candidate indices, and returns a mask of the pairs still to check.
        """
        stack = [(self._root, self._root.members)]
        while stack:
            box, queries = stack.pop()
            queries, _ = self._within_reach(
                queries, box.upper_corner, box.smallest, box.largest
            )
            stack.extend((child, queries) for child in box.children)
            for point in () if box.children else box.members:
                candidate_ids = queries[(queries < point) & pair_filter(point, queries)]
                size = self._sizes[point]
                if len(candidate_ids):
                    candidate_ids, margins = self._within_reach(
                        candidate_ids, self._points[point], size, size
                    )
                if len(candidate_ids):
                    yield point, candidate_ids[np.argsort(-margins, kind="stable")]

    def _within_reach(
        self, queries: np.ndarray, corner: np.ndarray, min_size: int, max_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        overlap = np.minimum(
            np.minimum(self._points[queries], corner).sum(axis=1), max_size
        )
        union = self._sizes[queries] + np.maximum(min_size - overlap, 0)
        margins = (
            overlap * self._threshold.denominator - union * self._threshold.numerator
        )
        return queries[margins >= 0], margins[margins >= 0]

    def _pack(self, members: np.ndarray) -> BoundingBox:
        """Bulk-load the tree top-down, splitting on set size or a coordinate, whichever has the widest range."""
        points = self._points[members]
        sizes = self._sizes[members]
        children = []
        if len(members) > LEAF_POINTS:
            spans = np.ptp(points, axis=0)
            keys = sizes if np.ptp(sizes) > spans.max() else points[:, spans.argmax()]
            fan_out = min(FAN_OUT, math.ceil(len(members) / LEAF_POINTS))
            children = [
                self._pack(part)
                for part in np.array_split(
                    members[np.argsort(keys, kind="stable")], fan_out
                )
            ]
        return BoundingBox(
            members, points.max(axis=0), sizes.min(), sizes.max(), children
        )
