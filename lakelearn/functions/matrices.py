"""NumPy helpers for a batch of vectors, stored as a matrix with one vector per row."""

import numpy as np
import pyarrow as pa

# Squared distances are tied when they are equal after rounding to 6 decimal places.
TIE_RESOLUTION = 1e-6

# Compute distances in chunks small enough to fit in the CPU cache.
DISTANCES_PER_CHUNK = 1 << 17


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)


def to_column(values: np.ndarray) -> pa.Array:
    """Convert a vector to a numeric Arrow column, or a matrix to a list column."""
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first so that squaring does not overflow or underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt(squared_norms(scaled))[:, None]


def group_sums(
    matrix: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows in each of ``num_groups`` groups."""
    width = matrix.shape[1]
    flat_indices = (group_ids[:, None] * width + np.arange(width)).ravel()
    return np.bincount(
        flat_indices, weights=matrix.ravel(), minlength=num_groups * width
    ).reshape(num_groups, width)


def find_k_nearest(
    points: np.ndarray,
    targets: np.ndarray,
    k: int = 1,
    resolution: float = TIE_RESOLUTION,
    single: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's ``k`` nearest targets, nearest first.

    Distances are compared after rounding to ``resolution`` (0 disables rounding), and ties go to the
    lower index. A matrix product selects candidates; because it loses precision, exact distances are
    recomputed for all targets up to the k-th plus an error margin. ``single`` computes the product in
    float32 when it cannot overflow, which gives the same result and is faster with many targets.
    """
    k = min(k, len(targets))
    origin = np.median(targets[:: len(targets) // 64 + 1], axis=0)
    target_sq_norms = squared_norms(targets - origin)
    scaled_targets = -2 * (targets - origin).T
    rtol = 1e-12
    atol = 0.0
    if (
        single
        and squared_norms(points - origin).max(initial=target_sq_norms.max()) < 1e30
    ):
        scaled_targets = scaled_targets.astype(np.float32)
        target_sq_norms = target_sq_norms.astype(np.float32)
        rtol = 32 * (len(scaled_targets) + 4) * 2.0**-24
        atol = 1e-30
    indices = np.empty((len(points), k), dtype=np.int64)
    distances = np.empty((len(points), k))
    chunk_size = max(16, DISTANCES_PER_CHUNK // max(targets.shape))
    for start in range(0, len(points), chunk_size):
        chunk = points[start : start + chunk_size]
        centred = chunk - origin
        approx = centred.astype(scaled_targets.dtype, copy=False) @ scaled_targets
        approx += target_sq_norms
        kth = (
            approx.min(axis=1)
            if k == 1
            else np.partition(approx, k - 1, axis=1)[:, k - 1]
        )
        cutoff = (
            kth + resolution + atol + rtol * (squared_norms(centred) + np.abs(kth))
        ).astype(approx.dtype)
        rows, columns = np.divmod(
            np.flatnonzero(~(approx > cutoff[:, None])), len(targets)
        )
        exact = squared_norms(chunk[rows] - targets[columns])
        if len(rows) == len(chunk):
            top_k = rows[:, None]
        else:
            order = np.lexsort(
                (np.rint(exact / resolution) if resolution else exact, rows)
            )
            top_k = order[
                np.searchsorted(rows, np.arange(len(chunk)))[:, None] + np.arange(k)
            ]
        indices[start : start + chunk_size] = columns[top_k]
        distances[start : start + chunk_size] = exact[top_k]
    return indices, distances


def find_nearest(
    points: np.ndarray, targets: np.ndarray, resolution: float = 0.0
) -> np.ndarray:
    """Return the index of each point's nearest target."""
    return find_k_nearest(points, targets, 1, resolution)[0][:, 0]


def positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's index within its run of equal values. Expects sorted, non-negative integers."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return np.arange(len(sorted_values)) - np.repeat(
        starts, np.diff(starts, append=len(sorted_values))
    )


class TopKAccumulator:
    """Track the ``k`` smallest values and their ids per row. Ties at ``resolution`` go to the smaller id."""

    def __init__(self, rows: int, k: int, resolution: float = 0.0):
        self.k = k
        self.resolution = resolution
        self.counts = np.zeros(rows, dtype=np.int64)
        self.values = np.full((rows, k), np.inf)
        self.ids = np.full((rows, k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, ids: np.ndarray, values: np.ndarray) -> None:
        """Merge candidates into the top k. Each (row, id) pair must be offered at most once."""
        order = np.lexsort((ids, self._rounded(values), rows))
        ranks = positions_within_runs(rows[order])
        order = order[ranks < self.k]
        ranks = ranks[ranks < self.k]
        updated_rows = rows[order[ranks == 0]]
        slots = np.cumsum(ranks == 0) - 1
        shape = len(updated_rows), self.k + ranks.max(initial=0) + 1
        all_values = np.full(shape, np.inf)
        all_ids = np.full(shape, np.iinfo(np.int64).max)
        all_values[:, : self.k], all_ids[:, : self.k] = (
            self.values[updated_rows],
            self.ids[updated_rows],
        )
        all_values[slots, self.k + ranks], all_ids[slots, self.k + ranks] = (
            values[order],
            ids[order],
        )
        top_k = (
            np.arange(len(updated_rows))[:, None],
            np.lexsort((all_ids, self._rounded(all_values)))[:, : self.k],
        )
        self.values[updated_rows], self.ids[updated_rows] = (
            all_values[top_k],
            all_ids[top_k],
        )
        self.counts[updated_rows] += np.bincount(slots)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, ids and values of all filled entries."""
        filled = np.nonzero(np.arange(self.k) < self.counts[:, None])
        return filled[0], self.ids[filled], self.values[filled]

    def _rounded(self, values: np.ndarray) -> np.ndarray:
        return np.rint(values / self.resolution) if self.resolution else values
