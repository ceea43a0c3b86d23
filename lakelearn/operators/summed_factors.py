"""Implicit-feedback alternating least squares (ALS) for many baskets and a catalogue that fits in task memory.

Solves the same equations as MLlib, which shuffles each basket's factors to each of its items on every
iteration. Here each task solves its baskets locally and emits only per-item sums, so its shuffle output
does not depend on the number of baskets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array

from lakelearn.functions.matrices import to_column, to_matrix, unit_rows
from lakelearn.sources.workspace import materialize

# Number of items whose partial sums are packed into one shuffle row.
ITEMS_PER_ROW = 64

# Approximate number of purchases per chunk when solving basket factors.
PURCHASES_PER_CHUNK = 1 << 14


def fit_als_by_aggregation(
    purchases: DataFrame,
    item_ids: np.ndarray,
    rank: int,
    num_iterations: int,
    confidence: float,
    penalty: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the factor ``vector`` of each ``basket`` and ``item``. ``item_ids`` must list all items in ascending order."""
    baskets = materialize(
        purchases.groupBy("basket").agg(sort_array(collect_list("item")).alias("held"))
    )
    item_factors = unit_rows(
        np.random.default_rng(0).normal(size=(len(item_ids), rank))
    )
    for _ in range(num_iterations):
        item_factors = _update_item_factors(
            baskets, item_ids, item_factors, confidence, penalty
        )

    def compute_basket_factors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, _, basket_factors in _solve_basket_factors(
            batches, item_ids, item_factors, confidence, penalty
        ):
            yield pa.record_batch(
                {
                    "basket": batch["basket"],
                    "vector": to_column(basket_factors.astype(np.float32)),
                }
            )

    dtypes = dict(purchases.dtypes)
    item_table = pa.table(
        {"item": item_ids, "vector": to_column(item_factors.astype(np.float32))}
    )
    return (
        baskets.mapInArrow(
            compute_basket_factors, f"basket {dtypes['basket']}, vector array<float>"
        ),
        purchases.sparkSession.createDataFrame(
            item_table, f"item {dtypes['item']}, vector array<float>"
        ),
    )


def _update_item_factors(
    baskets: DataFrame,
    item_ids: np.ndarray,
    item_factors: np.ndarray,
    confidence: float,
    penalty: float,
) -> np.ndarray:
    """Run one ALS iteration: solve basket factors given ``item_factors``, then solve and return new item factors."""
    rank = item_factors.shape[1]
    upper_mask = np.triu(np.ones((rank + 1, rank + 1), dtype=bool))

    def sum_by_item(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((rank, rank))
        sums = np.zeros((len(item_ids), upper_mask.sum()))
        for batch, item_idx, basket_factors in _solve_basket_factors(
            batches, item_ids, item_factors, confidence, penalty
        ):
            gram += basket_factors.T @ basket_factors
            # Append a column of ones so the products also include the sum and count of the vectors.
            augmented = np.column_stack([basket_factors, np.ones(len(basket_factors))])
            order = np.argsort(item_idx)
            unique_items, offsets = np.unique(item_idx[order], return_index=True)
            basket_idx = np.asarray(pc.list_parent_indices(batch["held"]))[order]
            for item, item_baskets in zip(
                unique_items, np.split(basket_idx, offsets[1:])
            ):
                factors = augmented[item_baskets]
                sums[item] += (factors.T @ factors)[upper_mask]
        for start in range(0, len(item_ids), ITEMS_PER_ROW):
            block = sums[start : start + ITEMS_PER_ROW].astype(np.float32)
            yield pa.record_batch(
                {
                    "first": [start],
                    "overall": [gram.tobytes()],
                    "sums": [block.tobytes()],
                }
            )

    def solve_item_factors(partials: pa.Table) -> pa.Table:
        gram = sum(
            np.frombuffer(partial.as_py()) for partial in partials["overall"]
        ).reshape(rank, rank)
        sums = sum(
            np.frombuffer(partial.as_py(), np.float32).astype(np.float64)
            for partial in partials["sums"]
        )
        moments = np.zeros((len(sums) // upper_mask.sum(), rank + 1, rank + 1))
        moments[:, upper_mask] = moments.mT[:, upper_mask] = sums.reshape(
            len(moments), -1
        )
        lhs = (
            gram
            + confidence * moments[:, :rank, :rank]
            + penalty * moments[:, rank:, rank:] * np.eye(rank)
        )
        factors = np.linalg.solve(lhs, (1 + confidence) * moments[:, :rank, rank:])[
            :, :, 0
        ]
        return pa.table(
            {
                "position": partials["first"][0].as_py() + np.arange(len(factors)),
                "vector": to_column(factors),
            }
        )

    partial_sums = baskets.select("held").mapInArrow(
        sum_by_item, "first bigint, overall binary, sums binary"
    )
    factors_df = partial_sums.groupBy("first").applyInArrow(
        solve_item_factors, "position bigint, vector array<double>"
    )
    return to_matrix(factors_df.toArrow().sort_by("position")["vector"])


def _solve_basket_factors(
    batches: Iterator[pa.RecordBatch],
    item_ids: np.ndarray,
    item_factors: np.ndarray,
    confidence: float,
    penalty: float,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each non-empty batch with the item indices of its purchases and its optimal basket factors.

    In the eigenbasis of the item Gram matrix, the part of the normal equations shared by baskets of
    equal size is diagonal. A basket with fewer than ``rank`` items then needs only one equation per item.
    """
    rank = item_factors.shape[1]
    eigenvalues, eigenvectors = np.linalg.eigh(item_factors.T @ item_factors)
    rotated_factors = item_factors @ eigenvectors
    for batch in filter(len, batches):
        item_idx = np.searchsorted(item_ids, batch["held"].flatten())
        sizes = np.asarray(pc.list_value_length(batch["held"]))
        offsets = np.cumsum(sizes) - sizes
        basket_factors = np.empty((len(batch), rank))
        for size in np.unique(sizes).tolist():
            same_size_idx = np.flatnonzero(sizes == size)
            scale = (eigenvalues + penalty * size) ** -0.5
            for basket_idx in np.array_split(
                same_size_idx, len(same_size_idx) * size // PURCHASES_PER_CHUNK + 1
            ):
                design = (
                    rotated_factors[
                        item_idx[offsets[basket_idx, None] + np.arange(size)]
                    ]
                    * scale
                )
                targets = np.full((size, 1), 1 + confidence)
                if size < rank:
                    solution = design.mT @ np.linalg.solve(
                        confidence * (design @ design.mT) + np.eye(size), targets
                    )
                else:
                    solution = np.linalg.solve(
                        confidence * (design.mT @ design) + np.eye(rank),
                        design.mT @ targets,
                    )
                basket_factors[basket_idx] = solution[:, :, 0] * scale
        yield batch, item_idx, basket_factors @ eigenvectors.T
