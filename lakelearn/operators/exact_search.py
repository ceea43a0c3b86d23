"""Exact (brute-force) nearest-neighbor search, which compares every query with the whole corpus.

Queries and corpus both have a unique ``id`` and a valid ``vector``. A hit has ``query_id``,
``neighbor_id`` and their squared Euclidean ``distance``. Its ``rank`` starts at 1, ordered by distance rounded
to ``resolution`` (0 for no rounding) and then by ``neighbor_id``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import ceil, col, count, expr, lit, pmod, rint, xxhash64

from lakelearn.functions.matrices import (
    DISTANCES_PER_CHUNK,
    TopKAccumulator,
    find_k_nearest,
    positions_within_runs,
    squared_norms,
    to_matrix,
    unit_rows,
)
from lakelearn.operators.ordering import top_k
from lakelearn.operators.sizing import small_table, repartition_small_input

# Maximum number of vectors to collect and broadcast to every task.
BROADCAST_VECTORS = 4096

# Approximate maximum number of corpus vectors and queries per tile.
TILE_CORPUS = 8192
TILE_QUERIES = 32_768

# Tile size multipliers for region search, where each query probes only some of the region's cells.
REGION_CORPUS_TILES = 32
REGION_QUERY_TILES = 4

HIT_SCHEMA = "query_id bigint, neighbor_id bigint, distance double"


class VectorBlock(NamedTuple):
    """An in-memory block of vectors, sorted by ascending id so that ties are broken by the smallest id."""

    ids: np.ndarray
    points: np.ndarray

    @classmethod
    def of(
        cls, rows: pa.Table | pa.RecordBatch, prepare: Callable = np.asarray
    ) -> VectorBlock:
        ids = np.asarray(rows["id"], dtype=np.int64)
        return cls(ids, prepare(to_matrix(rows["vector"]))).take(np.argsort(ids))

    def take(self, indices: np.ndarray) -> VectorBlock:
        return VectorBlock(self.ids[indices], self.points[indices])

    def merge(self, other: VectorBlock) -> VectorBlock:
        ids = np.concatenate([self.ids, other.ids])
        return VectorBlock(ids, np.vstack([self.points, other.points])).take(
            np.argsort(ids)
        )

    def hits_in(
        self, corpus: VectorBlock, k: int, resolution: float = 0
    ) -> pa.RecordBatch:
        indices, distances = find_k_nearest(self.points, corpus.points, k, resolution)
        columns = [
            np.repeat(self.ids, indices.shape[1]),
            corpus.ids[indices].ravel(),
            distances.ravel(),
        ]
        return pa.record_batch(columns, names=["query_id", "neighbor_id", "distance"])


def most_similar(
    queries: DataFrame, corpus: DataFrame, k: int, decimals: int = 6
) -> DataFrame:
    """Run ``exact_neighbors`` on non-zero vectors, ranking by cosine ``similarity`` rounded to ``decimals`` places."""
    # The squared distance between unit vectors is 2 - 2 * cosine, so its resolution is twice the cosine's.
    hits = exact_neighbors(
        queries, corpus, k, resolution=2 * 10.0**-decimals, prepare=unit_rows
    )
    return hits.withColumn("similarity", 1 - col("distance") / 2).drop("distance")


def exact_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    resolution: float = 0,
    prepare: Callable = np.asarray,
) -> DataFrame:
    """Return each query's ``k`` nearest corpus vectors, after applying ``prepare`` to both sides' matrices.

    Small query sets are broadcast to the corpus partitions. Larger ones use a tiled search with the same result.
    """
    corpus = repartition_small_input(corpus, "id").select("id", "vector")
    local = collect_if_broadcastable(queries)
    if local is not None:
        return (
            _scan_corpus(VectorBlock.of(local, prepare), corpus, k, resolution, prepare)
            if local
            else _empty_hits(corpus)
        )
    tiling_cols = {
        "region": lit(0),
        "query_parts": lit(math.ceil(queries.count() / TILE_QUERIES)),
        "corpus_parts": lit(math.ceil(corpus.count() / TILE_CORPUS) or 1),
    }

    def search_tile(query_tile: pa.Table, corpus_tile: pa.Table) -> pa.RecordBatch:
        return VectorBlock.of(query_tile, prepare).hits_in(
            VectorBlock.of(corpus_tile, prepare), k, resolution
        )

    queries = queries.select("id", "vector").withColumns(tiling_cols)
    return top_k_hits(
        _search_tiles(queries, corpus.withColumns(tiling_cols), search_tile),
        k,
        resolution,
    )


def count_partitions(queries: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compute the partition counts ``query_parts`` and ``corpus_parts`` for each ``region`` present in both inputs."""
    query_parts = ceil(count("*") / (REGION_QUERY_TILES * TILE_QUERIES)).alias(
        "query_parts"
    )
    corpus_parts = ceil(count("*") / (REGION_CORPUS_TILES * TILE_CORPUS)).alias(
        "corpus_parts"
    )
    return (
        queries.groupBy("region")
        .agg(query_parts)
        .join(corpus.groupBy("region").agg(corpus_parts), "region")
    )


def search_cells(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Return unranked hits that include each query's ``k`` nearest vectors whose ``cell`` is in its ``cells``.

    A query has one row per probed ``region``, and both inputs need the columns from ``count_partitions``. Its
    first cell in a region is searched first, giving a distance bound that prunes candidates in the other cells.
    """

    def search_tile(query_tile: pa.Table, corpus_tile: pa.Table) -> pa.RecordBatch:
        points = to_matrix(query_tile["vector"])
        vectors = to_matrix(corpus_tile["vector"])
        ids = np.asarray(corpus_tile["id"])
        rows_by_cell = dict(
            _group_positions_by_key(np.asarray(corpus_tile["cell"]), np.argsort(ids))
        )
        probe_lists = query_tile["cells"].combine_chunks()
        nearest = TopKAccumulator(len(query_tile), k)
        query_rows = np.asarray(pc.list_parent_indices(probe_lists))
        probed_cells = np.asarray(probe_lists.flatten())
        in_tile = np.isin(probed_cells, list(rows_by_cell))
        query_rows = query_rows[in_tile]
        probed_cells = probed_cells[in_tile]
        is_later_probe = positions_within_runs(query_rows) > 0
        for cell, probes in _group_positions_by_key(
            probed_cells, np.flatnonzero(~is_later_probe)
        ):
            rows = query_rows[probes]
            cell_rows = rows_by_cell[cell]
            indices, distances = find_k_nearest(
                points[rows], vectors[cell_rows], k, resolution=0, single=True
            )
            nearest.offer(
                rows.repeat(indices.shape[1]),
                ids[cell_rows[indices.ravel()]],
                distances.ravel(),
            )
        for cell, probes in _group_positions_by_key(
            probed_cells, np.flatnonzero(is_later_probe)
        ):
            rows = query_rows[probes]
            cell_rows = rows_by_cell[cell]
            for matched, indices, distances in _find_pairs_within_bounds(
                points[rows], vectors[cell_rows], nearest.values[rows, -1]
            ):
                nearest.offer(rows[matched], ids[cell_rows[indices]], distances)
        rows, neighbor_ids, distances = nearest.found()
        query_ids = np.asarray(query_tile["id"], dtype=np.int64)[rows]
        return pa.record_batch(
            {"query_id": query_ids, "neighbor_id": neighbor_ids, "distance": distances}
        )

    return _search_tiles(queries, corpus, search_tile)


def _search_tiles(
    queries: DataFrame, corpus: DataFrame, search_func: Callable
) -> DataFrame:
    """Search each region in tiles by hash-partitioning each side and replicating it across the other's partitions."""

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        hash_partition = pmod(xxhash64("id"), f"{side}_parts").alias(f"{side}_part")
        other_partitions = expr(
            f"explode(sequence(0L, {other_side}_parts - 1)) AS {other_side}_part"
        )
        tiled_df = df.select("*", hash_partition, other_partitions).drop(
            "query_parts", "corpus_parts"
        )
        return tiled_df.groupBy("region", "query_part", "corpus_part")

    def search_tile(query_tile: pa.Table, corpus_tile: pa.Table) -> pa.Table:
        return pa.table(
            search_func(query_tile, corpus_tile) if query_tile and corpus_tile else {}
        )

    tiles = group_by_tile(queries, "query", "corpus").cogroup(
        group_by_tile(corpus, "corpus", "query")
    )
    return tiles.applyInArrow(search_tile, HIT_SCHEMA)


def _group_positions_by_key(
    keys: np.ndarray, positions: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group ``positions`` by their value in ``keys``, preserving their order within each group."""
    positions = positions[np.argsort(keys[positions], kind="stable")]
    group_starts = np.flatnonzero(np.diff(keys[positions], prepend=-1))
    return zip(
        keys[positions[group_starts]].tolist(), np.split(positions, group_starts[1:])
    )


def _find_pairs_within_bounds(
    points: np.ndarray, targets: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices and squared distances of all point-target pairs within the point's bound (inclusive).

    One matrix product, in single precision where that cannot overflow, prunes pairs by underestimating every
    distance by more than its rounding error. Exact distances are then computed for the remaining candidates.
    """
    origin = np.median(targets[:: len(targets) // 64 + 1], axis=0)
    num_dims = points.shape[1]
    centred_points = points - origin
    centred_targets = targets - origin
    shrink = 1 - 4 * (num_dims + 4) * 2.0**-24
    point_sq_norms = squared_norms(centred_points)
    target_sq_norms = squared_norms(centred_targets)
    dtype = (
        np.float32
        if max(point_sq_norms.max(), target_sq_norms.max()) < 1e30
        else np.float64
    )
    left = np.hstack([centred_points, np.ones((len(points), 1))], dtype=dtype)
    right = np.vstack([-2 * centred_targets.T, shrink * target_sq_norms], dtype=dtype)
    thresholds = np.minimum(
        bounds / shrink - shrink * point_sq_norms + 1e-30, np.finfo(dtype).max
    ).astype(dtype)
    chunk_size = max(64, 2 * DISTANCES_PER_CHUNK // len(targets))
    candidates = []
    num_candidates = 0
    for start in range(0, len(points), chunk_size):
        is_pruned = (
            left[start : start + chunk_size] @ right
            > thresholds[start : start + chunk_size, None]
        )
        candidates.append(np.flatnonzero(~is_pruned) + start * len(targets))
        num_candidates += len(candidates[-1])
        if (
            num_candidates * num_dims >= DISTANCES_PER_CHUNK
            or start + chunk_size >= len(points)
        ):
            rows, columns = np.divmod(np.concatenate(candidates), len(targets))
            distances = squared_norms(points[rows] - targets[columns])
            within_bound = distances <= bounds[rows]
            candidates = []
            num_candidates = 0
            yield rows[within_bound], columns[within_bound], distances[within_bound]


def collect_if_broadcastable(vectors: DataFrame) -> pa.Table | None:
    """Collect the vectors as an Arrow table, or return None if they exceed the broadcast limit."""
    collected = vectors.select("id", "vector").limit(BROADCAST_VECTORS + 1).toArrow()
    return collected if len(collected) <= BROADCAST_VECTORS else None


def top_k_hits(hits: DataFrame, k: int, resolution: float = 0) -> DataFrame:
    """Return the top ``k`` hits per query, with their ``rank``."""
    rounded = rint(col("distance") / resolution) if resolution else col("distance")
    return top_k(
        hits.withColumn("rounded", rounded), ["query_id"], ["rounded", "neighbor_id"], k
    ).drop("rounded")


def _scan_corpus(
    queries: VectorBlock,
    corpus: DataFrame,
    k: int,
    resolution: float,
    prepare: Callable,
) -> DataFrame:
    """Scan each corpus partition in batches, retaining only vectors in the running top ``k`` of some query."""

    def prune_candidates(block: VectorBlock) -> VectorBlock:
        return block.take(
            np.unique(find_k_nearest(queries.points, block.points, k, resolution)[0])
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = None
        for batch in filter(len, batches):
            block = VectorBlock.of(batch, prepare)
            candidates = prune_candidates(
                block if candidates is None else candidates.merge(block)
            )
        if candidates is not None:
            yield queries.hits_in(candidates, k, resolution)

    return top_k_hits(corpus.mapInArrow(search_partition, HIT_SCHEMA), k, resolution)


def _empty_hits(like: DataFrame) -> DataFrame:
    return small_table(like.sparkSession, [], f"{HIT_SCHEMA}, rank int")
