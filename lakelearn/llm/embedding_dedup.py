"""Near-duplicate embedding detection using tiled int8 matrix products with rigorous error bounds.

A unit vector x is represented as ``scale * code + e``, storing the int8 code and the norm of the error e.
By the Cauchy-Schwarz inequality, the dot product of two quantised vectors is within ``|e| + |f| + |e||f|``
of their cosine similarity. Candidate pairs are found by multiplying tiles of codes, which shuffles one byte
per element. Full-precision vectors are fetched, and similarities recomputed, only for candidate pairs.

A large scope is first partitioned into cells. Tiles compare a cell's home vectors with each other and with
the vectors replicated from other cells. This skips only pairs that cannot reach the threshold.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from lakelearn.functions.matrices import squared_norms, to_matrix, unit_rows
from lakelearn.functions.vectors import is_nonzero_vector, is_valid_vector
from lakelearn.llm.components import connected_components
from lakelearn.llm.groups import with_group_aggregates
from lakelearn.llm.vector_cells import to_code_matrix, with_cells
from lakelearn.operators.joins import lookup
from lakelearn.operators.sizing import num_shuffle_partitions
from lakelearn.sources.workspace import materialize, releases_scratch

TILE_KEYS = ["scope", "cell", "tile"]
CANDIDATE_COLUMNS = [*TILE_KEYS, "block", "home", "met_in", "vec_id", "copies"]

# Dot products of codes are integers, which float32 represents exactly up to this many dimensions.
EXACT_FLOAT32_WIDTH = (1 << 24) // 127**2

# Well above the floating-point error from scaling and comparing a dot product.
ROUNDING_MARGIN = 1e-5

STRIP_ROWS = 256
RECOMPUTE_CHUNK_ELEMENTS = 1 << 19


class QuantisedVectors(NamedTuple):
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


@releases_scratch
def near_duplicate_vectors(
    rows: DataFrame,
    threshold: float = 0.98,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    block_rows: int = 2048,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest connected id) and ``kept`` for each vector.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``, they have
    the same dimension, and they match on ``within`` if given. A vector has no links if its ``within`` value
    is null, or if it is null, empty, zero, or contains a null or non-finite element. Otherwise, identical
    vectors are always linked. Duplicate ids are resolved by keeping the maximum row, and null ids are dropped.
    """
    label = lit("") if within is None else rows[within].cast("string")
    inputs = rows.select(
        rows[key].cast("long").alias("vec_id"),
        label.alias("label"),
        rows[vector].alias("vector"),
    )
    inputs = inputs.filter("vec_id IS NOT NULL")
    vectors = (
        inputs.groupBy("vec_id")
        .agg(F.max(struct("label", "vector")).alias("row"))
        .select("vec_id", "row.*")
    )
    is_valid = (
        col("label").isNotNull()
        & is_valid_vector("vector", size("vector"))
        & is_nonzero_vector("vector")
    )
    scope = concat_ws(":", size("vector"), "label").alias("scope")
    vectors = vectors.filter(is_valid).select("vec_id", scope, "vector")

    schema = "vec_id long, scope string, digest binary, code binary, scale double, error double"
    encoded = materialize(vectors.mapInArrow(_quantise_batches, schema))
    aggregates = {"first": (F.min, "vec_id"), "copies": (F.sum, lit(1))}
    encoded = materialize(
        with_group_aggregates(
            encoded, ["scope", "digest"], "vec_id", **aggregates
        ).drop("digest")
    )

    routed = with_cells(
        encoded.filter("vec_id = first").drop("first"),
        threshold,
        cell_rows=max(block_rows // 2, 1),
    )
    tiles = _assign_tiles(routed, block_rows)
    schema = tiles.select(CANDIDATE_COLUMNS).schema.simpleString()
    candidates = tiles.groupBy(TILE_KEYS).applyInArrow(
        lambda tile: _filter_candidates(tile, threshold), schema
    )
    candidate_tiles = candidates.join(vectors.drop("scope"), "vec_id").groupBy(
        TILE_KEYS
    )
    schema = "first long, root long, links long"
    verified = materialize(
        candidate_tiles.applyInArrow(
            lambda tile: _verify_candidates(tile, threshold), schema
        )
    )

    roots = connected_components(verified.select("first", "root")).toDF("first", "root")
    linked = materialize(
        verified.groupBy("first")
        .agg(F.sum("links").alias("links"))
        .join(roots, "first", "left")
    )
    link_stats = lookup(
        encoded.select("vec_id", "first", "copies"), linked, ["first"], "left"
    )
    result = inputs.select("vec_id").distinct().join(link_stats, "vec_id", "left")
    n_links = expr("coalesce(links, 0) + coalesce(copies - 1, 0)")
    component = coalesce("root", "first", "vec_id")
    is_kept = component == col("vec_id")
    return result.select(
        "vec_id",
        n_links.alias("n_links"),
        component.alias("component_id"),
        is_kept.alias("kept"),
    )


def quantise(matrix: np.ndarray) -> QuantisedVectors:
    normed = unit_rows(matrix)
    scales = np.abs(normed).max(axis=1) / 127
    codes = np.rint(normed / scales[:, None])
    return QuantisedVectors(
        codes.astype(np.int8),
        scales,
        np.sqrt(squared_norms(normed - codes * scales[:, None])),
    )


def _quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"])
        for dim in pc.unique(dims):
            sub_batch = batch.filter(pc.equal(dims, dim))
            matrix = to_matrix(sub_batch["vector"])
            codes, scales, errors = quantise(matrix)
            yield (
                sub_batch.drop_columns("vector")
                .append_column(
                    "digest",
                    pa.array(
                        [hashlib.sha256(row).digest() for row in matrix], pa.binary()
                    ),
                )
                .append_column(
                    "code", pa.array([code.tobytes() for code in codes], pa.binary())
                )
                .append_column("scale", pa.array(scales))
                .append_column("error", pa.array(errors))
            )


def _assign_tiles(routed: DataFrame, block_rows: int) -> DataFrame:
    """Split each cell's home vectors and replicas into blocks, so a task holds at most two regardless of cell size.

    Two vectors replicated to each other's cells are compared only in the higher-numbered cell. The home row
    in the lower-numbered cell records that cell in ``met_in``.
    """
    exploded = routed.withColumn("cell", explode(array_append("visits", col("home"))))
    is_home = col("cell") == col("home")
    id_hash = xxhash64("vec_id")
    n_home = col("host_blocks")
    n_replica = col("guest_blocks")
    block_counts = exploded.groupBy("scope", "cell").agg(
        ceil(count_if(is_home) / block_rows).alias("host_blocks"),
        ceil(count_if(~is_home) / block_rows).alias("guest_blocks"),
    )
    blocked = lookup(
        exploded, materialize(block_counts.filter(n_home > 0)), ["scope", "cell"]
    ).withColumns(
        {
            "block": when(is_home, pmod(id_hash, n_home)).otherwise(
                n_home + pmod(id_hash, n_replica)
            ),
            "partners": when(is_home, n_home + n_replica).otherwise(n_home),
            "met_in": when(
                is_home, F.filter("visits", lambda cell: cell > col("home"))
            ),
        }
    )
    tile = expr(
        "explode(transform(sequence(0L, partners - 1), other -> sort_array(array(block, other))))"
    )
    tiles = blocked.withColumn("tile", tile).select(
        *CANDIDATE_COLUMNS, "code", "scale", "error"
    )
    return tiles.repartition(num_shuffle_partitions(routed), *TILE_KEYS)


def _compared_elsewhere_mask(tile: pa.Table) -> np.ndarray:
    """Return a (row, cell) mask, true where the row is compared with that cell's home vectors there instead."""
    met_in = tile["met_in"].combine_chunks()
    rows = pc.list_parent_indices(met_in).to_numpy()
    cells = met_in.flatten().to_numpy()
    mask = np.zeros(
        (len(tile), cells.max(initial=pc.max(tile["home"]).as_py()) + 1), bool
    )
    mask[rows, cells] = True
    return mask


def _candidate_pairs(
    tile: pa.Table, quantised: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs whose cosine similarity may reach the threshold, one chunk of rows at a time."""
    (low, high), blocks = tile["tile"][0].as_py(), tile["block"].to_numpy()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    dtype = (
        np.float32 if quantised.codes.shape[1] <= EXACT_FLOAT32_WIDTH else np.float64
    )
    codes, scales, errors = (array.astype(dtype) for array in quantised)
    home_cells = tile["home"].to_numpy()
    skip_mask = _compared_elsewhere_mask(tile)
    for start in range(0, len(left), STRIP_ROWS):
        chunk = left[start : start + STRIP_ROWS]
        others = right[start:] if low == high else right
        estimates = (
            (codes[chunk] @ codes[others].T) * scales[chunk, None] * scales[others]
        )
        upper_bounds = estimates + (
            errors[chunk, None] * (1 + errors[others]) + errors[others]
        )
        left_idx, right_idx = np.nonzero(upper_bounds >= threshold - ROUNDING_MARGIN)
        is_unique = (
            left_idx < right_idx
            if low == high
            else ~skip_mask[chunk[left_idx], home_cells[others[right_idx]]]
        )
        yield chunk[left_idx[is_unique]], others[right_idx[is_unique]]


def _filter_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the rows in any candidate pair. Pairs can far outnumber rows, so they are never shuffled."""
    quantised = QuantisedVectors(
        to_code_matrix(tile), tile["scale"].to_numpy(), tile["error"].to_numpy()
    )
    is_candidate = np.zeros(len(tile), bool)
    for left_idx, right_idx in _candidate_pairs(tile, quantised, threshold):
        is_candidate[left_idx] = is_candidate[right_idx] = True
    return tile.select(CANDIDATE_COLUMNS).filter(is_candidate)


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's link count (including exact duplicates) and smallest connected id in the tile."""
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    matrix = to_matrix(tile["vector"])
    # Scaling by a power of two is exact and keeps the squares from overflowing or underflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    norms = np.sqrt(squared_norms(matrix))
    chunk_size = max(1, RECOMPUTE_CHUNK_ELEMENTS // matrix.shape[1])
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left_idx, right_idx in _candidate_pairs(tile, quantise(matrix), threshold):
        for start in range(0, len(left_idx), chunk_size):
            a = left_idx[start : start + chunk_size]
            b = right_idx[start : start + chunk_size]
            is_link = (
                np.einsum("ij,ij->i", matrix[a], matrix[b]) / (norms[a] * norms[b])
                >= threshold
            )
            a, b = a[is_link], b[is_link]
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            roots = _merge_components(roots, a, b)
    return pa.table({"first": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _merge_components(
    roots: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Merge components along the given links and return the smallest row index in each row's component."""
    while (roots[left_idx] != roots[right_idx]).any():
        a, b = roots[left_idx], roots[right_idx]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
