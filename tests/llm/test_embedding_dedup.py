"""Tests that quantised candidate filtering keeps every pair that matches in double precision."""

import math

import numpy as np
import pytest

from lakelearn.functions.matrices import unit_rows
from lakelearn.llm import embedding_dedup
from lakelearn.llm.embedding_dedup import near_duplicate_vectors, quantise
from lakelearn.llm.vector_cells import (
    assign_home_and_probe_cells,
    should_partition,
    with_cells,
)
from tests.llm.corpus import frame, find_connected_components
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_quantisation_error_bound_holds_with_outlier_element(width):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(200, width))
    matrix[::2, 0] *= 300
    codes, scales, errors = quantise(matrix)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    dequantised = codes * scales[:, None]
    assert (
        np.abs(unit_vectors @ unit_vectors.T - dequantised @ dequantised.T)
        <= np.outer(1 + errors, 1 + errors) - 1 + 1e-12
    ).all()


@pytest.mark.parametrize("block_rows", [2048, 60])
def test_pairs_near_threshold_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(8, 24))[rng.integers(8, size=600)] + 0.17 * rng.normal(
        size=(600, 24)
    )
    vectors[::3], labels = vectors[1], (rng.random(600) < 0.2).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    roots = find_connected_components(range(600), np.argwhere(adjacency).tolist())
    input_df = frame(spark, zip(range(600), vectors.tolist(), labels.tolist()), SCHEMA)
    result_df = near_duplicate_vectors(input_df, within="label", block_rows=block_rows)
    assert_same_rows(
        result_df.collect(),
        [(i, int(adjacency[i].sum()), roots[i], roots[i] == i) for i in range(600)],
    )


def test_cross_cell_pairs_are_counted_once(spark, monkeypatch):
    def checked_with_cells(*args, **kwargs):
        assigned_df = with_cells(*args, **kwargs)
        assert assigned_df.filter("size(visits) > 0").count() > 100
        return assigned_df

    monkeypatch.setattr(embedding_dedup, "with_cells", checked_with_cells)
    rng = np.random.default_rng(0)
    unit_vectors = unit_rows(rng.normal(size=(900, 4)))
    labels = (np.arange(900) < 30).astype(int)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    roots = find_connected_components(range(900), np.argwhere(adjacency).tolist())
    input_df = frame(
        spark, zip(range(900), unit_vectors.tolist(), labels.tolist()), SCHEMA
    )
    result_df = near_duplicate_vectors(input_df, within="label", block_rows=50)
    assert_same_rows(
        result_df.collect(),
        [(i, int(adjacency[i].sum()), roots[i], roots[i] == i) for i in range(900)],
    )


def test_similar_vectors_share_a_cell_with_few_probes():
    rng = np.random.default_rng(0)
    vectors, directions, centroids = (
        unit_rows(rng.normal(size=(1000, 64))) for _ in range(3)
    )
    directions = unit_rows(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    neighbors = 0.98 * vectors + math.sqrt(1 - 0.98**2) * directions
    indices = np.arange(1000)
    (home_cells, probes), (neighbor_cells, neighbor_probes) = (
        assign_home_and_probe_cells(points, np.full(1000, 0.1), centroids)
        for points in (vectors, neighbors)
    )
    assert (
        (home_cells == neighbor_cells)
        | probes[indices, neighbor_cells]
        | neighbor_probes[indices, home_cells]
    ).all()
    assert (home_cells != neighbor_cells).mean() > 0.1 and probes.mean() < 0.03


@pytest.mark.parametrize(
    "count, width, expected", [(500, 64, True), (500, 768, False), (1, 64, False)]
)
def test_skips_partitioning_when_most_cells_would_be_probed(count, width, expected):
    assert (
        should_partition(
            unit_rows(np.random.default_rng(0).normal(size=(count, width))),
            distance=0.2,
        )
        == expected
    )


def test_invalid_vectors_never_match_and_matching_is_scale_invariant(spark):
    parallel_vectors = [[1.0, 2.0], [1e300, 2e300], [1e-300, 2e-300]]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(
            [*parallel_vectors, [1.0, 2.0, 0.0], [-1.0, -2.0], *invalid_vectors]
        ),
        (0, parallel_vectors[0]),
        (None, parallel_vectors[0]),
    ]
    expected = [
        (i, 2, 0, i == 0) if i < 3 else (i, 0, i, True)
        for i in range(5 + len(invalid_vectors))
    ]
    assert_same_rows(
        near_duplicate_vectors(frame(spark, rows, SCHEMA)).collect(), expected
    )
