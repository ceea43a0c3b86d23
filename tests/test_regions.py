"""Tests for vector search on unclustered data, where each query must probe many cells."""

import numpy as np
import pandas as pd
import pytest

from lakelearn.functions.matrices import find_k_nearest
from lakelearn.operators import exact_search, vector_search
from lakelearn.sources.workspace import materialize
from tests.traffic import measure_shuffle_bytes


def make_vectors_df(spark, points: np.ndarray):
    return materialize(
        spark.createDataFrame(
            pd.DataFrame({"id": range(len(points)), "vector": points.tolist()})
        )
    )


def test_vectors_are_shuffled_per_region_not_per_cell(spark, monkeypatch):
    for name, value in {"CELL_VECTORS": 32, "REGION_VECTORS": 1500}.items():
        monkeypatch.setattr(vector_search, name, value, raising=False)
    points = np.random.default_rng(0).normal(size=(4000, 32))
    vectors_df = make_vectors_df(spark, points)
    edges, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: vector_search.build_knn_graph(vectors_df, 5).toPandas()
    )
    assert (
        len(edges)
        == len(edges.drop_duplicates(["query_id", "neighbor_id"]))
        == 5 * len(points)
    )
    np.testing.assert_allclose(
        edges.distance,
        np.square(points[edges.query_id] - points[edges.neighbor_id]).sum(1),
    )
    assert (
        np.mean(
            edges.distance
            <= find_k_nearest(points, points, 6, 0)[1][edges.query_id, 5] + 1e-9
        )
        >= 0.95
    )
    assert 0 < shuffle_bytes < 15 * points.nbytes


def test_knn_prediction_on_large_input_uses_larger_cells_instead_of_second_search(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_search, "BROADCAST_VECTORS", 16)
    for name, value in {"CELL_VECTORS": 64, "ENOUGH_CELLS": 16}.items():
        monkeypatch.setattr(vector_search, name, value, raising=False)
    search_calls = []

    def search_cells_spy(*args):
        search_calls.append(args)
        return exact_search.search_cells(*args)

    monkeypatch.setattr(vector_search, "search_cells", search_cells_spy)
    points = np.random.default_rng(0).normal(size=(2200, 8))
    vectors_df = make_vectors_df(spark, points).selectExpr("*", "id % 3 AS label")
    predictions = vector_search.predict_knn_labels(
        vectors_df.where("id >= 2000"), vectors_df.where("id < 2000"), 15
    ).toPandas()
    expected = [
        np.bincount(neighbor_ids % 3).argmax()
        for neighbor_ids in find_k_nearest(points[2000:], points[:2000], 15, 0)[0]
    ]
    assert np.mean(predictions.sort_values("query_id").predicted == expected) >= 0.95
    assert len(search_calls) == 1


@pytest.mark.parametrize("offset, scale", [(0, 1), (1e9, 1), (0, 1e-25), (0, 1e25)])
def test_single_precision_search_finds_all_pairs_at_any_scale(offset, scale):
    points, targets = offset + scale * np.random.default_rng(0).normal(
        size=(2, 300, 32)
    )
    indices, distances = find_k_nearest(points, targets, 7, 0)
    np.testing.assert_equal(
        find_k_nearest(points, targets, 7, 0, single=True), (indices, distances)
    )
    pair_batches = exact_search._find_pairs_within_bounds(
        points, targets, distances[:, -1]
    )
    actual = [pair for rows, columns, _ in pair_batches for pair in zip(rows, columns)]
    assert actual == [
        (row, column)
        for row, columns in enumerate(indices)
        for column in sorted(columns)
    ]
