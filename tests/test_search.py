"""Test nearest-neighbor searches against brute-force pairwise comparisons."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakelearn.functions.matrices import find_k_nearest
from lakelearn.operators import exact_search, text_search, vector_search
from lakelearn.plans.neighbors.search import (
    nearest_neighbors,
    neighbor_graph_approx,
    neighbor_vote_classifier,
    similar_tickets_approx,
)
from lakelearn.sources.tables import FEATURE_VECTORS, PROBE_VECTORS, TICKETS
from tests.support import (
    START,
    assert_matches_sql,
    assert_same_rows,
    reference_tokenize,
    read_rows,
    read_vectors,
    squared_distances,
    write_table,
)


@pytest.fixture(params=["usual limits", "cells in tiles", "cells of cells"])
def limits(request, monkeypatch):
    """Lower the size thresholds so small tables exercise the large-table code paths."""
    overrides = {
        "usual limits": {},
        "cells in tiles": {
            "BROADCAST_VECTORS": 400,
            "CELL_VECTORS": 48,
            "TILE_CORPUS": 40,
            "TILE_QUERIES": 150,
        },
        "cells of cells": {
            "BROADCAST_VECTORS": 24,
            "CELL_VECTORS": 8,
            "CALIBRATION_QUERIES": 18,
        },
    }
    for name, value in overrides[request.param].items():
        monkeypatch.setattr(
            exact_search if hasattr(exact_search, name) else vector_search, name, value
        )


@settings(deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 9),
    st.sampled_from([0.0, 1e9]),
    st.sampled_from([1.0, 2.0**-12]),
)
def test_find_k_nearest_matches_brute_force(seed, k, offset, scale):
    rng = np.random.default_rng(seed)
    points, targets = (
        offset + scale * rng.integers(-3, 4, size=(rng.integers(1, 30), 3))
        for _ in range(2)
    )
    targets[0] += rng.choice([0.0, 1e7])
    distances = squared_distances(points, targets)
    expected_indices = np.argsort(np.rint(distances / 1e-6), axis=1, kind="stable")[
        :, :k
    ]
    actual_indices, actual_distances = find_k_nearest(points, targets, k)
    np.testing.assert_array_equal(actual_indices, expected_indices)
    np.testing.assert_allclose(
        actual_distances, np.take_along_axis(distances, expected_indices, axis=1)
    )


def test_tiled_exact_search_matches_sql(spark, awkward_dir, monkeypatch):
    for name, value in {
        "BROADCAST_VECTORS": 8,
        "TILE_QUERIES": 8,
        "TILE_CORPUS": 100,
    }.items():
        monkeypatch.setattr(exact_search, name, value)
    assert_matches_sql(
        nearest_neighbors(spark, awkward_dir), nearest_neighbors, awkward_dir
    )


def test_cosine_similarity_is_scale_invariant(spark, tmp_path):
    rng = np.random.default_rng(0)
    points, results = rng.normal(size=(40, 32)), []
    for name, scaled in {
        "plain": points,
        "scaled": points * rng.choice([1e-250, 1e250], size=(40, 1)),
    }.items():
        write_table(tmp_path / name, PROBE_VECTORS, enumerate(scaled[:5].tolist()))
        data_dir = write_table(
            tmp_path / name,
            FEATURE_VECTORS,
            [(i, START, list(p)) for i, p in enumerate(scaled)],
        )
        results.append(nearest_neighbors(spark, data_dir).collect())
    assert_same_rows(*results)


def test_graph_links_each_vector_to_five_approximate_nearest_neighbors(
    spark, data_dir, limits
):
    rows, points = read_vectors(data_dir, FEATURE_VECTORS)
    distances = squared_distances(points, points) + np.diag(
        np.full(len(points), np.inf)
    )
    edges = (
        neighbor_graph_approx(spark, data_dir)
        .toPandas()
        .sort_values(["vector_id", "rank"])
    )
    sources = rows.index.get_indexer(edges.vector_id)
    targets = rows.index.get_indexer(edges.neighbor_id)
    assert list(edges["rank"]) == [1, 2, 3, 4, 5] * len(rows)
    assert not edges.duplicated(["vector_id", "neighbor_id"]).any()
    np.testing.assert_allclose(edges.distance, distances[sources, targets], atol=1e-10)
    assert (
        edges.round(6)
        .sort_values(["vector_id", "distance", "neighbor_id"])
        .index.equals(edges.index)
    )
    assert np.mean(edges.distance <= np.sort(distances)[sources, 4] + 1e-9) >= 0.9


def test_graph_is_complete_with_fewer_than_k_vectors(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        FEATURE_VECTORS,
        [(i, START, [x] * 32) for i, x in enumerate([0.0, 0.0, 1.0])],
    )
    expected = [
        (0, 1, 1, 0.0),
        (0, 2, 2, 32.0),
        (1, 1, 0, 0.0),
        (1, 2, 2, 32.0),
        (2, 1, 0, 32.0),
        (2, 2, 1, 32.0),
    ]
    assert_same_rows(neighbor_graph_approx(spark, data_dir).collect(), expected)
    assert neighbor_vote_classifier(spark, data_dir).isEmpty()


def test_vote_classifier_approximates_exact_knn(spark, data_dir, limits):
    rows, points = read_vectors(data_dir, FEATURE_VECTORS)
    is_labelled = rows.label.notna().values
    neighbor_indices = np.argsort(
        squared_distances(points[~is_labelled], points[is_labelled]), kind="stable"
    )[:, :15]
    expected_labels = pd.DataFrame(
        rows.label.values[is_labelled][neighbor_indices]
    ).mode(axis=1)[0]
    result = (
        neighbor_vote_classifier(spark, data_dir).toPandas().sort_values("vector_id")
    )
    assert list(result.vector_id) == list(rows.index[~is_labelled])
    assert np.mean(result.predicted.values == expected_labels.values) >= 0.95


@pytest.mark.parametrize(
    "first_attempt",
    [
        {},
        {"FIRST_BUDGET": 1, "FIRST_SHORTLIST": 1},
        {"FIRST_BUDGET": 3200, "ROW_POSTINGS": 7},
    ],
)
def test_similar_tickets_have_exact_scores_and_near_optimal_matches(
    spark, data_dir, monkeypatch, first_attempt
):
    for name, value in first_attempt.items():
        monkeypatch.setattr(text_search, name, value)
    tickets = (
        pd.DataFrame(read_rows(data_dir, TICKETS))
        .drop_duplicates("ticket_id")
        .set_index("ticket_id")
    )
    term_freqs = [Counter(reference_tokenize(body)) for body in tickets.body]
    doc_freqs = Counter(token for counts in term_freqs for token in counts)
    vocabulary = {token: i for i, token in enumerate(doc_freqs)}
    weights = np.zeros((len(term_freqs), len(doc_freqs)))
    for row, counts in zip(weights, term_freqs):
        for token, count in counts.items():
            row[vocabulary[token]] = count * math.log(
                (len(term_freqs) + 1) / (doc_freqs[token] + 1)
            )
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-300)
    is_labelled = tickets.topic.notna().values
    cosines = weights[~is_labelled] @ weights[is_labelled].T

    result = (
        similar_tickets_approx(spark, data_dir)
        .toPandas()
        .sort_values(["ticket_id", "rank"])
    )
    sources = tickets.index[~is_labelled].get_indexer(result.ticket_id)
    targets = tickets.index[is_labelled].get_indexer(result.similar_id)
    assert min(sources.min(), targets.min()) >= 0 and result.similarity.min() > 0
    np.testing.assert_allclose(result.similarity, cosines[sources, targets], atol=1e-12)
    assert (
        list(result["rank"]) == list(result.groupby("ticket_id").cumcount() + 1)
        and result["rank"].max() == 3
    )
    ranked = result.round(6).sort_values(
        ["ticket_id", "similarity", "similar_id"], ascending=[True, False, True]
    )
    assert (
        ranked.index.equals(result.index)
        and not result.duplicated(["ticket_id", "similar_id"]).any()
    )
    assert result.similarity.sum() >= 0.93 * np.sort(cosines)[:, -3:].sum()
