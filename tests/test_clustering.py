"""Tests comparing clustering and PCA with brute-force NumPy reference implementations."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from lakelearn.plans.clustering.components import (
    pca_projection,
    principal_components,
    vector_segmentation,
)
from lakelearn.plans.clustering.kmeans import (
    cluster_count_search,
    kmeans_clusters,
    kmeans_warm_start,
    label_silhouette,
)
from lakelearn.plans.clustering.themes import ticket_clusters
from lakelearn.sources.tables import EMBEDDINGS, FEATURE_VECTORS, PROBE_VECTORS, TICKETS
from tests.support import (
    START,
    reference_tokenize,
    read_rows,
    read_vectors,
    squared_distances,
    read_output_table,
    write_table,
)


def collect_by_id(result, id_col: str) -> pd.DataFrame:
    return result.toPandas().set_index(id_col).sort_index()


def distances_to_assigned_centroid(
    points: np.ndarray, clusters: np.ndarray
) -> np.ndarray:
    """Return squared distances to assigned centroids, asserting convergence and that identical vectors share a cluster."""
    cluster_ids, cluster_idx = np.unique(clusters, return_inverse=True)
    distances = squared_distances(
        points,
        np.array(
            [points[clusters == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
        ),
    )
    assigned_distances = distances[np.arange(len(points)), cluster_idx]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    assert len(np.unique(np.column_stack([points, clusters]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    return assigned_distances


def pairwise_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unique_labels, label_idx, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    distance_sums = squared_distances(points, points) @ (
        labels[:, None] == unique_labels
    )
    intra_dist = distance_sums[np.arange(len(points)), label_idx] / np.maximum(
        sizes[label_idx] - 1, 1
    )
    inter_dist = np.where(
        labels[:, None] == unique_labels, np.inf, distance_sums / sizes
    ).min(axis=1)
    return np.where(
        sizes[label_idx] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0.0,
    )


def fit_reference_pca(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, components = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    signs = np.sign(components[np.arange(32), np.abs(components).argmax(axis=1)])
    return (components * signs[:, None])[:8], singular_values**2 / (len(points) - 1)


def write_vectors(data_dir, points, labels=None) -> str:
    rows = [
        (i, START, list(point), labels[i] if labels else None)
        for i, point in enumerate(points)
    ]
    return write_table(data_dir, FEATURE_VECTORS, rows)


def test_kmeans_reports_distances_to_converged_centroids(runs, data_dir):
    rows, points = read_vectors(data_dir, EMBEDDINGS)
    result = collect_by_id(runs.result(kmeans_clusters, data_dir), "vec_id")
    assert list(result.index) == list(rows.index) and set(result.cluster) <= set(
        range(10)
    )
    np.testing.assert_allclose(
        result.distance,
        distances_to_assigned_centroid(points, result.cluster.values),
        atol=1e-9,
    )
    assert result.distance.sum() <= 0.97 * ((points - points.mean(axis=0)) ** 2).sum()


def test_warm_start_matches_reference_lloyd_iterations(runs, data_dir):
    (probes, centroids), (_, points) = read_vectors(
        data_dir, PROBE_VECTORS
    ), read_vectors(data_dir, FEATURE_VECTORS)
    for _ in range(10):
        nearest = squared_distances(points, centroids).round(6).argmin(axis=1)
        centroids = np.array(
            [
                points[nearest == i].mean(axis=0) if i in nearest else centroid
                for i, centroid in enumerate(centroids)
            ]
        )
    result = (
        runs.result(kmeans_warm_start, data_dir)
        .toPandas()
        .sort_values(["probe_id", "dim"])
    )
    assert list(result.probe_id[::32]) == list(probes.index) and list(
        result.dim[:32]
    ) == list(range(1, 33))
    assert list(result.n[::32]) == list(np.bincount(nearest, minlength=len(centroids)))
    np.testing.assert_allclose(result.coordinate, centroids.ravel(), atol=1e-10)


def test_cluster_count_search_selects_highest_exact_silhouette(runs, data_dir):
    rows, points = read_vectors(data_dir, FEATURE_VECTORS)
    result = collect_by_id(runs.result(cluster_count_search, data_dir), "vector_id")
    assert sorted(set(result.k)) == [4, 8, 12, 16, 20]
    for k, trial in result.groupby("k"):
        assert (
            list(trial.index) == list(rows.index)
            and k - 2 <= trial.cluster.nunique()
            and trial.cluster.max() < k
        )
        distances_to_assigned_centroid(points, trial.cluster.values)
        np.testing.assert_allclose(
            trial.mean_silhouette,
            pairwise_silhouettes(points, trial.cluster.values).mean(),
        )
    assert list(result.chosen) == list(
        result.mean_silhouette == result.mean_silhouette.max()
    )
    assert result.mean_silhouette.max() >= 0.35


def test_cluster_count_search_selects_smallest_k_for_identical_vectors(spark, tmp_path):
    result = cluster_count_search(
        spark, write_vectors(tmp_path, [[0.1] * 32] * 7)
    ).toPandas()
    assert (
        len(result) == 35
        and set(result.cluster) == {0}
        and set(result.mean_silhouette) == {0}
    )
    assert set(result.k[result.chosen]) == {4}


def test_silhouettes_match_pairwise_reference(runs, data_dir):
    rows, points = read_vectors(data_dir, FEATURE_VECTORS)
    is_labelled = rows.label.notna().values
    expected = pairwise_silhouettes(points[is_labelled], rows.label.values[is_labelled])
    result = collect_by_id(runs.result(label_silhouette, data_dir), "vector_id")
    np.testing.assert_allclose(result.silhouette, expected, atol=1e-10)


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([1, 1, 1], {(None, None)}),
        ([1, 1, 1, 2, 2, 2, 2, 2, 2, 2, 3], {(2, 0.0), (1, 0.0)}),
    ],
)
def test_silhouettes_of_identical_vectors(spark, tmp_path, labels, expected):
    result = label_silhouette(
        spark, write_vectors(tmp_path, [[0.1] * 32] * len(labels), labels)
    )
    assert {(row.rival_label, row.silhouette) for row in result.collect()} == expected


def test_pca_components_and_projection_match_svd(runs, data_dir):
    _, points = read_vectors(data_dir, FEATURE_VECTORS)
    components, variances = fit_reference_pca(points)
    result = (
        runs.result(principal_components, data_dir)
        .toPandas()
        .sort_values(["component", "dim"])
    )
    np.testing.assert_allclose(result.loading, components.ravel(), atol=1e-10)
    np.testing.assert_allclose(result.variance[::32], variances[:8])
    np.testing.assert_allclose(
        result.variance_share[::32], variances[:8] / variances.sum()
    )

    projected = collect_by_id(runs.result(pca_projection, data_dir), "vector_id")
    centred = points - points.mean(axis=0)
    coordinates = np.stack(projected.coordinates)
    np.testing.assert_allclose(coordinates, centred @ components.T, atol=1e-9)
    np.testing.assert_allclose(
        projected.residual + (coordinates**2).sum(axis=1), (centred**2).sum(axis=1)
    )


def test_pca_components_are_translation_invariant(spark, tmp_path):
    points = np.random.default_rng(0).integers(-50, 50, size=(200, 32)) * np.arange(
        1.0, 33.0
    )
    result = principal_components(
        spark, write_vectors(tmp_path, points + 1e12)
    ).toPandas()
    expected = fit_reference_pca(points)[0].ravel()
    np.testing.assert_allclose(
        result.sort_values(["component", "dim"]).loading, expected, atol=1e-10
    )


def test_identical_vectors_have_no_components_but_form_one_segment(spark, tmp_path):
    data_dir = write_vectors(tmp_path, [[0.1] * 32] * 30)
    assert (
        principal_components(spark, data_dir).isEmpty()
        and pca_projection(spark, data_dir).isEmpty()
    )
    assert {
        (row.segment, row.distance)
        for row in vector_segmentation(spark, data_dir).collect()
    } == {(0, 0.0)}


def test_segments_are_converged_clusters_of_standardized_projection(
    spark, runs, data_dir
):
    output_dir = runs.output_dir(vector_segmentation, data_dir)
    rows, points = read_vectors(data_dir, FEATURE_VECTORS)
    standardized = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    components = fit_reference_pca(standardized)[0]
    projected = np.array([(components * point).sum(axis=1) for point in standardized])
    result = collect_by_id(runs.result(vector_segmentation, data_dir), "vector_id")
    valid = result[result.status == "ok"]
    invalid = result[result.status != "ok"]
    assert list(valid.index) == list(rows.index) and set(valid.segment) <= set(
        range(12)
    )
    np.testing.assert_allclose(
        valid.distance,
        distances_to_assigned_centroid(projected, valid.segment.values),
        atol=1e-9,
    )
    assert valid.distance.sum() <= 0.4 * (projected**2).sum()

    features = {
        row["vector_id"]: row["features"]
        for row in read_rows(data_dir, FEATURE_VECTORS)
    }
    expected_errors = {
        vector_id: (
            "missing"
            if vector is None
            else "bad_value" if len(vector) == 32 else "bad_length"
        )
        for vector_id, vector in features.items()
        if vector_id not in rows.index
    }
    assert (
        invalid.status.to_dict() == expected_errors
        and invalid.segment.isna().all()
        and invalid.distance.isna().all()
    )
    assert {
        row.vector_id: row.status
        for row in read_output_table(spark, output_dir, "quarantine")
    } == expected_errors
    part_counts = Counter(
        row.part for row in read_output_table(spark, output_dir, "model")
    )
    assert (
        part_counts["mean"],
        part_counts["deviation"],
        part_counts["component"],
        part_counts["segment_mean"],
    ) == (1, 1, 8, 12)


def test_ticket_clusters_depend_only_on_token_counts(spark, runs, data_dir, tmp_path):
    output_dir = runs.output_dir(ticket_clusters, data_dir)
    tickets = (
        pd.DataFrame(read_rows(data_dir, TICKETS))
        .drop_duplicates("ticket_id")
        .set_index("ticket_id")
    )
    bags_of_words = tickets.body.sort_index().map(
        lambda body: " ".join(sorted(reference_tokenize(body)))
    )
    clusters = collect_by_id(
        runs.result(ticket_clusters, data_dir), "ticket_id"
    ).cluster
    assert list(clusters.isna()) == list(bags_of_words == "") and set(
        clusters.dropna()
    ) <= set(range(20))
    assert clusters.groupby(bags_of_words).nunique().max() == 1
    themes = read_output_table(spark, output_dir, "themes")
    assert {
        row.cluster: row.size for row in themes
    } == clusters.value_counts().to_dict()
    assert sum(bool(row.tokens) for row in themes) >= len(themes) - 1

    unlabelled_dir = write_table(
        tmp_path,
        TICKETS,
        [{**row, "topic": None} for row in read_rows(data_dir, TICKETS)[::-1]],
    )
    assert collect_by_id(
        ticket_clusters(spark, unlabelled_dir), "ticket_id"
    ).cluster.equals(clusters)


def test_ticket_clusters_recover_the_topics(spark, runs, sample_dir):
    topics = TICKETS.read_distinct(spark, sample_dir, "topic")
    clustered = runs.result(ticket_clusters, sample_dir).join(topics, "ticket_id")
    counts = clustered.toPandas().groupby(["cluster", "topic"]).size()
    assert counts.groupby("cluster").max().sum() >= 0.55 * counts.sum()


@pytest.mark.parametrize(
    "bodies", [["ka"], ["ka", "ka"], ["ka", "lo", None], ["ka mi", "ka mi", "lo"]]
)
def test_clusters_every_non_empty_ticket_in_small_datasets(spark, tmp_path, bodies):
    rows = [
        {"ticket_id": i, "received_at": START, "body": body}
        for i, body in enumerate(bodies)
    ]
    clusters = collect_by_id(
        ticket_clusters(spark, write_table(tmp_path, TICKETS, rows)), "ticket_id"
    ).cluster
    assert list(clusters.isna()) == [body is None for body in bodies]
