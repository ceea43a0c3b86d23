"""Centroids of labelled vectors, for nearest-centroid classification and exact silhouette scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    expr,
    posexplode,
    sort_array,
    struct,
    var_pop,
)

from lakelearn.functions.matrices import TIE_RESOLUTION, find_k_nearest, squared_norms
from lakelearn.operators.batches import map_vectors
from lakelearn.operators.sizing import collect_bounded
from lakelearn.settings import MAX_CENTROIDS


def centroid_table(df: DataFrame, vector_col: str) -> DataFrame:
    """Compute the row count ``n``, ``centroid`` and ``scatter`` (mean squared distance to it) per integer ``label``."""
    exploded_df = df.filter("label IS NOT NULL").select(
        "label", posexplode(col(vector_col).cast("array<double>")).alias("dim", "x")
    )
    # Clamp the mean to [min, max] so that floating-point error cannot shift the mean of identical values.
    dim_stats_df = exploded_df.groupBy("label", "dim").agg(
        count("*").alias("n"),
        expr("least(greatest(avg(x), min(x)), max(x)) AS mean"),
        var_pop("x").alias("var"),
    )
    return dim_stats_df.groupBy("label").agg(
        F.max("n").alias("n"),
        sort_array(collect_list(struct("dim", "mean")))["mean"].alias("centroid"),
        F.sum("var").alias("scatter"),
    )


@dataclass(frozen=True)
class Centroids:
    """Statistics of the non-empty clusters, sorted by ascending label."""

    labels: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def from_table(cls, centroids_df: DataFrame) -> Centroids:
        rows = sorted(
            collect_bounded(centroids_df, MAX_CENTROIDS, "centroids"),
            key=lambda row: row.label,
        )
        return cls(
            *(
                np.array([row[name] for row in rows])
                for name in ("label", "n", "centroid", "scatter")
            )
        )

    def __len__(self) -> int:
        return len(self.labels)

    def classify(self, df: DataFrame, vector_col: str) -> DataFrame:
        """Replace ``vector_col`` with the ``predicted`` label of the nearest centroid and the squared ``distance``
        to it. Ties are broken by the smallest label. Both columns are null if there are no centroids.
        """
        if not len(self):
            return df.drop(vector_col).selectExpr(
                "*", "int(NULL) AS predicted", "double(NULL) AS distance"
            )

        def predict(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            indices, distances = find_k_nearest(points, self.means)
            return self.labels[indices[:, 0]], distances[:, 0]

        return map_vectors(df, vector_col, predict, "predicted int, distance double")

    def with_silhouettes(self, df: DataFrame, vector_col: str) -> DataFrame:
        """Replace ``vector_col`` with ``rival_label`` (the nearest other cluster) and ``silhouette``.

        Expects the rows used to compute these centroids. Both columns are null with fewer than two clusters.
        """
        if len(self) < 2:
            return df.drop(vector_col).selectExpr(
                "*", "int(NULL) AS rival_label", "double(NULL) AS silhouette"
            )

        def score(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            points, labels = matrix[:, :-1], matrix[:, -1]
            return self._rivals(points, labels, TIE_RESOLUTION)[0], self.silhouettes(
                points, labels
            )

        labelled = array_append(
            col(vector_col).cast("array<double>"), col("label").cast("double")
        )
        return map_vectors(
            df.withColumn(vector_col, labelled),
            vector_col,
            score,
            "rival_label int, silhouette double",
        )

    def silhouettes(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the silhouette scores of cluster members using squared distance, or 0 where undefined.

        A point's mean squared distance to all vectors in a cluster equals its squared distance to the
        centroid plus the cluster's scatter, so no pairwise distances are needed.
        """
        if len(self) < 2:
            return np.zeros(len(points))
        idx = np.searchsorted(self.labels, labels)
        n_other = self.sizes[idx] - 1
        intra = (
            (squared_norms(points - self.means[idx]) + self.scatter[idx])
            * (n_other + 1)
            / np.maximum(n_other, 1)
        )
        inter = self._rivals(points, labels, 0.0)[1]
        max_dist = np.maximum(intra, inter)
        return np.divide(
            inter - intra,
            max_dist,
            out=np.zeros(len(points)),
            where=(n_other > 0) & (max_dist > 0),
        )

    def _rivals(
        self, points: np.ndarray, labels: np.ndarray, resolution: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the label of each point's nearest other cluster by mean squared distance, and that distance."""
        # Append sqrt(scatter) as an extra dimension so that the squared distance includes the scatter.
        augmented_means = np.column_stack([self.means, np.sqrt(self.scatter)])
        indices, distances = find_k_nearest(
            np.pad(points, ((0, 0), (0, 1))), augmented_means, 2, resolution
        )
        nearest_other = np.arange(len(points)), (
            self.labels[indices[:, 0]] == labels
        ).astype(int)
        return self.labels[indices[nearest_other]], distances[nearest_other]
