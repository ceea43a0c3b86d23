"""K-means clustering and silhouette evaluation."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from lakelearn.functions.numeric import double_array
from lakelearn.operators.batches import VectorBatches, map_vectors
from lakelearn.operators.centroids import MAX_CENTROIDS, Centroids, centroid_table
from lakelearn.operators.kmeans import fit_kmeans, mean_silhouettes, refine_centres
from lakelearn.operators.sizing import (
    collect_bounded,
    small_table,
    repartition_small_input,
)
from lakelearn.sources.vectors import (
    read_valid_embeddings,
    read_valid_probes,
    read_valid_vectors,
)

NUM_EMBEDDING_CLUSTERS = 10
WARM_START_STEPS = 10
CLUSTER_COUNTS = (4, 8, 12, 16, 20)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of ten clusters, with its squared ``distance`` to the cluster mean."""
    embeddings = read_valid_embeddings(spark, data_dir).select("vec_id", "embedding")
    with VectorBatches.of(
        repartition_small_input(embeddings, "vec_id"), "embedding"
    ).cached() as batches:
        models = fit_kmeans(batches, [NUM_EMBEDDING_CLUSTERS])
    if not models:
        return small_table(spark, [], "vec_id bigint, cluster int, distance double")
    return map_vectors(
        embeddings,
        "embedding",
        models[NUM_EMBEDDING_CLUSTERS].assign,
        "cluster int, distance double",
    )


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten k-means iterations over all vectors, using the probes as initial centroids.

    Returns one row per centroid and dimension ``dim``, with the cluster size ``n`` from the last iteration.
    """
    probes = sorted(
        collect_bounded(read_valid_probes(spark, data_dir), MAX_CENTROIDS, "centres")
    )
    centroid_rows = []
    if probes:
        vectors = repartition_small_input(
            read_valid_vectors(spark, data_dir), "vector_id"
        )
        with VectorBatches.of(vectors, "features").cached() as batches:
            centroids, sizes = refine_centres(
                batches,
                np.array([probe.features for probe in probes]),
                WARM_START_STEPS,
            )
        centroid_rows = zip((probe.probe_id for probe in probes), centroids, sizes)
    clusters = small_table(
        spark, centroid_rows, "probe_id bigint, centre array<double>, n bigint"
    )
    coordinates = clusters.selectExpr("*", "posexplode(centre)")
    return coordinates.selectExpr(
        "probe_id", "pos + 1 AS dim", "col AS coordinate", "n"
    )


def cluster_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for several values of ``k`` at once and flag the one with the highest mean silhouette."""
    vectors = repartition_small_input(
        read_valid_vectors(spark, data_dir), "vector_id"
    ).select("vector_id", "features")
    with VectorBatches.of(vectors, "features").cached() as batches:
        models = fit_kmeans(batches, CLUSTER_COUNTS)
        silhouettes = mean_silhouettes(batches, models)
    if not models:
        return small_table(
            spark,
            [],
            "k int, vector_id bigint, cluster int, mean_silhouette double, chosen boolean",
        )

    def assign_clusters(points: np.ndarray) -> list[np.ndarray]:
        return [np.column_stack([models[k].assign(points)[0] for k in CLUSTER_COUNTS])]

    assignments = map_vectors(
        vectors, "features", assign_clusters, "clusters array<int>"
    )
    k = lit(list(CLUSTER_COUNTS))[col("trial")]
    return assignments.select(
        "vector_id", posexplode("clusters").alias("trial", "cluster")
    ).select(
        k.alias("k"),
        "vector_id",
        "cluster",
        double_array(map(silhouettes.get, CLUSTER_COUNTS))[col("trial")].alias(
            "mean_silhouette"
        ),
        (k == max(CLUSTER_COUNTS, key=silhouettes.get)).alias("chosen"),
    )


def label_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled vector's silhouette score for its class. A negative score suggests a wrong label."""
    vectors = (
        read_valid_vectors(spark, data_dir)
        .filter("label IS NOT NULL")
        .select("vector_id", "label", "features")
    )
    return Centroids.from_table(centroid_table(vectors, "features")).with_silhouettes(
        vectors, "features"
    )
