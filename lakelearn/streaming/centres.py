"""Scoring and clustering a stream of vectors."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from lakelearn.functions.vectors import is_valid_vector, vector_status
from lakelearn.operators.batches import VectorBatches
from lakelearn.operators.centroids import Centroids, centroid_table
from lakelearn.operators.kmeans import MicroClusters
from lakelearn.operators.sizing import collect_bounded, small_table
from lakelearn.sources.stored import VersionedTable
from lakelearn.sources.tables import FEATURE_VECTORS, FEATURE_WIDTH
from lakelearn.sources.vectors import read_valid_vectors
from lakelearn.sources.workspace import resolve_output_folder
from lakelearn.streaming.runner import run_available_now

NUM_CLUSTERS = 12
NUM_MICRO_CLUSTERS = 256

# Batch IDs restart at 0 for each model, so each model writes to its own range of table versions.
BATCHES_PER_MODEL = 10**9

_PREDICTIONS_SCHEMA = "vector_id bigint, predicted int, distance double"
_CLUSTERS_SCHEMA = "cluster int, n bigint, centre array<double>"


def stream_vector_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    frozen: bool = False,
) -> DataFrame:
    """Classify unlabelled vectors by nearest centroid as they arrive.

    Valid vectors are appended to ``predictions`` and invalid ones to ``quarantine``. If the labelled vectors
    have changed, the ``centroids`` table is refitted and the stream is reprocessed, so all predictions
    come from the current model. With ``frozen``, the existing model is reused unless it is empty.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_vector_scoring")
    model_table = VersionedTable(folder / "centroids")
    _refresh_model(
        model_table,
        read_valid_vectors(spark, data_dir).filter("label IS NOT NULL"),
        frozen,
    )
    centroids = Centroids.from_table(model_table.read())
    model_version = model_table.versions.next_version() - 1
    predictions = VersionedTable(folder / "predictions", _PREDICTIONS_SCHEMA)
    quarantine = VersionedTable(
        folder / "quarantine", f"{FEATURE_VECTORS.schema}, status string"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_fn = VersionedTable.append if batch_id else VersionedTable.replace
        version = model_version * BATCHES_PER_MODEL + batch_id
        valid_df = batch_df.filter("status = 'ok'").select("vector_id", "features")
        write_fn(predictions, centroids.classify(valid_df, "features"), version)
        write_fn(quarantine, batch_df.filter("status <> 'ok'"), version)

    unlabelled_df = FEATURE_VECTORS.read_stream(spark, data_dir).filter("label IS NULL")
    unlabelled_df = unlabelled_df.withColumn(
        "status", vector_status("features", FEATURE_WIDTH)
    )
    run_available_now(unlabelled_df, folder / f"model-{model_version}", process_batch)
    scored_df = predictions.read().select(
        "vector_id", lit(True).alias("valid"), "predicted", "distance"
    )
    quarantined_df = quarantine.read().select("vector_id", lit(False).alias("valid"))
    return scored_df.unionByName(quarantined_df, allowMissingColumns=True)


def stream_kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally fit ``NUM_CLUSTERS`` cluster centres without rereading earlier batches.

    Each batch is summarized as micro-clusters and merged into the ``micro_clusters`` table, from which
    the ``centres`` table is recomputed. This keeps an unrepresentative first batch from permanently
    biasing the result. Returns one row per cluster and dimension ``dim``.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_kmeans")
    micro_clusters = VersionedTable(folder / "micro_clusters", _CLUSTERS_SCHEMA)
    centres = VersionedTable(folder / "centres", _CLUSTERS_SCHEMA)

    def to_dataframe(clusters: MicroClusters) -> DataFrame:
        return small_table(
            spark,
            zip(range(len(clusters.sizes)), clusters.sizes, clusters.means),
            _CLUSTERS_SCHEMA,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with VectorBatches.of(batch_df, "features").cached() as vector_batches:
            summary = MicroClusters.of(vector_batches, NUM_MICRO_CLUSTERS)
        if summary is None:
            return
        if previous_rows := sorted(
            collect_bounded(
                micro_clusters.read(before=batch_id),
                NUM_MICRO_CLUSTERS,
                "micro-clusters",
            )
        ):
            previous_summary = MicroClusters(
                np.array([row.n for row in previous_rows]),
                np.array([row.centre for row in previous_rows]),
            )
            summary = (previous_summary + summary).merged(
                NUM_MICRO_CLUSTERS, restarts=1
            )
        micro_clusters.replace(to_dataframe(summary), batch_id)
        centres.replace(to_dataframe(summary.merged(NUM_CLUSTERS)), batch_id)

    vectors = FEATURE_VECTORS.read_stream(spark, data_dir).filter(
        is_valid_vector("features", FEATURE_WIDTH)
    )
    run_available_now(vectors.select("features"), folder, process_batch)
    coordinates = centres.read().selectExpr("*", "posexplode(centre)")
    return coordinates.selectExpr("cluster", "pos + 1 AS dim", "col AS coordinate", "n")


def _refresh_model(
    model_table: VersionedTable, labelled_df: DataFrame, frozen: bool
) -> None:
    """Fit the centroids if they are missing or stale, leaving a non-empty ``frozen`` model unchanged.

    Changes are detected with a ``fingerprint`` of the rows, because floating-point means vary between runs.
    """
    model_exists = bool(model_table.versions.current())
    (stored_fingerprint,) = (
        model_table.read().agg(F.max("fingerprint")).first()
        if model_exists
        else (None,)
    )
    if frozen and stored_fingerprint is not None:
        return
    (fingerprint,) = labelled_df.agg(
        bit_xor(xxhash64("vector_id", "label", "features"))
    ).first()
    if not model_exists or fingerprint != stored_fingerprint:
        model_table.replace(
            centroid_table(labelled_df, "features").withColumn(
                "fingerprint", lit(fingerprint).cast("long")
            )
        )
