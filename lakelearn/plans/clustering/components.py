"""PCA of the feature vectors, and k-means segmentation in the reduced space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakelearn.functions.vectors import vector_status
from lakelearn.operators.batches import VectorBatches, map_vectors
from lakelearn.operators.kmeans import Clustering, fit_kmeans
from lakelearn.operators.pca import PrincipalComponents
from lakelearn.operators.sizing import small_table
from lakelearn.sources.folders import Folder
from lakelearn.sources.stored import VersionedTable
from lakelearn.sources.tables import FEATURE_VECTORS, FEATURE_WIDTH
from lakelearn.sources.vectors import read_valid_vectors
from lakelearn.sources.workspace import resolve_output_folder

NUM_COMPONENTS = 8
NUM_SEGMENTS = 12

_LOADINGS_SCHEMA = (
    "component int, dim int, loading double, variance double, variance_share double"
)


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance of the top eight principal components.

    The result is empty if there are fewer than two distinct vectors.
    """
    pca = PrincipalComponents.fit(
        VectorBatches.of(read_valid_vectors(spark, data_dir), "features"),
        NUM_COMPONENTS,
    )
    loadings = []
    if pca and pca.total_variance:
        loadings = [
            (component_id, dim, loading, variance, variance / pca.total_variance)
            for component_id, (component, variance) in enumerate(
                zip(pca.components, pca.variances), start=1
            )
            for dim, loading in enumerate(component, start=1)
        ]
    return small_table(spark, loadings, _LOADINGS_SCHEMA)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each vector to eight PCA ``coordinates``. A large ``residual`` indicates an outlier.

    The result is empty if there are fewer than two distinct vectors.
    """
    vectors = read_valid_vectors(spark, data_dir).select("vector_id", "features")
    pca = PrincipalComponents.fit(VectorBatches.of(vectors, "features"), NUM_COMPONENTS)
    projection_schema = "coordinates array<double>, residual double"
    if not (pca and pca.total_variance):
        return small_table(spark, [], f"vector_id bigint, {projection_schema}")
    return map_vectors(vectors, "features", pca.decompose, projection_schema)


def vector_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the raw vectors, then segment the valid ones using standardization, PCA and k-means.

    Writes malformed vectors and their rejection reason to ``quarantine``, fitted parameters to ``model``,
    and each vector's ``status``, ``segment`` and ``distance`` to ``assignments``. Returns ``assignments``.
    """
    folder = resolve_output_folder(spark, output_dir, "vector_segmentation")
    vectors = FEATURE_VECTORS.read(spark, data_dir).withColumn(
        "status", vector_status("features", FEATURE_WIDTH)
    )
    quarantined = VersionedTable(folder / "quarantine").replace(
        vectors.filter("status <> 'ok'")
    )
    assignments = quarantined.selectExpr(
        "vector_id", "status", "int(NULL) AS segment", "double(NULL) AS distance"
    )

    valid_vectors = vectors.filter("status = 'ok'").select(
        "vector_id", lit("ok").alias("status"), "features"
    )
    batches = VectorBatches.of(valid_vectors, "features")
    pca = PrincipalComponents.fit(batches, NUM_COMPONENTS, standardize=True)
    if pca:
        with batches.map(pca.project).cached() as projected:
            clustering = fit_kmeans(projected, [NUM_SEGMENTS])[NUM_SEGMENTS]
        _store_segment_model(folder / "model", pca, clustering)
        valid_assignments = map_vectors(
            valid_vectors,
            "features",
            lambda points: clustering.assign(pca.project(points)),
            "segment int, distance double",
        )
        assignments = assignments.unionByName(valid_assignments)
    return VersionedTable(folder / "assignments").replace(assignments)


def _store_segment_model(
    folder: Folder, pca: PrincipalComponents, clustering: Clustering
) -> None:
    """Write all model parameters to one table, so readers never see a mix of two runs."""
    params = {
        "mean": [pca.mean],
        "deviation": [pca.deviation],
        "component": pca.components,
        "segment_centre": clustering.centres,
        "segment_mean": clustering.clusters.means,
    }
    rows = [
        (name, index, values)
        for name, arrays in params.items()
        for index, values in enumerate(arrays)
    ]
    VersionedTable(folder).replace(
        small_table(folder.spark, rows, "part string, number int, values array<double>")
    )
