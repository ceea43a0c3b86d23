"""Classifiers for dense vectors."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakelearn.functions.splits import is_held_out, assign_split
from lakelearn.operators.centroids import Centroids, centroid_table
from lakelearn.operators.classifiers import MulticlassClassifier, perceptron
from lakelearn.operators.scaling import standardize_elements
from lakelearn.operators.sizing import small_table, repartition_small_input
from lakelearn.settings import PERCEPTRON_STEPS
from lakelearn.sources.tables import FEATURE_WIDTH
from lakelearn.sources.vectors import read_valid_embeddings, read_valid_vectors

HIDDEN_UNITS = 24


def nearest_centroid_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify holdout embeddings by the nearest class centroid, as a baseline check for predictive signal."""
    embeddings = read_valid_embeddings(spark, data_dir).filter("label IS NOT NULL")
    centroids = Centroids.from_table(
        centroid_table(embeddings.filter(~is_held_out("vec_id")), "embedding")
    )
    test_df = embeddings.filter(is_held_out("vec_id")).withColumnRenamed(
        "label", "actual"
    )
    return centroids.classify(test_df, "embedding").filter("predicted IS NOT NULL")


def vector_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every vector with a multilayer perceptron, which can model classes that span several clusters.

    Scaling and weights are fit on the ``train`` split only. Returns no rows if it has fewer than two classes.
    """
    vectors = read_valid_vectors(spark, data_dir).withColumn(
        "split", assign_split("vector_id", col("label").isNotNull())
    )
    scaled = standardize_elements(
        vectors.filter("split = 'train'"), "features", FEATURE_WIDTH
    )
    vectors = repartition_small_input(vectors, "vector_id").withColumn(
        "features", array_to_vector(scaled)
    )
    classifier = MulticlassClassifier.fit(
        vectors.filter("split = 'train'"),
        "vector_id",
        "label",
        lambda num_classes, _: perceptron(FEATURE_WIDTH, HIDDEN_UNITS, num_classes),
        PERCEPTRON_STEPS,
    )
    if classifier is None:
        return small_table(
            spark,
            [],
            "vector_id bigint, split string, predicted int, probability double",
        )
    return classifier.predict(vectors.select("vector_id", "split", "features"))
