"""Nearest-neighbor search over photo vectors and tickets."""

from pyspark.sql import DataFrame, SparkSession

from lakelearn.functions.vectors import is_nonzero_vector
from lakelearn.operators.exact_search import most_similar
from lakelearn.operators.text_search import find_similar_texts, build_tf_idf_vectors
from lakelearn.operators.vector_search import build_knn_graph, predict_knn_labels
from lakelearn.sources.tables import TICKETS
from lakelearn.sources.vectors import read_valid_probes, read_valid_vectors
from lakelearn.sources.workspace import materialize, releases_scratch


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each probe's ten exact nearest neighbors by cosine ``similarity``."""
    probes = read_valid_probes(spark, data_dir).selectExpr(
        "probe_id AS id", "features AS vector"
    )
    vectors = _read_vectors(spark, data_dir)
    neighbors = most_similar(
        probes.filter(is_nonzero_vector("vector")),
        vectors.filter(is_nonzero_vector("vector")),
        k=10,
    )
    return neighbors.selectExpr(
        "query_id AS probe_id", "rank", "neighbor_id AS vector_id", "similarity"
    )


@releases_scratch
def neighbor_graph_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate k-NN graph with five neighbors per vector."""
    edges = build_knn_graph(_read_vectors(spark, data_dir), k=5)
    return edges.selectExpr("query_id AS vector_id", "rank", "neighbor_id", "distance")


@releases_scratch
def neighbor_vote_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled vector by a vote of its fifteen approximate nearest labelled neighbors."""
    vectors = _read_vectors(spark, data_dir)
    predictions = predict_knn_labels(
        vectors.filter("label IS NULL"), vectors.filter("label IS NOT NULL"), k=15
    )
    return predictions.withColumnRenamed("query_id", "vector_id")


@releases_scratch
def similar_tickets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each unlabelled ticket's three most similar labelled tickets by approximate TF-IDF search."""
    tickets = TICKETS.read_distinct(spark, data_dir, "body", "topic")
    tickets = tickets.selectExpr("ticket_id", "body", "topic IS NOT NULL AS labelled")
    vectors = materialize(build_tf_idf_vectors(tickets, "ticket_id", "body"))
    matches = find_similar_texts(
        vectors.filter("NOT labelled"), vectors.filter("labelled"), k=3
    )
    return matches.selectExpr(
        "query_id AS ticket_id", "rank", "neighbor_id AS similar_id", "similarity"
    )


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid_vectors(spark, data_dir).selectExpr(
        "vector_id AS id", "features AS vector", "label"
    )
