"""Readers that return only valid vectors: those with the expected dimension and all elements finite."""

from pyspark.sql import DataFrame, SparkSession

from lakelearn.functions.vectors import is_valid_vector
from lakelearn.sources.tables import (
    EMBEDDING_WIDTH,
    EMBEDDINGS,
    FEATURE_VECTORS,
    FEATURE_WIDTH,
    PROBE_VECTORS,
)


def read_valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return FEATURE_VECTORS.read(spark, data_dir).filter(
        is_valid_vector("features", FEATURE_WIDTH)
    )


def read_valid_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return PROBE_VECTORS.read(spark, data_dir).filter(
        is_valid_vector("features", FEATURE_WIDTH)
    )


def read_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return EMBEDDINGS.read(spark, data_dir).filter(
        is_valid_vector("embedding", EMBEDDING_WIDTH)
    )
