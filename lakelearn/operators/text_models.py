"""Sparse TF-IDF vectorization, text classification and clustering with MLlib."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, coalesce, lit, unwrap_udt

from lakelearn.functions.text import tokens
from lakelearn.operators.fitting import fit_model, training_set
from lakelearn.operators.sizing import repartition_small_input
from lakelearn.settings import TEXT_FEATURES, THEME_STEPS


@dataclass(frozen=True)
class TfIdfVectorizer:
    """Converts documents to L2-normalized TF-IDF vectors, or the zero vector if no token has a nonzero weight.

    Tokens are hashed into ``TEXT_FEATURES`` buckets, so even rare tokens contribute, no vocabulary is
    collected to the driver, and model size is independent of the corpus.
    """

    model: PipelineModel

    @classmethod
    def fit(cls, df: DataFrame, key: str, text_col: str) -> TfIdfVectorizer | None:
        """Fit IDF weights on ``text_col``. Returns None if the input is empty."""
        if df.isEmpty():
            return None
        hashing_tf = HashingTF(
            inputCol="words",
            outputCol="tf",
            numFeatures=TEXT_FEATURES.of(df.sparkSession),
        )
        idf_model = IDF(inputCol="tf", outputCol="tf_idf").fit(
            hashing_tf.transform(
                repartition_small_input(df, key).select(_tokenize_words(text_col))
            )
        )
        return cls(
            PipelineModel(
                [
                    hashing_tf,
                    idf_model,
                    Normalizer(inputCol="tf_idf", outputCol="features"),
                ]
            )
        )

    def transform(self, df: DataFrame, key: str, text_col: str) -> DataFrame:
        """Replace ``text_col`` with a ``features`` vector column."""
        vectors = self.model.transform(
            repartition_small_input(df, key).select("*", _tokenize_words(text_col))
        )
        return vectors.select(*df.drop(text_col).columns, "features")


def sparse_logistic_regression(num_examples: int) -> Estimator:
    """Create a classifier for unit vectors. Standardization is disabled because it would overweight rare tokens."""
    return LogisticRegression(
        family="multinomial", standardization=False, regParam=0.3 / num_examples
    )


@dataclass(frozen=True)
class ThemeClusterer:
    """Clusters documents with k-means on the cosine distance of their ``features``. Cosine distance is
    undefined for zero vectors, so they are assigned to the fallback cluster ``leftover``.
    """

    model: KMeansModel | None
    leftover: int

    @classmethod
    def fit(cls, vectors: DataFrame, key: str, max_clusters: int) -> ThemeClusterer:
        """Fit at most ``max_clusters`` clusters, including the fallback cluster."""
        nonzero_vectors = vectors.filter(_is_nonzero_vector()).select(key, "features")
        num_examples = nonzero_vectors.count()
        if not num_examples:
            return cls(None, max_clusters - 1)
        kmeans = KMeans(
            k=max_clusters - 1, distanceMeasure="cosine", initSteps=1, seed=0
        )
        with training_set(nonzero_vectors, key, num_examples) as train_df:
            return cls(fit_model(kmeans, train_df, THEME_STEPS), max_clusters - 1)

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features`` with the assigned ``cluster``."""
        assignments = vectors.filter(~_is_nonzero_vector()).withColumn(
            "cluster", lit(self.leftover)
        )
        if self.model:
            predictions = self.model.transform(vectors.filter(_is_nonzero_vector()))
            assignments = assignments.unionByName(
                predictions.withColumnRenamed("prediction", "cluster")
            )
        return assignments.drop("features")


def _tokenize_words(text_col: str) -> Column:
    return tokens(text_col).alias("words")


def _is_nonzero_vector() -> Column:
    return coalesce(array_max(unwrap_udt("features")["values"]) > 0, lit(False))
