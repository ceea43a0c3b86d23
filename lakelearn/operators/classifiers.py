"""MLlib classifiers with preprocessing, validation and persistence."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    lit,
    xxhash64,
)

from lakelearn.functions.splits import FOLDS, assign_fold
from lakelearn.operators.fitting import fit_model, run_concurrently, training_set
from lakelearn.operators.metrics import score_metrics
from lakelearn.operators.scaling import Scale, fit_scales, standardize
from lakelearn.operators.sizing import collect_bounded, small_table
from lakelearn.settings import (
    BINARY_PERCEPTRON_STEPS,
    LOGISTIC_STEPS,
    MAX_CLASSES,
    MAX_MEASURES,
    Setting,
)
from lakelearn.sources.folders import Folder

# In order of preference, used to break ties between similar validation scores.
MODEL_TYPES = {
    "logistic": LogisticRegressionModel,
    "perceptron": MultilayerPerceptronClassificationModel,
    "tree": DecisionTreeRegressionModel,
}
METHODS = tuple(MODEL_TYPES)

_STEPS = {"logistic": LOGISTIC_STEPS, "perceptron": BINARY_PERCEPTRON_STEPS}
_PREPROCESSING_SCHEMA = "position int, measure string, mean double, deviation double"


def perceptron(num_features: int, hidden: int, classes: int) -> Estimator:
    return MultilayerPerceptronClassifier(
        layers=[num_features, hidden, classes], blockSize=256, seed=0
    )


@dataclass(frozen=True)
class MulticlassClassifier:
    """A classifier on the ``features`` vector column. ``labels`` maps class indices to labels of any type."""

    labels: list
    model: Model

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_col: str,
        label_col: str,
        estimator: Callable[[int, int], Estimator],
        steps: Setting,
    ) -> MulticlassClassifier | None:
        """Fit ``estimator(num_classes, num_rows)``. Return None if there are fewer than two classes."""
        class_counts = dict(
            sorted(
                collect_bounded(df.groupBy(label_col).count(), MAX_CLASSES, "classes")
            )
        )
        if len(class_counts) < 2:
            return None
        labels = list(class_counts)
        num_rows = sum(class_counts.values())
        label_index = (array_position(lit(labels), col(label_col)) - 1).cast("double")
        with training_set(
            df.select(key_col, "features", label_index.alias("label")),
            key_col,
            num_rows,
        ) as train_df:
            return cls(
                labels, fit_model(estimator(len(labels), num_rows), train_df, steps)
            )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the most probable label, ``predicted``, and its ``probability``."""
        passthrough_cols = [name for name in df.columns if name != "features"]
        scored_df = self.model.transform(df).select(
            *passthrough_cols, vector_to_array("probability").alias("chances")
        )
        argmax = array_position("chances", array_max("chances")).cast("int")
        predicted = element_at(lit(self.labels), argmax)
        return scored_df.select(
            *passthrough_cols,
            predicted.alias("predicted"),
            array_max("chances").alias("probability"),
        )


@dataclass(frozen=True)
class BinaryClassifier:
    """A classifier for 0/1 labels using one of ``METHODS``, with imputation and scaling of raw features."""

    method: str
    scales: list[Scale]
    model: Model

    def predict(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the positive-class probability as ``output_col``."""
        scored_df = self.model.transform(
            df.withColumn("features", array_to_vector(standardize(self.scales)))
        )
        probability = (
            col("prediction")
            if self.method == "tree"
            else vector_to_array("probability")[1]
        )
        return scored_df.select(*df.columns, probability.alias(output_col))

    def save(self, folder: Folder) -> None:
        scale_rows = [(position, *scale) for position, scale in enumerate(self.scales)]
        small_table(folder.spark, scale_rows, _PREPROCESSING_SCHEMA).write.parquet(
            (folder / "preparation").path
        )
        self.model.save((folder / self.method).path)

    @classmethod
    def load(cls, folder: Folder) -> BinaryClassifier:
        (method,) = set(METHODS) & set(folder.names())
        scales_df = folder.spark.read.schema(_PREPROCESSING_SCHEMA).parquet(
            (folder / "preparation").path
        )
        scales = [
            Scale(*scale)
            for _, *scale in sorted(
                collect_bounded(scales_df, MAX_MEASURES, "measures")
            )
        ]
        return cls(method, scales, MODEL_TYPES[method].load((folder / method).path))


class Candidate(NamedTuple):
    method: str
    roc_auc: float | None
    chosen: bool


def fit_binary(
    df: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    label_col: str,
    methods: Sequence[str] = METHODS,
) -> list[BinaryClassifier]:
    """Fit the methods concurrently on one preprocessed training set. Return an empty list if a class is missing."""
    num_rows, num_positives = df.agg(count("*"), count_if(col(label_col) == 1)).first()
    if not 0 < num_positives < num_rows:
        return []
    scales = fit_scales(df, feature_cols)
    estimators = {
        "logistic": lambda: LogisticRegression(regParam=1 / num_rows, tol=1e-4),
        "perceptron": lambda: perceptron(len(feature_cols), hidden=8, classes=2),
        # A regression tree works because the variance of a 0/1 label is half its Gini impurity. A classification
        # tree would merge leaves with the same majority class and lose their distinct probabilities.
        "tree": lambda: DecisionTreeRegressor(
            maxDepth=6, minInstancesPerNode=40, seed=0
        ),
    }
    prepared_df = df.select(
        key_col,
        array_to_vector(standardize(scales)).alias("features"),
        col(label_col).alias("label"),
    )
    with training_set(prepared_df, key_col, num_rows) as train_df:
        models = run_concurrently(
            df.sparkSession,
            lambda method: fit_model(
                estimators[method](), train_df, _STEPS.get(method)
            ),
            methods,
        )
    return [
        BinaryClassifier(method, scales, model)
        for method, model in zip(methods, models)
    ]


def out_of_fold_probabilities(
    df: DataFrame, key_col: str, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return each row's key, ``fold``, label and out-of-fold ``probability`` for every ``method``."""
    df = df.select(
        key_col, *feature_cols, label_col, assign_fold(key_col).alias("fold")
    )

    def fit_and_predict_fold(fold: int) -> DataFrame:
        classifiers = fit_binary(
            df.filter(col("fold") != fold), key_col, feature_cols, label_col
        )
        return _predict_by_method(classifiers, df.filter(col("fold") == fold))

    scored_df = reduce(
        DataFrame.unionByName,
        run_concurrently(df.sparkSession, fit_and_predict_fold, range(FOLDS)),
    )
    return scored_df.select("method", key_col, "fold", label_col, "probability")


def validate_methods(
    df: DataFrame, key_col: str, feature_cols: Sequence[str], label_col: str
) -> list[Candidate]:
    """Evaluate each method's ROC AUC on a 25% holdout set after training on the remaining rows.

    Choose the first method in ``METHODS`` within one standard error of the best score. Scores are None
    if either split is missing a class.
    """
    is_holdout = assign_fold(xxhash64(key_col), 4) == 0
    scored_df = _predict_by_method(
        fit_binary(df.filter(~is_holdout), key_col, feature_cols, label_col),
        df.filter(is_holdout),
    )
    metrics_df = score_metrics(
        scored_df, ["method"], "probability", col(label_col) == 1
    ).filter("roc_auc IS NOT NULL")
    results = {
        row.method: row for row in collect_bounded(metrics_df, len(METHODS), "methods")
    }
    if not results:
        return [Candidate(method, None, method == METHODS[0]) for method in METHODS]
    best = max(results.values(), key=lambda row: row.roc_auc)
    standard_error = math.sqrt(
        best.roc_auc * (1 - best.roc_auc) / min(best.positives, best.negatives)
    )
    chosen_method = next(
        method
        for method in METHODS
        if results[method].roc_auc >= best.roc_auc - standard_error
    )
    return [
        Candidate(method, results[method].roc_auc, method == chosen_method)
        for method in METHODS
    ]


def _predict_by_method(
    classifiers: Sequence[BinaryClassifier], df: DataFrame
) -> DataFrame:
    if not classifiers:
        return df.limit(0).selectExpr(
            "*", "string(NULL) AS method", "double(NULL) AS probability"
        )
    scored_df = df
    for classifier in classifiers:
        scored_df = classifier.predict(scored_df, classifier.method)
    return scored_df.unpivot(
        df.columns,
        [classifier.method for classifier in classifiers],
        "method",
        "probability",
    )
