"""A shallow decision tree on unscaled features, with leaves that export as human-readable rules."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from lakelearn.jvm import tree_root
from lakelearn.operators.fitting import fit_model, training_set
from lakelearn.operators.scaling import Scale, fit_scales

LEAF_SCHEMA = "leaf int, conditions string, n_train bigint, probability double"

_UNBOUNDED = (-math.inf, math.inf)


@dataclass(frozen=True)
class InterpretableTree:
    """A regression tree on a 0/1 label, so each leaf predicts its fraction of positive examples."""

    scales: list[Scale]
    model: DecisionTreeRegressionModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        feature_cols: Sequence[str],
        label: str,
        depth: int,
        min_leaf: int,
    ) -> InterpretableTree | None:
        """Fit the tree, imputing missing values with the feature mean. Return None if the input is empty."""
        num_rows = df.count()
        if not num_rows:
            return None
        scales = fit_scales(df, feature_cols)
        tree = DecisionTreeRegressor(
            maxDepth=depth,
            minInstancesPerNode=min_leaf,
            maxBins=64,
            leafCol="leaf",
            seed=0,
        )
        with training_set(
            df.select(key, _assemble_features(scales), col(label).alias("label")),
            key,
            num_rows,
        ) as train_df:
            return cls(scales, fit_model(tree, train_df))

    def place(self, df: DataFrame) -> DataFrame:
        """Add each row's ``leaf`` and that leaf's ``probability``."""
        predictions = self.model.transform(
            df.select("*", _assemble_features(self.scales))
        )
        return predictions.select(
            *df.columns, col("leaf").cast("int"), col("prediction").alias("probability")
        )

    def leaves(self) -> list[tuple]:
        """Return one ``LEAF_SCHEMA`` row per leaf. Conditions are SQL predicates on the imputed, unscaled features."""
        return [
            (leaf_id, *leaf)
            for leaf_id, leaf in enumerate(self._walk(tree_root(self.model), {}))
        ]

    def _walk(self, node, bounds: dict[str, tuple[float, float]]) -> Iterator[tuple]:
        """Yield the leaves from left to right, matching MLlib's leaf numbering."""
        if not node.numDescendants():
            yield _format_conditions(bounds), int(
                node.impurityStats().count()
            ), node.prediction()
            return
        feature = self.scales[node.split().featureIndex()].measure
        threshold = node.split().threshold()
        low, high = bounds.get(feature, _UNBOUNDED)
        yield from self._walk(node.leftChild(), {**bounds, feature: (low, threshold)})
        yield from self._walk(node.rightChild(), {**bounds, feature: (threshold, high)})


def _assemble_features(scales: Sequence[Scale]) -> Column:
    return array_to_vector(array(*(scale.filled() for scale in scales))).alias(
        "features"
    )


def _format_conditions(bounds: dict[str, tuple[float, float]]) -> str:
    predicates = [
        f"{feature} {operator} {bound!r}"
        for feature, limits in bounds.items()
        for operator, bound in zip((">", "<="), limits)
        if math.isfinite(bound)
    ]
    return " AND ".join(predicates) or "TRUE"
