"""Random forest regression with split conformal prediction intervals (Lei et al., 2018)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from lakelearn.functions.numeric import finite_or_null
from lakelearn.operators.fitting import fit_model, training_set
from lakelearn.operators.ordering import with_row_index
from lakelearn.operators.scaling import Scale, fit_scales
from lakelearn.operators.sizing import small_table
from lakelearn.sources.folders import Folder
from lakelearn.sources.workspace import materialize

# With fewer rows, a bootstrap sample could be empty and its tree would predict 0.
MIN_BOOTSTRAP_ROWS = 30

_PREPROCESSING_SCHEMA = (
    "scales array<struct<measure string, mean double, deviation double>>, width double"
)


@dataclass(frozen=True)
class IntervalForest:
    """A forest with mean imputation and missing indicators. ``width`` is None without enough calibration rows."""

    scales: list[Scale]
    model: RandomForestRegressionModel
    width: float | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        feature_cols: Sequence[str],
        target_col: str,
        num_trees: int = 30,
        depth: int = 9,
    ) -> IntervalForest | None:
        """Fit an uncalibrated forest. Return None if ``df`` is empty."""
        size = df.count()
        if not size:
            return None
        scales = fit_scales(df, feature_cols)
        forest = RandomForestRegressor(
            numTrees=num_trees,
            maxDepth=depth,
            minInstancesPerNode=5,
            maxBins=64,
            featureSubsetStrategy="0.7",
            seed=0,
        )
        forest.setBootstrap(size >= MIN_BOOTSTRAP_ROWS)
        with training_set(
            df.select(key, _features(scales), col(target_col).alias("label")), key, size
        ) as train_df:
            return cls(scales, fit_model(forest, train_df))

    def calibrated(
        self, holdout_df: DataFrame, key: str, target_col: str, coverage: float
    ) -> IntervalForest:
        """Return a copy calibrated on held-out rows, whose intervals cover a new row with probability ``coverage``."""
        abs_error = F.abs(col(target_col) - col("predicted")).alias("error")
        errors_df = materialize(self.predict(holdout_df).select(key, abs_error))
        rank = math.ceil(Fraction(str(coverage)) * (errors_df.count() + 1))
        quantile_df = with_row_index(errors_df, [], ["error", key], "position").filter(
            col("position") == rank - 1
        )
        return replace(self, width=quantile_df.agg(F.max("error")).first()[0])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``, ``lower_bound`` and ``upper_bound``."""
        predicted = col("prediction")
        width = lit(self.width).cast("double")
        bounds = (predicted - width).alias("lower_bound"), (predicted + width).alias(
            "upper_bound"
        )
        scored_df = self.model.transform(df.select("*", _features(self.scales)))
        return scored_df.select(*df.columns, predicted.alias("predicted"), *bounds)

    def save(self, folder: Folder) -> None:
        preprocessing_df = small_table(
            folder.spark, [(self.scales, self.width)], _PREPROCESSING_SCHEMA
        )
        preprocessing_df.write.parquet((folder / "preparation").path)
        self.model.save((folder / "forest").path)

    @classmethod
    def load(cls, folder: Folder) -> IntervalForest:
        scales, width = (
            folder.spark.read.schema(_PREPROCESSING_SCHEMA)
            .parquet((folder / "preparation").path)
            .first()
        )
        model = RandomForestRegressionModel.load((folder / "forest").path)
        return cls([Scale(*scale) for scale in scales], model, width)


def _features(scales: Sequence[Scale]) -> Column:
    missing_indicators = (
        finite_or_null(scale.measure).isNull().cast("double") for scale in scales
    )
    return array_to_vector(
        array(*(scale.filled() for scale in scales), *missing_indicators)
    ).alias("features")
