"""Feature scaling and encoding. Null, NaN and infinite values are all treated as missing."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    posexplode,
    transform,
    when,
)

from lakelearn.functions.numeric import double_array, finite_or_null
from lakelearn.operators.sizing import collect_bounded

# A single task merges all quantile sketches, so cap the number of tasks that produce them.
MAX_SKETCHES = 4096

_STDDEV_SQL = "IF(min({0}) < max({0}), stddev_samp({0}), 0)"


class Scale(NamedTuple):
    """A column's mean and sample standard deviation. The deviation is 0 with fewer than two distinct
    values, and the mean is 0 with no values."""

    measure: str
    mean: float
    deviation: float

    def z_score(self) -> Column:
        """Return the z-score: null for missing values, and otherwise 0 if the column is constant."""
        value = finite_or_null(self.measure)
        return (
            (value - self.mean) / self.deviation
            if self.deviation
            else when(value.isNotNull(), 0.0)
        )

    def filled(self) -> Column:
        """Return the unscaled column, imputing missing values with the mean."""
        return coalesce(finite_or_null(self.measure), lit(self.mean))


class Category(NamedTuple):
    """A categorical value and its relative frequency in the training data."""

    column: str
    value: str
    share: float

    def indicator(self) -> Column:
        return col(self.column).eqNullSafe(self.value).cast("double")


def fit_scales(df: DataFrame, measure_cols: Sequence[str]) -> list[Scale]:
    """Fit a ``Scale`` for each column in a single aggregation, ignoring missing values."""
    finite_df = df.select(
        *(finite_or_null(name).alias(f"x{i}") for i, name in enumerate(measure_cols))
    )
    moments = (
        f"struct(coalesce(avg({x}), 0), {_STDDEV_SQL.format(x)})"
        for x in finite_df.columns
    )
    stats = finite_df.selectExpr(*moments).first()
    return [Scale(name, *values) for name, values in zip(measure_cols, stats)]


def standardize(scales: Sequence[Scale]) -> Column:
    """Return an array of z-scores, imputing missing values with 0 (the mean)."""
    return array(*(coalesce(scale.z_score(), lit(0.0)) for scale in scales))


def standardize_elements(df: DataFrame, vector_col: str, width: int) -> Column:
    """Return element-wise z-scores for valid vectors of length ``width``, using statistics from ``df``."""
    elements = df.select(posexplode(vector_col).alias("position", "x")).groupBy(
        "position"
    )
    moments = elements.agg(
        avg("x").alias("mean"), expr(_STDDEV_SQL.format("x")).alias("deviation")
    )
    stats = sorted(collect_bounded(moments, width, "positions"))
    means = double_array(row.mean for row in stats)
    scale_factors = double_array(
        1 / row.deviation if row.deviation else 0 for row in stats
    )
    return transform(
        vector_col, lambda x, i: (x - get(means, i)) * get(scale_factors, i)
    )


def fit_categories(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> list[Category]:
    """Return the non-null values found in at least ``min_share`` of rows, ordered by column, then code point.

    Each column has at most ``1 / min_share`` such values, which bounds the data collected to the driver.
    """
    num_rows = df.count()
    threshold = Fraction(str(min_share))
    value_counts = (
        df.select(posexplode(array(*columns)))
        .filter("col IS NOT NULL")
        .groupBy("pos", "col")
        .count()
    )
    frequent_values = value_counts.filter(
        col("count") * threshold.denominator >= num_rows * threshold.numerator
    )
    categories = sorted(
        collect_bounded(frequent_values, int(len(columns) / threshold), "categories")
    )
    return [
        Category(columns[position], value, count / num_rows)
        for position, value, count in categories
    ]


def approximate_quartiles(
    df: DataFrame, measure_cols: Sequence[str], relative_error: float = 0.001
) -> DataFrame:
    """Return ``q1``, ``median``, ``q3`` and exact ``present`` and ``missing`` counts for each ``measure``.

    Each quartile is an observed value whose rank error is at most ``relative_error`` times the
    non-missing count. Each task builds bounded-size sketches, and only the sketches are merged.
    """
    finite_df = df.select(
        *(finite_or_null(name).alias(name) for name in measure_cols)
    ).coalesce(MAX_SKETCHES)
    summaries_sql = ", ".join(
        f"struct('{name}' AS measure, count(`{name}`) AS present, count_if(`{name}` IS NULL) AS missing, "
        f"approx_percentile(`{name}`, array(0.25, 0.5, 0.75), {round(1 / relative_error)}) AS q)"
        for name in measure_cols
    )
    summary_df = finite_df.selectExpr(f"array({summaries_sql}) AS summaries").select(
        inline("summaries")
    )
    return summary_df.selectExpr(
        "measure", "present", "missing", "q[0] AS q1", "q[1] AS median", "q[2] AS q3"
    )
