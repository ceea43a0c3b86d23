"""Exponential smoothing with day-of-week seasonality, tuned separately for each daily time series.

Each series is stored as one sparse row listing only days with sales, so the date range bounds its size.
Each task iterates over the days, vectorized across a batch of series and the full parameter grid.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    date_add,
    date_from_unix_date,
    explode,
    expr,
    lit,
    sequence,
    struct,
    unix_date,
)
from pyspark.sql.types import StructType

from lakelearn.functions.matrices import to_column
from lakelearn.operators.sizing import num_shuffle_partitions
from lakelearn.sources.workspace import materialize

DAYS_PER_WEEK = 7

# Approximate number of series values a task expands into a dense matrix at a time.
VALUES_PER_BATCH = 1 << 18

_MODEL_SCHEMA = (
    "alpha double, gamma double, rmse double, level double, effects array<double>"
)


def fit_smoothing(
    df: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    value_col: str,
    alphas: Sequence[float],
    gammas: Sequence[float],
) -> DataFrame:
    """Grid-search ``alpha`` and ``gamma`` for the lowest ``rmse`` per series.

    Also returns the ``level`` and weekday ``effects`` (Monday first) as of ``last_day``. All series are
    aligned to the days present in the input, with missing days filled with 0. The first seven days
    initialize the level, so the result is empty unless more follow. RMSE is compared at 6 decimal
    places, and ties go to the smallest parameters.
    """
    daily = materialize(
        df.groupBy(*group_cols, unix_date(date_col).alias("day")).agg(
            F.sum(value_col).alias("value")
        )
    )
    days = np.sort(daily.select("day").distinct().toArrow()["day"].to_numpy())
    if len(days) <= DAYS_PER_WEEK:
        daily = daily.limit(0)
    series = daily.repartition(num_shuffle_partitions(daily), *group_cols).groupBy(
        *group_cols
    )
    series = series.agg(collect_list(struct("day", "value")).alias("sales"))
    param_grid = np.array(sorted(product(alphas, gammas)), float)
    model_schema = StructType.fromDDL(_MODEL_SCHEMA)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = VALUES_PER_BATCH // (len(days) + 1) + 1
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            sales = chunk["sales"].flatten()
            values = np.zeros((len(days), len(chunk)))
            series_idx = np.repeat(
                np.arange(len(chunk)), pc.list_value_length(chunk["sales"])
            )
            values[np.searchsorted(days, sales.field("day")), series_idx] = sales.field(
                "value"
            )
            # The Unix epoch was a Thursday, so add 3 to make Monday weekday 0.
            fitted = map(
                to_column,
                _fit_smoothing_batch(values, (days + 3) % DAYS_PER_WEEK, *param_grid.T),
            )
            yield pa.record_batch(
                [*chunk.columns[:-1], *fitted], names=[*group_cols, *model_schema.names]
            )

    models = series.mapInArrow(
        fit_partition, StructType(series.schema.fields[:-1] + model_schema.fields)
    )
    return models.withColumn(
        "last_day", date_from_unix_date(lit(int(days[-1]) if len(days) else 0))
    )


def forecast(models: DataFrame, days: int) -> DataFrame:
    """Expand each model to one row per day for ``days`` days, adding ``forecast_day`` and a non-negative ``forecast``."""
    horizon_df = models.withColumn("ahead", explode(sequence(lit(1), lit(days))))
    horizon_df = horizon_df.withColumn(
        "forecast_day", date_add("last_day", "ahead")
    ).drop("ahead")
    return horizon_df.withColumn(
        "forecast", expr("greatest(level + effects[weekday(forecast_day)], 0)")
    )


def _fit_smoothing_batch(
    values: np.ndarray, weekdays: np.ndarray, alphas: np.ndarray, gammas: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit ``values`` of shape (days, series) and return the ``_MODEL_SCHEMA`` columns."""
    levels = np.tile(values[:DAYS_PER_WEEK].mean(axis=0), (len(alphas), 1))
    effects = np.zeros((DAYS_PER_WEEK, *levels.shape))
    sse = np.zeros_like(levels)
    for value, weekday in zip(values[DAYS_PER_WEEK:], weekdays[DAYS_PER_WEEK:]):
        errors = value - levels - effects[weekday]
        sse += errors * errors
        levels += alphas[:, None] * errors
        effects[weekday] += gammas[:, None] * errors
    rmse = np.sqrt(sse / (len(values) - DAYS_PER_WEEK))
    best = rmse.round(6).argmin(axis=0)
    series_idx = np.arange(values.shape[1])
    return (
        alphas[best],
        gammas[best],
        rmse[best, series_idx],
        levels[best, series_idx],
        effects[:, best, series_idx].T,
    )
