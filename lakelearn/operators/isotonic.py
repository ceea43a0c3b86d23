"""Exact isotonic regression of outcomes on scores in [0, 1], for all groups at once.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order, so score ranges
are pooled independently and their few remaining blocks are merged in a tree reduction.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from lakelearn.operators.joins import lookup
from lakelearn.sources.workspace import materialize

FAN_IN = 64

# Number of bins used to give the range join between scores and segments an equi-join key.
GRID_CELLS = 1024


def fit_isotonic(
    rows: DataFrame, by: Sequence[str], score: str, is_positive: Column
) -> DataFrame:
    """Fit a non-decreasing least-squares curve per group, returned as piecewise-linear knots (``score``, ``value``)."""
    by_score = rows.groupBy(*by, col(score).alias("low"))
    by_score = by_score.agg(
        count("*").alias("n"), count_if(is_positive).alias("positives")
    )
    range_partitioned = by_score.withColumn("high", col("low")).repartitionByRange(
        *by, "low"
    )
    blocks = materialize(
        range_partitioned.withColumn("part", spark_partition_id().cast("long"))
    )
    max_partition_id = blocks.agg(F.max("part")).first()[0]
    schema = blocks.schema
    blocks = blocks.groupBy(*by, "part").applyInArrow(_pool_adjacent_violators, schema)
    while max_partition_id:
        blocks = blocks.withColumn("part", expr(f"part DIV {FAN_IN}"))
        max_partition_id = max_partition_id // FAN_IN
        blocks = blocks.groupBy(*by, "part").applyInArrow(
            _pool_adjacent_violators, schema
        )
    return blocks.selectExpr(
        *by,
        "explode(array_distinct(array(low, high))) AS score",
        "positives / n AS value",
    )


def apply_isotonic(
    rows: DataFrame, knots: DataFrame, by: Sequence[str], score: str
) -> DataFrame:
    """Add ``calibrated`` by linear interpolation between knots, clamped at the ends. Drop groups without knots."""
    # Add a sentinel knot beyond each end to keep the curve constant outside the fitted range.
    bounds = knots.groupBy(*by).agg(
        F.min("value").alias("lowest"), F.max("value").alias("highest")
    )
    knots = knots.select(*by, "score", "value").union(
        bounds.selectExpr(*by, "stack(2, -1D, lowest, 2D, highest)")
    )
    knot = struct("score", "value")
    score_window = Window.partitionBy(*by).orderBy("score")
    segments = knots.select(
        *by, knot.alias("foot"), lead(knot).over(score_window).alias("head")
    ).dropna()
    cells = sequence(_grid_cell(col("foot.score")), _grid_cell(col("head.score")))
    segments = materialize(segments.withColumn("cell", explode(cells)))
    joined = lookup(
        rows.withColumn("cell", _grid_cell(col(score))), segments, [*by, "cell"]
    )
    interpolation = f"foot.value + (head.value - foot.value) * (({score} - foot.score) / (head.score - foot.score))"
    joined = joined.filter(f"foot.score <= {score} AND {score} < head.score")
    return joined.select(*rows.columns, expr(interpolation).alias("calibrated"))


def _grid_cell(score: Column) -> Column:
    return floor(least(greatest(score, lit(0)), lit(1)) * GRID_CELLS)


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent blocks until the positive rate strictly increases, comparing rates with integer arithmetic."""
    pooled = []
    columns = ["low", "high", "n", "positives"]
    for batch in blocks.select(columns).sort_by("low").to_batches(max_chunksize=65_536):
        for low, high, n, positives in zip(*batch.to_pydict().values()):
            while pooled and pooled[-1][3] * n >= positives * pooled[-1][2]:
                low, _, prev_n, prev_positives = pooled.pop()
                n = n + prev_n
                positives = positives + prev_positives
            pooled.append((low, high, n, positives))
    template_row = blocks.slice(0, 1).to_pylist()[0]
    return pa.Table.from_pylist(
        [template_row | dict(zip(columns, block)) for block in pooled], blocks.schema
    )
