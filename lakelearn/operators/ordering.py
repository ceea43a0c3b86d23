"""Ranks and running totals over groups of any size.

A plain window sorts a whole group in one task. These operators range-partition the rows, process
each partition independently, and add an offset from the group's preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from lakelearn.operators.joins import lookup
from lakelearn.sources.workspace import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, by: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``. ``order`` must have no ties."""
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # For a small k, Spark keeps only k rows per group in each task before the shuffle.
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked = with_row_index(df, by, order, "rank").withColumn(
            "rank", col("rank") + 1
        )
    return ranked.filter(col("rank") <= k).withColumn("rank", col("rank").cast("int"))


def with_row_index(
    df: DataFrame, by: Sequence[str], order: Order, index_col: str
) -> DataFrame:
    """Add a 0-based row index within each group. ``order`` must have no ties."""
    partitioned = _partition_by_range(df, by, order).sortWithinPartitions(*by, *order)
    partitioned = materialize(
        partitioned.withColumn("_serial", monotonically_increasing_id())
    )
    sizes = partitioned.groupBy("_range").agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    offsets = sizes.select(
        "_range", (_sum_of_earlier_ranges("size", by) - col("first")).alias("_shift")
    )
    row_index = col("_serial") + col("_shift")
    return lookup(partitioned, materialize(offsets), ["_range"]).select(
        *df.columns, row_index.alias(index_col)
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Order, value_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive cumulative sum ``running_<name>`` and a group total ``total_<name>`` per value column."""
    partitioned = materialize(_partition_by_range(df, by, order))
    group_window = Window.partitionBy(*(col("_range")[name] for name in by))
    sums = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = sums.select(
        "_range",
        *(
            _sum_of_earlier_ranges(name, by).alias(f"earlier_{name}")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in value_cols),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(offsets, "_range").select(
        *df.columns,
        *(
            (col(f"earlier_{name}") + F.sum(name).over(running_window)).alias(
                f"running_{name}"
            )
            for name in value_cols
        ),
        *(f"total_{name}" for name in value_cols),
    )


def _partition_by_range(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Range-partition the rows and store their group and partition ID in ``_range``. Boundaries are
    resampled each time the plan runs, so the result must be materialized before it is reused.
    """
    partitioned = df.repartitionByRange(*by, *order)
    return partitioned.withColumn(
        "_range", struct(*by, spark_partition_id().alias("_number"))
    )


def _sum_of_earlier_ranges(value_col: str, by: Sequence[str]) -> Column:
    """Sum ``value_col`` over the group's preceding ranges. The window has at most one row per range partition."""
    window = Window.partitionBy(*(col("_range")[name] for name in by)).orderBy(
        "_range._number"
    )
    return F.sum(value_col).over(window) - col(value_col)
