"""Element-wise array sums per group, for which Spark has no built-in aggregate."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    explode,
    flatten,
    lit,
    sequence,
    sort_array,
    struct,
)

# Spark skips whole-stage codegen for aggregations with many more sums than this.
MAX_SUMS = 40


def sum_arrays(
    df: DataFrame,
    by: Sequence[str],
    width: int,
    array_exprs: Mapping[str, str],
    scalar_exprs: Mapping[str, str],
) -> DataFrame:
    """Compute element-wise array sums of length ``width``, and scalar sums, for each group.

    ``array_exprs`` and ``scalar_exprs`` map output column names to the SQL expressions to sum. In
    ``array_exprs``, ``{i}`` is a placeholder for the zero-based index, which may run past ``width``.
    Sums are partially aggregated before the shuffle. Wide arrays are summed in blocks and then concatenated.
    """
    block_size = MAX_SUMS // len(array_exprs)

    def build_aggregates(indices: Sequence) -> list:
        element_sums = {
            name: [f"coalesce(sum({expr.format(i=i)}), 0)" for i in indices]
            for name, expr in array_exprs.items()
        }
        return [
            *(
                F.expr(f"coalesce(sum({expr}), 0)").alias(name)
                for name, expr in scalar_exprs.items()
            ),
            *(
                F.expr(f"array({', '.join(elements)})").alias(name)
                for name, elements in element_sums.items()
            ),
        ]

    if 0 < width <= block_size:
        return df.groupBy(*by).agg(*build_aggregates(range(width)))
    starts = explode(sequence(lit(0), lit(max(width - 1, 0)), lit(block_size)))
    block_sums = (
        df.withColumn("_at", starts)
        .groupBy(*by, "_at")
        .agg(*build_aggregates([f"_at + {i}" for i in range(block_size)]))
    )
    concatenated = {
        name: flatten(sort_array(collect_list(struct("_at", name)))[name])
        for name in array_exprs
    }
    return block_sums.groupBy(*by).agg(
        *(coalesce(F.max(name), lit(0)).alias(name) for name in scalar_exprs),
        *(
            F.slice(values, 1, width).alias(name)
            for name, values in concatenated.items()
        ),
    )
