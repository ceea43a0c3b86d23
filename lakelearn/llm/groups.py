"""Skew-resistant aggregation over groups of any size, such as all duplicates of one text."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

from lakelearn.operators.sizing import num_shuffle_partitions

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_salt(rows: DataFrame, *identity: str) -> DataFrame:
    """Add a ``salt`` column by hashing the ``identity`` columns modulo the number of shuffle partitions."""
    return rows.withColumn(
        "salt", pmod(xxhash64(*identity), lit(num_shuffle_partitions(rows)))
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], identity: str, **aggs: AggregateSpec
) -> DataFrame:
    """Add group aggregates to every row, each specified as ``F.sum``, ``F.min`` or ``F.max`` and a column.

    A plain window would move a whole group into one task. Instead, partial aggregates are computed per salt,
    merged, and joined back on the salted key. ``rows`` is read twice, and its ``keys`` must not be null.
    """
    salted = with_salt(rows, identity)
    salted_keys = [*keys, "salt"]
    partials = salted.groupBy(salted_keys).agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    merged = partials.select(
        *salted_keys,
        *(agg_fn(name).over(window).alias(name) for name, (agg_fn, _) in aggs.items())
    )
    return salted.join(merged, salted_keys).drop("salt")
