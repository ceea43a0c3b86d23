"""Frequent itemsets of any size, mined by counting frequent pairs in the baskets containing a ``prefix``.

Projecting a basket onto a prefix keeps only the later items that are frequent with that prefix, and
identical projected baskets are merged into one row. FP-growth would send all baskets for an item to
a single task. Here a prefix is extended by distributed counting until its projected baskets are
measured to be small enough for one task to mine.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    inline,
    size,
    sort_array,
    struct,
    when,
)

from lakelearn.operators.joins import lookup
from lakelearn.operators.pairs import frequent_pairs, is_short_basket
from lakelearn.operators.sizing import repartition_small_input
from lakelearn.sources.workspace import materialize

# Per-task limits: the maximum matrix size (distinct baskets times items), and the maximum number of
# items a task adds to its prefix.
TASK_CELLS = 1 << 22
TASK_DEPTH = 12


def mine_frequent_itemsets(baskets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's frequent itemsets of two or more items, as ``itemset`` and its support ``baskets``.

    ``group_cols`` must include ``least``, the minimum support count. Each input row represents
    ``copies`` baskets with the same ``items``.
    """
    results = []
    baskets = baskets.withColumn("prefix", F.slice("items", 1, 0))
    while True:
        pairs = frequent_pairs(baskets, [*group_cols, "prefix"], col("least")).groupBy(
            *group_cols, "prefix", "a"
        )
        extensions = materialize(
            pairs.agg(
                sort_array(collect_list(struct("b", "baskets"))).alias("partners")
            )
        )
        exploded = extensions.select("*", inline("partners"))
        results.append(
            exploded.selectExpr(
                *group_cols, "concat(prefix, array(a, b)) AS itemset", "baskets"
            )
        )

        baskets = materialize(_extend_prefixes(baskets, extensions, group_cols))
        oversized = materialize(_find_oversized_prefixes(baskets, group_cols))
        keys = [*group_cols, "prefix"]
        if oversized.isEmpty():
            return reduce(
                DataFrame.unionByName, [*results, _mine_prefixes(baskets, group_cols)]
            )
        results.append(
            _mine_prefixes(lookup(baskets, oversized, keys, "left_anti"), group_cols)
        )
        baskets = materialize(lookup(baskets, oversized, keys, "left_semi"))


def _extend_prefixes(
    baskets: DataFrame, extensions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Extend each basket's prefix by each of its items ``a``, keeping only later items frequent with ``a``."""
    extendable = extensions.filter("size(partners) > 1").selectExpr(
        *group_cols, "prefix", "a", "partners.b AS followers"
    )
    joined = lookup(
        repartition_small_input(baskets, "basket").withColumn("a", explode("items")),
        extendable,
        [*group_cols, "prefix", "a"],
    )
    projected = joined.withColumns(
        {
            "prefix": array_append("prefix", col("a")),
            "items": array_intersect("followers", "items"),
            "width": size("followers"),
        }
    )
    # Long baskets are counted by ID, so they must not be merged.
    long_basket_id = when(~is_short_basket(size("items")), col("basket")).alias(
        "own_row"
    )
    grouped = projected.filter("size(items) > 1").groupBy(
        *group_cols, "prefix", "width", "items", long_basket_id
    )
    return grouped.agg(
        F.min("basket").alias("basket"), F.sum("copies").alias("copies")
    ).drop("own_row")


def _find_oversized_prefixes(
    baskets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    over_depth_count = F.sum(when(size("items") > TASK_DEPTH, col("copies")))
    prefixes = baskets.groupBy(*group_cols, "prefix").agg(
        F.sum("width").alias("cells"), over_depth_count.alias("deep")
    )
    return prefixes.filter(
        (col("cells") > TASK_CELLS) | (col("deep") >= col("least"))
    ).drop("cells", "deep")


def _mine_prefixes(baskets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Mine the frequent itemsets that extend a prefix by at least two items, using one task per prefix."""
    keys = [*group_cols, "prefix"]

    def mine_prefix(table: pa.Table) -> pa.Table:
        items = table["items"].combine_chunks()
        names, item_indices = np.unique(
            np.asarray(items.flatten()), return_inverse=True
        )
        incidence = np.zeros((len(table), len(names)), dtype=bool)
        incidence[np.asarray(pc.list_parent_indices(items)), item_indices] = True
        itemsets = _eclat(
            incidence, np.asarray(table["copies"]), names, table["least"][0].as_py()
        )
        suffixes = [(itemset, count) for itemset, count in itemsets if len(itemset) > 1]
        result = table.select(keys).take(np.zeros(len(suffixes), dtype=np.int64))
        result = result.append_column(
            "items", pa.array([itemset for itemset, _ in suffixes], items.type)
        )
        return result.append_column(
            "copies", pa.array([count for _, count in suffixes], pa.int64())
        )

    baskets = baskets.select(*keys, "items", "copies")
    mined = baskets.groupBy(keys).applyInArrow(mine_prefix, baskets.schema)
    return mined.selectExpr(
        *group_cols, "concat(prefix, items) AS itemset", "copies AS baskets"
    )


def _eclat(
    incidence: np.ndarray, copies: np.ndarray, names: np.ndarray, least: int
) -> Iterator[tuple[list, int]]:
    """Yield the frequent itemsets of a basket-item matrix with their support counts (Eclat; Zaki, 2000)."""
    counts = copies @ incidence
    frequent = np.flatnonzero(counts >= least)
    for position, column in enumerate(frequent):
        name = names.item(column)
        has_item = incidence[:, column]
        remaining = frequent[position + 1 :]
        yield [name], int(counts[column])
        for suffix, count in _eclat(
            incidence[has_item][:, remaining], copies[has_item], names[remaining], least
        ):
            yield [name, *suffix], count
