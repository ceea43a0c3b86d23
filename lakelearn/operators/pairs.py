"""Exact co-occurrence counts for item pairs, with bounded work per basket.

Pairs in short baskets are counted in the map-side aggregation, so only partial sums are shuffled.
Long baskets are stored as one row per item instead of being expanded into all pairs, and are checked
only for candidate pairs that can still reach the minimum support.

Pair counts have the ``by`` columns, items ``a`` and ``b`` with ``a < b``, and the support count ``baskets``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from lakelearn.operators.joins import lookup
from lakelearn.operators.sizing import num_shuffle_partitions, repartition_small_input
from lakelearn.sources.workspace import materialize

SHORT_BASKET_ITEMS = 256


def is_short_basket(size: Column) -> Column:
    return size <= SHORT_BASKET_ITEMS


def frequent_pairs(baskets: DataFrame, by: Sequence[str], least: Column) -> DataFrame:
    """Find pairs with support >= ``least`` in a stored table of ``basket``, ascending ``items`` and ``copies``."""
    is_short = is_short_basket(F.size("items"))
    counts = _count_short_pairs(
        repartition_small_input(baskets.filter(is_short), "basket"), by
    )
    if not baskets.filter(~is_short).count():
        return counts.filter(col("baskets") >= least)
    basket_items = baskets.filter(~is_short).select(
        *by, "basket", explode("items").alias("item")
    )
    return _add_long_baskets(materialize(counts), basket_items, by, least)


def count_pairs_in_tiles(
    basket_items: DataFrame, by: Sequence[str], is_new: Column
) -> DataFrame:
    """Count the pairs in which at least one item satisfies ``is_new``, given one row per ``basket`` and ``item``.

    Baskets are split into small chunks. Each tile (a pair of chunks) is a row that any task can process.
    """
    basket_keys = [*by, "basket"]
    chunk_counts = basket_items.groupBy(basket_keys).agg(
        ceil(count("*") / SHORT_BASKET_ITEMS).alias("pieces")
    )
    joined = lookup(
        basket_items,
        materialize(chunk_counts.filter("pieces > 1")),
        basket_keys,
        "left",
    ).fillna({"pieces": 1})
    items_new_first = sort_array(collect_list(struct(~is_new, "item")))["item"]
    chunks = joined.groupBy(
        *basket_keys, "pieces", pmod(xxhash64("item"), "pieces").alias("piece")
    )
    chunks = materialize(
        chunks.agg(
            items_new_first.alias("items"), count_if(is_new).cast("int").alias("fresh")
        )
    )

    intra_chunk = repartition_small_input(chunks, "basket").selectExpr(
        *by, "items", "posexplode(slice(items, 1, fresh)) AS (at, item)"
    )
    intra_chunk = intra_chunk.selectExpr(
        *by, "item", "explode(slice(items, at + 2, size(items))) AS other"
    )
    right_chunks = chunks.filter("piece > 0").selectExpr(
        *basket_keys, "piece AS later", "items AS others", "fresh AS fresh_others"
    )
    tiles = chunks.filter("piece + 1 < pieces").selectExpr(
        "*", "explode(sequence(piece + 1, pieces - 1)) AS later"
    )
    cross_chunk = (
        tiles.join(right_chunks, [*basket_keys, "later"])
        .repartition(num_shuffle_partitions(tiles), *basket_keys, "piece", "later")
        .selectExpr(
            *by, "fresh", "others", "fresh_others", "posexplode(items) AS (at, item)"
        )
        .selectExpr(
            *by,
            "item",
            "explode(IF(at < fresh, others, slice(others, 1, fresh_others))) AS other"
        )
    )
    pair = F.least("item", "other").alias("a"), greatest("item", "other").alias("b")
    return (
        intra_chunk.union(cross_chunk)
        .groupBy(*by, *pair)
        .agg(count("*").alias("baskets"))
    )


def _count_short_pairs(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count pairs in rows that each represent ``copies`` short baskets with the same ascending ``items``."""
    first_items = baskets.select(
        *by, "copies", "items", posexplode("items").alias("at", "a")
    )
    pairs = first_items.select(
        *by, "copies", "a", expr("explode(slice(items, at + 2, size(items))) AS b")
    )
    return pairs.groupBy(*by, "a", "b").agg(F.sum("copies").alias("baskets"))


def _add_long_baskets(
    counts: DataFrame, basket_items: DataFrame, by: Sequence[str], least: Column
) -> DataFrame:
    """Add long baskets to the short-basket ``counts`` and return the pairs with support >= ``least``.

    ``basket_items`` has one row per long ``basket`` and ``item``. A pair's support in long baskets is
    bounded by that of its rarer item. If the bound is below ``least``, the pair also needs short
    baskets to be frequent, so it is already in ``counts`` and only has to be looked up.
    """
    basket_items = materialize(basket_items)
    item_support = materialize(
        basket_items.groupBy(*by, "item").agg(count("*").alias("reach"))
    )
    with_support = materialize(lookup(basket_items, item_support, [*by, "item"]))
    rare_counts = _count_candidate_pairs(
        counts,
        item_support,
        with_support.filter(col("reach") < least),
        basket_items,
        by,
        least,
    )
    common_counts = count_pairs_in_tiles(
        with_support.filter(col("reach") >= least), by, is_new=lit(True)
    )
    totals = (
        counts.unionByName(rare_counts)
        .unionByName(common_counts)
        .groupBy(*by, "a", "b")
    )
    return totals.agg(F.sum("baskets").alias("baskets")).filter(col("baskets") >= least)


def _count_candidate_pairs(
    counts: DataFrame,
    reach: DataFrame,
    rare_items: DataFrame,
    basket_items: DataFrame,
    by: Sequence[str],
    least: Column,
) -> DataFrame:
    """Count candidate pairs in the long baskets that contain their rarer item."""
    directed = counts.selectExpr("*", "stack(2, a, b, b, a) AS (item, partner)")
    partner_support = reach.withColumnsRenamed(
        {"item": "partner", "reach": "partner_reach"}
    )
    candidates = (
        lookup(
            lookup(directed, reach, [*by, "item"]), partner_support, [*by, "partner"]
        )
        .filter("reach < partner_reach OR (reach = partner_reach AND item < partner)")
        .filter(col("baskets") + col("reach") >= least)
    )
    probes = lookup(
        rare_items,
        materialize(candidates.select(*by, "a", "b", "item", "partner")),
        [*by, "item"],
    )
    matched = probes.join(
        basket_items.withColumnRenamed("item", "partner"),
        [*by, "basket", "partner"],
        "left_semi",
    )
    return matched.groupBy(*by, "a", "b").agg(count("*").alias("baskets"))
