"""Basket and item latent factors from implicit alternating least squares (ALS), and recommendations based on them.

Purchases must be a materialized table of distinct pairs of integer ``basket`` and ``item`` ids.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, desc, expr, lit, pmod, xxhash64

from lakelearn.functions.matrices import to_matrix
from lakelearn.operators.joins import lookup
from lakelearn.operators.ordering import top_k, with_row_index
from lakelearn.operators.sizing import num_shuffle_partitions
from lakelearn.operators.summed_factors import fit_als_by_aggregation
from lakelearn.sources.workspace import materialize

# Approximate limits on the baskets and items per tile, and on the scores a task holds in memory at once.
TILE_BASKETS = 8192
TILE_ITEMS = 16_384
SCORES_PER_CHUNK = 1 << 19

# Number of purchases at which an ALS block justifies its own task.
BLOCK_PURCHASES = 20_000

# Thresholds for aggregation-based ALS: the maximum items per task's partial sums, and the approximate
# mean purchases per item at which all tasks' partial sums take less space than one vector per purchase.
SUMMED_ITEMS = 32_768
SUMMED_PURCHASES = 256


def fit_factors(
    purchases: DataFrame,
    rank: int = 32,
    steps: int = 6,
    confidence: float = 20.0,
    penalty: float = 0.7,
) -> tuple[DataFrame, DataFrame]:
    """Fit a factor ``vector`` for each ``basket`` and ``item``, using the solver that shuffles less data."""
    item_ids = np.sort(
        purchases.select("item").distinct().limit(SUMMED_ITEMS + 1).toArrow()["item"]
    )
    if 0 < len(item_ids) <= min(SUMMED_ITEMS, purchases.count() / SUMMED_PURCHASES):
        return fit_als_by_aggregation(
            purchases, item_ids, rank, steps, confidence, penalty
        )
    return _fit_in_blocks(purchases, rank, steps, confidence, penalty)


def _fit_in_blocks(
    purchases: DataFrame, rank: int, steps: int, confidence: float, penalty: float
) -> tuple[DataFrame, DataFrame]:
    """Fit the factors with MLlib's ALS, which supports up to 2 ** 31 baskets and as many items."""
    id_maps = {}
    for side in ("basket", "item"):
        indexed_ids = with_row_index(
            purchases.select(side).distinct(), [], [side], "position"
        )
        id_maps[side] = materialize(
            indexed_ids.select(
                side, col("position").cast("int").alias(f"{side}_number")
            )
        )
    num_rows = purchases.count()
    if not num_rows:
        return tuple(
            purchases.selectExpr(side, "CAST(NULL AS array<float>) AS vector")
            for side in id_maps
        )
    ratings = lookup(
        lookup(purchases, id_maps["basket"], ["basket"]), id_maps["item"], ["item"]
    )
    ratings = materialize(
        ratings.select("basket_number", "item_number", lit(1).alias("rating"))
    )
    als = ALS(
        userCol="basket_number", itemCol="item_number", implicitPrefs=True, seed=0
    )
    # Checkpointing lets MLlib clean up shuffle files from earlier iterations.
    als.setParams(
        rank=rank,
        maxIter=steps,
        alpha=confidence,
        regParam=penalty,
        checkpointInterval=1,
    )
    model = als.setNumBlocks(
        min(num_shuffle_partitions(purchases), math.ceil(num_rows / BLOCK_PURCHASES))
    ).fit(ratings)
    return tuple(
        factors.toDF(f"{side}_number", "vector")
        .join(id_maps[side], f"{side}_number")
        .select(side, "vector")
        for side, factors in zip(id_maps, (model.userFactors, model.itemFactors))
    )


def recommend_items(
    purchases: DataFrame, baskets: DataFrame, items: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` unpurchased items per ``basket`` with ``score`` and ``rank``. Smaller ids win ties.

    Baskets and items are cogrouped into tiles, and each tile receives only the purchases of its own items.
    If all items fit in one tile, they are broadcast instead. Additional columns of ``baskets`` are preserved.
    """
    num_parts = {
        "basket": math.ceil(baskets.count() / TILE_BASKETS),
        "item": math.ceil(items.count() / TILE_ITEMS),
    }
    passthrough = baskets.drop("vector")
    cols = passthrough.columns
    schema = (
        f"{passthrough.schema.toNullable().toDDL()}, item long, score double, rank int"
    )
    if num_parts["item"] <= 1:
        item_table = items.toArrow()

        def recommend_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _top_items_in_tile(
                    pa.table(batch), item_table, count, cols
                ).to_batches()

        purchased = purchases.groupBy("basket").agg(collect_list("item").alias("held"))
        return baskets.join(purchased, "basket", "left").mapInArrow(
            recommend_partition, schema
        )

    def hash_part(side: str) -> Column:
        return pmod(xxhash64(side), lit(num_parts[side] or 1)).alias(f"{side}_part")

    def explode_parts(side: str) -> Column:
        return expr(f"explode(sequence(0L, {num_parts[side] - 1})) AS {side}_part")

    purchased = purchases.groupBy("basket", hash_part("item")).agg(
        collect_list("item").alias("held")
    )
    tiled_baskets = baskets.select(
        "*", hash_part("basket"), explode_parts("item")
    ).join(purchased, ["basket", "item_part"], "left")
    tiled_items = items.select("*", hash_part("item"), explode_parts("basket"))
    tile_keys = ["basket_part", "item_part"]
    tiles = tiled_baskets.groupBy(tile_keys).cogroup(tiled_items.groupBy(tile_keys))
    candidates = tiles.applyInArrow(
        lambda left, right: _top_items_in_tile(left, right, count, cols), schema
    )
    return top_k(candidates.drop("rank"), ["basket"], [desc("score"), "item"], count)


def _top_items_in_tile(
    baskets: pa.Table, items: pa.Table, count: int, passthrough_cols: list[str]
) -> pa.Table:
    if not (baskets and items):
        return pa.table({})
    items, count, results = items.sort_by("item"), min(count, len(items)), []
    item_ids = items["item"].to_numpy()
    item_vectors = to_matrix(items["vector"])
    for chunk in filter(
        len, baskets.to_batches(max_chunksize=SCORES_PER_CHUNK // len(items) + 1)
    ):
        scores = to_matrix(chunk["vector"]) @ item_vectors.T
        purchased = chunk["held"]
        basket_rows = np.repeat(
            np.arange(len(chunk)), pc.list_value_length(purchased).fill_null(0)
        )
        scores[basket_rows, np.searchsorted(item_ids, purchased.flatten())] = -np.inf
        rows = np.arange(len(chunk))
        top_idx = np.empty((len(chunk), count), dtype=np.int64)
        top_scores = np.empty((len(chunk), count))
        for rank in range(count):
            top_idx[:, rank] = scores.argmax(axis=1)
            top_scores[:, rank] = scores[rows, top_idx[:, rank]]
            scores[rows, top_idx[:, rank]] = -np.inf
        valid = np.nonzero(top_scores > -np.inf)
        columns = {name: chunk[name].take(valid[0]) for name in passthrough_cols}
        columns |= {
            "item": item_ids[top_idx[valid]],
            "score": top_scores[valid],
            "rank": valid[1].astype(np.int32) + 1,
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results).combine_chunks()
