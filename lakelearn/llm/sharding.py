"""Shard assignment by vector bin packing, using the dot-product heuristic (Panigrahy et al., 2011).

Identical texts form a group with a demand vector of bytes, tokens and rows. Groups are assigned largest
first, each to the shard that maximises the dot product of its demand and the shard's residual capacity.

The heuristic is sequential, so it runs in two phases. Heavy groups, which are bounded in number, are assigned
first. The rest are hash-partitioned into lanes, each of which packs its share of the residual capacity in parallel.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    crc32,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from lakelearn.llm.text import sha256_bytes, select_texts, word_count
from lakelearn.operators.joins import salted_join
from lakelearn.operators.ordering import with_row_index
from lakelearn.sources.workspace import materialize, releases_scratch

DIMENSIONS = ("size", "tokens", "rows")

# Bytes per row in addition to the text, to account for the id.
ROW_OVERHEAD_BYTES = 8

# A group is heavy if it exceeds 1 / GROUPS_PER_SHARD of a shard's capacity in any dimension. Each lane
# has about this many groups per shard, which is enough to balance the shards.
GROUPS_PER_SHARD = 128

# A group larger than MAX_GROUP_SHARDS shards, in bytes, is split into parts of about PART_SHARDS shards each.
MAX_GROUP_SHARDS = 1.05
PART_SHARDS = 1 / 32


@releases_scratch
def assign_shards(
    rows: DataFrame,
    shards: int,
    key: str = "doc_id",
    text: str = "text",
    priorities: Sequence[float] = (256, 1, 1),
) -> DataFrame:
    """Assign each row to a shard, balancing bytes, tokens and row counts.

    Returns ``doc_id``, ``size`` in bytes, ``tokens``, ``text_crc32``, ``shard`` and ``slot``, the zero-based
    position within the shard in id order.

    ``priorities`` weights bytes, tokens (whitespace-separated words) and rows when they cannot all be balanced.
    Identical texts (null counts as empty) share a shard unless they alone would exceed its capacity.
    Duplicate rows share a shard but get separate slots. Rows with a null id are dropped.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    size = octet_length("text").cast("long") + ROW_OVERHEAD_BYTES
    stat_cols = (
        sha256_bytes("text").alias("group"),
        size.alias("size"),
        word_count("text").alias("tokens"),
    )
    checksum = crc32(col("text").cast("binary")).alias("text_crc32")
    row_stats = materialize(
        select_texts(rows, key, text).select("doc_id", *stat_cols, checksum)
    ).withColumn("rows", lit(1))
    totals = np.array(
        [total or 0 for total in row_stats.agg(*_dimension_sums()).first()], dtype=float
    )
    capacity = np.maximum(totals, 1) / shards

    members = _split_oversized_groups(row_stats, capacity[0])
    groups = materialize(members.groupBy("group").agg(*_dimension_sums()))
    is_heavy = (
        greatest(*(col(name) / limit for name, limit in zip(DIMENSIONS, capacity)))
        > 1 / GROUPS_PER_SHARD
    )
    scale = np.asarray(priorities) / capacity**2

    residual = np.tile(capacity, (shards, 1))
    heavy_groups = materialize(_place(groups.filter(is_heavy), lit(0), residual, scale))
    for shard, *load in heavy_groups.groupBy("shard").agg(*_dimension_sums()).collect():
        residual[shard] -= load
    num_lanes = max(1, math.ceil(groups.count() / (GROUPS_PER_SHARD * shards)))
    light_groups = _place(
        groups.filter(~is_heavy),
        pmod(xxhash64("group"), lit(num_lanes)),
        residual,
        scale,
    )

    assigned = salted_join(
        members, heavy_groups.union(light_groups).select("group", "shard"), ["group"]
    )
    output_cols = ["doc_id", "size", "tokens", "text_crc32"]
    return with_row_index(
        materialize(assigned.select(*output_cols, "shard")),
        ["shard"],
        output_cols,
        "slot",
    )


def write_shards(
    rows: DataFrame,
    assignments: DataFrame,
    folder: str,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Write ``doc_id``, ``slot`` and ``text`` to a new Parquet table, partitioned by the ``shard`` in ``assignments``.

    A large shard is split across tasks, each writing a sorted range of slots. Each id must map to a single text.
    """
    assigned = assignments.select("doc_id", "shard", "slot").join(
        select_texts(rows, key, text).distinct(), "doc_id"
    )
    sorted_rows = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.parquet(folder, partitionBy="shard")


def best_shards(
    demands: np.ndarray, residual: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Greedily pick a shard for each demand. ``scale`` normalises the dimensions; ties go to the lowest shard index."""
    residual = residual.copy()
    shard_ids = np.empty(len(demands), np.int32)
    # Clamp token and row capacity at zero if it starts out exhausted, so the shard is not underfilled in other dimensions.
    floor = np.where(residual > 0, -np.inf, 0)
    floor[:, 0] = -np.inf
    for i, demand in enumerate(demands):
        shard = shard_ids[i] = np.argmax(residual @ (demand * scale))
        residual[shard] = np.maximum(residual[shard] - demand, floor[shard])
    return shard_ids


def _dimension_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in DIMENSIONS]


def _split_oversized_groups(row_stats: DataFrame, shard_bytes: float) -> DataFrame:
    """Split oversized groups by salting their key. There are fewer of them than shards, so the broadcast is bounded."""
    group_sizes = row_stats.groupBy("group").agg(
        (F.sum("size") / shard_bytes).alias("shards")
    )
    oversized = materialize(group_sizes.filter(col("shards") > MAX_GROUP_SHARDS))
    salt = (
        pmod(xxhash64("doc_id"), ceil(col("shards") / PART_SHARDS))
        .cast("string")
        .cast("binary")
    )
    joined = row_stats.join(broadcast(oversized), "group", "left")
    return joined.withColumn("group", coalesce(concat("group", salt), "group")).drop(
        "shards"
    )


def _place(
    groups: DataFrame, lane: Column, residual: np.ndarray, scale: np.ndarray
) -> DataFrame:
    """Assign a ``shard`` to each group. Each lane spreads its demand across shards in proportion to ``residual``."""
    free_capacity = np.maximum(residual, 0)
    shares = free_capacity / np.maximum(free_capacity.sum(axis=0), np.finfo(float).tiny)

    def pack_lane(table: pa.Table) -> pa.Table:
        table = table.drop_columns("lane").sort_by("group")
        demands = np.column_stack(
            [table[name].to_numpy() for name in DIMENSIONS]
        ).astype(float)
        order = np.argsort(-(demands**2 @ scale), kind="stable")
        shard_ids = best_shards(demands[order], shares * demands.sum(axis=0), scale)
        return table.take(order).append_column("shard", pa.array(shard_ids))

    schema = "group binary, size long, tokens long, rows long, shard int"
    return (
        groups.withColumn("lane", lane).groupBy("lane").applyInArrow(pack_lane, schema)
    )
