"""Exact duplicate detection using deterministic block ids (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. The blocks are sorted, and each distinct block is assigned an
integer id (the ``name`` column). Adjacent ids are then paired, sorted and assigned new ids, halving
each sequence until a single id represents the whole text.

Hashing only selects the bucket in which a value is sorted. The id combines that bucket with the value's
rank in it, so distinct values never collide. The corpus bytes are shuffled once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    substring,
    transform,
    when,
    xxhash64,
)

from lakelearn.llm.groups import with_group_aggregates, with_salt
from lakelearn.llm.text import lower_ascii, select_texts
from lakelearn.operators.joins import lookup
from lakelearn.operators.sizing import num_shuffle_partitions
from lakelearn.sources.workspace import materialize, releases_scratch

# Fraction of texts sampled to detect hot buckets, and the minimum sampled blocks per salted partition.
# These only affect where blocks are sorted, never the resulting ids.
HOT_SAMPLE = 1 / 16
MIN_SAMPLED_SLICE = 8

# Pads the last pair when a text has an odd number of ids. Ranks start at 1, so 0 is never a real id.
NO_BLOCK_ID = 0


@releases_scratch
def find_copies(
    rows: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    ignore_case: bool = True,
    block_bytes: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``version`` for each document.

    Among identical texts, the one with the largest id is kept. ``ignore_case`` applies to ASCII letters only.
    Null and empty texts are equal. Duplicate rows count once. Different texts with the same id are separate
    documents, distinguished by ``version``, the ``xxhash64`` of the text. Rows with a null id are dropped.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive.")
    content = lower_ascii("text") if ignore_case else col("text")
    texts = select_texts(rows, key, text)
    block_ids = _assign_block_ids(texts, content.cast("binary"), block_bytes)
    max_blocks = block_ids.agg(F.max("width")).first()[0] or 1

    levels = [block_ids]
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(materialize(_assign_pair_ids(levels[-1].filter("width > 1"))))
    final_ids = (
        level_ids.filter("width = 1").select(
            "doc_id", "version", lit(level).alias("level"), "name"
        )
        for level, level_ids in enumerate(levels)
    )
    content_ids = materialize(reduce(DataFrame.union, final_ids).distinct())
    groups = with_group_aggregates(
        content_ids,
        ["level", "name"],
        "doc_id",
        keep_id=(F.max, "doc_id"),
        group_size=(F.sum, lit(1)),
    )
    is_kept = col("doc_id") == col("keep_id")
    return groups.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "version"
    )


def _split_into_blocks(texts: DataFrame, content: Column, size: int) -> DataFrame:
    """Split each text into ``width`` blocks (at least one). ``version`` distinguishes texts that share an id."""
    docs = texts.select(
        "doc_id", xxhash64("text").alias("version"), content.alias("content")
    )
    # Compute the width before the explode, or every block would carry a copy of its full text.
    docs = docs.withColumn(
        "width", greatest(ceil(length("content") / size).cast("int"), lit(1))
    )
    chunks = transform(
        sequence(lit(0), col("width") - 1),
        lambda i: substring("content", i * size + 1, size),
    )
    blocks = docs.select(
        "doc_id", "version", "width", posexplode(chunks).alias("position", "block")
    )
    return blocks.withColumn("bucket", F.hash("block"))


def _assign_block_ids(texts: DataFrame, content: Column, size: int) -> DataFrame:
    """Assign block ids. Hot buckets are ranked per salt, then only each salt's distinct blocks are ranked together."""
    hot_keys = _find_hot_buckets(
        _split_into_blocks(texts.sample(HOT_SAMPLE, seed=0), content, size)
    )
    salt = pmod(
        xxhash64("doc_id", "position", spark_partition_id()), coalesce("slices", lit(1))
    )
    blocks = (
        _split_into_blocks(texts, content, size)
        .join(broadcast(hot_keys), "bucket", "left")
        .withColumn("salt", salt)
    )

    salt_window = Window.partitionBy("bucket", "salt").orderBy("block")
    is_representative = col("slices").isNotNull() & (
        F.rank().over(salt_window) == row_number().over(salt_window)
    )
    position_cols = ["doc_id", "version", "width", "position"]
    rank_keys = ["bucket", "salt", "rank"]
    ranked = blocks.withColumn("rank", dense_rank().over(salt_window))
    ranked = materialize(
        ranked.select(
            *position_cols,
            *rank_keys,
            when(is_representative, col("block")).alias("block")
        )
    )

    bucket_rank = dense_rank().over(Window.partitionBy("bucket").orderBy("block"))
    merged_ranks = materialize(
        ranked.filter("block IS NOT NULL").select(
            *rank_keys, bucket_rank.alias("merged_rank")
        )
    )
    block_id = _name(col("bucket"), coalesce("merged_rank", "rank"))
    return lookup(ranked.drop("block"), merged_ranks, rank_keys, "left").select(
        *position_cols, block_id
    )


def _find_hot_buckets(sample: DataFrame) -> DataFrame:
    """Find buckets larger than half an average shuffle partition. There are fewer than two per partition."""
    counts = materialize(sample.groupBy("bucket").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    max_size = max(MIN_SAMPLED_SLICE, total / (2 * num_shuffle_partitions(sample)))
    return counts.filter(col("count") > max_size).select(
        "bucket", ceil(col("count") / max_size).alias("slices")
    )


def _assign_pair_ids(names: DataFrame) -> DataFrame:
    """Assign next-level ids to adjacent pairs. A frequent pair reaches its bucket once per salt, not once per text."""
    is_left = col("position") % 2 == 0
    parent_cols = shiftright(col("width") + 1, 1).alias("width"), shiftright(
        "position", 1
    ).alias("position")
    pairs = names.groupBy("doc_id", "version", *parent_cols).agg(
        F.max(when(is_left, col("name"))).alias("left"),
        coalesce(F.max(when(~is_left, col("name"))), lit(NO_BLOCK_ID)).alias("right"),
    )
    pairs = with_salt(pairs, "doc_id", "position")
    salted_keys = ["left", "right", "salt"]
    bucket = F.hash("left", "right")
    rank = dense_rank().over(Window.partitionBy(bucket).orderBy("left", "right"))
    pair_ids = (
        pairs.select(salted_keys).distinct().select(*salted_keys, _name(bucket, rank))
    )
    return pairs.join(pair_ids, salted_keys).drop(*salted_keys)


def _name(bucket: Column, rank: Column) -> Column:
    return (shiftleft(bucket.cast("long"), 32) + rank).alias("name")
