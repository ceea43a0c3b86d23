"""Joins between a large, possibly skewed fact table and a lookup table with few rows per key.

The lookup table is read more than once, so pass a source table or a materialized one. ``how`` is any
join type that handles each fact row independently: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)

from lakelearn.operators.sizing import fits_broadcast
from lakelearn.sources.workspace import materialize

# A key with more than 1 / SAMPLING_SLICES of the fact rows is hot, and is salted into buckets of about that size.
SAMPLING_SLICES = 10_000
HOT_KEY_SAMPLE = 0.01
MIN_SAMPLED_SLICE = 100

# Maximum number of high-frequency keys to broadcast when the full vocabulary is too large.
HEAD_KEYS = 1_000_000


def lookup(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the table's measured size allows it, and a salted shuffle join otherwise."""
    if fits_broadcast(table):
        return facts.join(broadcast(table), list(on), how)
    return salted_join(facts, table, on, how)


def lookup_thinned(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup``, but deduplicate ``facts`` before a shuffle join. A broadcast join keeps duplicates."""
    if fits_broadcast(table):
        return facts.join(broadcast(table), list(on), how)
    return salted_join(facts.distinct(), table, on, how)


def lookup_vocabulary(
    facts: DataFrame,
    vocabulary: DataFrame,
    on: Sequence[str],
    frequency: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left ``lookup`` on long-tailed keys, using the vocabulary's ``frequency`` column.

    If the vocabulary is too large to broadcast, its most frequent keys are broadcast instead and
    cover most fact rows. Only the remaining rows are shuffled.
    """
    on = list(on)
    if fits_broadcast(vocabulary):
        return facts.join(broadcast(vocabulary), on, how)
    threshold = max(1.0, (vocabulary.agg(F.sum(frequency)).first()[0] or 0) / HEAD_KEYS)
    while not fits_broadcast(
        head := materialize(vocabulary.filter(col(frequency) > threshold))
    ):
        if head.isEmpty():
            return salted_join(facts, vocabulary, on, how)
        threshold *= 8
    tail_facts = materialize(facts.join(broadcast(head.select(on)), on, "left_anti"))
    return facts.join(broadcast(head), on).unionByName(
        salted_join(tail_facts, vocabulary, on, how)
    )


def salted_join(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their fact rows across tasks.

    Lookup rows for hot keys are replicated once per salt bucket. Sampling affects only partitioning,
    never the result. The salt combines the row hash and the input partition ID, so identical rows
    from different partitions are spread out and a retried task assigns the same salts.
    """
    key_hash = xxhash64(*on)
    sample_counts = materialize(
        facts.sample(HOT_KEY_SAMPLE, seed=0).groupBy(key_hash.alias("_key")).count()
    )
    bucket_size = max(
        MIN_SAMPLED_SLICE,
        (sample_counts.agg(F.sum("count")).first()[0] or 0) / SAMPLING_SLICES,
    )
    # Fewer than SAMPLING_SLICES keys can exceed the bucket size, which bounds this broadcast.
    hot_keys = sample_counts.filter(col("count") > bucket_size).select(
        "_key", ceil(col("count") / bucket_size).alias("_n")
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key", key_hash)
            .join(broadcast(hot_keys), "_key", "left")
            .fillna({"_n": 1})
        )

    salt = pmod(xxhash64(*facts.columns), "_n") + spark_partition_id()
    salted = with_bucket_count(facts).select(
        *facts.columns, pmod(salt, "_n").alias("_salt")
    )
    replicated = with_bucket_count(table).select(
        *table.columns, expr("explode(sequence(0L, _n - 1)) AS _salt")
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")
