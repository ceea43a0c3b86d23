"""Word co-occurrence counts within a context window.

Nearly all pairs consist of two frequent words. These are encoded as integers, pre-aggregated and shuffled
in packed blocks. Only pairs with a rarer token are grouped as rows of strings.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakelearn.operators.joins import lookup
from lakelearn.operators.sizing import num_shuffle_partitions
from lakelearn.sources.workspace import materialize

# Approximate upper bound on the number of pairs a task aggregates at a time.
PAIRS_PER_PARTITION = 1 << 21


def count_pairs(
    texts: DataFrame, vocabulary: DataFrame, window: int, head_size: int
) -> DataFrame:
    """Count how often each ``word`` is followed by a different ``context`` word within ``window`` tokens.

    Expects materialized inputs: ``texts`` has ``tokens``, and ``vocabulary`` maps each ``token`` to a ``word`` id by
    descending ``occurrences``. The top ``head_size`` words are sent to every task. Unknown tokens get a null id.
    """
    head = (
        vocabulary.filter(col("word") < head_size)
        .toArrow()
        .sort_by("word")["token"]
        .combine_chunks()
    )
    occurrences = vocabulary.agg(F.sum("occurrences")).first()[0] or 0
    num_partitions = max(
        num_shuffle_partitions(texts),
        math.ceil(occurrences * window / PAIRS_PER_PARTITION),
    )

    def count_frequent_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, token_ids, word_pos, context_pos in _iter_context_pairs(
            batches, head, window
        ):
            first = token_ids[word_pos]
            second = token_ids[context_pos]
            keys = (
                (first + second) % num_partitions * head_size + first
            ) * head_size + second
            keys, counts = np.unique(
                keys[(first >= 0) & (second >= 0) & (first != second)],
                return_counts=True,
            )
            if len(keys):
                partition_ids, offsets = np.unique(
                    keys // head_size**2, return_index=True
                )
                blocks = [
                    block.tobytes()
                    for block in np.hsplit(np.stack([keys, counts]), offsets[1:])
                ]
                yield pa.record_batch({"part": partition_ids, "block": blocks})

    def merge_counts(table: pa.Table) -> pa.Table:
        keys, counts = np.hstack(
            [
                np.frombuffer(block.as_py(), np.int64).reshape(2, -1)
                for block in table["block"]
            ]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        first, second = np.divmod(keys % head_size**2, head_size)
        return pa.table(
            {
                "word": first,
                "context": second,
                "count": np.bincount(inverse, counts).astype(np.int64),
            }
        )

    def extract_rare_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens, token_ids, word_pos, context_pos in _iter_context_pairs(
            batches, head, window
        ):
            is_rare = (token_ids[word_pos] < 0) | (token_ids[context_pos] < 0)
            yield pa.record_batch(
                {
                    "token": tokens.take(word_pos[is_rare]),
                    "follower": tokens.take(context_pos[is_rare]),
                }
            )

    frequent_blocks = texts.mapInArrow(
        count_frequent_pairs, "part bigint, block binary"
    ).groupBy("part")
    rare_pairs = texts.mapInArrow(
        extract_rare_pairs, "token string, follower string"
    ).filter("token <> follower")
    rare_pairs = materialize(rare_pairs.groupBy("token", "follower").count())
    rare_pairs = lookup(
        rare_pairs, vocabulary.select("token", "word"), ["token"], "left"
    )
    rare_pairs = lookup(
        rare_pairs,
        vocabulary.selectExpr("token AS follower", "word AS context"),
        ["follower"],
        "left",
    )
    counts = frequent_blocks.applyInArrow(
        merge_counts, "word bigint, context bigint, count bigint"
    )
    return counts.union(rare_pairs.select(counts.columns))


def _iter_context_pairs(
    batches: Iterator[pa.RecordBatch], head: pa.Array, window: int
) -> Iterator[tuple]:
    """Yield each batch's tokens, their indices in ``head`` (or -1), and every pair's word and context positions."""
    for batch in filter(len, batches):
        tokens, text_indices = batch["tokens"].flatten(), np.asarray(
            pc.list_parent_indices(batch["tokens"])
        )
        token_ids = np.asarray(pc.index_in(tokens, head).fill_null(-1), dtype=np.int64)
        word_pos = [
            np.flatnonzero(text_indices[:-offset] == text_indices[offset:])
            for offset in range(1, window + 1)
        ]
        context_pos = [
            positions + offset for offset, positions in enumerate(word_pos, 1)
        ]
        yield tokens, token_ids, np.concatenate(word_pos), np.concatenate(context_pos)
