"""Exact n-gram Jaccard similarity self-join using count-vector R-trees.

Each task indexes the coarse count vectors of its documents in a ``CountTree``. Full text is fetched only
for documents in a candidate pair that passes the tree's overlap bound. These are re-indexed with finer
vectors, and the remaining pairs are verified against the actual words.

A single tree over the corpus would not fit in one task, and at this dimensionality would search nearly
all pairs. Documents are therefore partitioned into neighborhoods first:

- Documents with identical shingle sets are deduplicated to one representative.
- Prefix filtering: under a global shingle order, two similar sets must share a prefix shingle. Documents
  that share one go to the neighborhood of their smallest id (the pivot), so no similar pair is missed.
- An oversized neighborhood is caused by content in its pivot, such as a quoted passage. It is partitioned
  again under its own order, with the pivot's shingles last, which separates unrelated documents.
- A neighborhood too large for one task is split into blocks, and tasks process tiles of two blocks.

Words are runs of characters other than ASCII whitespace, with ASCII letters lowercased. A text shorter
than a shingle has a single shingle of all its words. Null texts and texts without words have no links.
Duplicate rows count once. If different texts share an id, one is chosen by hash.
Rows with a null id are dropped.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lakelearn.llm.batches import lengths_to_offsets, slice_batches
from lakelearn.llm.components import connected_components
from lakelearn.llm.count_tree import CountTree, count_vector
from lakelearn.llm.groups import with_group_aggregates
from lakelearn.llm.shingles import shingle_keys, shingle_set
from lakelearn.llm.text import select_texts
from lakelearn.llm.words import mix_hash
from lakelearn.operators.joins import lookup, salted_join
from lakelearn.operators.sizing import num_shuffle_partitions
from lakelearn.sources.workspace import materialize, releases_scratch

BLOCK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256
SLICE_BYTES = 512 << 10

# Up to this many blocks, comparing all block pairs is cheaper than partitioning the neighborhood again.
MAX_PAIRED_BLOCKS = 16

# A coarse vector has a power-of-two number of groups, averaging at most COARSE_SHINGLES shingles each.
# A fine vector has two groups per shingle, which brings the bound close to the true overlap.
COARSE_SHINGLES = 8
COARSE_COUNT = np.uint16
MIN_GROUPS = 64
MAX_FINE_GROUPS = 4096

# A shingle is frequent if RECURRING_TEXTS distinct texts contain it within FREQUENCY_SAMPLE_BYTES of the corpus.
# The COMMON_SLOTS most frequent hash slots sort last. The order does not affect which links are found.
RECURRING_TEXTS = 3
FREQUENCY_SAMPLE_BYTES = 8 << 20
HASH_SLOTS = 1 << 23
COMMON_SLOTS = 1 << 18


@releases_scratch
def near_duplicate_groups(
    rows: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) for each document.

    Documents are linked if their ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.
    Pairs already known to be connected are skipped. A large cluster of near duplicates therefore takes one
    pass over adjacent blocks, after which only documents outside its largest component are compared with all others.
    """
    join = _SimilarityJoin.prepare(
        select_texts(rows, key, text), width, threshold, block_bytes
    )
    members = join.neighborhoods()
    tile_ids = array_distinct(array("block", pmod(col("block") + 1, "blocks")))
    roots = connected_components(
        join.search(members, transform(tile_ids, lambda x: array(x)), spanning=True)
    )
    multi_block = members.filter("blocks > 1").select(
        "pivot", "doc_id", "version", "load"
    )
    if not multi_block.isEmpty():
        roots = connected_components(
            roots.union(_find_remaining_links(join, multi_block, roots))
        )
    grouped = lookup(
        join.documents, roots.toDF("representative", "root"), ["representative"], "left"
    )
    return grouped.select(
        "doc_id", "n_shingles", coalesce("root", "representative").alias("component_id")
    )


def find_similar_pairs(
    rows: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all links ``(doc_id, other_id)`` between representatives, and each ``doc_id``'s ``representative``.

    A representative is the smallest id among documents with the same shingle set, and ``other_id`` is the
    smaller id of a pair. The number of links is quadratic in the size of a near-duplicate cluster.
    """
    join = _SimilarityJoin.prepare(
        select_texts(rows, key, text), width, threshold, block_bytes
    )
    links = join.search(
        join.neighborhoods(), _tiles_for_partners(col("blocks")), spanning=False
    )
    return links.distinct(), join.documents.select("doc_id", "representative")


@dataclass(frozen=True)
class _SimilarityJoin:
    texts: DataFrame
    documents: DataFrame
    sketches: DataFrame
    width: int
    threshold: Fraction
    block_bytes: int

    @classmethod
    def prepare(
        cls, texts: DataFrame, width: int, threshold: float, block_bytes: int
    ) -> _SimilarityJoin:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1."
            )
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        texts = texts.withColumn("version", xxhash64("text"))
        sketches = materialize(_compute_sketches(texts, width, ratio))
        deduped = sketches.groupBy("doc_id").agg(
            F.max(struct("version", "load", "n_shingles", "digest")).alias("one")
        )
        deduped = materialize(deduped.select("doc_id", "one.*"))
        documents = with_group_aggregates(
            deduped, ["digest"], "doc_id", first=(F.min, "doc_id")
        )
        representative = when(col("n_shingles") > 0, col("first")).otherwise(
            col("doc_id")
        )
        documents = materialize(
            documents.withColumn("representative", representative).drop(
                "digest", "first"
            )
        )
        return cls(texts, documents, sketches, width, ratio, block_bytes)

    def neighborhoods(self) -> DataFrame:
        """Return the representatives that share a prefix shingle with another, one row per assigned ``pivot``."""
        unique_docs = self.documents.filter(
            "doc_id = representative AND n_shingles > 0"
        ).select("doc_id", "version", "load")
        duplicates = materialize(
            self.documents.filter("doc_id <> representative").select("doc_id")
        )
        prefixes = lookup(
            self.sketches.select("doc_id", "leading"),
            duplicates,
            ["doc_id"],
            "left_anti",
        )
        members = self.in_blocks(
            materialize(
                _assign_pivots(prefixes).distinct().join(unique_docs, "doc_id")
            ),
            "pivot",
        )
        is_oversized = col("blocks") > MAX_PAIRED_BLOCKS
        if not members.filter(is_oversized).isEmpty():
            assignments = _assign_pivots(
                self.leads_within(members.filter(is_oversized))
            )
            assignments = assignments.union(
                members.filter(~is_oversized).select(assignments.columns)
            )
            members = self.in_blocks(
                materialize(assignments.distinct().join(unique_docs, "doc_id")), "pivot"
            )
        return members.withColumn("label", col("doc_id"))

    def leads_within(self, members: DataFrame) -> DataFrame:
        """Compute each member's prefix under its neighborhood's order. The pivot is replicated to every block."""
        tiles = expr("IF(doc_id = pivot, sequence(0L, blocks - 1), array(block))")
        assignments = members.select(
            "doc_id", "version", "pivot", "block", explode(tiles).alias("tile")
        )
        prefix_fn = partial(
            _compute_pivot_prefixes, width=self.width, threshold=self.threshold
        )
        return materialize(
            _apply_to_tiles(
                assignments, self.texts, prefix_fn, "doc_id long, leading array<long>"
            )
        )

    def in_blocks(self, members: DataFrame, *by: str) -> DataFrame:
        """Add the number of ``blocks`` that each group needs, and each member's ``block``."""
        block_counts = members.groupBy(*by).agg(
            ceil(F.sum("load") / self.block_bytes).alias("blocks")
        )
        blocked = lookup(
            members, materialize(block_counts.filter("blocks > 1")), by, "left"
        ).fillna({"blocks": 1})
        return blocked.withColumn("block", pmod(xxhash64("doc_id"), "blocks"))

    def search(self, members: DataFrame, tiles: Column, spanning: bool) -> DataFrame:
        """Replicate each member to its ``tiles`` and find all links per tile, or only a ``spanning`` forest."""
        tiled = members.select(
            "doc_id", "version", "pivot", explode(tiles).alias("tile"), "label"
        )
        points = self.sketches.select("doc_id", "version", "point")
        candidates = _apply_to_tiles(
            tiled,
            points,
            partial(_filter_tile_candidates, threshold=self.threshold),
            tiled.schema,
        )
        verify = partial(
            _search_tile, width=self.width, threshold=self.threshold, spanning=spanning
        )
        return _apply_to_tiles(
            candidates, self.texts, verify, "doc_id long, other_id long"
        )


def _assign_pivots(prefixes: DataFrame) -> DataFrame:
    """For each shared prefix shingle, assign its documents the smallest ``doc_id`` among them as ``pivot``."""
    postings = prefixes.select("doc_id", explode("leading").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("holders")
    )
    shared_shingles = materialize(shingle_stats.filter("holders > 1").drop("holders"))
    return salted_join(postings, shared_shingles, ["shingle"]).select("pivot", "doc_id")


def _apply_to_tiles(
    tiled: DataFrame, source: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Fetch only the documents listed in ``tiled`` from ``source``, and apply ``func`` to each tile."""
    tiled = materialize(tiled)
    fetched = lookup(
        source, materialize(tiled.select("doc_id").distinct()), ["doc_id"], "left_semi"
    ).distinct()
    tiles = tiled.join(fetched, ["doc_id", "version"]).repartition(
        num_shuffle_partitions(tiled), "pivot", "tile"
    )
    return tiles.groupBy("pivot", "tile").applyInArrow(lambda tile: func(tile), schema)


def _find_remaining_links(
    join: _SimilarityJoin, members: DataFrame, roots: DataFrame
) -> DataFrame:
    """Compare documents outside a neighborhood's largest component with each other and with that component."""
    labelled = lookup(members, roots.toDF("doc_id", "label"), ["doc_id"], "left")
    labelled = materialize(labelled.withColumn("label", coalesce("label", "doc_id")))
    component_sizes = labelled.groupBy("pivot", "label").agg(
        F.sum("load").alias("load")
    )
    largest = component_sizes.groupBy("pivot").agg(
        F.max(struct("load", "label"))["label"].alias("largest"),
        ceil((F.sum("load") - F.max("load")) / join.block_bytes).alias(
            "straggler_blocks"
        ),
    )
    pending = lookup(
        labelled, materialize(largest.filter("straggler_blocks > 0")), ["pivot"]
    )
    pending = join.in_blocks(
        pending.withColumn("settled", col("label") == col("largest")),
        "pivot",
        "settled",
    )
    pending = pending.withColumn(
        "block", expr("IF(settled, straggler_blocks + block, block)")
    )
    block_counts = materialize(
        pending.groupBy("pivot").agg((F.max("block") + 1).alias("all_blocks"))
    )
    partners = expr("IF(settled, straggler_blocks, all_blocks)")
    return join.search(
        lookup(pending, block_counts, ["pivot"]),
        _tiles_for_partners(partners),
        spanning=True,
    )


def _tiles_for_partners(partners: Column) -> Column:
    """Return the tiles that pair a member's block with each of the first ``partners`` blocks."""
    return transform(
        sequence(lit(0), partners - 1), lambda other: sort_array(array("block", other))
    )


def _compute_pivot_prefixes(
    tile: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    """Compute prefixes with the pivot's shingles last. Keys are salted by pivot to keep neighborhoods separate."""
    ids = tile["doc_id"].to_numpy()
    pivots = tile["pivot"].to_numpy()
    key_sets = shingle_keys(tile["text"].combine_chunks(), width)
    salt = mix_hash(pivots[:1].view(np.uint64)).view(np.int64)
    pivot_keys = key_sets[np.argmax(ids == pivots)]
    local_rows = np.flatnonzero(tile["block"].to_numpy() == tile["tile"].to_numpy())

    def compute_prefix(keys: np.ndarray) -> np.ndarray:
        is_shared = (
            pivot_keys.take(np.searchsorted(pivot_keys, keys), mode="clip") == keys
        )
        return (
            keys[
                np.argsort(is_shared, kind="stable")[: _prefix_length(keys, threshold)]
            ]
            ^ salt
        )

    prefixes = pa.array(
        [compute_prefix(key_sets[row]) for row in local_rows], pa.list_(pa.int64())
    )
    return pa.table({"doc_id": ids[local_rows], "leading": prefixes})


def _filter_tile_candidates(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the rows in any candidate pair. Longer count vectors are summed down to the shorter one's length."""
    points = [np.frombuffer(point, COARSE_COUNT) for point in tile["point"].to_pylist()]
    lengths, sizes = np.array([(len(point), int(point.sum())) for point in points]).T
    labels = tile["label"].to_numpy()
    is_candidate = np.zeros(len(tile), bool)

    def mark_candidates(rows: np.ndarray, n_groups: int) -> None:
        def needs_comparison(point: int, others: np.ndarray) -> np.ndarray:
            query_row, others = rows[point], rows[others]
            return (labels[others] != labels[query_row]) & ~(
                is_candidate[others] & is_candidate[query_row]
            )

        tree = CountTree(
            [points[row].reshape(-1, n_groups).sum(axis=0) for row in rows], threshold
        )
        for point, others in tree.candidates(needs_comparison):
            is_candidate[rows[point]] = is_candidate[rows[others]] = True

    for n_groups in set(lengths.tolist()):
        max_match_size = int(sizes[lengths == n_groups].max()) // threshold
        rows = np.flatnonzero((lengths >= n_groups) & (sizes <= max_match_size))
        if len(rows) > 1:
            mark_candidates(rows, n_groups)
    return tile.drop_columns("point").filter(is_candidate)


def _search_tile(
    tile: pa.Table, width: int, threshold: Fraction, spanning: bool
) -> pa.Table:
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    texts = tile["text"].combine_chunks()
    labels = tile["label"].to_numpy().copy()
    get_shingles = cache(lambda row: shingle_set(texts[row].as_py(), width))

    def is_similar(left: int, right: int) -> bool:
        overlap = len(get_shingles(left) & get_shingles(right))
        union = len(get_shingles(left)) + len(get_shingles(right)) - overlap
        return overlap * threshold.denominator >= union * threshold.numerator

    key_sets = shingle_keys(texts, width)
    n_groups = min(
        max(2 * sum(map(len, key_sets)) // len(key_sets), MIN_GROUPS), MAX_FINE_GROUPS
    )
    tree = CountTree([count_vector(keys, n_groups) for keys in key_sets], threshold)
    candidates = tree.candidates(lambda point, others: labels[others] != labels[point])
    if not spanning:
        pairs = [
            (point, other)
            for point, others in candidates
            for other in others
            if is_similar(point, other)
        ]
        return pa.table(
            list(ids[np.array(pairs, int).reshape(-1, 2).T]),
            names=["doc_id", "other_id"],
        )
    for point, others in candidates:
        while len(others):
            if is_similar(point, others[0]):
                low, high = sorted((labels[point], labels[others[0]]))
                labels[labels == high] = low
            others = others[1:][labels[others[1:]] != labels[point]]
    return pa.table({"doc_id": ids, "other_id": labels}).filter(
        labels != tile["label"].to_numpy()
    )


def _compute_sketches(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each shingle set's size, digest, coarse count vector (``point``) and prefix (``leading``)."""
    common_slots = texts.sparkSession.sparkContext.broadcast(
        _find_common_slots(texts, width)
    )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, counts = common_slots.value
        log_counts = np.zeros(HASH_SLOTS, np.uint8)
        log_counts[slots] = np.log2(counts)
        for batch in slice_batches(batches, SLICE_BYTES):
            key_sets = shingle_keys(batch["text"], width)
            prefixes = [
                _prefix_shingles(keys, log_counts, threshold) for keys in key_sets
            ]
            offsets = lengths_to_offsets([len(keys) for keys in prefixes]).astype(
                np.int32
            )
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_shingles", pa.array([len(keys) for keys in key_sets], pa.int64())
                )
                .append_column(
                    "digest",
                    pa.array(
                        [hashlib.sha256(keys).digest() for keys in key_sets],
                        pa.binary(),
                    ),
                )
                .append_column(
                    "point", pa.array(map(_coarse_count_vector, key_sets), pa.binary())
                )
                .append_column(
                    "leading",
                    pa.ListArray.from_arrays(offsets, np.concatenate(prefixes)),
                )
            )

    sized_texts = texts.withColumn(
        "load", octet_length("text").cast("long") + ROW_OVERHEAD_BYTES
    )
    schema = "doc_id long, version long, load long, n_shingles long, digest binary, point binary, leading array<long>"
    return sized_texts.mapInArrow(sketch_partition, schema)


def _coarse_count_vector(keys: np.ndarray) -> bytes:
    n_groups = max(1 << (len(keys) // COARSE_SHINGLES).bit_length(), MIN_GROUPS)
    return count_vector(keys, n_groups).astype(COARSE_COUNT).tobytes()


def _prefix_length(keys: np.ndarray, threshold: Fraction) -> int:
    return len(keys) - math.ceil(threshold * len(keys)) + 1


def _prefix_shingles(
    keys: np.ndarray, log_counts: np.ndarray, threshold: Fraction
) -> np.ndarray:
    prefix_len = _prefix_length(keys, threshold)
    if not log_counts[keys[:prefix_len] % HASH_SLOTS].any():
        return keys[:prefix_len]
    return keys[np.argsort(log_counts[keys % HASH_SLOTS], kind="stable")[:prefix_len]]


def _find_common_slots(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hash slots and counts of boilerplate shingles, which would group unrelated texts if used in prefixes."""

    def count_frequent_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches, FREQUENCY_SAMPLE_BYTES):
            sub_batches = slice_batches([chunk], SLICE_BYTES)
            key_sets = {
                keys.tobytes()
                for batch in sub_batches
                for keys in shingle_keys(batch["text"], width)
            }
            keys, counts = np.unique(
                np.frombuffer(b"".join(key_sets), np.int64), return_counts=True
            )
            is_frequent = counts >= RECURRING_TEXTS
            yield pa.record_batch(
                {"slot": keys[is_frequent] % HASH_SLOTS, "texts": counts[is_frequent]}
            )

    slot_counts = texts.select("text").mapInArrow(
        count_frequent_shingles, "slot long, texts long"
    )
    slot_counts = slot_counts.groupBy("slot").agg(F.sum("texts").alias("texts"))
    top_slots = materialize(
        slot_counts.orderBy(desc("texts"), "slot").limit(COMMON_SLOTS)
    ).toArrow()
    return top_slots["slot"].to_numpy(), top_slots["texts"].to_numpy()
