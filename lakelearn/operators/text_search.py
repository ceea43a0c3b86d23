"""Text similarity search using cosine similarity of TF-IDF vectors.

Queries and corpus come from ``build_tf_idf_vectors``. Results contain ``query_id``, ``neighbor_id``, their exact
``similarity`` (above 0) and a 1-based ``rank``, ordered by similarity to 6 decimals and then by ``neighbor_id``.
"""

import logging
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lakelearn.functions.matrices import TIE_RESOLUTION, TopKAccumulator
from lakelearn.functions.numeric import tie_key
from lakelearn.functions.text import evaluate_once
from lakelearn.operators.ordering import top_k
from lakelearn.operators.sizing import bounded_sample, repartition_small_input
from lakelearn.operators.terms import tf_idf
from lakelearn.operators.text_blocks import TextBlock, pack_texts
from lakelearn.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Initial number of postings scanned per query, and of candidates rescored per result.
FIRST_BUDGET = 200
FIRST_SHORTLIST = 4

# Approximate number of postings per packed row, for corpus blocks and query blocks respectively.
ROW_POSTINGS = 1 << 21
QUERY_ROW_POSTINGS = 1 << 19

# Query sample size and corpus batch size for the exact search that audits result quality.
AUDIT_QUERIES = 128
AUDIT_TEXTS = 256


def build_tf_idf_vectors(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Replace ``key`` and ``text`` with ``id`` and ``terms``, an L2-normalized array of ``(token, weight)``.

    Texts whose weights are all zero cannot match anything and are dropped.
    """
    passthrough_cols = [name for name in rows.columns if name not in (key, text)]
    grouped_weights = (
        tf_idf(rows, text).filter("weight > 0").groupBy(key, *passthrough_cols)
    )
    vectors = grouped_weights.agg(
        sort_array(collect_list(struct("token", "weight"))).alias("terms")
    )
    l2_norm = expr(
        "sqrt(aggregate(terms.weight, 0D, (total, weight) -> total + weight * weight))"
    )
    normalized_terms = evaluate_once(
        l2_norm,
        lambda norm: transform(
            "terms", lambda term: term.withField("weight", term["weight"] / norm)
        ),
    )
    return vectors.select(
        col(key).alias("id"), *passthrough_cols, normalized_terms.alias("terms")
    )


def find_similar_texts(
    queries: DataFrame, corpus: DataFrame, k: int, quality: float = 0.95
) -> DataFrame:
    """Return up to ``k`` matches per query, with a total similarity of about ``quality`` times the exact total.

    An inverted index lists the corpus texts for each token by descending weight. A query scans more
    postings for its highest-weighted tokens, and the top candidates are rescored on their full vectors.
    The search limits are increased until a query sample reaches the target quality relative to an exact
    search. All queries are then searched once with those limits.
    """
    # Ties are broken by smallest id, so only the first k duplicates of a text can appear in the results.
    corpus = top_k(corpus.withColumn("copy", xxhash64("terms")), ["copy"], ["id"], k)
    corpus = materialize(
        corpus.selectExpr("id AS neighbor_id", "terms AS neighbor_terms")
    )
    queries = queries.selectExpr("id AS query_id", "terms")
    audit_queries = materialize(bounded_sample(queries, "query_id", AUDIT_QUERIES))
    exact_total = _sum_exact_top_k_similarities(audit_queries.toArrow(), corpus, k)

    index, num_shards = pack_texts(corpus, ROW_POSTINGS)
    audit_blocks, _ = pack_texts(audit_queries, QUERY_ROW_POSTINGS)
    budget = FIRST_BUDGET
    num_candidates = FIRST_SHORTLIST * k
    while True:
        matches = _search_index(
            audit_blocks, index, num_shards, k, budget, num_candidates
        )
        approx_total = matches.agg(F.sum("similarity")).first()[0] or 0
        logger.info(
            "%d postings per query found %.1f of %.1f in the audit",
            budget,
            approx_total,
            exact_total,
        )
        # Allow for rounding error, since the audit uses single precision.
        if approx_total >= (quality - 1e-5) * exact_total:
            return _search_index(
                pack_texts(queries, QUERY_ROW_POSTINGS)[0],
                index,
                num_shards,
                k,
                budget,
                num_candidates,
            )
        budget = 4 * budget
        num_candidates = 2 * num_candidates


def _search_index(
    queries: DataFrame,
    index: DataFrame,
    num_shards: int,
    k: int,
    budget: int,
    num_candidates: int,
) -> DataFrame:
    """Search every index shard for each query block, splitting ``budget`` and ``num_candidates`` across shards.

    A query's squared weights sum to 1, so they are used to allocate its postings budget across its tokens.
    Tasks read both blocks directly from storage, and only each task's top matches are shuffled.
    """
    num_candidates = max(k, math.ceil(num_candidates / num_shards))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_pairs = (pair for batch in batches for pair in zip(*batch.columns))
        for _, query_group in groupby(block_pairs, lambda pair: pair[0].as_py()):
            top_matches = None
            for _, query_block, index_block in query_group:
                if top_matches is None:
                    texts = TextBlock.unpack(query_block)
                    depths = np.ceil(
                        (k + np.floor(budget * texts.weights * texts.weights))
                        / num_shards
                    ).astype(np.int64)
                    top_matches = TopKAccumulator(len(texts.ids), k, TIE_RESOLUTION)
                for rows, ids, similarities in texts.matches_in(
                    TextBlock.unpack(index_block), depths, num_candidates
                ):
                    top_matches.offer(rows, ids, -np.minimum(similarities, 1))
            rows, ids, negated = top_matches.found()
            yield pa.record_batch(
                {
                    "query_id": np.int64(texts.ids[rows]),
                    "neighbor_id": ids,
                    "similarity": -negated,
                }
            )

    block_pairs = queries.hint("shuffle_replicate_nl").crossJoin(
        index.selectExpr("block AS offered")
    )
    scored = block_pairs.mapInArrow(
        search_partition, "query_id bigint, neighbor_id bigint, similarity double"
    )
    scored = scored.withColumn("rounded", tie_key(col("similarity")))
    return top_k(scored, ["query_id"], [desc("rounded"), "neighbor_id"], k).drop(
        "rounded"
    )


def _sum_exact_top_k_similarities(
    queries: pa.Table, corpus: DataFrame, k: int
) -> float:
    """Sum the exact top-``k`` similarities for a small set of queries in a single corpus scan."""
    if not len(queries):
        return 0.0
    terms = queries["terms"].combine_chunks()
    encoded = terms.flatten().field("token").dictionary_encode()
    vocabulary = encoded.dictionary
    weights = np.zeros((len(vocabulary), len(queries)), dtype=np.float32)
    weights[np.asarray(encoded.indices), np.asarray(pc.list_parent_indices(terms))] = (
        terms.flatten().field("weight")
    )

    def compute_similarities(texts: pa.ListArray) -> np.ndarray:
        token_ids = np.asarray(
            pc.index_in(texts.flatten().field("token"), vocabulary).fill_null(-1)
        )
        in_vocabulary = token_ids >= 0
        text_indices = np.asarray(pc.list_parent_indices(texts))[in_vocabulary]
        text_weights = np.asarray(texts.flatten().field("weight"), dtype=np.float32)[
            in_vocabulary
        ]
        products = weights[token_ids[in_vocabulary]] * text_weights[:, None]
        return np.add.reduceat(
            products, np.flatnonzero(np.diff(text_indices, prepend=-1))
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = np.zeros((k, weights.shape[1]))
        for batch in batches:
            for start in range(0, len(batch), AUDIT_TEXTS):
                scores = compute_similarities(batch[0].slice(start, AUDIT_TEXTS))
                top_scores = np.partition(np.vstack([top_scores, scores]), -k, axis=0)[
                    -k:
                ]
        yield pa.record_batch(
            {
                "query": np.tile(np.arange(top_scores.shape[1]), k),
                "similarity": top_scores.ravel(),
            }
        )

    texts = repartition_small_input(corpus, "neighbor_id").select("neighbor_terms")
    partition_scores = texts.mapInArrow(
        search_partition, "query bigint, similarity double"
    )
    return (
        top_k(partition_scores, ["query"], [desc("similarity")], k)
        .agg(F.sum("similarity"))
        .first()[0]
        or 0.0
    )
