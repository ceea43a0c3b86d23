"""Documents packed into bounded-size inverted index blocks, searchable in a task without one row per posting."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, size, xxhash64

from lakelearn.functions.matrices import positions_within_runs
from lakelearn.sources.workspace import materialize

# Approximate number of postings scanned per chunk, sized to fit in the CPU cache.
POSTINGS_PER_CHUNK = 1 << 15

# Every query runs against every block, so blocks with fewer documents are not worth the overhead.
MIN_BLOCK_TEXTS = 128


def pack_texts(docs: DataFrame, terms_per_block: int) -> tuple[DataFrame, int]:
    """Pack (id, terms) rows into one serialized ``block`` per ``part``, each of about ``terms_per_block`` terms.

    Returns the materialized blocks and the number of parts.
    """
    docs = docs.toDF("id", "terms")
    num_docs, num_terms = docs.agg(count("*"), F.sum(size("terms.weight"))).first()
    num_parts = (
        math.ceil(min(num_terms / terms_per_block, num_docs / MIN_BLOCK_TEXTS))
        if num_docs
        else 1
    )

    def serialize_block(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": table["part"][:1],
                "block": [pickle.dumps(tuple(TextBlock.of(table)))],
            }
        )

    grouped_docs = docs.withColumn(
        "part", pmod(xxhash64("id"), lit(num_parts))
    ).groupBy("part")
    return (
        materialize(
            grouped_docs.applyInArrow(serialize_block, "part bigint, block binary")
        ),
        num_parts,
    )


class TextBlock(NamedTuple):
    """Documents sorted by ``ids``, with terms in compressed sparse row (CSR) layout and offsets in ``starts``.

    ``postings`` holds the indices of all terms, sorted by token and then by descending weight.
    """

    ids: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array
    tokens: np.ndarray
    weights: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> TextBlock:
        table = table.sort_by("id")
        terms = table["terms"].combine_chunks()
        encoded = terms.flatten().field("token").dictionary_encode()
        weights = np.asarray(terms.flatten().field("weight"))
        token_ids = np.asarray(encoded.indices)
        postings = np.lexsort((-weights, token_ids)).astype(np.int32)
        return cls(
            np.asarray(table["id"]),
            np.asarray(terms.offsets),
            encoded.dictionary,
            token_ids,
            weights,
            postings,
        )

    @classmethod
    def unpack(cls, block: pa.BinaryScalar) -> TextBlock:
        return cls(*pickle.loads(block.as_buffer()))

    def owners(self) -> np.ndarray:
        """Return the document index of each term."""
        return np.repeat(np.arange(len(self.ids)), np.diff(self.starts))

    def matches_in(
        self, corpus: TextBlock, depths: np.ndarray, max_candidates: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Query ``corpus`` with this block's documents, yielding query indices, corpus ids and cosine similarities.

        Each query term scans its token's posting list up to its limit in ``depths``. The top
        ``max_candidates`` documents per query by partial similarity are then rescored exactly.
        """
        oov_id = len(corpus.vocabulary)
        token_ids = np.asarray(
            pc.index_in(self.vocabulary, corpus.vocabulary).fill_null(oov_id)
        )[self.tokens]
        doc_freqs = np.bincount(corpus.tokens, minlength=oov_id + 1)
        posting_offsets = (np.cumsum(doc_freqs) - doc_freqs)[token_ids]
        depths = np.minimum(depths, doc_freqs[token_ids])
        posting_docs = corpus.owners()[corpus.postings]
        posting_weights = corpus.weights[corpus.postings]
        term_to_query = self.owners()
        doc_lengths = np.diff(corpus.starts)
        num_docs = len(corpus.ids)
        for query_slice in _iter_chunk_slices(
            np.add.reduceat(depths, self.starts[:-1])
        ):
            term_slice = slice(
                self.starts[query_slice.start], self.starts[query_slice.stop]
            )
            posting_idx = _concat_ranges(
                posting_offsets[term_slice], depths[term_slice]
            )
            pair_keys = (term_to_query[term_slice] * num_docs).repeat(
                depths[term_slice]
            ) + posting_docs[posting_idx]
            pair_keys, pair_idx = np.unique(pair_keys, return_inverse=True)
            partial_scores = np.bincount(
                pair_idx,
                self.weights[term_slice].repeat(depths[term_slice])
                * posting_weights[posting_idx],
            )
            query_idx = pair_keys // num_docs
            # Cosine similarity is at most 1, so a single key sorts by query and then by descending score.
            order = np.argsort(
                2 * (query_idx - query_slice.start) - partial_scores, kind="stable"
            )
            query_idx, doc_idx = np.divmod(
                pair_keys[order[positions_within_runs(query_idx) < max_candidates]],
                num_docs,
            )

            query_keys = (
                term_to_query[term_slice] * (oov_id + 1) + token_ids[term_slice]
            )
            query_keys, query_weights = (
                np.sort(query_keys),
                self.weights[term_slice][np.argsort(query_keys)],
            )
            for pair_slice in _iter_chunk_slices(doc_lengths[doc_idx]):
                counts = doc_lengths[doc_idx[pair_slice]]
                doc_term_idx = _concat_ranges(
                    corpus.starts[doc_idx[pair_slice]], counts
                )
                lookup_keys = (query_idx[pair_slice] * (oov_id + 1)).repeat(
                    counts
                ) + corpus.tokens[doc_term_idx]
                match_idx = np.searchsorted(query_keys[:-1], lookup_keys)
                products = (
                    (query_keys[match_idx] == lookup_keys)
                    * query_weights[match_idx]
                    * corpus.weights[doc_term_idx]
                )
                yield query_idx[pair_slice], corpus.ids[
                    doc_idx[pair_slice]
                ], np.add.reduceat(products, np.cumsum(counts) - counts)


def _iter_chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Return consecutive slices whose ``sizes`` sum to about ``POSTINGS_PER_CHUNK``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // POSTINGS_PER_CHUNK, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
