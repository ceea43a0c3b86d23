"""Word embeddings from the dominant subspace of a positive pointwise mutual information (PPMI) matrix.

Skip-gram models implicitly factorize this matrix (Levy and Goldberg, 2014). Both the matrix and the
vectors stay distributed as DataFrames. In each subspace iteration, entries between the most frequent words
are multiplied map-side, and the rest with a join and an aggregation. MLlib's Word2Vec would hold the whole
vocabulary in every task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, greatest, lit

from lakelearn.functions.matrices import to_column, to_matrix
from lakelearn.functions.text import tokens
from lakelearn.operators.array_sums import sum_arrays
from lakelearn.operators.batches import VectorBatches, map_vectors
from lakelearn.operators.joins import lookup, lookup_vocabulary
from lakelearn.operators.ordering import with_row_index
from lakelearn.operators.sizing import repartition_small_input
from lakelearn.operators.word_pairs import count_pairs
from lakelearn.sources.workspace import materialize

# Weight on the matrix diagonal, so that words without co-occurrences still get a vector.
SELF_WEIGHT = 1.0

# Maximum number of word vectors sent to every task, and approximate number of matrix entries multiplied per chunk.
HEAD_WORDS = 1 << 17
ENTRIES_PER_CHUNK = 1 << 18


def fit_word_vectors(
    rows: DataFrame,
    text: str,
    width: int,
    min_occurrences: int,
    window: int = 5,
    steps: int = 4,
) -> DataFrame:
    """Learn an ``embedding`` per ``token`` with at least ``min_occurrences``, from co-occurrences within ``window``."""
    texts = materialize(rows.select(tokens(text).alias("tokens")))
    vocab = (
        texts.select(explode("tokens").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("occurrences"))
    )
    vocab = materialize(vocab.filter(col("occurrences") >= min_occurrences))
    vocab = materialize(
        with_row_index(vocab, [], [desc("occurrences"), "token"], "word")
    )
    ppmi = _compute_association_weights(
        materialize(count_pairs(texts, vocab, window, HEAD_WORDS))
    )
    in_head = greatest("word", "context") < HEAD_WORDS
    tail = ppmi.filter(~in_head).selectExpr(
        "stack(2, word, context, context, word) AS (word, context)", "weight"
    )
    tail = materialize(tail.union(vocab.select("word", "word", lit(SELF_WEIGHT))))

    random_init_expr = (
        f"transform(sequence(1, {width}), place -> xxhash64(token, place) / 9e18)"
    )
    vectors = vocab.withColumn("embedding", expr(random_init_expr))
    for step in range(steps):
        basis = materialize(_orthonormalize(vectors) if step else vectors)
        basis = basis.selectExpr(
            "word AS context", "occurrences", "embedding AS vector"
        )
        terms = lookup_vocabulary(
            repartition_small_input(tail, "context"), basis, ["context"], "occurrences"
        )
        terms = terms.select("word", "weight", "vector").union(
            _multiply_head_entries(ppmi.filter(in_head), basis)
        )
        sums = sum_arrays(
            terms, ["word"], width, {"embedding": "weight * get(vector, {i})"}, {}
        )
        vectors = materialize(sums.join(vocab, "word"))
    return vectors.select("token", "occurrences", "embedding")


def _compute_association_weights(pairs: DataFrame) -> DataFrame:
    """Compute the PPMI ``weight`` of each ``word`` and following ``context``. The weight applies symmetrically."""
    word_counts = pairs.selectExpr(
        "explode(array(word, context)) AS word", "count"
    ).filter("word IS NOT NULL")
    marginals = materialize(
        word_counts.groupBy("word").agg(F.sum("count").alias("margin"))
    )
    total = marginals.agg(F.sum("margin")).first()[0] or 0
    joined = lookup(
        lookup(pairs, marginals, ["word"]),
        marginals.toDF("context", "context_margin"),
        ["context"],
    )
    weights = joined.selectExpr(
        "word", "context", f"ln(count / margin * {total}L / context_margin) AS weight"
    )
    return materialize(weights.filter("weight > 0"))


def _multiply_head_entries(entries: DataFrame, basis: DataFrame) -> DataFrame:
    """Multiply frequent-word entries by ``basis``, emitting a partial ``vector`` per task and word at ``weight`` 1."""
    head = basis.filter(col("context") < HEAD_WORDS).toArrow().sort_by("context")
    basis_columns = (
        to_matrix(head["vector"]).T.copy() if len(head) else np.empty((0, 0))
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(basis_columns)
        for chunk in _coalesce_batches(batches):
            words, contexts, weights = map(np.asarray, chunk.columns)
            for total, column in zip(sums, basis_columns):
                np.add.at(total, words, weights * column[contexts])
                np.add.at(total, contexts, weights * column[words])
        nonzero_ids = np.flatnonzero(sums.any(axis=0))
        if len(nonzero_ids):
            yield pa.record_batch(
                {"word": nonzero_ids, "vector": to_column(sums.T[nonzero_ids])}
            )

    products = entries.mapInArrow(
        multiply_partition, "word bigint, vector array<double>"
    )
    return products.selectExpr("word", "1D AS weight", "vector")


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= ENTRIES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _orthonormalize(vectors: DataFrame) -> DataFrame:
    """Orthonormalize the columns of the embedding matrix as far as its rank allows, preserving their span."""
    totals = VectorBatches.of(vectors, "embedding").sum(
        lambda matrix: [matrix.T @ matrix]
    )
    if totals is None:
        return vectors
    eigenvalues, eigenvectors = np.linalg.eigh(totals[0])
    whitening = (
        eigenvectors
        / np.sqrt(np.maximum(eigenvalues, 1e-12 * eigenvalues.max()))
        @ eigenvectors.T
    )
    return map_vectors(
        vectors,
        "embedding",
        lambda matrix: [matrix @ whitening],
        "embedding array<double>",
    )
