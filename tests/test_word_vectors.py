"""Test word vectors against a dense-matrix implementation of the same iteration."""

import numpy as np
import pandas as pd

from lakelearn.operators import word_vectors
from lakelearn.sources.workspace import materialize
from tests.traffic import measure_shuffle_bytes

WORDS = np.array(
    [a + b + c for a in "abcdefghij" for b in "abcdefghij" for c in "abcdefghij"]
)


def make_texts_df(spark, token_ids):
    df = spark.createDataFrame(
        pd.DataFrame({"text": [" ".join(WORDS[row]) for row in token_ids]})
    )
    return materialize(df.coalesce(1))


def test_common_and_rare_word_embeddings_match_dense_matrix_product(spark, monkeypatch):
    monkeypatch.setattr(word_vectors, "HEAD_WORDS", 12, raising=False)
    rng = np.random.default_rng(0)
    token_ids = [rng.zipf(1.3, size) % 1000 for size in rng.integers(0, 30, 200)]
    init_expr = (
        "transform(sequence(1, 4), place -> xxhash64(token, place) / 9e18) AS start"
    )
    result = word_vectors.fit_word_vectors(
        make_texts_df(spark, token_ids), "text", 4, 5, steps=1
    ).selectExpr("*", init_expr)
    result = result.toPandas().sort_values("token")

    pair_counts = np.zeros((1000, 1000))
    occurrences = np.bincount(np.concatenate(token_ids), minlength=1000)
    for row in token_ids:
        for offset in range(1, 6):
            np.add.at(pair_counts, (row[:-offset], row[offset:]), 1)
    np.fill_diagonal(pair_counts, 0)
    in_vocab = occurrences >= 5
    marginals = (pair_counts + pair_counts.T).sum(axis=1)[in_vocab]
    weights = np.log(
        np.maximum(
            pair_counts[in_vocab][:, in_vocab]
            * marginals.sum()
            / np.outer(marginals, marginals),
            1,
        )
    )
    assert list(result.token) == list(WORDS[in_vocab]) and list(
        result.occurrences
    ) == list(occurrences[in_vocab])
    expected = (weights + weights.T + np.eye(len(weights))) @ np.stack(result.start)
    np.testing.assert_allclose(np.stack(result.embedding), expected, atol=1e-10)


def test_common_word_pairs_are_not_shuffled_as_rows(spark):
    token_ids = np.random.default_rng(0).integers(0, 1000, (1000, 50))
    texts = make_texts_df(spark, token_ids)
    vocab_size, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: word_vectors.fit_word_vectors(texts, "text", 4, 5, steps=1).count(),
    )
    assert vocab_size == 1000 and 0 < shuffle_bytes < 8 * 5 * token_ids.size
