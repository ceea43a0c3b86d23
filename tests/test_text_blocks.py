"""Tests for text search over a corpus split into multiple blocks."""

import numpy as np
import pandas as pd

from lakelearn.operators import text_search
from lakelearn.sources.workspace import materialize
from tests.traffic import measure_shuffle_bytes


def test_full_postings_scan_is_exact_and_does_not_shuffle_candidates(
    spark, monkeypatch
):
    limits = {
        "FIRST_BUDGET": 10**8,
        "FIRST_SHORTLIST": 50,
        "ROW_POSTINGS": 8000,
        "QUERY_ROW_POSTINGS": 8000,
    }
    for name, value in limits.items():
        monkeypatch.setattr(text_search, name, value, raising=False)
    words = np.array(
        [first + second for first in "abcdefghij" for second in "abcdefghij"]
    )
    counts = np.random.default_rng(0).multinomial(20, np.full(100, 0.01), size=3000)
    documents = pd.DataFrame(
        {"key": range(3000), "text": [" ".join(words.repeat(row)) for row in counts]}
    )
    vectors = materialize(
        text_search.build_tf_idf_vectors(
            spark.createDataFrame(documents), "key", "text"
        )
    )
    queries = vectors.where("id >= 2000")
    corpus = vectors.where("id < 2000")
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: text_search.find_similar_texts(queries, corpus, 3).toPandas()
    )

    weights = counts * np.log(3001 / (np.count_nonzero(counts, axis=0) + 1))
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    cosines = weights @ weights[:2000].T
    result = result.sort_values(["query_id", "rank"])
    np.testing.assert_allclose(
        result.similarity, cosines[result.query_id, result.neighbor_id], atol=1e-12
    )
    np.testing.assert_allclose(
        result.similarity, -np.sort(-cosines[2000:])[:, :3].ravel(), atol=1e-6
    )
    assert 0 < shuffle_bytes < 100 * np.count_nonzero(counts)
