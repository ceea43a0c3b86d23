"""Tests for block-based exact deduplication, checked against grouping by the full text."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from lakelearn.llm import exact_dedup
from lakelearn.llm.exact_dedup import find_copies
from tests.llm.corpus import frame, make_edge_case_documents
from tests.support import assert_same_rows


def expected_duplicates(documents, normalise=bytes.lower):
    distinct_documents = {
        (doc_id, (text or "").encode())
        for doc_id, text in documents
        if doc_id is not None
    }
    for doc_id, text in distinct_documents:
        matching_ids = [
            other_id
            for other_id, other_text in distinct_documents
            if normalise(other_text) == normalise(text)
        ]
        yield doc_id, max(matching_ids), len(matching_ids), doc_id == max(matching_ids)


def test_handles_edge_cases_and_different_texts_with_same_id(spark):
    documents = [*make_edge_case_documents(), (5, "ka"), (5, "lo")]
    result_df = find_copies(frame(spark, documents), block_bytes=40_000)
    assert_same_rows(
        result_df.drop("version").collect(), expected_duplicates(documents)
    )


@pytest.mark.parametrize("one_bucket", [False, True])
def test_distinguishes_texts_despite_hot_buckets_and_hash_collisions(
    spark, monkeypatch, one_bucket
):
    monkeypatch.setattr(exact_dedup, "HOT_SAMPLE", 1.0)
    if one_bucket:
        monkeypatch.setattr(
            F, "hash", lambda *columns: (xxhash64(*columns) % 1 - 1).cast("int")
        )
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaaaAé", k=rng.randrange(12))) for _ in range(200)
    ] + ["aaaaaaaaé"] * 100
    result_df = find_copies(
        frame(spark, enumerate(texts)), ignore_case=False, block_bytes=3
    )
    assert_same_rows(
        result_df.drop("version").collect(),
        expected_duplicates(enumerate(texts), normalise=bytes),
    )
