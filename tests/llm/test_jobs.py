"""Tests for the corpus jobs, checked against reference SQL where the result can be expressed in SQL."""

import hashlib
import random
import zlib

import pytest

from lakelearn.llm import jobs
from lakelearn.llm.tables import DOCUMENTS, LABELS, PAGES
from lakelearn.sources.tables import EMBEDDINGS
from tests.llm.corpus import index_texts_by_id, make_edge_case_documents, generate_text
from tests.support import assert_matches_sql, assert_same_rows, read_rows, write_table

JOBS_WITH_SQL = [
    jobs.near_duplicates,
    jobs.exact_duplicates,
    jobs.embedding_duplicates,
    jobs.warc_round_trip,
]
JOBS_WITHOUT_SQL = [
    jobs.source_mixture,
    jobs.packed_sequences,
    jobs.license_scan,
    jobs.personal_data,
    jobs.balanced_shards,
    jobs.quality_scores,
]


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, awkward_dir, tmp_path_factory) -> str:
    """Write the sample tables with edge-case rows appended and return their directory."""
    folder = tmp_path_factory.mktemp("corpus")
    edge_cases = index_texts_by_id(make_edge_case_documents()).items()
    write_table(folder, DOCUMENTS, [*read_rows(sample_dir, DOCUMENTS), *edge_cases])
    duplicate_texts = [generate_text(random.Random(0), 300), "é" * 500, "a" * 999] * 3
    pages = [
        (i, None, text) for i, text in [*edge_cases, *enumerate(duplicate_texts, 10**6)]
    ]
    write_table(folder, PAGES, [*read_rows(sample_dir, PAGES), *pages])
    vectors = [
        {**row, "vec_id": row["vec_id"] - 1000}
        for row in read_rows(awkward_dir, EMBEDDINGS)
    ]
    return write_table(
        folder, EMBEDDINGS, [*read_rows(sample_dir, EMBEDDINGS), *vectors]
    )


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    assert_matches_sql(job(spark, corpus_dir), job, corpus_dir)


@pytest.fixture
def repeats_dir(tmp_path) -> str:
    """Write a documents table with a duplicate row, two texts sharing an id, and a null id."""
    return write_table(
        tmp_path, DOCUMENTS, [(1, "ka"), (1, "ka"), (2, "KA"), (2, "lo"), (None, "mi")]
    )


def test_different_texts_with_same_id_get_separate_digests(spark, repeats_dir):
    ka_digest, lo_digest = (hashlib.sha256(text).hexdigest() for text in (b"ka", b"lo"))
    expected = [
        (1, 2, 2, False, ka_digest),
        (2, 2, 2, True, ka_digest),
        (2, 2, 1, True, lo_digest),
    ]
    assert_same_rows(jobs.exact_duplicates(spark, repeats_dir).collect(), expected)


def test_duplicate_ids_get_one_shard_slot_per_row(spark, repeats_dir):
    assignments = jobs.balanced_shards(spark, repeats_dir).collect()
    expected = [
        (doc_id, zlib.crc32(text))
        for doc_id, text in [(1, b"ka"), (1, b"ka"), (2, b"KA"), (2, b"lo")]
    ]
    assert_same_rows([(row.doc_id, row.text_crc32) for row in assignments], expected)
    assert len({(row.shard, row.slot) for row in assignments}) == len(expected)


def test_personal_data_is_reported_once_per_id(spark, repeats_dir):
    assert sorted(
        row.doc_id for row in jobs.personal_data(spark, repeats_dir).collect()
    ) == [1, 2]


@pytest.mark.parametrize("job", JOBS_WITH_SQL + JOBS_WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    for table in (DOCUMENTS, LABELS, PAGES, EMBEDDINGS):
        write_table(tmp_path, table, [])
    assert job(spark, str(tmp_path)).collect() == []
