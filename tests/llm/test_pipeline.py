"""Tests for each corpus pipeline stage on known cases. All texts are synthetic."""

import random

import pytest

import corpus_pipeline
from lakelearn.llm.tables import DOCUMENTS, LABELS
from tests.llm.corpus import (
    apply_random_edits,
    frame,
    make_edge_case_documents,
    generate_text,
)
from tests.support import write_table

EDGE_CASE_IDS = [*range(-11, 0), -7]


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, tmp_path):
    rng = random.Random(0)
    texts = {i: generate_text(rng, 120) for i in range(100)} | {
        i: generate_text(rng, 60).replace(" ", "### ") for i in range(100, 140)
    }
    texts |= {200 + i: texts[i].replace("k", "K") for i in range(10)}
    texts |= {300 + i: apply_random_edits(rng, texts[i], 1) for i in range(10, 20)}
    write_table(tmp_path, LABELS, [(i, int(i < 100)) for i in range(0, 140, 2)])
    write_table(
        tmp_path,
        DOCUMENTS,
        [
            (i, text, "en", "src1" if i % 10 == 9 else "src0")
            for i, text in texts.items()
        ],
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path)).toPandas()

    clean_ids = {*range(10, 100), *range(200, 210)}
    packed_ids = set(chunks.doc_id)
    assert {i for i in clean_ids if i % 10 == 9} < packed_ids < clean_ids and len(
        packed_ids
    ) == 80
    assert (
        chunks.groupby("doc_id")
        .length.sum()
        .equals(chunks.groupby("doc_id").doc_tokens.max())
    )


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.filter_quality, EDGE_CASE_IDS),
        (corpus_pipeline.drop_copies, set(EDGE_CASE_IDS) - {-11, -8}),
        (corpus_pipeline.drop_near_copies, set(EDGE_CASE_IDS) - {-7, -1}),
        (corpus_pipeline.mix_sources, [i for i in EDGE_CASE_IDS if i > -9]),
    ],
)
def test_stages_leave_retained_edge_case_rows_unchanged(
    spark, tmp_path, monkeypatch, stage, kept
):
    monkeypatch.setattr(corpus_pipeline, "MIXED_SHARE", 1.0)
    docs = frame(spark, make_edge_case_documents(), DOCUMENTS.schema)
    result = stage(spark, docs, write_table(tmp_path, LABELS, []))
    rows = result.collect()
    assert result.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert sorted(row.doc_id for row in rows) == sorted(kept)


def test_edge_case_rows_are_packed(spark, tmp_path):
    chunks = corpus_pipeline.pack_sequences(
        spark, frame(spark, make_edge_case_documents(), DOCUMENTS.schema), str(tmp_path)
    )
    assert sorted(row.doc_id for row in chunks.where("start = 0").collect()) == sorted(
        EDGE_CASE_IDS
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, LABELS, [])
    assert (
        corpus_pipeline.run(spark, write_table(tmp_path, DOCUMENTS, [])).collect() == []
    )
