"""Tests for the byte CNN's gradients, long-text coverage and held-out accuracy. Low-quality texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lakelearn.llm.byte_cnn import FILTER_BYTES, NUM_FILTERS, NUM_SYMBOLS, ByteCNN
from lakelearn.llm.jobs import quality_scores
from lakelearn.llm.quality import fit_quality_model, score_quality
from lakelearn.llm.tables import DOCUMENTS, LABELS
from tests.llm.corpus import frame, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, read_rows, roc_auc, write_table


def test_gradients_match_finite_differences():
    np_rng = np.random.default_rng(0)
    rng = random.Random(0)
    shapes = (FILTER_BYTES, NUM_SYMBOLS, NUM_FILTERS), (2, NUM_FILTERS), (1,)
    network = ByteCNN(*(np_rng.normal(0, 0.3, shape) for shape in shapes))
    texts = pa.array(["", "ka" * 99, generate_text(rng, 9), generate_text(rng, 70)])
    labels = np.array([0, 0, 1, 1])

    def loss(model: ByteCNN) -> float:
        features = model.summaries(texts)
        logits = ((features - features.mean(axis=0)) * model.weights).sum(
            axis=(1, 2)
        ) + model.bias
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, param, gradient in zip(
        network._fields, network, network.gradients(texts, labels)
    ):
        step = np_rng.normal(0, 1e-7, param.shape)
        loss_delta = loss(network._replace(**{name: param + step})) - loss(
            network._replace(**{name: param - step})
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_detects_corruption_anywhere_in_long_text():
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, rng.randrange(400))} {'' if i % 2 else '#$#$'} {generate_text(rng, 20)}"
        for i in range(200)
    ]
    network = ByteCNN.fit(pa.array(texts), np.arange(200) % 2, steps=100, seed=0)
    clean = generate_text(rng, 20_000)
    corrupted = [
        clean[:offset] + " #$#$ " + clean[offset:]
        for offset in (0, 61, 50_000, len(clean))
    ]
    scores = network.probabilities(pa.array([clean, *corrupted]))
    assert scores[0] > 0.7 and scores[1:].max() < 0.3


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, LABELS)}
    scores = quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    test_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in test_rows]) >= 0.95
    assert (
        roc_auc(
            [row.score for row in test_rows], [labels[row.doc_id] for row in test_rows]
        )
        >= 0.97
    )

    write_table(
        tmp_path,
        DOCUMENTS,
        [
            (row["doc_id"], row["text"])
            for row in read_rows(sample_dir, DOCUMENTS)[::-1]
        ],
    )
    write_table(
        tmp_path,
        LABELS,
        (labels | {row.doc_id: 1 - labels[row.doc_id] for row in test_rows}).items(),
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)).collect(), scores)


@pytest.mark.parametrize(
    "labels",
    [[], [(-11, 0), (-8, 1), (-7, 1), (-7, 0), (-6, None), (-5, 2), (None, 1)]],
)
def test_scores_every_edge_case_row_with_non_null_id(spark, labels):
    docs = frame(spark, make_edge_case_documents())
    model = fit_quality_model(
        docs, frame(spark, labels, "doc_id long, quality int"), steps=5
    )
    scores = score_quality(docs, model).collect()
    assert sorted(row.doc_id for row in scores) == sorted(
        i for i, _ in make_edge_case_documents() if i is not None
    )
    assert dict(scores)[-11] == dict(scores)[-10] and all(
        0 <= row.score <= 1 for row in scores
    )
    assert labels or {row.score for row in scores} == {0.5}
