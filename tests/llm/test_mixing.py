"""Tests for token budget allocation (against hand-computed values) and prefix sampling. All texts are synthetic."""

from collections import Counter

import pytest

from lakelearn.llm.jobs import source_mixture
from lakelearn.llm.mixing import allocate_leaf_budgets, mix
from lakelearn.llm.tables import DOCUMENTS
from tests.llm.corpus import frame, make_edge_case_documents
from tests.support import read_rows

SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    "budget, expected",
    [
        (40, {"a/x": 10, "a/y": 10, "b/x": 15, "b/y": 5}),
        # a/x is exhausted, so its sibling covers the shortfall and branch b still gets only half the budget.
        (160, {"a/x": 10, "a/y": 70, "b/x": 60, "b/y": 20}),
        # All of branch a is exhausted. The leftover token goes to the leaf with the largest remainder.
        (511, {"a/x": 10, "a/y": 100, "b/x": 301, "b/y": 100}),
        (9999, {"a/x": 10, "a/y": 100, "b/x": 1000, "b/y": 1000}),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, budget, expected):
    available_tokens = {"a/x": 5, "a/y": 50, "b/x": 500, "b/y": 500, "c/x": 500}
    rows = [
        (path.split("/"), num_tokens) for path, num_tokens in available_tokens.items()
    ]
    leaves_df = spark.createDataFrame(rows, "path array<string>, supply long")
    budgets_df = allocate_leaf_budgets(
        leaves_df, {"domain": {"c": 0}, "source": {"b/x": 3}}, budget, max_epochs=2
    )
    assert {
        "/".join(path): num_tokens for path, num_tokens in budgets_df.collect()
    } == expected


def test_each_leaf_samples_contiguous_prefix_in_epoch_order(spark, sample_dir):
    sampled_pdf = source_mixture(spark, sample_dir).toPandas().sort_values("offset")
    documents = read_rows(sample_dir, DOCUMENTS)
    assert sampled_pdf.taken.sum() == sum(
        len(row["text"].encode().split()) for row in documents
    )
    assert (
        sampled_pdf.epoch.max() == 2
        and not sampled_pdf.duplicated(["doc_id", "epoch"]).any()
    )
    domain_shares = sampled_pdf.groupby("domain").taken.sum() / sampled_pdf.taken.sum()
    assert domain_shares.to_dict() == pytest.approx(
        {"web": 0.45, "books": 0.2, "news": 0.2, "forums": 0.15}, abs=1e-5
    )
    doc_counts = Counter((row["lang"], row["source"]) for row in documents)
    for leaf, leaf_pdf in sampled_pdf.groupby(["lang", "source"]):
        assert (
            list(leaf_pdf.offset) == [0, *leaf_pdf.tokens.cumsum()[:-1]]
            and leaf_pdf.taken.sum() == leaf_pdf.leaf_budget.iloc[0]
        )
        assert list(leaf_pdf.epoch) == [
            index // doc_counts[leaf] for index in range(len(leaf_pdf))
        ]


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    input_df = frame(spark, [(i, "ka lo", "a") for i in range(60)], SCHEMA)
    baseline, repartitioned, reseeded = (
        sorted(mix(df, {"source": {}}, budget=41, seed=seed).collect())
        for df, seed in [(input_df, 1), (input_df.repartition(5), 1), (input_df, 2)]
    )
    assert baseline == repartitioned != reseeded and Counter(
        row.taken for row in baseline
    ) == {2: 20, 1: 1}


def test_full_budget_samples_every_edge_case_row_with_tokens(spark):
    documents = [(doc_id, text, None) for doc_id, text in make_edge_case_documents()]
    sampled_rows = mix(frame(spark, documents, SCHEMA), {"source": {}}).collect()
    token_counts = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in documents
        if doc_id is not None
    ]
    assert sorted((row.doc_id, row.taken) for row in sampled_rows) == sorted(
        entry for entry in token_counts if entry[1]
    )
    assert all(row.path == [""] for row in sampled_rows)
