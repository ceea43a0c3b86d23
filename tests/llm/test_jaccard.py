"""Tests for the Jaccard similarity join and its helpers, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakelearn.llm import jaccard
from lakelearn.llm.components import connected_components
from lakelearn.llm.count_tree import CountTree, count_vector
from lakelearn.llm.jaccard import near_duplicate_groups, find_similar_pairs
from lakelearn.llm.shingles import shingle_keys, shingle_set
from tests.llm.corpus import (
    index_texts_by_id,
    apply_random_edits,
    frame,
    find_jaccard_edges,
    make_edge_case_documents,
    generate_text,
    shingles,
    find_connected_components,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def documents():
    """Return near-threshold variants, an edit chain, unrelated texts sharing boilerplate, duplicates and edge cases."""
    rng = random.Random(0)
    original = generate_text(rng, 90)
    boilerplate = generate_text(rng, 80)
    chain = [generate_text(rng, 70)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    variants = [
        apply_random_edits(rng, original, rng.randrange(1, 4)) for _ in range(90)
    ]
    unrelated = [
        f"{boilerplate} {generate_text(rng, rng.randrange(5, 16))}" for _ in range(30)
    ]
    # With 5-word shingles, the first pair has a Jaccard similarity of exactly 0.8 and the second is just below it.
    borderline = [
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in [("a", 24), ("a", 20), ("b", 23), ("b", 19)]
    ]
    texts = [
        *variants,
        *chain,
        *unrelated,
        *borderline,
        *[variants[0].replace("ka", "KA").replace(" ", "\n")] * 60,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


@pytest.mark.parametrize("block_bytes", [1 << 20, 6000])
def test_groups_match_brute_force_connected_components(spark, documents, block_bytes):
    texts = index_texts_by_id(documents)
    roots = find_connected_components(texts, find_jaccard_edges(texts, 5, "0.8"))
    expected = [
        (doc_id, len(shingles(text, 5)), roots[doc_id])
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        near_duplicate_groups(
            frame(spark, documents), block_bytes=block_bytes
        ).collect(),
        expected,
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, documents):
    texts = index_texts_by_id(documents)
    shingle_sets = {
        doc_id: shingles(text, 5) or doc_id for doc_id, text in texts.items()
    }
    representatives = {
        doc_id: min(
            other_id
            for other_id in shingle_sets
            if shingle_sets[other_id] == shingle_sets[doc_id]
        )
        for doc_id in shingle_sets
    }
    edges_df, membership_df = find_similar_pairs(
        frame(spark, documents), block_bytes=20_000
    )
    assert dict(membership_df.collect()) == representatives
    assert_same_rows(
        edges_df.collect(),
        find_jaccard_edges({i: texts[i] for i in representatives.values()}, 5, "0.8"),
    )


def test_undetected_boilerplate_does_not_pair_unrelated_documents(spark, monkeypatch):
    rng = random.Random(0)
    boilerplate, members = generate_text(rng, 60), []
    texts = {
        i: f"{generate_text(rng, 30)} {boilerplate} {generate_text(rng, 30)}"
        for i in range(200)
    }
    texts |= {200 + i: apply_random_edits(rng, texts[i], 1 + i % 3) for i in range(20)}
    original_neighborhoods = jaccard._SimilarityJoin.neighborhoods

    def record_neighborhoods(join):
        neighborhoods_df = original_neighborhoods(join)
        members.extend(neighborhoods_df.collect())
        return neighborhoods_df

    monkeypatch.setattr(jaccard, "RECURRING_TEXTS", len(texts) + 1)
    monkeypatch.setattr(jaccard, "MAX_PAIRED_BLOCKS", 1)
    monkeypatch.setattr(jaccard._SimilarityJoin, "neighborhoods", record_neighborhoods)
    groups_df = near_duplicate_groups(frame(spark, texts.items()), block_bytes=8000)
    roots = find_connected_components(texts, find_jaccard_edges(texts, 5, "0.8"))
    assert (
        dict(groups_df.drop("n_shingles").collect()) == roots
        and len(set(roots.values())) < 210
    )
    assert max(Counter(member.pivot for member in members).values()) < 10


def test_uses_one_text_per_duplicate_id(spark):
    groups = near_duplicate_groups(
        frame(spark, [(1, "ka"), (2, "lo"), (3, "ka"), (3, "lo")])
    ).collect()
    assert sorted(row.component_id for row in groups) in ([1, 1, 2], [1, 2, 2])


def test_count_tree_keeps_all_matches_and_prunes_most_pairs(documents):
    texts = dict(
        enumerate(
            sorted(
                {
                    text
                    for text in index_texts_by_id(documents).values()
                    if shingles(text, 5)
                }
            )
        )
    )
    tree = CountTree(
        [count_vector(keys, 512) for keys in shingle_keys(pa.array(texts.values()), 5)],
        Fraction("0.8"),
    )
    candidates = {
        (point, neighbor)
        for point, neighbors in tree.candidates(lambda *_: True)
        for neighbor in neighbors
    }
    assert (
        set(find_jaccard_edges(texts, 5, "0.8")) <= candidates
        and len(candidates) < len(texts) ** 2 / 10
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbbbbé \n\0", max_size=40), min_size=1), st.integers(1, 4))
def test_keys_map_one_to_one_to_shingles(texts, width):
    keys = shingle_keys(pa.array(["x", *texts])[1:], width)
    shingle_sets = [shingles(text, width) for text in texts]
    assert (
        [len(shingle_set(text, width)) for text in texts]
        == [len(doc_keys) for doc_keys in keys]
        == [len(doc_shingles) for doc_shingles in shingle_sets]
    )
    assert [len(set(keys[0]) & set(doc_keys)) for doc_keys in keys] == [
        len(shingle_sets[0] & doc_shingles) for doc_shingles in shingle_sets
    ]


def test_connected_components_of_shuffled_chain_star_and_random_graph(spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((199, i) for i in range(100, 199)), (7, 7)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    expected = [
        (node, root)
        for node, root in find_connected_components(range(300), edges).items()
        if node != root
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect(),
        expected,
    )
