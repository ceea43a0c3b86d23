"""Test sequential patterns, latent factors and word embeddings against brute-force results and held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from lakelearn.operators import factors
from lakelearn.plans.baskets.factors import collaborative_filtering
from lakelearn.plans.baskets.journeys import event_sequence_patterns
from lakelearn.plans.features.embeddings import word_embeddings
from lakelearn.sources.tables import BASKET_LINES, EVENTS, TICKETS
from tests.support import (
    START,
    assert_same_rows,
    reference_tokenize,
    read_rows,
    read_output_table,
    write_table,
)


def test_sequence_patterns_match_brute_force_enumeration(runs, data_dir):
    sequences = defaultdict(lambda: defaultdict(set))
    counts = Counter()
    for event in read_rows(data_dir, EVENTS):
        if None not in (event["user_id"], event["ts"], event["event_type"]):
            sequences[event["user_id"], event["ts"].date()][event["ts"]].add(
                event["event_type"]
            )
    for events_by_ts in sequences.values():
        subsequences = {()}
        for ts in sorted(events_by_ts):
            subsequences |= {
                (*pattern, event_type)
                for pattern in subsequences
                for event_type in events_by_ts[ts]
            }
        counts.update(subsequences)
    expected = [
        (
            list(pattern),
            len(pattern),
            n,
            n / len(sequences),
            n / counts[pattern[:-1]] if pattern[1:] else None,
        )
        for pattern, n in counts.items()
        if pattern and n >= max(5, math.ceil(len(sequences) / 500))
    ]
    assert_same_rows(runs.result(event_sequence_patterns, data_dir).collect(), expected)


def split_basket_holdout(data_dir: str) -> tuple[dict[int, set[int]], dict[int, int]]:
    baskets = defaultdict(set)
    for line in read_rows(data_dir, BASKET_LINES):
        if line["product_id"] is not None:
            baskets[line["basket_id"]].add(line["product_id"])
    holdout = {
        i: sorted(items)[i // 5 % len(items)]
        for i, items in baskets.items()
        if i % 5 == 0 and len(items) > 1
    }
    return {i: items - {holdout.get(i)} for i, items in baskets.items()}, holdout


def test_tiled_recommendations_match_top_products_from_stored_factors(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(factors, "TILE_BASKETS", 70)
    monkeypatch.setattr(factors, "TILE_ITEMS", 100)
    result_df, (train_baskets, holdout) = collaborative_filtering(
        spark, awkward_dir, tmp_path
    ), split_basket_holdout(awkward_dir)
    basket_factors = dict(read_output_table(spark, tmp_path, "basket_vectors"))
    item_factors = dict(read_output_table(spark, tmp_path, "product_vectors"))
    assert set(basket_factors) == set(train_baskets) and set(
        item_factors
    ) == set().union(*train_baskets.values())
    recommendations = defaultdict(list)
    for row in sorted(
        result_df.collect(), key=lambda row: (-row.score, row.product_id)
    ):
        recommendations[row.basket_id].append(row)
    for basket, items in train_baskets.items():
        scores, rows = {
            item: np.dot(basket_factors[basket], item_factors[item])
            for item in set(item_factors) - items
        }, recommendations[basket]
        assert [row.score for row in rows] == pytest.approx(
            sorted(scores.values())[::-1][:10], abs=1e-12
        )
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.product_id] for row in rows], abs=1e-12
        )
        assert all(
            (row.rank, row.hidden_product) == (rank, holdout.get(basket))
            for rank, row in enumerate(rows, 1)
        )


def test_holdout_hit_rate_meets_thresholds_with_and_without_best_sellers(
    spark, runs, sample_dir
):
    train_baskets, holdout = split_basket_holdout(sample_dir)
    hits = (
        runs.result(collaborative_filtering, sample_dir)
        .where("product_id = hidden_product")
        .toPandas()
    )
    best_sellers = dict(
        Counter(item for items in train_baskets.values() for item in items).most_common(
            20
        )
    )
    assert len(hits) >= 0.22 * len(holdout)
    assert (~hits.product_id.isin(best_sellers)).sum() >= 0.12 * sum(
        i not in best_sellers for i in holdout.values()
    )
    hit_rate_rows = read_output_table(
        spark, runs.output_dir(collaborative_filtering, sample_dir), "hit_rate"
    )
    assert hit_rate_rows == [(len(holdout), len(hits), len(hits) / len(holdout))]


def read_distinct_tickets(data_dir: str) -> list[tuple[list[str], str | None]]:
    tickets = {row["ticket_id"]: row for row in read_rows(data_dir, TICKETS)}
    return [(reference_tokenize(row["body"]), row["topic"]) for row in tickets.values()]


def test_every_token_meeting_min_count_has_valid_embedding(runs, data_dir):
    counts = Counter(
        token for tokens, _ in read_distinct_tickets(data_dir) for token in tokens
    )
    rows = runs.result(word_embeddings, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(token, n) for token, n in counts.items() if n >= 5]
    )
    assert all(
        len(row.embedding) == 32 and 0 < np.linalg.norm(row.embedding) < np.inf
        for row in rows
    )


def test_token_without_context_still_has_embedding(spark, tmp_path):
    data_dir = write_table(
        tmp_path, TICKETS, [(i, None, START, START, "ka") for i in range(5)]
    )
    (row,) = word_embeddings(spark, data_dir).collect()
    assert row[:2] == ("ka", 5) and 0 < np.linalg.norm(row.embedding) < np.inf


def test_embeddings_cluster_by_topic(runs, sample_dir):
    occurrences = [
        (token, topic)
        for tokens, topic in read_distinct_tickets(sample_dir)
        if topic
        for token in set(tokens)
    ]
    counts = pd.DataFrame(occurrences).value_counts().unstack(fill_value=0)
    dominant_topics = counts[
        (counts.sum(axis=1) >= 20) & (counts.max(axis=1) >= 0.6 * counts.sum(axis=1))
    ].idxmax(axis=1)
    vectors = np.stack(
        runs.result(word_embeddings, sample_dir)
        .toPandas()
        .set_index("token")
        .embedding[dominant_topics.index]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_indices = (vectors @ vectors.T - 3 * np.eye(len(dominant_topics))).argmax(
        axis=1
    )
    assert (
        np.mean(
            dominant_topics.to_numpy()[nearest_indices] == dominant_topics.to_numpy()
        )
        >= 0.9
    )
