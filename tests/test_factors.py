"""Tests for matrix factorization with many baskets and a small item catalogue."""

import numpy as np
import pandas as pd
import pytest

from lakelearn.operators.factors import fit_factors, recommend_items
from lakelearn.operators.summed_factors import fit_als_by_aggregation
from lakelearn.sources.workspace import materialize
from tests.traffic import measure_shuffle_bytes


def make_purchases_df(spark, purchase_matrix: np.ndarray):
    return materialize(
        spark.createDataFrame(
            pd.DataFrame(np.argwhere(purchase_matrix), columns=["basket", "item"])
        )
    )


def collect_factor_matrices(factor_dfs) -> list[np.ndarray]:
    return [
        np.stack(df.toPandas().sort_values(df.columns[0]).vector).astype(float)
        for df in factor_dfs
    ]


def test_fit_factors_shuffles_less_than_one_vector_per_basket(spark):
    purchases_df = make_purchases_df(
        spark, np.random.default_rng(0).random((60_000, 20)) < 0.2
    )
    (basket_factors, item_factors), shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_factor_matrices(fit_factors(purchases_df))
    )
    assert len(basket_factors) == purchases_df.select(
        "basket"
    ).distinct().count() and item_factors.shape == (20, 32)
    assert 0 < shuffle_bytes < 4 * basket_factors.size


def test_als_by_aggregation_solves_weighted_least_squares_and_recommends_top_items(
    spark,
):
    purchase_matrix = (
        np.random.default_rng(0).random((150, 70)) < np.linspace(0.01, 1, 150)[:, None]
    )
    purchase_matrix[:, 0] = True
    purchases_df = make_purchases_df(spark, purchase_matrix)

    def solve_factor(fixed_factors: np.ndarray, purchased: np.ndarray) -> np.ndarray:
        weighted = fixed_factors.T * (1 + 20 * purchased)
        return np.linalg.solve(
            weighted @ fixed_factors + 0.7 * purchased.sum() * np.eye(8),
            weighted @ purchased,
        )

    prev_basket_factors, _ = collect_factor_matrices(
        fit_als_by_aggregation(purchases_df, np.arange(70), 8, 1, 20.0, 0.7)
    )
    factor_dfs = fit_als_by_aggregation(purchases_df, np.arange(70), 8, 2, 20.0, 0.7)
    basket_factors, item_factors = collect_factor_matrices(factor_dfs)
    np.testing.assert_allclose(
        item_factors,
        [
            solve_factor(prev_basket_factors, purchased)
            for purchased in purchase_matrix.T
        ],
        atol=1e-4,
    )
    np.testing.assert_allclose(
        basket_factors,
        [solve_factor(item_factors, purchased) for purchased in purchase_matrix],
        atol=1e-4,
    )

    scores = basket_factors @ item_factors.T
    recommendations = (
        recommend_items(purchases_df, *factor_dfs, 10).toPandas().sort_values("rank")
    )
    for basket, purchased in enumerate(purchase_matrix):
        rows = recommendations[recommendations.basket == basket]
        assert (
            list(rows.item)
            == [item for item in np.argsort(-scores[basket]) if not purchased[item]][
                :10
            ]
        )
        assert list(rows.score) == pytest.approx(scores[basket, rows.item])
        assert list(rows["rank"]) == list(range(1, len(rows) + 1))
