"""Small test cases with hand-computed expected values. All texts are synthetic."""

import math

import pytest
from pyspark.sql.functions import col

from lakelearn.functions.text import token_counts, token_fingerprint, tokens
from lakelearn.functions.vectors import is_valid_vector, vector_status
from lakelearn.operators.baskets import Baskets
from lakelearn.operators.metrics import score_metrics
from lakelearn.operators.naive_bayes import NaiveBayes, model_table
from lakelearn.operators.regression import fit_linear_by_group
from tests.support import assert_same_rows


def test_tokenizer_splits_on_non_letters(spark):
    texts = spark.createDataFrame(
        [("Ka-lo7KA_Да カリ📦pén",), (" 42 ",), (None,)], "text string"
    )
    actual = texts.select(tokens("text"), token_counts("text")).collect()
    assert actual[0][0] == ["ka", "lo", "ka", "да", "カリ", "pe", "n"]
    assert actual[0][1] == [
        ("ka", 2),
        ("lo", 1),
        ("n", 1),
        ("pe", 1),
        ("да", 1),
        ("カリ", 1),
    ]
    assert actual[1:] == [([], []), ([], [])]


def test_fingerprints_depend_on_token_order_and_boundaries_but_not_punctuation(spark):
    texts = spark.createDataFrame(
        [("ka lo",), ("KA, 7 lo!",), ("lo ka",), ("kalo",)], "text string"
    )
    fingerprints = [
        bytes(row[0]) for row in texts.select(token_fingerprint("text")).collect()
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 3


def test_vector_status_reports_first_validation_failure(spark):
    bad_value_cases = [
        ([1.0, value], "bad_value") for value in (None, math.nan, math.inf, -math.inf)
    ]
    cases = [
        ([0.0, -1e308], "ok"),
        (None, "missing"),
        ([math.nan], "bad_length"),
        ([None, None], "bad_value"),
        *bad_value_cases,
    ]
    vectors = spark.createDataFrame(cases, "v array<double>, expected string")
    for expected, status, is_valid in vectors.select(
        "expected", vector_status("v", 2), is_valid_vector("v", 2)
    ).collect():
        assert (status, is_valid) == (expected, expected == "ok")


def test_naive_bayes_predictions_match_after_round_trip(spark):
    train = spark.createDataFrame(
        [("ka ka", "a"), ("lo lo", "b"), ("mi", None)], "text string, label string"
    )
    texts = spark.createDataFrame(
        [(1, "ka mi"), (2, "lo " * 5000), (3, "lo ka"), (4, None)],
        "id long, text string",
    )
    fitted_model = NaiveBayes.fit(train, "text", "label")
    # Each class gives its training token likelihood 3/4 and the other token 1/4. The classes tie on the last two texts.
    expected = [
        (1, 1, "a", 0.75),
        (2, 5000, "b", 1.0),
        (3, 2, "a", 0.5),
        (4, 0, "a", 0.5),
    ]
    for model in (
        fitted_model,
        NaiveBayes.from_table(model_table(train, "text", "label"), "label"),
    ):
        assert_same_rows(model.predict(texts, "id", "text").collect(), expected)


def test_tied_scores_get_half_credit_in_auc(spark):
    scores = spark.createDataFrame(
        [(1.0, True), (0.5, True), (0.5, False), (0.0, False)],
        "score double, hit boolean",
    )
    metrics = score_metrics(scores, [], "score", col("hit"))
    assert_same_rows(metrics.collect(), [(2, 2, 3.5 / 4, (1 + 2 / 3) / 2, 0.5 / 4)])


@pytest.mark.parametrize("baskets, frequent", [(100, True), (101, False)])
def test_min_support_threshold_is_inclusive(spark, baskets, frequent):
    # In double precision, 0.07 * 100 is slightly greater than 7.
    lines = spark.range(baskets).selectExpr(
        "id AS basket", "explode(IF(id < 7, array(1, 2, 2), array(3))) AS item"
    )
    rules = Baskets.from_lines(lines, min_support=0.07).pair_rules(min_confidence=1.0)
    expected = [(1, 2, 7, 0.07, 1.0, 100 / 7), (2, 1, 7, 0.07, 1.0, 100 / 7)]
    assert_same_rows(rules.collect(), expected if frequent else [])


def test_linear_fit_is_numerically_stable_with_large_offset(spark):
    points = spark.range(4, numPartitions=2).selectExpr(
        "1e12 + id AS x", "2D * id AS y"
    )
    fit = fit_linear_by_group(points, [], "x", "y").first()
    assert (fit.slope, fit.r2, fit.residual) == pytest.approx((2, 1, 0))
