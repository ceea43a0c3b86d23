"""End-to-end job tests on small tables with hand-computed results. All texts and outcomes are synthetic."""

import math
from datetime import date, datetime

import pytest

from lakelearn.catalog import JOBS
from lakelearn.sources.tables import (
    BASKET_LINES,
    DOCUMENTS,
    MEMBERS,
    OUTCOMES,
    PREDICTION_LOG,
    PRODUCTS,
    TICKETS,
)
from tests.support import assert_same_rows, write_table

JAN, FEB, MAR = (datetime(2025, month, 9) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, tables: dict, columns: str) -> list:
        for table, rows in tables.items():
            write_table(tmp_path, table, rows)
        return JOBS[job_name](spark, str(tmp_path)).select(columns.split()).collect()

    return run_job


def make_ticket_tables(*labelled_texts: tuple[str, str]) -> dict:
    return {
        TICKETS: [
            (i, None, JAN, JAN, body, topic)
            for i, (body, topic) in enumerate(labelled_texts, 1)
        ]
    }


def make_prediction_tables(*records: tuple) -> dict:
    """Build one model's prediction and outcome tables from (timestamp, predicted class, score, outcome) tuples."""
    return {
        PREDICTION_LOG: [
            (i, "m", ts, ts, predicted, score)
            for i, (ts, predicted, score, _) in enumerate(records)
        ],
        OUTCOMES: [(i, i, MAR, record[-1]) for i, record in enumerate(records)],
    }


def baskets(*item_lists: list[int]) -> dict:
    return {
        BASKET_LINES: [
            (basket, item, 1, item)
            for basket, items in enumerate(item_lists)
            for item in items
        ]
    }


def test_topic_specific_token_has_highest_chi_squared(run):
    tables = make_ticket_tables(
        ("ka lo", "a"), ("ka mi lo", "a"), ("lo", "b"), ("lo", "b")
    )
    expected = [(1, "ka", 2, 4.0), (2, "mi", 1, 4 / 3), (3, "lo", 4, 0.0)]
    assert_same_rows(
        run("topic_token_selection", tables, "rank token doc_freq chi_squared"),
        expected,
    )


def test_keywords_are_ranked_by_mean_tf_idf(run):
    actual = run(
        "topic_keywords",
        make_ticket_tables(("ka ka lo", "a"), ("lo", "a"), ("lo mi", "b")),
        "topic rank token score",
    )
    idf = math.log(4 / 2)
    expected = [
        ("a", 1, "ka", idf / 3),
        ("a", 2, "lo", 0.0),
        ("b", 1, "mi", idf / 2),
        ("b", 2, "lo", 0.0),
    ]
    assert_same_rows(actual, expected)


def test_cross_validation_misclassifies_language_present_in_only_one_fold(run):
    documents = [
        (0, "ka", "en"),
        (5, "lo", "fr"),
        (1, "ka", "en"),
        (6, "lo", "fr"),
        (11, "ka", "de"),
    ]
    actual = run(
        "language_cross_validation",
        {DOCUMENTS: documents},
        "fold n_test correct macro_f1",
    )
    # In fold 0, "ka" ties between de and en; de is chosen because it sorts first.
    assert_same_rows(
        actual, [(0, 2, 1, (0 + 0 + 1) / 3), (1, 3, 2, (0 + 2 / 3 + 1) / 3)]
    )


def test_prior_dominates_likelihood_under_heavy_smoothing(run):
    tables = make_ticket_tables(*[("ka", "a")] * 3, *[("lo", "b")] * 2)
    # For a held-out "lo", b scores 1/4 * (1 + alpha) / (1 + 2 alpha) and a scores 3/4 * alpha / (3 + 2 alpha).
    expected = [
        (alpha, fold, int(alpha < 10 or fold in (1, 2, 3)), alpha == 0.01)
        for alpha in (0.01, 0.1, 1.0, 10.0)
        for fold in range(5)
    ]
    assert_same_rows(
        run("smoothing_search", tables, "alpha fold correct best"), expected
    )


def test_backtest_does_not_train_on_tickets_before_they_arrive(run):
    rows = [
        (JAN, JAN, "ka", "a"),
        (JAN, FEB, "lo", "b"),
        (FEB, FEB, "lo", "b"),
        (FEB, FEB, "ka", "a"),
    ]
    tables = {
        TICKETS: [
            (i, None, *row) for i, row in enumerate([*rows, (MAR, MAR, "lo", "b")])
        ]
    }
    actual = run("monthly_backtest", tables, "month_start n_train n_test correct")
    assert_same_rows(actual, [(date(2025, 2, 1), 1, 2, 1), (date(2025, 3, 1), 4, 1, 1)])


def test_class_report_averages_include_classes_seen_only_in_predictions(run):
    tables = make_prediction_tables(
        *(
            (JAN, predicted, None, actual)
            for predicted, actual in ["aa", "aa", "ab", "bb", "ca"]
        )
    )
    f1_averages = (2 / 3 + 2 / 3 + 0) / 3, 2 / 3
    expected = [
        ("a", 2 / 3, 2 / 3, *f1_averages),
        ("b", 1.0, 0.5, *f1_averages),
        ("c", 0.0, 0.0, *f1_averages),
    ]
    assert_same_rows(
        run("class_report", tables, "class_name precision recall macro_f1 weighted_f1"),
        expected,
    )


def test_calibration_error_weights_bins_by_size(run):
    tables = make_prediction_tables(
        (JAN, None, 0.1, "genuine"),
        (JAN, None, 0.9, "genuine"),
        *[(JAN, None, 1.0, "fraud")] * 2
    )
    expected_error = (0.1 + 3 * 0.3) / 4
    actual = run(
        "score_calibration", tables, "bin n mean_score positive_rate calibration_error"
    )
    assert_same_rows(
        actual,
        [(1, 1, 0.1, 0.0, expected_error), (9, 3, 2.9 / 3, 2 / 3, expected_error)],
    )


def test_stability_index_measures_score_shift_between_bins(run):
    actual = run(
        "score_drift",
        make_prediction_tables((JAN, None, 0.0, None), (MAR, None, 1.0, None)),
        "month_start stability_index",
    )
    # Two bins swap their smoothed proportions of 1.5 / 6 and 0.5 / 6.
    assert_same_rows(
        actual, [(date(2025, 1, 1), None), (date(2025, 3, 1), 2 / 6 * math.log(3))]
    )


def test_recalibration_pools_adjacent_violators_and_interpolates(run):
    train_rows = [(0.2, "fraud"), (0.3, "genuine"), (0.4, "genuine"), (0.8, "fraud")]
    test_rows = [(FEB, None, score, "fraud") for score in (0.0, 0.3, 0.6, 1.0)]
    actual = run(
        "score_recalibration",
        make_prediction_tables(*((JAN, None, *row) for row in train_rows), *test_rows),
        "calibrated brier_after",
    )
    assert_same_rows(
        actual, [(value, (4 + 4 + 1) / 9 / 4) for value in (1 / 3, 1 / 3, 2 / 3, 1.0)]
    )


def test_association_rules_require_min_support_and_confidence(run):
    tables = baskets(*[[1, 2, 3]] * 5, *[[1]] * 4, *[[2, 4]] * 4)
    expected = [
        (antecedent, consequent, 1.0, 13 / 9)
        for antecedent, consequent in [([3], 1), ([3], 2), ([1, 3], 2), ([2, 3], 1)]
    ]
    actual = run("association_rules", tables, "antecedent consequent confidence lift")
    assert_same_rows(actual, [*expected, ([1, 2], 3, 1.0, 13 / 5)])


def test_recommends_only_catalogue_products_not_already_in_basket(run):
    tables = baskets([1], *[[1, 2, 3]] * 5, [4]) | {PRODUCTS: [(1, "one"), (2, "two")]}
    actual = run(
        "basket_recommendations",
        tables,
        "basket_id rank product_name because_of confidence",
    )
    assert_same_rows(actual, [(0, 1, "two", 1, 5 / 6)])


def test_line_with_large_residual_is_flagged_as_outlier(run):
    lines = [(i, 1, 1, 7, 21 if i == 3 else 1, 10.0) for i in range(20)]
    actual = run(
        "regression_outliers",
        {BASKET_LINES: lines, PRODUCTS: [(7, "", "a", 10.0)]},
        "basket_id expected z",
    )
    assert_same_rows(actual, [(3, 2.0, math.sqrt(19))])


def test_censored_members_count_as_at_risk_while_observed(run):
    members = [
        {"member_id": i, "tenure_days": i, "churned": churned}
        for i, churned in enumerate([1, 0, 1, 1])
    ]
    actual = run(
        "member_survival_curves", {MEMBERS: members}, "at_risk survival std_error"
    )
    early_std_error = 0.75 * math.sqrt(1 / 12)
    late_std_error = 0.375 * math.sqrt(1 / 12 + 1 / 2)
    assert_same_rows(
        actual,
        [
            (4, 0.75, early_std_error),
            (3, 0.75, early_std_error),
            (2, 0.375, late_std_error),
            (1, 0.0, None),
        ],
    )
