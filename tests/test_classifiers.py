"""Tests for the optimality conditions and held-out accuracy of fitted models."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from lakelearn.plans.classification.churn import (
    churn_decision_tree,
    churn_feature_importance,
    churn_logistic,
    churn_train_and_score,
    classifier_cross_validation,
    score_members,
)
from lakelearn.plans.classification.vectors import vector_perceptron
from lakelearn.plans.clustering.themes import ticket_clusters
from lakelearn.plans.features.scaling import member_feature_matrix, robust_scaler_approx
from lakelearn.plans.regression.lines import spend_ridge_regression
from lakelearn.plans.text.topic_validation import topic_tf_idf_classifier
from lakelearn.sources.tables import FEATURE_VECTORS, MEMBER_MEASURES, MEMBERS, TICKETS
from tests.support import (
    START,
    read_rows,
    read_vectors,
    roc_auc,
    read_output_table,
    write_table,
)

MEASURES = list(MEMBER_MEASURES)


def read_members(data_dir: str) -> pd.DataFrame:
    members = (
        pd.DataFrame(read_rows(data_dir, MEMBERS)).set_index("member_id").sort_index()
    )
    members = (
        members[[*MEASURES, "churned", "next_spend"]]
        .astype(float)
        .replace([np.inf, -np.inf], np.nan)
    )
    is_labelled = members.churned.isin([0, 1])
    is_held_out = members.index % 5 == 0
    return members.assign(
        split=np.where(is_labelled, np.where(is_held_out, "test", "train"), "score")
    )


def design_matrix(members: pd.DataFrame, is_train: np.ndarray) -> np.ndarray:
    train_features = members[MEASURES][is_train]
    z_scores = (members[MEASURES] - train_features.mean()) / train_features.std().where(
        train_features.nunique() > 1
    )
    return np.column_stack([z_scores.fillna(0), np.ones(len(members))])


def fit_reference_logistic(members: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    is_train = (members.split == "train").values
    design = design_matrix(members, is_train)
    weights = np.zeros(7)
    for _ in range(3000):
        errors = (
            1 / (1 + np.exp(-design[is_train] @ weights))
            - members.churned.values[is_train]
        )
        weights -= design[is_train].T @ errors / is_train.sum() + 0.01 * np.append(
            weights[:6], 0
        )
    return design, weights


def collect_by_member(result) -> pd.DataFrame:
    return result.toPandas().set_index("member_id").sort_index()


def test_logistic_probabilities_match_reference_optimum(runs, data_dir):
    members = read_members(data_dir)
    result = collect_by_member(runs.result(churn_logistic, data_dir))
    design, weights = fit_reference_logistic(members)
    assert list(result.split) == list(members.split)
    np.testing.assert_allclose(
        result.probability, 1 / (1 + np.exp(-design @ weights)), atol=1e-10
    )


def test_feature_importance_equals_held_out_auc_drop_after_ablation(runs, data_dir):
    members = read_members(data_dir)
    (design, weights), is_test = (
        fit_reference_logistic(members),
        (members.split == "test").values,
    )
    aucs = [
        roc_auc(
            (design[is_test] * weights * mask).sum(axis=1), members.churned[is_test]
        )
        for mask in 1 - np.eye(7)
    ]
    result = (
        runs.result(churn_feature_importance, data_dir)
        .toPandas()
        .set_index("measure")
        .loc[MEASURES]
    )
    expected = np.column_stack([weights[:6], aucs[:6], aucs[6] - np.array(aucs[:6])])
    np.testing.assert_allclose(result, expected, atol=1e-9)


def test_ridge_coefficients_solve_the_augmented_least_squares_problem(runs, data_dir):
    members = read_members(data_dir).dropna(subset="next_spend")
    is_train = members.index % 5 != 0
    spend = members.next_spend.values
    design = design_matrix(members, is_train)
    penalty = np.sqrt(0.1 * is_train.sum()) * np.eye(7)[:6]
    weights = np.linalg.lstsq(
        np.vstack([design[is_train], penalty]), np.append(spend[is_train], np.zeros(6))
    )[0]
    result = (
        runs.result(spend_ridge_regression, data_dir)
        .toPandas()
        .set_index("term")
        .loc[[*MEASURES, "intercept"]]
    )
    np.testing.assert_allclose(result.coefficient, weights, rtol=0, atol=1e-9)
    np.testing.assert_allclose(
        result.test_rmse, np.sqrt(np.mean((design @ weights - spend)[~is_train] ** 2))
    )


def test_ridge_fits_intercept_only_for_single_member(spark, tmp_path):
    data_dir = write_table(
        tmp_path, MEMBERS, [{"member_id": 1, "age": 3, "next_spend": 7.0}]
    )
    result = spend_ridge_regression(spark, data_dir)
    assert set(result.collect()) == {
        ("intercept", 7.0, None),
        *((name, 0.0, None) for name in MEASURES),
    }


def test_tree_leaf_assignments_match_saved_conditions(spark, runs, data_dir):
    output_dir = runs.output_dir(churn_decision_tree, data_dir)
    members = read_members(data_dir)
    result = collect_by_member(runs.result(churn_decision_tree, data_dir))
    is_train = members.split == "train"
    is_test = members.split == "test"
    imputed = members[MEASURES].fillna(members[MEASURES][is_train].mean()).fillna(0)
    leaves = read_output_table(spark, output_dir, "leaves")
    assert 1 < len(leaves) <= 32 and {leaf.leaf for leaf in leaves} == set(result.leaf)
    for leaf in leaves:
        in_leaf = imputed.eval(leaf.conditions.replace("AND", "and"))
        assert (
            list(in_leaf) == list(result.leaf == leaf.leaf)
            and leaf.conditions.count("AND") < 5
        )
        assert leaf.n_train == (in_leaf & is_train).sum() >= 20
        np.testing.assert_allclose(
            result.probability[in_leaf],
            members.churned[in_leaf & is_train].mean(),
            atol=1e-12,
        )
    assert roc_auc(result.probability[is_test], members.churned[is_test]) >= 0.68


def test_cross_validation_scores_every_member_out_of_fold(spark, runs, sample_dir):
    output_dir = runs.output_dir(classifier_cross_validation, sample_dir)
    members = read_members(sample_dir).query("split != 'score'")
    result = collect_by_member(
        runs.result(classifier_cross_validation, sample_dir)
    ).join(members.churned)
    assert set(result.method) == {"logistic", "tree", "perceptron"} and list(
        result.fold
    ) == list(result.index % 5)
    for _, rows in result.groupby("method"):
        assert (
            list(rows.index) == list(members.index)
            and roc_auc(rows.probability, rows.churned) >= 0.72
        )
    expected_aucs = {
        key: roc_auc(rows.probability, rows.churned)
        for key, rows in result.groupby(["method", "fold"])
    }
    saved_aucs = {
        (row.method, row.fold): row.roc_auc
        for row in read_output_table(spark, output_dir, "fold_scores")
    }
    assert saved_aucs == pytest.approx(expected_aucs)


def test_cross_validation_does_not_leak_held_out_labels(
    spark, runs, awkward_dir, tmp_path
):
    flipped_rows = read_rows(awkward_dir, MEMBERS)
    for row in flipped_rows:
        if row["member_id"] % 5 == 2 and row["churned"] in (0, 1):
            row["churned"] = 1 - row["churned"]
    results = (
        runs.result(classifier_cross_validation, awkward_dir),
        classifier_cross_validation(
            spark, write_table(tmp_path, MEMBERS, flipped_rows)
        ),
    )
    baseline, flipped = (
        result.where("fold = 2").toPandas().sort_values(["method", "member_id"])
        for result in results
    )
    np.testing.assert_allclose(baseline.probability, flipped.probability, atol=1e-9)


def test_skips_fold_when_training_folds_lack_a_class(spark, tmp_path):
    rows = [{"member_id": i, "visits": i, "churned": int(i == 3)} for i in range(10)]
    result = classifier_cross_validation(
        spark, write_table(tmp_path, MEMBERS, rows)
    ).toPandas()
    assert (
        set(result.fold) == {0, 1, 2, 4}
        and len(result) == 24
        and result.probability.between(0, 1).all()
    )


def test_selected_churn_model_is_saved_and_ranks_held_out_members(
    spark, sample_dir, awkward_dir, tmp_path
):
    members = read_members(sample_dir)
    result = collect_by_member(churn_train_and_score(spark, sample_dir, tmp_path))
    is_test = members.split == "test"
    assert list(result.split) == list(members.split) and list(result.predicted) == list(
        result.probability >= 0.5
    )
    assert roc_auc(result.probability[is_test], members.churned[is_test]) >= 0.74
    candidates = read_output_table(spark, tmp_path, "candidates")
    assert len(candidates) == 3 and {
        row.method for row in candidates if row.chosen
    } == set(result.method)

    new_scores = collect_by_member(score_members(spark, awkward_dir, tmp_path))
    assert (
        list(new_scores.index) == list(read_members(awkward_dir).index)
        and new_scores.probability.between(0, 1).all()
    )


@pytest.mark.parametrize(
    "job", [churn_logistic, churn_decision_tree, churn_train_and_score]
)
def test_churn_model_depends_only_on_training_split(
    spark, runs, awkward_dir, tmp_path, job
):
    train_rows = [
        row
        for row in read_rows(awkward_dir, MEMBERS)
        if row["churned"] in (0, 1) and row["member_id"] % 5
    ]
    baseline = collect_by_member(runs.result(job, awkward_dir).where("split = 'train'"))
    train_only = collect_by_member(
        job(spark, write_table(tmp_path, MEMBERS, train_rows))
    )
    np.testing.assert_allclose(baseline.probability, train_only.probability, atol=1e-9)


@pytest.mark.parametrize("job", [churn_logistic, churn_train_and_score])
@pytest.mark.parametrize(
    "labels, expected", [([1, 0, 0, None], []), ([1, 0, 1, None], [0.5] * 4)]
)
def test_churn_models_require_only_one_member_per_class(
    spark, tmp_path, job, labels, expected
):
    data_dir = write_table(
        tmp_path,
        MEMBERS,
        [{"member_id": i, "churned": label} for i, label in enumerate(labels)],
    )
    assert [row.probability for row in job(spark, data_dir).collect()] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("labels, share", [([0, 1], 1.0), ([0, 1, 0, 0, 0], 0.25)])
def test_tree_has_single_leaf_for_small_training_set(spark, tmp_path, labels, share):
    data_dir = write_table(
        tmp_path,
        MEMBERS,
        [{"member_id": i, "churned": label} for i, label in enumerate(labels)],
    )
    assert {
        (row.leaf, row.probability)
        for row in churn_decision_tree(spark, data_dir).collect()
    } == {(0, share)}


def test_perceptron_is_accurate_on_held_out_vectors(runs, sample_dir):
    rows, _ = read_vectors(sample_dir, FEATURE_VECTORS)
    test_rows = (
        runs.result(vector_perceptron, sample_dir)
        .where("split = 'test'")
        .toPandas()
        .set_index("vector_id")
    )
    assert np.mean(test_rows.predicted == rows.label[test_rows.index]) >= 0.88


def test_perceptron_predicts_same_label_for_identical_vectors(runs, awkward_dir):
    rows, _ = read_vectors(awkward_dir, FEATURE_VECTORS)
    result = (
        runs.result(vector_perceptron, awkward_dir)
        .toPandas()
        .set_index("vector_id")
        .sort_index()
    )
    assert (
        list(result.index) == list(rows.index)
        and result.probability.between(0, 1, inclusive="right").all()
    )
    assert set(result.predicted) <= set(rows.label[result.split == "train"])
    assert result.predicted.groupby(rows.features.map(str)).nunique().max() == 1


def test_topic_classifier_is_accurate_on_held_out_tickets(spark, runs, sample_dir):
    topics = TICKETS.read_distinct(spark, sample_dir, "topic")
    result = runs.result(topic_tf_idf_classifier, sample_dir)
    test_rows = result.where("split = 'test'").join(topics, "ticket_id").toPandas()
    assert np.mean(test_rows.predicted == test_rows.topic) >= 0.65


def test_topic_classifier_depends_only_on_training_split(spark, awkward_dir, tmp_path):
    rows = read_rows(awkward_dir, TICKETS)
    train_rows = [
        row for row in rows if row["topic"] is not None and row["ticket_id"] % 5
    ]
    baseline, train_only = (
        topic_tf_idf_classifier(spark, input_dir)
        .toPandas()
        .set_index("ticket_id")
        .sort_index()
        for input_dir in (awkward_dir, write_table(tmp_path, TICKETS, train_rows))
    )
    assert list(baseline.index) == sorted({row["ticket_id"] for row in rows})
    assert set(baseline.predicted) <= {row["topic"] for row in train_rows}
    np.testing.assert_allclose(
        baseline.probability[train_only.index], train_only.probability, atol=1e-9
    )


@pytest.mark.parametrize("topics, expected", [("aaaa", []), ("aabb", ["b"] * 4)])
def test_topic_classifier_falls_back_to_class_priors_without_tokens(
    spark, tmp_path, topics, expected
):
    rows = [
        {"ticket_id": i, "received_at": START, "topic": topic}
        for i, topic in enumerate(topics)
    ]
    result = topic_tf_idf_classifier(spark, write_table(tmp_path, TICKETS, rows))
    assert [row.predicted for row in result.collect()] == expected


@pytest.mark.parametrize(
    "job", [vector_perceptron, topic_tf_idf_classifier, ticket_clusters]
)
def test_models_predict_in_a_session_that_uses_observations(spark, awkward_dir, job):
    session = spark.newSession()
    observation = Observation()
    session.range(1).observe(observation, count("*").alias("rows")).collect()
    assert observation.get == {"rows": 1} and job(session, awkward_dir).collect()


def test_quartiles_are_observed_values_within_rank_tolerance(runs, data_dir):
    members = read_members(data_dir)
    result = runs.result(robust_scaler_approx, data_dir).collect()
    assert sorted(row.measure for row in result) == sorted(MEASURES)
    for row in result:
        values = members[row.measure].dropna().values
        assert (row.present, row.missing) == (len(values), len(members) - len(values))
        for quantile, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            if len(values):
                assert estimate in values
                assert (
                    np.mean(values < estimate) <= quantile + 0.005
                    and np.mean(values <= estimate) >= quantile - 0.005
                )
            else:
                assert estimate is None


def test_position_metadata_matches_feature_vectors(spark, runs, awkward_dir):
    output_dir = runs.output_dir(member_feature_matrix, awkward_dir)
    train = runs.result(member_feature_matrix, awkward_dir).where("split = 'train'")
    features = np.stack(train.toPandas().features)
    positions = sorted(read_output_table(spark, output_dir, "positions"))
    assert [row.name for row in positions[:8]] == [*MEASURES, "fee_rate", "tier="]
    np.testing.assert_allclose(
        features.mean(axis=0), [row.share or 0 for row in positions], atol=1e-12
    )
