"""Test forecasts, prediction intervals and score calibration against reference implementations and holdout errors."""

import itertools
import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from lakelearn.operators import isotonic
from lakelearn.operators.intervals import IntervalForest
from lakelearn.plans.regression.demand import store_demand_forecast
from lakelearn.plans.regression.intervals import spend_prediction_intervals
from lakelearn.sources.folders import Folder
from lakelearn.sources.stored import VersionStore
from lakelearn.sources.tables import BASKET_LINES, MEMBERS
from lakelearn.sources.workspace import materialize
from tests.support import assert_same_rows, read_rows, session_settings, write_table


def compute_reference_forecasts(sales: Counter, days: list) -> list[tuple]:
    trials = []
    for alpha, gamma in itertools.product((0.01, 0.1, 0.3), (0.0, 0.05, 0.2)):
        level, seasonal, errors = sum(sales[day] for day in days[:7]) / 7, [0.0] * 7, []
        for day in days[7:]:
            errors.append(sales[day] - level - seasonal[day.weekday()])
            level += alpha * errors[-1]
            seasonal[day.weekday()] += gamma * errors[-1]
        rmse = math.sqrt(sum(error**2 for error in errors) / len(errors))
        trials.append((round(rmse, 6), alpha, gamma, rmse, level, seasonal))
    _, alpha, gamma, rmse, level, seasonal = min(trials)
    forecast_days = (days[-1] + timedelta(days=horizon) for horizon in range(1, 8))
    return [
        (day, max(level + seasonal[day.weekday()], 0.0), alpha, gamma, rmse)
        for day in forecast_days
    ]


def test_forecasts_match_per_series_exponential_smoothing(
    spark, sample_dir, awkward_dir, tmp_path
):
    lines = [
        *read_rows(sample_dir, BASKET_LINES)[::150],
        *read_rows(awkward_dir, BASKET_LINES),
    ]
    series = defaultdict(Counter)
    for line in {(line["basket_id"], line["line_no"]): line for line in lines}.values():
        if (
            line["product_id"] is not None
            and line["sold_at"]
            and (line["quantity"] or 0) > 0
        ):
            series[line["store_id"], line["product_id"]][
                line["sold_at"].date()
            ] += line["quantity"]
    days = sorted(set().union(*series.values()))
    expected = [
        (*key, *row)
        for key, sales in series.items()
        for row in compute_reference_forecasts(sales, days)
    ]
    assert_same_rows(
        store_demand_forecast(
            spark, write_table(tmp_path, BASKET_LINES, lines)
        ).collect(),
        expected,
    )


def test_forecast_is_empty_with_fewer_than_eight_days(runs, awkward_dir):
    assert runs.result(store_demand_forecast, awkward_dir).isEmpty()


def collect_spend_predictions(runs, data_dir: str) -> pd.DataFrame:
    predictions = runs.result(spend_prediction_intervals, data_dir).toPandas()
    members = pd.DataFrame(read_rows(data_dir, MEMBERS)).merge(
        predictions, how="left", validate="1:1"
    )
    return members.assign(error=(members.next_spend - members.predicted).abs())


def test_interval_half_width_is_conformal_quantile_of_calibration_errors(
    spark, runs, data_dir
):
    members = collect_spend_predictions(runs, data_dir)
    splits = (members.member_id % 5).map({0: "test", 1: "calibrate"}).fillna("train")
    assert list(members.split) == list(
        splits.where(np.isfinite(members.next_spend), "score")
    )
    errors = sorted(members.error[members.split == "calibrate"])
    half_width = errors[-(-9 * (len(errors) + 1) // 10) - 1]
    np.testing.assert_allclose(members.upper_bound, members.predicted + half_width)
    np.testing.assert_allclose(members.lower_bound, members.predicted - half_width)

    model_folder = Folder(
        spark, str(runs.output_dir(spend_prediction_intervals, data_dir) / "model")
    )
    rescored_df = IntervalForest.load(VersionStore(model_folder).latest()).predict(
        MEMBERS.read(spark, data_dir)
    )
    assert_same_rows(
        rescored_df.select("member_id", "upper_bound").collect(),
        zip(members.member_id, members.upper_bound),
    )


def test_spend_predictions_outperform_mean_baseline(runs, sample_dir):
    members = collect_spend_predictions(runs, sample_dir)
    test_set = members[members.split == "test"]
    train_mean = members.next_spend[members.split == "train"].mean()
    assert (
        test_set.error.mean() <= 0.46 * (test_set.next_spend - train_mean).abs().mean()
    )
    assert (
        0.86
        < test_set.next_spend.between(test_set.lower_bound, test_set.upper_bound).mean()
        < 0.94
    )


def test_bounds_are_null_when_calibration_set_is_too_small(spark, tmp_path):
    data_dir = write_table(
        tmp_path, MEMBERS, [{"member_id": i, "next_spend": 7.0} for i in range(3)]
    )
    rows = spend_prediction_intervals(spark, data_dir).collect()
    assert_same_rows([row[2:] for row in rows], [(7.0, None, None)] * 3)


def test_tree_aggregated_isotonic_regression_matches_min_max_formula(
    spark, monkeypatch
):
    monkeypatch.setattr(isotonic, "FAN_IN", 2)
    rng = np.random.default_rng(0)
    scores = rng.integers(1, 60, size=400) / 64
    labels = rng.random(400) < scores
    levels = np.unique(scores)
    intervals = itertools.combinations_with_replacement(levels, 2)
    means = {
        (low, high): labels[(low <= scores) & (scores <= high)].mean()
        for low, high in intervals
    }
    expected = [
        max(
            min(means[low, high] for high in levels[levels >= x])
            for low in levels[levels <= x]
        )
        for x in levels
    ]

    train_df = spark.createDataFrame(
        pd.DataFrame({"model": "m", "x": scores, "hit": labels})
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        breakpoints_df = materialize(
            isotonic.fit_isotonic(train_df, ["model"], "x", col("hit"))
        )
    grid = np.linspace(0, 1, 257)
    grid_df = spark.createDataFrame(pd.DataFrame({"model": "m", "x": grid}))
    result_df = isotonic.apply_isotonic(grid_df, breakpoints_df, ["model"], "x")
    assert_same_rows(
        result_df.drop("model").collect(),
        zip(grid.tolist(), np.interp(grid, levels, expected).tolist()),
    )
