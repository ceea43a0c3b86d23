"""Combine predictions and outcomes into a single request event log, so they can arrive in either order."""

from pyspark.sql import DataFrame

_PREDICTION_COLUMNS = ["request_id", "model_name", "served_at", "predicted"]
_OUTCOME_COLUMNS = ["request_id", "outcome_id", "observed_at", "actual"]


def union_events(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    return predictions.select(_PREDICTION_COLUMNS).unionByName(
        outcomes.select(_OUTCOME_COLUMNS), allowMissingColumns=True
    )


def select_predictions(events: DataFrame) -> DataFrame:
    return events.filter("outcome_id IS NULL").select(_PREDICTION_COLUMNS)


def select_outcomes(events: DataFrame) -> DataFrame:
    return events.filter("outcome_id IS NOT NULL").select(_OUTCOME_COLUMNS)
