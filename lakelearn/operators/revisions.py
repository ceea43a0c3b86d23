"""Deduplication of records that are revised over time, keeping one revision per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct

from lakelearn.operators.joins import lookup

UNJUDGED = "unjudged"


def latest(
    df: DataFrame, key: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``order_cols`` and ``value_col`` from the latest row per key, even if the value is null.

    Unlike a window function, ``max`` is partially aggregated before the shuffle, so hot keys cause no skew.
    """
    return (
        df.groupBy(key)
        .agg(F.max(struct(*order_cols, value_col)).alias("last"))
        .select(key, "last.*")
    )


def with_latest_outcome(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``actual`` from the latest outcome of each prediction's request, or null if it is missing or null."""
    latest_outcomes = latest(
        outcomes, "request_id", ["observed_at", "outcome_id"], "actual"
    )
    return predictions.join(
        latest_outcomes.select("request_id", "actual"), "request_id", "left"
    )


def with_first_outcome(
    predictions: DataFrame, outcomes: DataFrame, within_hours: int
) -> DataFrame:
    """Add ``actual`` from the earliest non-null outcome up to ``within_hours`` after ``served_at``, or ``UNJUDGED``.

    ``predictions`` must be deduplicated and materialized. A request has one prediction per model but
    any number of outcomes, so the outcomes are the side of the join that is spread across tasks.
    """
    labeled_outcomes = outcomes.filter("actual IS NOT NULL").select(
        "request_id", "observed_at", "outcome_id", "actual"
    )
    outcomes_in_window = lookup(labeled_outcomes, predictions, ["request_id"]).filter(
        f"observed_at BETWEEN served_at AND served_at + INTERVAL {within_hours} HOURS"
    )
    candidates = outcomes_in_window.unionByName(
        predictions, allowMissingColumns=True
    ).groupBy(predictions.columns)
    first_outcome = expr(
        "min(IF(actual IS NULL, NULL, struct(observed_at, outcome_id, actual)))"
    )
    return candidates.agg(
        coalesce(first_outcome["actual"], lit(UNJUDGED)).alias("actual")
    )
