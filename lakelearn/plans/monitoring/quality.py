"""Quality metrics for each served model, based on the latest ground-truth label of each request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from lakelearn.operators import metrics
from lakelearn.operators.revisions import with_latest_outcome
from lakelearn.sources.tables import OUTCOMES, PREDICTION_LOG

FRAUD_LABEL = "fraud"
SCORE_BINS = 10

_VALID_SCORE_CONDITION = "fraud_score BETWEEN 0 AND 1"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including cells with a zero count."""
    return metrics.confusion_matrix(
        _read_labelled_predictions(spark, data_dir), ["model_name"]
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall and F1 per class, with macro and weighted averages."""
    return metrics.class_report(
        _read_labelled_predictions(spark, data_dir), ["model_name"]
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's true and false positives, using each of its fraud scores as a threshold."""
    return metrics.threshold_curve(
        read_labelled_scores(spark, data_dir),
        ["model_name"],
        "fraud_score",
        col("fraud"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-free metrics for each model's fraud scores: ROC AUC, average precision and Brier score."""
    return metrics.score_metrics(
        read_labelled_scores(spark, data_dir),
        ["model_name"],
        "fraud_score",
        col("fraud"),
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted fraud probability with the observed fraud rate in ten score bins."""
    scores = read_labelled_scores(spark, data_dir)
    return metrics.calibration(
        scores, ["model_name"], "fraud_score", col("fraud"), SCORE_BINS
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each model's score distribution. Requires no labels.

    Each month is compared with the model's previous month with scores. The first month has no drift index.
    """
    scores = PREDICTION_LOG.read_distinct(
        spark, data_dir, "served_at", "fraud_score"
    ).filter(_VALID_SCORE_CONDITION)
    scores = scores.withColumn(
        "month_start", trunc(col("served_at").cast("date"), "month")
    )
    return metrics.score_drift(
        scores, ["model_name"], "month_start", "fraud_score", SCORE_BINS
    )


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the predictions that have both a ``predicted`` class and an ``actual`` label."""
    predictions = PREDICTION_LOG.read_distinct(spark, data_dir, "predicted").filter(
        "predicted IS NOT NULL"
    )
    return with_latest_outcome(predictions, OUTCOMES.read(spark, data_dir)).filter(
        "actual IS NOT NULL"
    )


def read_labelled_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the labelled predictions that have a valid ``fraud_score``, and add a boolean ``fraud`` label."""
    scores = PREDICTION_LOG.read_distinct(
        spark, data_dir, "fraud_score", *columns
    ).filter(_VALID_SCORE_CONDITION)
    labelled = with_latest_outcome(scores, OUTCOMES.read(spark, data_dir)).filter(
        "actual IS NOT NULL"
    )
    return labelled.withColumn("fraud", col("actual") == FRAUD_LABEL)
