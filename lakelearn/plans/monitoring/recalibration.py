"""Calibration of the served models' scores to fraud probabilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc

from lakelearn.operators.isotonic import apply_isotonic, fit_isotonic
from lakelearn.operators.joins import lookup
from lakelearn.plans.monitoring.quality import read_labelled_scores
from lakelearn.sources.stored import VersionedTable
from lakelearn.sources.workspace import (
    materialize,
    resolve_output_folder,
    releases_scratch,
)

MODEL_KEYS = ["model_name"]


@releases_scratch
def score_recalibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each model's fraud scores by isotonic regression, holding out its last month for testing.

    Writes the breakpoints to the ``maps`` table. Returns the test predictions with their ``calibrated``
    score and the model's Brier score before and after. A model with only one month of data yields no rows.
    """
    month = trunc(col("served_at").cast("date"), "month").alias("month")
    scores = read_labelled_scores(spark, data_dir, "served_at").select(
        *MODEL_KEYS, "request_id", "fraud_score", "fraud", month
    )
    scores = materialize(scores)
    scores = lookup(
        scores,
        materialize(scores.groupBy(MODEL_KEYS).agg(F.max("month").alias("last_month"))),
        MODEL_KEYS,
    )
    breakpoints = fit_isotonic(
        scores.filter("month < last_month"), MODEL_KEYS, "fraud_score", col("fraud")
    )
    calibrators = VersionedTable(
        resolve_output_folder(spark, output_dir, "score_recalibration") / "maps"
    ).replace(breakpoints)

    calibrated = materialize(
        apply_isotonic(
            scores.filter("month = last_month"), calibrators, MODEL_KEYS, "fraud_score"
        )
    )
    brier_scores = calibrated.groupBy(MODEL_KEYS).agg(
        expr("avg(pow(fraud_score - int(fraud), 2)) AS brier_before"),
        expr("avg(pow(calibrated - int(fraud), 2)) AS brier_after"),
    )
    return lookup(
        calibrated.select(*MODEL_KEYS, "request_id", "fraud_score", "calibrated"),
        materialize(brier_scores),
        MODEL_KEYS,
    )
