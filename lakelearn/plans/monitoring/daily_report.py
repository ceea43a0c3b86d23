"""Daily metrics for the served models, updated incrementally as late and revised labels arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from lakelearn.operators.revisions import with_latest_outcome
from lakelearn.plans.monitoring.quality import FRAUD_LABEL
from lakelearn.sources.folders import Folder
from lakelearn.sources.stored import UpsertTable
from lakelearn.sources.tables import OUTCOMES, PREDICTION_LOG
from lakelearn.sources.workspace import resolve_output_folder, releases_scratch
from lakelearn.streaming.history import HistoryTable, compute_count_deltas
from lakelearn.streaming.requests import (
    union_events,
    select_outcomes,
    select_predictions,
)

REPORT_KEYS = ["model_name", "served_day"]

# The report stores these counts alongside its ratios, so later loads can update them incrementally.
COUNT_CONDITIONS = {
    "requests": "true",
    "failed": "predicted IS NULL",
    "judged": "predicted IS NOT NULL AND actual IS NOT NULL",
    "correct": "predicted = actual",
    "alarms": f"predicted = '{FRAUD_LABEL}' AND actual IS NOT NULL",
    "frauds": f"predicted IS NOT NULL AND actual = '{FRAUD_LABEL}'",
    "caught": f"predicted = '{FRAUD_LABEL}' AND actual = '{FRAUD_LABEL}'",
}


@releases_scratch
def daily_model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ``report`` table with each model's daily accuracy, precision and recall.

    The input can be a full or incremental load, and may overlap earlier loads. Returns the stored report.
    """
    folder = resolve_output_folder(spark, output_dir, "daily_model_report")
    report = update_report(
        folder, PREDICTION_LOG.read(spark, data_dir), OUTCOMES.read(spark, data_dir)
    )
    return report.drop("alarms", "frauds", "caught")


def update_report(
    folder: Folder, predictions: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Recompute counts for requests with new events, and upsert the days on which they were served.

    The report is written last and commits the version, so an interrupted load has no visible effect.
    """
    report = UpsertTable(folder / "report", REPORT_KEYS)
    version = report.versions.next_version()
    old_events, new_events = HistoryTable(folder / "events", "request_id").record(
        union_events(predictions, outcomes), version
    )
    if version and new_events.isEmpty():
        return report.read()
    events = old_events.union(new_events)
    counts = compute_count_deltas(
        _aggregate_daily_counts(old_events),
        _aggregate_daily_counts(events),
        REPORT_KEYS,
    ).withColumn("touched", lit(True))
    if version:
        counts = counts.unionByName(
            report.read().select(
                *REPORT_KEYS, *COUNT_CONDITIONS, lit(False).alias("touched")
            )
        )
    totals = counts.groupBy(REPORT_KEYS).agg(
        F.max("touched").alias("touched"),
        *(F.sum(name).alias(name) for name in COUNT_CONDITIONS),
    )
    report.upsert(
        totals.filter("touched").selectExpr(
            *REPORT_KEYS,
            *COUNT_CONDITIONS,
            "try_divide(correct, judged) AS accuracy",
            "try_divide(caught, alarms) AS fraud_precision",
            "try_divide(caught, frauds) AS fraud_recall",
        ),
        version,
    )
    return report.read()


def _aggregate_daily_counts(events: DataFrame) -> DataFrame:
    predictions = with_latest_outcome(
        select_predictions(events), select_outcomes(events)
    )
    by_model_day = predictions.groupBy(
        "model_name", col("served_at").cast("date").alias("served_day")
    )
    return by_model_day.agg(
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in COUNT_CONDITIONS.items()
        )
    )
