"""Daily confusion matrix counts from streams of predictions and ground-truth outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakelearn.operators.metrics import confusion_counts
from lakelearn.operators.revisions import with_first_outcome
from lakelearn.sources.stored import CountTable
from lakelearn.sources.tables import OUTCOMES, PREDICTION_LOG
from lakelearn.sources.workspace import resolve_output_folder
from lakelearn.streaming.history import HistoryTable, compute_count_deltas
from lakelearn.streaming.requests import (
    union_events,
    select_outcomes,
    select_predictions,
)
from lakelearn.streaming.runner import run_available_now

OUTCOME_WINDOW_HOURS = 168

_KEYS = ["model_name", "served_day", "actual", "predicted"]
_COUNTS_SCHEMA = (
    "model_name string, served_day date, actual string, predicted string, n bigint"
)


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each model's daily confusion matrix in the ``counts`` table, using the first outcome within a week.

    A prediction counts as ``unjudged`` until an outcome arrives, and is reassigned if an earlier outcome
    arrives out of order. A stream-stream join could do neither without dropping late rows.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_daily_confusion")
    history = HistoryTable(folder / "events", "request_id")
    counts = CountTable(folder / "counts", _KEYS, _COUNTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df, new_df = history.record(batch_df, batch_id)
        counts.add(
            compute_count_deltas(
                _compute_daily_confusion(existing_df),
                _compute_daily_confusion(existing_df.union(new_df)),
                _KEYS,
            ),
            batch_id,
        )

    predictions = PREDICTION_LOG.read_stream(spark, data_dir).filter(
        "predicted IS NOT NULL"
    )
    outcomes = OUTCOMES.read_stream(spark, data_dir).filter("actual IS NOT NULL")
    run_available_now(union_events(predictions, outcomes), folder, process_batch)
    return counts.read()


def _compute_daily_confusion(events: DataFrame) -> DataFrame:
    joined_df = with_first_outcome(
        select_predictions(events), select_outcomes(events), OUTCOME_WINDOW_HOURS
    )
    return confusion_counts(
        joined_df.withColumn("served_day", col("served_at").cast("date")), _KEYS[:2]
    )
