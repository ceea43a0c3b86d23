"""Training and batch scoring for the stored naive Bayes topic model."""

from pyspark.sql import DataFrame, SparkSession

from lakelearn.operators.naive_bayes import NaiveBayes, model_table
from lakelearn.sources.stored import DailyTable, VersionedTable
from lakelearn.sources.tables import TICKETS
from lakelearn.sources.workspace import resolve_output_folder, releases_scratch


@releases_scratch
def topic_model_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the topic model on all labelled tickets and publish it to the ``model`` table.

    Returns the stored rows: one per observed (topic, token) pair, plus an empty-token row per topic as the
    default for tokens unseen in that topic. The previous model stays readable until the new one is committed.
    """
    model = model_table(
        TICKETS.read_distinct(spark, data_dir, "body", "topic"), "body", "topic"
    )
    return VersionedTable(
        resolve_output_folder(spark, output_dir, "topic_model_build") / "model"
    ).replace(model)


@releases_scratch
def topic_batch_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the topic model, then use the stored model to predict a topic for each unlabelled ticket."""
    folder = resolve_output_folder(spark, output_dir, "topic_batch_scoring")
    topic_model_build(spark, data_dir, folder.path)
    return score_tickets(spark, data_dir, folder.path)


def score_tickets(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Score the unlabelled tickets with the ``model`` in ``output_dir``, and return the stored predictions.

    The ``predictions`` table is partitioned by ``received_day``. Each run overwrites the partitions it scores.
    """
    folder = resolve_output_folder(spark, output_dir, "score_tickets")
    model = NaiveBayes.from_table(VersionedTable(folder / "model").read(), "topic")
    tickets = TICKETS.read_distinct(
        spark, data_dir, "received_at", "body", "topic"
    ).filter("topic IS NULL")
    unlabelled = tickets.selectExpr(
        "ticket_id", "date(received_at) AS received_day", "body"
    )
    predictions = model.predict(unlabelled, "ticket_id", "body").select(
        "ticket_id", "received_day", "predicted", "probability", "known_tokens"
    )
    return DailyTable(folder / "predictions", "received_day").replace_days(
        predictions, "ticket_id"
    )
