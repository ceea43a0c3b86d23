"""Stratified and grouped fold assignment for cross-validation."""

from pyspark.sql import DataFrame, SparkSession

from lakelearn.operators.folds import assign_stratified_folds, assign_grouped_folds
from lakelearn.operators.sizing import repartition_small_input
from lakelearn.sources.tables import DOCUMENTS, TICKETS


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each topic's tickets to five folds round-robin in id order, so rare topics are spread evenly."""
    tickets = TICKETS.read_distinct(spark, data_dir, "topic").filter(
        "topic IS NOT NULL"
    )
    return assign_stratified_folds(tickets, "ticket_id", "topic")


def copy_safe_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to five folds, keeping duplicate texts in the same fold to prevent train/test leakage."""
    return assign_grouped_folds(
        repartition_small_input(DOCUMENTS.read(spark, data_dir), "doc_id"),
        "doc_id",
        "text",
    )
