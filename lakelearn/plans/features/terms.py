"""Vocabularies and term weights."""

from pyspark.sql import DataFrame, SparkSession

from lakelearn.functions.splits import is_held_out
from lakelearn.operators import terms
from lakelearn.operators.sizing import repartition_small_input
from lakelearn.sources.tables import DOCUMENTS, TICKETS


def training_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the tokens found in at least two training tickets and report each one's coverage of held-out text."""
    tickets = TICKETS.read_distinct(spark, data_dir, "body")
    return terms.build_vocabulary(
        tickets, "body", is_held_out("ticket_id"), min_texts=2
    )


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies and TF-IDF weights for each document."""
    return terms.tf_idf(
        repartition_small_input(DOCUMENTS.read(spark, data_dir), "doc_id").select(
            "doc_id", "text"
        ),
        "text",
    )


def topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty tokens with the highest mean TF-IDF weight in each topic's tickets."""
    tickets = TICKETS.read_distinct(spark, data_dir, "body", "topic").filter(
        "topic IS NOT NULL"
    )
    return terms.extract_keywords(tickets, "body", "topic", count=20)


def topic_token_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 200 most discriminative tokens in the training tickets, for a compact topic classifier."""
    tickets = TICKETS.read_distinct(spark, data_dir, "body", "topic").filter(
        "topic IS NOT NULL"
    )
    return terms.select_tokens(
        tickets.filter(~is_held_out("ticket_id")), "body", "topic", count=200
    )
