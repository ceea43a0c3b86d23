"""Streaming aggregation of ticket token counts for a naive Bayes topic model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, lit, when

from lakelearn.functions.text import NO_TOKEN, tokens
from lakelearn.operators.joins import lookup
from lakelearn.sources.stored import CountTable
from lakelearn.sources.tables import TICKETS
from lakelearn.sources.workspace import materialize, resolve_output_folder
from lakelearn.streaming.runner import deduplicate_stream, run_available_now


def stream_topic_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ``counts`` table of token counts per topic from labelled tickets.

    The table stores each topic's ticket count under the empty token. Every result row includes its
    topic's ticket count and total token count.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_topic_counts")
    count_table = CountTable(
        folder / "counts", ["topic", "token"], "topic string, token string, n bigint"
    )
    tickets_df = (
        TICKETS.read_stream(spark, data_dir)
        .filter("topic IS NOT NULL")
        .select("ticket_id", "body", "topic")
    )
    occurrences_df = deduplicate_stream(tickets_df, TICKETS.identity).select(
        "topic",
        explode(array_append(tokens("body"), NO_TOKEN)).alias("token"),
        lit(1).alias("n"),
    )
    run_available_now(occurrences_df, folder, count_table.add)

    counts_df = count_table.read()
    is_token = col("token") != NO_TOKEN
    totals_df = counts_df.groupBy("topic").agg(
        F.sum(when(~is_token, col("n"))).alias("topic_tickets"),
        F.sum(when(is_token, col("n"))).alias("topic_tokens"),
    )
    return lookup(counts_df.filter(is_token), materialize(totals_df), ["topic"])
