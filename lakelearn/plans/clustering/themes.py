"""Unsupervised clustering of ticket text into themes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from lakelearn.functions.text import TOKEN_PATTERN
from lakelearn.operators.terms import extract_keywords
from lakelearn.operators.text_models import TfIdfVectorizer, ThemeClusterer
from lakelearn.sources.stored import VersionedTable
from lakelearn.sources.tables import TICKETS
from lakelearn.sources.workspace import (
    materialize,
    resolve_output_folder,
    releases_scratch,
)

NUM_THEMES = 20
TOP_TOKENS_PER_THEME = 10


@releases_scratch
def ticket_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the tickets by their TF-IDF vectors. A ticket without tokens has a null ``cluster``.

    Writes each cluster's size and top tokens to the ``themes`` table.
    """
    has_tokens = coalesce(col("body").rlike(TOKEN_PATTERN), lit(False))
    tickets = materialize(
        TICKETS.read_distinct(spark, data_dir, "body").withColumn("worded", has_tokens)
    )
    texts = tickets.filter("worded").drop("worded")
    assignments = tickets.filter("NOT worded").selectExpr(
        "ticket_id", "int(NULL) AS cluster"
    )

    vectorizer = TfIdfVectorizer.fit(texts, "ticket_id", "body")
    if vectorizer:
        vectors = materialize(vectorizer.transform(texts, "ticket_id", "body"))
        assignments = assignments.unionByName(
            ThemeClusterer.fit(vectors, "ticket_id", NUM_THEMES).assign(vectors)
        )
    assignments = materialize(assignments)

    clustered = assignments.filter("cluster IS NOT NULL")
    keywords = extract_keywords(
        texts.join(clustered, "ticket_id"), "body", "cluster", TOP_TOKENS_PER_THEME
    ).groupBy("cluster")
    top_tokens = keywords.agg(
        sort_array(collect_list(struct("rank", "token")))["token"].alias("tokens")
    )
    themes = (
        clustered.groupBy("cluster")
        .agg(count("*").alias("size"))
        .join(top_tokens, "cluster")
    )
    VersionedTable(
        resolve_output_folder(spark, output_dir, "ticket_clusters") / "themes"
    ).replace(themes)
    return assignments
