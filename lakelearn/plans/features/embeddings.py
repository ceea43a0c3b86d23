"""Word embeddings trained on ticket text."""

from pyspark.sql import DataFrame, SparkSession

from lakelearn.operators.word_vectors import fit_word_vectors
from lakelearn.sources.stored import VersionedTable
from lakelearn.sources.tables import TICKETS
from lakelearn.sources.workspace import resolve_output_folder, releases_scratch


@releases_scratch
def word_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train 32-dimensional embeddings for tokens that occur at least five times.

    Tokens used in similar contexts get similar vectors. Overwrites and returns the ``embeddings`` table.
    """
    vectors = fit_word_vectors(
        TICKETS.read_distinct(spark, data_dir, "body"),
        "body",
        width=32,
        min_occurrences=5,
    )
    return VersionedTable(
        resolve_output_folder(spark, output_dir, "word_embeddings") / "embeddings"
    ).replace(vectors)
