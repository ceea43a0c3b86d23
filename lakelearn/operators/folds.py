"""Stratified and grouped folds, which depend on other rows. For folds by id alone, see ``functions.splits``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from lakelearn.functions.splits import FOLDS, assign_fold
from lakelearn.functions.text import token_fingerprint
from lakelearn.operators.joins import lookup
from lakelearn.operators.ordering import with_row_index
from lakelearn.sources.workspace import materialize


def assign_stratified_folds(
    df: DataFrame, key: str, label_col: str, num_folds: int = FOLDS
) -> DataFrame:
    """Assign each class's rows to folds round-robin in ``key`` order, so per-class fold sizes differ by at most 1."""
    return with_row_index(df, [label_col], [key], "fold").withColumn(
        "fold", assign_fold("fold", num_folds)
    )


def assign_grouped_folds(
    df: DataFrame, key: str, text_col: str, num_folds: int = FOLDS
) -> DataFrame:
    """Assign texts with the same tokens a shared ``group_id`` (their smallest key), ``group_size`` and ``fold``.

    Only fingerprints are aggregated, and only groups with duplicates are joined back.
    """
    hashed_df = materialize(
        df.select(key, token_fingerprint(text_col).alias("fingerprint"))
    )
    groups_df = hashed_df.groupBy("fingerprint").agg(
        F.min(key).alias("group_id"), count("*").alias("group_size")
    )
    assigned_df = lookup(
        hashed_df,
        materialize(groups_df.filter("group_size > 1")),
        ["fingerprint"],
        "left",
    ).select(
        key,
        coalesce("group_id", key).alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
    return assigned_df.withColumn("fold", assign_fold("group_id", num_folds))
