"""Numeric scaling and categorical encoding, fitted on the training rows only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat

from lakelearn.functions.splits import assign_split
from lakelearn.operators.scaling import (
    approximate_quartiles,
    fit_categories,
    fit_scales,
    standardize,
)
from lakelearn.operators.sizing import small_table
from lakelearn.sources.stored import VersionedTable
from lakelearn.sources.tables import CUSTOMER, MEMBER_MEASURES, MEMBERS
from lakelearn.sources.workspace import resolve_output_folder

_FEATURE_METADATA_SCHEMA = "position int, name string, mean double, deviation double, category string, share double"


def standardize_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert account balances to z-scores using the training split's mean and standard deviation."""
    customers = CUSTOMER.read(spark, data_dir).withColumn(
        "split", assign_split("c_custkey")
    )
    (scale,) = fit_scales(customers.filter("split = 'train'"), ["c_acctbal"])
    return customers.select("c_custkey", "split", scale.z_score().alias("z"))


def member_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a complete feature vector per member: standardized numeric features, then one-hot categories.

    Tiers and districts found in less than 1% of the training rows are not encoded. The ``positions`` table
    maps each zero-based feature index to its name and fitted statistics.
    """
    members = read_members_with_churn_split(spark, data_dir)
    train = members.filter("split = 'train'")
    scales = fit_scales(train, [*MEMBER_MEASURES, "fee_rate"])
    categories = fit_categories(train, ["tier", "district"], min_share=0.01)

    metadata_rows = [(*scale, None, None) for scale in scales]
    metadata_rows += [
        (f"{column}={value}", None, None, value, share)
        for column, value, share in categories
    ]
    metadata = small_table(
        spark,
        [(i, *row) for i, row in enumerate(metadata_rows)],
        _FEATURE_METADATA_SCHEMA,
    )
    VersionedTable(
        resolve_output_folder(spark, output_dir, "member_feature_matrix") / "positions"
    ).replace(metadata)

    one_hot = array(*(category.indicator() for category in categories)).cast(
        "array<double>"
    )
    return members.select(
        "member_id", "split", concat(standardize(scales), one_hot).alias("features")
    )


def robust_scaler_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and quartiles of each numeric member feature, for outlier-robust scaling."""
    return approximate_quartiles(MEMBERS.read(spark, data_dir), MEMBER_MEASURES)


def read_members_with_churn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read members and add a ``split`` column. Members without a churn label of 0 or 1 are only scored."""
    return MEMBERS.read(spark, data_dir).withColumn(
        "split", assign_split("member_id", col("churned").isin(0, 1))
    )
