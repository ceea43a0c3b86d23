"""Survival analysis of member retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakelearn.operators.survival import kaplan_meier
from lakelearn.sources.tables import MEMBERS
from lakelearn.sources.workspace import releases_scratch


@releases_scratch
def member_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve over member tenure for each tier.

    Members who have not churned are right-censored at their observed tenure. A null tier forms its own group.
    """
    members = MEMBERS.read(spark, data_dir).filter(
        "churned IN (0, 1) AND tenure_days >= 0"
    )
    return kaplan_meier(members, ["tier"], "tenure_days", col("churned") == 1)
