"""Kaplan-Meier survival curves with Greenwood's standard error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr

from lakelearn.operators.ordering import with_running_totals


def kaplan_meier(
    df: DataFrame, group_cols: Sequence[str], time_col: str, event_observed: Column
) -> DataFrame:
    """Return ``at_risk`` and ``departed`` counts, ``survival`` and its ``std_error`` per group and distinct time.

    Rows without an observed event are right-censored at their time. The standard error is null once
    survival reaches 0.
    """
    counts = df.groupBy(*group_cols, time_col).agg(
        count("*").alias("ended"), count_if(event_observed).alias("departed")
    )
    counts = with_running_totals(counts, group_cols, [time_col], ["ended"])
    terms = counts.withColumn(
        "at_risk", expr("total_ended - running_ended + ended")
    ).selectExpr(
        *group_cols,
        time_col,
        "at_risk",
        "departed",
        "IF(departed < at_risk, log1p(-departed / at_risk), 0) AS log_share",
        "IF(departed < at_risk, departed / at_risk / (at_risk - departed), 0) AS variance",
    )
    return with_running_totals(
        terms, group_cols, [time_col], ["log_share", "variance"]
    ).selectExpr(
        *group_cols,
        time_col,
        "at_risk",
        "departed",
        "IF(departed < at_risk, exp(running_log_share), 0) AS survival",
        "IF(departed < at_risk, exp(running_log_share) * sqrt(running_variance), NULL) AS std_error",
    )
