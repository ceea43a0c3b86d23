"""Paired comparisons of the served models."""

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, pandas_udf, struct, when

from lakelearn.functions.numeric import ratio_or_zero
from lakelearn.operators.revisions import with_latest_outcome
from lakelearn.sources.tables import OUTCOMES, PREDICTION_LOG
from lakelearn.sources.workspace import materialize

_COUNT_CONDITIONS = {
    "n": "true",
    "hits": "is_right",
    "wins": "is_right AND NOT baseline_is_right",
    "losses": "baseline_is_right AND NOT is_right",
}


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the baseline (the one with the most predictions) on labelled requests both scored.

    ``wins`` and ``losses`` count the requests where only the model or only the baseline was correct.
    ``p_value`` comes from McNemar's test, under the null hypothesis that both are equally accurate.
    """
    log = PREDICTION_LOG.read(spark, data_dir)
    models = materialize(
        log.groupBy("model_name").agg(
            expr("count(DISTINCT request_id, predicted) AS answers")
        )
    )
    baseline = (
        models.agg(F.min(struct(-col("answers"), "model_name"))["model_name"]).first()[
            0
        ]
        or ""
    )

    predictions = PREDICTION_LOG.read_distinct(spark, data_dir, "predicted").where(
        "predicted IS NOT NULL"
    )
    labelled = with_latest_outcome(predictions, OUTCOMES.read(spark, data_dir)).where(
        "actual IS NOT NULL"
    )
    # A request has one row per model, and the join has already co-located those rows.
    baseline_correct = F.max(when(col("model_name") == baseline, col("is_right")))
    paired = labelled.withColumn("is_right", expr("predicted = actual"))
    paired = paired.withColumn(
        "baseline_is_right", baseline_correct.over(Window.partitionBy("request_id"))
    )
    paired = paired.where("baseline_is_right IS NOT NULL").groupBy("model_name")
    counts = paired.agg(
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in _COUNT_CONDITIONS.items()
        )
    )

    challengers = (
        models.where(col("model_name") != baseline)
        .join(counts, "model_name", "left")
        .fillna(0)
    )
    statistic = ratio_or_zero(expr("pow(wins - losses, 2)"), expr("wins + losses"))
    return challengers.select(
        "model_name",
        lit(baseline).alias("baseline"),
        "n",
        "wins",
        "losses",
        expr("try_divide(hits, n) AS accuracy"),
        expr("try_divide(hits - wins + losses, n) AS baseline_accuracy"),
        statistic.alias("statistic"),
        pandas_udf(_chi_squared_p_value, "double")(statistic).alias("p_value"),
    )


def _chi_squared_p_value(statistics: pd.Series) -> pd.Series:
    """Compute chi-squared p-values for one degree of freedom. Runs in Python because Spark has no ``erfc``."""
    return statistics.map(lambda statistic: math.erfc(math.sqrt(statistic / 2)))
