"""Evaluation metrics for predicted classes and scores, grouped by the ``by`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lag,
    least,
    lit,
    try_divide,
)

from lakelearn.functions.numeric import ratio_or_zero
from lakelearn.operators.ordering import with_running_totals
from lakelearn.sources.workspace import materialize


def confusion_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` for each observed pair of ``actual`` and ``predicted``."""
    return df.groupBy(*by, "actual", "predicted").agg(count("*").alias("n"))


def confusion_matrix(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's confusion matrix, including empty cells, with each cell's ``share`` of the actual class.

    Rows are aggregated first, so the full grid is built from the class names alone.
    """
    counts = materialize(confusion_counts(df, by))
    classes = _class_totals(counts, by)
    actual = classes.select(*by, col("class_name").alias("actual"), "support")
    predicted = classes.select(*by, col("class_name").alias("predicted"))
    cells = (
        actual.join(predicted, list(by))
        .join(counts, [*by, "actual", "predicted"], "left")
        .fillna({"n": 0})
    )
    return cells.select(
        *by, "actual", "predicted", "n", try_divide("n", "support").alias("share")
    )


def class_report(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 per actual or predicted class, plus the group's macro and weighted F1."""
    window = Window.partitionBy(*by)
    support = col("support")
    return (
        _class_totals(confusion_counts(df, by), by)
        .withColumn("precision", ratio_or_zero("hits", "n_predicted"))
        .withColumn("recall", ratio_or_zero("hits", support))
        .withColumn("f1", ratio_or_zero(2 * col("hits"), support + col("n_predicted")))
        .withColumn("macro_f1", avg("f1").over(window))
        .withColumn(
            "weighted_f1",
            F.sum(col("f1") * support).over(window) / F.sum(support).over(window),
        )
    )


def threshold_curve(
    df: DataFrame, by: Sequence[str], score_col: str, is_positive: Column
) -> DataFrame:
    """Compute ROC and precision-recall points, using each distinct score as an inclusive threshold."""
    return _counts_by_threshold(df, by, score_col, is_positive).selectExpr(
        *by,
        "threshold",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision",
        "try_divide(tp, total_positives) AS recall",
        "try_divide(fp, total_negatives) AS false_positive_rate",
    )


def score_metrics(
    df: DataFrame, by: Sequence[str], score_col: str, is_positive: Column
) -> DataFrame:
    """Compute the exact ROC AUC, average precision and Brier score. Tied pairs count as half in the AUC."""
    concordant_pairs = "sum(negatives * (tp - positives / 2))"
    squared_errors = (
        "sum(positives * pow(1 - threshold, 2) + negatives * pow(threshold, 2))"
    )
    return (
        _counts_by_threshold(df, by, score_col, is_positive)
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            expr(
                f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS roc_auc"
            ),
            expr(
                "try_divide(sum(positives * (tp / (tp + fp))), sum(positives)) AS average_precision"
            ),
            expr(f"{squared_errors} / sum(positives + negatives) AS brier"),
        )
    )


def calibration(
    df: DataFrame, by: Sequence[str], score_col: str, is_positive: Column, bins: int
) -> DataFrame:
    """Compute ``n``, ``mean_score`` and the observed ``positive_rate`` per equal-width score ``bin`` in [0, 1].

    ``calibration_error`` is the group's mean absolute difference between score and rate, weighted by ``n``.
    """
    binned = df.groupBy(*by, _bin(score_col, bins).alias("bin")).agg(
        count("*").alias("n"),
        avg(score_col).alias("mean_score"),
        avg(is_positive.cast("int")).alias("positive_rate"),
    )
    window = Window.partitionBy(*by)
    weighted_error = expr("n * abs(mean_score - positive_rate)")
    return binned.withColumn(
        "calibration_error",
        F.sum(weighted_error).over(window) / F.sum("n").over(window),
    )


def score_drift(
    df: DataFrame, by: Sequence[str], period_col: str, score_col: str, bins: int
) -> DataFrame:
    """Compute each period's ``n``, ``mean_score`` and population ``stability_index`` against the previous period.

    Bin counts are smoothed by adding 0.5, so that an empty bin does not make the index infinite.
    """
    proportions = (
        (count_if(col("bin") == i) + 0.5) / (count("*") + bins / 2) for i in range(bins)
    )
    periods = (
        df.withColumn("bin", _bin(score_col, bins))
        .groupBy(*by, period_col)
        .agg(
            count("*").alias("n"),
            avg(score_col).alias("mean_score"),
            array(*proportions).alias("now"),
        )
        .withColumn(
            "earlier", lag("now").over(Window.partitionBy(*by).orderBy(period_col))
        )
    )
    psi = "aggregate(zip_with(now, earlier, (p, q) -> (p - q) * ln(p / q)), 0D, (total, term) -> total + term)"
    return periods.select(
        *by, period_col, "n", "mean_score", expr(psi).alias("stability_index")
    )


def _bin(score_col: str, bins: int) -> Column:
    return least(floor(col(score_col) * bins), lit(bins - 1)).cast("int")


def _class_totals(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    unpivoted = expr(
        "stack(2, actual, n, 0L, IF(actual = predicted, n, 0L), predicted, 0L, n, 0L)"
        " AS (class_name, support, n_predicted, hits)"
    )
    totals = (F.sum(name).alias(name) for name in ("support", "n_predicted", "hits"))
    return counts.select(*by, unpivoted).groupBy(*by, "class_name").agg(*totals)


def _counts_by_threshold(
    df: DataFrame, by: Sequence[str], score_col: str, is_positive: Column
) -> DataFrame:
    """Count positives and negatives at each distinct score, at or above that score, and in total."""
    counts = df.groupBy(*by, col(score_col).alias("threshold")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    totals = with_running_totals(
        counts, by, [desc("threshold")], ["positives", "negatives"]
    )
    return totals.withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    )
