"""Validation of the ticket topic classifiers: hyperparameter search, backtesting and a TF-IDF model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, greatest, trunc, unix_date

from lakelearn.functions.splits import FOLDS, assign_fold, assign_split
from lakelearn.operators.classifiers import MulticlassClassifier
from lakelearn.operators.naive_bayes import backtest, cross_validate
from lakelearn.operators.sizing import collect_bounded, small_table
from lakelearn.operators.text_models import TfIdfVectorizer, sparse_logistic_regression
from lakelearn.settings import LOGISTIC_STEPS
from lakelearn.sources.tables import TICKETS
from lakelearn.sources.workspace import materialize, releases_scratch

SMOOTHING_VALUES = (0.01, 0.1, 1.0, 10.0)


@releases_scratch
def smoothing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the topic classifier for each smoothing value and flag the ``best`` one.

    Folds are grouped by member to prevent leakage from the same author appearing in train and test data.
    """
    tickets = TICKETS.read_distinct(spark, data_dir, "member_id", "body", "topic")
    fold = assign_fold(coalesce("member_id", "ticket_id"))
    predictions = cross_validate(
        tickets, "ticket_id", "body", "topic", fold, SMOOTHING_VALUES
    )
    results = collect_bounded(
        _count_correct(predictions, "alpha", "fold"),
        len(SMOOTHING_VALUES) * FOLDS,
        "trials",
    )
    best_alpha = max(
        SMOOTHING_VALUES,
        key=lambda alpha: sum(row.correct for row in results if row.alpha == alpha),
    )
    schema = "alpha double, fold int, n_test bigint, correct bigint, best boolean"
    return small_table(
        spark, [(*row, row.alpha == best_alpha) for row in results], schema
    )


@releases_scratch
def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining of the topic classifier to measure accuracy under vocabulary drift.

    Each month's model is trained only on tickets both opened and received before the start of that month.
    """
    tickets = TICKETS.read_distinct(
        spark, data_dir, "opened_at", "received_at", "body", "topic"
    )
    opened_month = _month_start_epoch_day(col("opened_at"))
    available_month = _month_start_epoch_day(greatest("opened_at", "received_at"))
    predictions = backtest(
        tickets.filter("opened_at IS NOT NULL"),
        "ticket_id",
        "body",
        "topic",
        opened_month,
        available_month,
    )
    return _count_correct(predictions, "period", "n_train").selectExpr(
        "date_from_unix_date(period) AS month_start",
        "n_train",
        "n_test",
        "correct",
        "correct / n_test AS accuracy",
    )


def topic_tf_idf_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticket's topic using logistic regression on TF-IDF vectors.

    The vocabulary, IDF weights and model are fitted on the ``train`` split only. Returns an empty
    DataFrame if that split has fewer than two topics.
    """
    split = assign_split("ticket_id", col("topic").isNotNull())
    tickets = materialize(
        TICKETS.read_distinct(spark, data_dir, "body", "topic").withColumn(
            "split", split
        )
    )
    train = tickets.filter("split = 'train'")
    vectorizer = TfIdfVectorizer.fit(train, "ticket_id", "body")
    classifier = None
    if vectorizer:
        train_features = vectorizer.transform(train, "ticket_id", "body")
        classifier = MulticlassClassifier.fit(
            train_features,
            "ticket_id",
            "topic",
            lambda _, size: sparse_logistic_regression(size),
            LOGISTIC_STEPS,
        )
    if classifier is None:
        return small_table(
            spark,
            [],
            "ticket_id bigint, split string, predicted string, probability double",
        )
    return classifier.predict(
        vectorizer.transform(tickets.drop("topic"), "ticket_id", "body")
    )


def _month_start_epoch_day(timestamp: Column) -> Column:
    """Return the first day of the month as days since the Unix epoch."""
    return unix_date(trunc(timestamp.cast("date"), "month"))


def _count_correct(predictions: DataFrame, *group_cols: str) -> DataFrame:
    return predictions.groupBy(*group_cols).agg(
        count("*").alias("n_test"), expr("count_if(topic = predicted) AS correct")
    )
