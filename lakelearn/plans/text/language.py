"""Evaluation of a naive Bayes classifier for document language."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from lakelearn.functions.splits import assign_fold, is_held_out
from lakelearn.operators.metrics import class_report, confusion_counts
from lakelearn.operators.naive_bayes import NaiveBayes, cross_validate
from lakelearn.operators.sizing import repartition_small_input
from lakelearn.sources.tables import DOCUMENTS


def language_holdout_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and compute confusion counts on the rest.

    Returns one row per observed pair of ``actual`` and ``predicted`` language. This is the library's
    introductory job and the CLI default.
    """
    documents = _read_labelled_documents(spark, data_dir)
    model = NaiveBayes.fit(documents.filter(~is_held_out("doc_id")), "text", "actual")
    return confusion_counts(
        model.predict(documents.filter(is_held_out("doc_id")), "doc_id", "text")
    )


def language_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the language classifier's accuracy and macro F1 on each of five folds."""
    predictions = cross_validate(
        _read_labelled_documents(spark, data_dir),
        "doc_id",
        "text",
        "actual",
        assign_fold("doc_id"),
    )
    class_metrics = class_report(predictions, ["fold"])
    return class_metrics.groupBy("fold").agg(
        F.sum("support").alias("n_test"),
        F.sum("hits").alias("correct"),
        (F.sum("hits") / F.sum("support")).alias("accuracy"),
        avg("f1").alias("macro_f1"),
    )


def _read_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = repartition_small_input(DOCUMENTS.read(spark, data_dir), "doc_id")
    return documents.filter("lang IS NOT NULL").withColumnRenamed("lang", "actual")
