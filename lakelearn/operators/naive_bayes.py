"""Multinomial naive Bayes for text.

A class's score is its log prior plus, for every occurrence of a token seen in training,
``ln((occurrences in the class + alpha) / (tokens in the class + alpha * vocabulary size))``.
The class with the highest score to 6 decimals is predicted, and ties go to the class that sorts first.

The log likelihood is stored in two parts: ``log_unseen``, its value for a token unseen in the class,
and the token's ``gain`` over that baseline. Gains are stored with one row per token and one array element
per class, so scoring takes one lookup and one aggregation. Only per-class statistics are collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    broadcast,
    col,
    concat,
    count_distinct,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    log,
    log1p,
    transform,
    try_divide,
    when,
)

from lakelearn.functions.numeric import double_array, tie_key
from lakelearn.functions.text import NO_TOKEN, tokens
from lakelearn.operators.array_sums import sum_arrays
from lakelearn.operators.joins import lookup, lookup_vocabulary
from lakelearn.operators.sizing import ModelTooLarge, collect_bounded, small_table
from lakelearn.settings import MAX_CLASS_PERIODS, MAX_CLASSES
from lakelearn.sources.workspace import materialize

_MODEL_SCHEMA = "period int, n_train bigint, trial int, alpha double, log_priors array<double>, log_unseen array<double>"


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model. ``vocabulary`` has ``token``, its ``frequency``, and per-class ``counts`` and ``gains``."""

    classes: list[str]
    log_priors: list[float]
    log_unseen: list[float | None]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, text_col: str, label_col: str, alpha: float = 1.0
    ) -> NaiveBayes:
        """Fit a model on the labelled rows."""
        df = df.filter(col(label_col).isNotNull())
        classes = sorted(
            name
            for (name,) in collect_bounded(
                df.select(label_col).distinct(), MAX_CLASSES, "classes"
            )
        )
        occurrences = _token_occurrences(df, text_col, label_col, classes)
        counts = sum_arrays(
            occurrences,
            ["token"],
            len(classes),
            {"counts": "int(class = {i})"},
            {"frequency": "1"},
        )
        vocabulary = materialize(counts.withColumn("gains", _gains([alpha])))
        totals = _class_totals(vocabulary, [], len(classes)).first()
        return cls(
            classes,
            *_class_terms(totals, alpha),
            vocabulary.filter(col("token") != NO_TOKEN),
        )

    def predict(self, df: DataFrame, key_col: str, text_col: str) -> DataFrame:
        """Replace ``text_col`` with ``predicted``, its ``probability`` and the number of ``known_tokens``.

        ``key_col`` must be unique. Other columns are preserved. A model with no classes returns no rows.
        """
        df = df.select(key_col, *df.drop(key_col).columns)
        scored = _sum_gains(
            df if self.classes else df.limit(0),
            text_col,
            self.vocabulary,
            [],
            len(self.classes),
        )
        terms = {
            "log_priors": double_array(self.log_priors),
            "log_unseen": double_array(self.log_unseen),
        }
        return _with_prediction(scored.withColumns(terms), self.classes)

    @classmethod
    def from_table(cls, table: DataFrame, label_col: str) -> NaiveBayes:
        """Load a model from the output of ``model_table``."""
        per_class = collect_bounded(
            table.filter(col("token") == NO_TOKEN), MAX_CLASSES, "classes"
        )
        per_class.sort(key=lambda row: row[label_col])
        classes = [row[label_col] for row in per_class]
        log_unseen = [row.log_likelihood for row in per_class]
        per_token = table.filter(col("token") != NO_TOKEN).withColumn(
            "class", _class_index(label_col, classes)
        )
        per_token = per_token.withColumn(
            "gain", col("log_likelihood") - get(double_array(log_unseen), "class")
        )
        array_exprs = {
            "counts": "IF(class = {i}, n, 0)",
            "gains": "IF(class = {i}, gain, 0)",
        }
        vocabulary = materialize(
            sum_arrays(
                per_token, ["token"], len(classes), array_exprs, {"frequency": "n"}
            )
        )
        return cls(
            classes, [row.log_prior for row in per_class], log_unseen, vocabulary
        )


def model_table(
    df: DataFrame, text_col: str, label_col: str, alpha: float = 1.0
) -> DataFrame:
    """Fit on the labelled rows and return ``label_col``, ``token``, ``n``, ``log_likelihood`` and ``log_prior``.

    Each class has one row per observed token, plus a ``NO_TOKEN`` row for all its unseen tokens.
    Only grouped counts are used, so the number of classes is unlimited.
    """
    token = explode(array_append(tokens(text_col), NO_TOKEN)).alias("token")
    is_token = col("token") != NO_TOKEN
    counts = materialize(
        df.filter(col(label_col).isNotNull())
        .select(label_col, token)
        .groupBy(label_col, "token")
        .count()
    )
    counts = counts.withColumn("n", when(is_token, col("count")).otherwise(0))
    doc_count = F.sum(col("count") - col("n"))
    vocab_size, n_docs = counts.agg(
        count_distinct(when(is_token, col("token"))), doc_count
    ).first()
    classes = counts.groupBy(label_col).agg(
        F.sum("n").alias("length"), log(doc_count / (n_docs or 1)).alias("log_prior")
    )
    log_likelihood = log(
        try_divide(col("n") + alpha, col("length") + alpha * vocab_size)
    ).alias("log_likelihood")
    return lookup(counts, materialize(classes), [label_col]).select(
        label_col, "token", "n", log_likelihood, "log_prior"
    )


def cross_validate(
    df: DataFrame,
    key_col: str,
    text_col: str,
    label_col: str,
    fold: Column,
    alphas: Sequence[float] = (1.0,),
) -> DataFrame:
    """Compute an out-of-fold prediction for every labelled row, once per smoothing value.

    Returns ``key_col``, ``label_col``, ``fold``, ``n_train``, ``alpha`` and ``predicted``. Folds with no
    training rows are omitted.
    """
    df = df.select(
        key_col, text_col, label_col, fold.alias("period"), fold.alias("known_in")
    )
    predictions = _predict_by_period(
        df, text_col, label_col, col("known_in") != col("period"), alphas
    )
    return predictions.select(
        key_col, label_col, col("period").alias("fold"), "n_train", "alpha", "predicted"
    )


def backtest(
    df: DataFrame,
    key_col: str,
    text_col: str,
    label_col: str,
    period: Column,
    known_in: Column,
) -> DataFrame:
    """Predict each labelled row with a model trained on the rows whose ``known_in`` precedes its ``period``.

    Periods are integers. Returns ``key_col``, ``label_col``, ``period``, ``n_train`` and ``predicted``.
    Periods with no training rows are omitted.
    """
    df = df.select(
        key_col, text_col, label_col, period.alias("period"), known_in.alias("known_in")
    )
    predictions = _predict_by_period(
        df, text_col, label_col, col("known_in") < col("period"), [1.0]
    )
    return predictions.select(key_col, label_col, "period", "n_train", "predicted")


def _predict_by_period(
    df: DataFrame,
    text_col: str,
    label_col: str,
    is_train: Column,
    alphas: Sequence[float],
) -> DataFrame:
    """Score each ``period`` with its own model. ``is_train`` selects its training rows by ``known_in``.

    Counts are additive, so the documents are read once to train all models and once more for scoring.
    """
    df = df.filter(col(label_col).isNotNull())
    class_periods = collect_bounded(
        df.select(label_col, "period").distinct(),
        MAX_CLASS_PERIODS,
        "classes by period",
    )
    classes = sorted({name for name, _ in class_periods})
    periods = sorted({period for _, period in class_periods})
    n_classes = len(classes)
    if n_classes * len(periods) > MAX_CLASS_PERIODS.of(df.sparkSession):
        raise ModelTooLarge(
            f"{n_classes:,} classes in {len(periods):,} periods exceed {MAX_CLASS_PERIODS.name}."
        )

    occurrences = _token_occurrences(
        df, text_col, label_col, classes
    ).withColumnRenamed("period", "tested_in")
    period_counts = (
        occurrences.groupBy("token", "class", "known_in", "tested_in")
        .count()
        # Repartition before exploding by period, so the aggregation below needs no shuffle.
        .repartition("token")
        .withColumn("period", explode(lit(periods).cast("array<int>")))
        .withColumn("trained", when(is_train, col("count")))
        .withColumn("tested", expr("IF(period = tested_in, count, NULL)"))
        .filter("trained > 0 OR tested > 0")
    )
    array_exprs = {"counts": "IF(class = {i}, trained, 0)"}
    scalar_exprs = {"trained": "trained", "frequency": "tested"}
    counts = sum_arrays(
        period_counts, ["period", "token"], n_classes, array_exprs, scalar_exprs
    ).filter("trained > 0")
    vocabulary = materialize(
        counts.withColumn("gains", when(col("frequency") > 0, _gains(alphas)))
    )

    models = [
        (row.period, sum(row.class_rows), trial, alpha, *_class_terms(row, alpha))
        for row in collect_bounded(
            _class_totals(vocabulary, ["period"], n_classes), len(periods), "periods"
        )
        for trial, alpha in enumerate(alphas)
    ]
    scored = _sum_gains(
        df.drop("known_in"),
        text_col,
        vocabulary.filter("frequency > 0"),
        ["period"],
        n_classes * len(alphas),
    )
    scored = scored.join(
        broadcast(small_table(df.sparkSession, models, _MODEL_SCHEMA)), "period"
    )
    return _with_prediction(
        scored.withColumn(
            "gains", F.slice("gains", col("trial") * n_classes + 1, n_classes)
        ),
        classes,
    )


def _token_occurrences(
    df: DataFrame, text_col: str, label_col: str, classes: list[str]
) -> DataFrame:
    """Return one ``class`` and ``token`` row per occurrence, plus a ``NO_TOKEN`` row to count each document."""
    indexed = df.withColumn("class", _class_index(label_col, classes))
    return indexed.withColumn(
        "token", explode(array_append(tokens(text_col), NO_TOKEN))
    )


def _gains(alphas: Sequence[float]) -> Column:
    """Concatenate the per-class gains for each smoothing value, in order."""

    def compute_gains(alpha: float) -> Column:
        return transform("counts", lambda n: log1p(n / alpha))

    return concat(*map(compute_gains, alphas))


def _class_totals(vocabulary: DataFrame, by: Sequence[str], width: int) -> DataFrame:
    flagged = vocabulary.withColumn("is_token", (col("token") != NO_TOKEN).cast("int"))
    array_exprs = {
        "class_rows": "(1 - is_token) * get(counts, {i})",
        "class_tokens": "is_token * get(counts, {i})",
    }
    return sum_arrays(flagged, by, width, array_exprs, {"vocabulary": "is_token"})


def _class_terms(totals: Row, alpha: float) -> tuple[list[float], list[float | None]]:
    """Return each class's log prior and ``log_unseen``. The latter is None if the vocabulary is empty."""
    n_docs = sum(totals.class_rows)
    vocab_size = totals.vocabulary
    log_priors = [math.log(n / n_docs) if n else -math.inf for n in totals.class_rows]
    return log_priors, [
        math.log(alpha / (n + alpha * vocab_size)) if vocab_size else None
        for n in totals.class_tokens
    ]


def _sum_gains(
    df: DataFrame, text_col: str, vocabulary: DataFrame, by: Sequence[str], width: int
) -> DataFrame:
    """Replace ``text_col`` with its number of ``known_tokens`` and their summed ``gains``."""
    group_cols = df.drop(text_col).columns
    occurrences = df.select(*group_cols, explode_outer(tokens(text_col)).alias("token"))
    gains = vocabulary.select(*by, "token", "frequency", "gains")
    joined = lookup_vocabulary(occurrences, gains, [*by, "token"], "frequency", "left")
    return sum_arrays(
        joined,
        group_cols,
        width,
        {"gains": "get(gains, {i})"},
        {"known_tokens": "int(gains IS NOT NULL)"},
    )


def _with_prediction(scored: DataFrame, classes: list[str]) -> DataFrame:
    """Replace ``gains``, ``log_priors`` and ``log_unseen`` with the ``predicted`` class and its ``probability``."""
    scores = "transform(gains, (gain, i) -> log_priors[i] + known_tokens * coalesce(log_unseen[i], 0) + gain)"
    # Subtract the top score first, since exp() of a long document's score underflows.
    normalizer = "aggregate(scores, 0D, (total, score) -> total + exp(score - get(scores, winner)))"
    return (
        scored.withColumn("scores", expr(scores))
        .withColumn("rounded", transform("scores", lambda score: tie_key(score)))
        .withColumn(
            "winner", expr("int(array_position(rounded, array_max(rounded))) - 1")
        )
        .withColumn("predicted", get(_class_names(classes), "winner"))
        .withColumn("probability", try_divide(lit(1.0), expr(normalizer)))
        .drop("gains", "log_priors", "log_unseen", "scores", "rounded", "winner")
    )


def _class_names(classes: list[str]) -> Column:
    return lit(classes).cast("array<string>")


def _class_index(label_col: str, classes: list[str]) -> Column:
    return array_position(_class_names(classes), col(label_col)).cast("int") - 1
