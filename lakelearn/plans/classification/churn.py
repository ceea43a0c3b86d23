"""Member churn prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakelearn.operators.classifiers import (
    BinaryClassifier,
    fit_binary,
    out_of_fold_probabilities,
    validate_methods,
)
from lakelearn.operators.metrics import score_metrics
from lakelearn.operators.regression import LinearModel, fit_logistic
from lakelearn.operators.scaling import fit_scales, standardize
from lakelearn.operators.sizing import collect_bounded, small_table
from lakelearn.operators.trees import LEAF_SCHEMA, InterpretableTree
from lakelearn.plans.features.scaling import read_members_with_churn_split
from lakelearn.sources.stored import VersionedTable, VersionStore
from lakelearn.sources.tables import MEMBER_MEASURES, MEMBERS
from lakelearn.sources.workspace import (
    materialize,
    resolve_output_folder,
    releases_scratch,
)

_CANDIDATES_SCHEMA = "method string, roc_auc double, chosen boolean"
_SCORES_SCHEMA = (
    "member_id bigint, split string, method string, probability double, predicted int"
)


def churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each member's churn probability with a regularized logistic regression fit on the training split.

    Returns no rows unless the training split contains both classes.
    """
    members, model = _fit_logistic(spark, data_dir)
    if model is None:
        return small_table(
            spark, [], "member_id bigint, split string, probability double"
        )
    return members.select(
        "member_id", "split", model.probability("features").alias("probability")
    )


@releases_scratch
def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance in the logistic churn model by ablation, treating each feature in turn as missing.

    ``roc_auc_loss`` is the resulting drop in ROC AUC on the test split.
    """
    members, model = _fit_logistic(spark, data_dir)
    rows = []
    if model:
        variants = {"nothing": model} | {
            name: model.without(i) for i, name in enumerate(MEMBER_MEASURES)
        }
        test_df = members.filter("split = 'test'").select(
            "churned",
            *(
                variant.value("features").alias(name)
                for name, variant in variants.items()
            )
        )
        scores = test_df.unpivot("churned", list(variants), "missing", "score")
        metrics = score_metrics(
            scores, ["missing"], "score", col("churned") == 1
        ).filter("roc_auc IS NOT NULL")
        aucs = dict(
            collect_bounded(
                metrics.select("missing", "roc_auc"), len(variants), "variants"
            )
        )
        for name, coefficient in zip(MEMBER_MEASURES, model.coefficients):
            rows.append(
                (
                    name,
                    coefficient,
                    aucs.get(name),
                    aucs["nothing"] - aucs[name] if aucs else None,
                )
            )
    return small_table(
        spark,
        rows,
        "measure string, coefficient double, roc_auc_without double, roc_auc_loss double",
    )


def churn_decision_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each member to a leaf of a shallow churn tree, and write each leaf's rule to the ``leaves`` table.

    Returns no rows if the training split is empty.
    """
    members = read_members_with_churn_split(spark, data_dir)
    train_df = members.filter("split = 'train'")
    tree = InterpretableTree.fit(
        train_df, "member_id", MEMBER_MEASURES, "churned", depth=5, min_leaf=20
    )
    leaves = small_table(spark, tree.leaves() if tree else [], LEAF_SCHEMA)
    VersionedTable(
        resolve_output_folder(spark, output_dir, "churn_decision_tree") / "leaves"
    ).replace(leaves)
    if tree is None:
        return small_table(
            spark, [], "member_id bigint, split string, leaf int, probability double"
        )
    return tree.place(members).select("member_id", "split", "leaf", "probability")


@releases_scratch
def classifier_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare three churn classifiers by their out-of-fold probabilities on the same five folds.

    Writes the ROC AUC for each method and fold to the ``fold_scores`` table.
    """
    members = MEMBERS.read(spark, data_dir).filter("churned IN (0, 1)")
    probabilities = materialize(
        out_of_fold_probabilities(members, "member_id", MEMBER_MEASURES, "churned")
    )
    scores = score_metrics(
        probabilities, ["method", "fold"], "probability", col("churned") == 1
    )
    VersionedTable(
        resolve_output_folder(spark, output_dir, "classifier_cross_validation")
        / "fold_scores"
    ).replace(scores)
    return probabilities.drop("churned")


@releases_scratch
def churn_train_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select, fit and save a churn classifier, then score every member with the saved model.

    Writes ``candidates`` (validation scores), ``model`` (including preprocessing) and ``scores``, which it returns.
    If the training split lacks either class, returns no rows and leaves the previous model in place.
    """
    folder = resolve_output_folder(spark, output_dir, "churn_train_and_score")
    train_df = read_members_with_churn_split(spark, data_dir).filter("split = 'train'")
    candidates = validate_methods(train_df, "member_id", MEMBER_MEASURES, "churned")
    models = fit_binary(
        train_df,
        "member_id",
        MEMBER_MEASURES,
        "churned",
        [c.method for c in candidates if c.chosen],
    )
    if not models:
        return small_table(spark, [], _SCORES_SCHEMA)
    VersionedTable(folder / "candidates").replace(
        small_table(spark, candidates, _CANDIDATES_SCHEMA)
    )
    VersionStore(folder / "model").commit(models[0].save)
    return score_members(spark, data_dir, folder.path)


def score_members(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Score every member with the latest churn ``model`` in ``output_dir`` and overwrite the ``scores`` table."""
    folder = resolve_output_folder(spark, output_dir, "score_members")
    classifier = BinaryClassifier.load(VersionStore(folder / "model").latest())
    scores = classifier.predict(read_members_with_churn_split(spark, data_dir)).select(
        "member_id",
        "split",
        lit(classifier.method).alias("method"),
        "probability",
        (col("probability") >= 0.5).cast("int").alias("predicted"),
    )
    return VersionedTable(folder / "scores").replace(scores)


def _fit_logistic(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LinearModel | None]:
    """Return the members with ``split`` and ``features`` columns, and the model fit on the training split."""
    members = read_members_with_churn_split(spark, data_dir)
    is_train = col("split") == "train"
    members = members.withColumn(
        "features", standardize(fit_scales(members.filter(is_train), MEMBER_MEASURES))
    )
    return members, fit_logistic(
        members.filter(is_train),
        "features",
        len(MEMBER_MEASURES),
        "churned",
        penalty=0.005,
    )
