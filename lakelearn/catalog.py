"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from lakelearn.plans.baskets import factors, journeys, rules
from lakelearn.plans.classification import churn, survival, vectors
from lakelearn.plans.clustering import components, kmeans, themes
from lakelearn.plans.features import embeddings, folds, scaling, terms
from lakelearn.plans.monitoring import comparison, daily_report, quality, recalibration
from lakelearn.plans.neighbors import search
from lakelearn.plans.regression import demand, intervals, lines
from lakelearn.plans.text import (
    language,
    topic_corrections,
    topic_model,
    topic_validation,
)
from lakelearn.streaming import centres, confusion, pair_counts, prices, topic_counts

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        language.language_holdout_confusion,
        language.language_cross_validation,
        topic_validation.smoothing_search,
        topic_validation.monthly_backtest,
        topic_validation.topic_tf_idf_classifier,
        topic_model.topic_model_build,
        topic_model.topic_batch_scoring,
        topic_corrections.topic_model_merge,
        folds.stratified_folds,
        folds.copy_safe_folds,
        terms.training_vocabulary,
        terms.tf_idf,
        terms.topic_keywords,
        terms.topic_token_selection,
        embeddings.word_embeddings,
        scaling.standardize_balances,
        scaling.member_feature_matrix,
        scaling.robust_scaler_approx,
        churn.churn_logistic,
        churn.churn_feature_importance,
        churn.churn_decision_tree,
        churn.classifier_cross_validation,
        churn.churn_train_and_score,
        survival.member_survival_curves,
        vectors.nearest_centroid_classifier,
        vectors.vector_perceptron,
        lines.grouped_regression,
        lines.demand_regression_holdout,
        lines.regression_outliers,
        lines.spend_ridge_regression,
        intervals.spend_prediction_intervals,
        demand.store_demand_forecast,
        kmeans.kmeans_clusters,
        kmeans.kmeans_warm_start,
        kmeans.cluster_count_search,
        kmeans.label_silhouette,
        components.principal_components,
        components.pca_projection,
        components.vector_segmentation,
        themes.ticket_clusters,
        search.nearest_neighbors,
        search.neighbor_graph_approx,
        search.neighbor_vote_classifier,
        search.similar_tickets_approx,
        rules.frequent_itemsets,
        rules.association_rules,
        rules.brand_pair_rules,
        rules.store_pair_rules,
        rules.rule_holdout_check,
        rules.basket_recommendations,
        factors.collaborative_filtering,
        journeys.event_sequence_patterns,
        quality.confusion_matrix,
        quality.class_report,
        quality.threshold_curve,
        quality.score_quality,
        quality.score_calibration,
        quality.score_drift,
        recalibration.score_recalibration,
        comparison.model_head_to_head,
        daily_report.daily_model_report,
        topic_counts.stream_topic_counts,
        prices.stream_price_scaler,
        pair_counts.stream_pair_counts,
        confusion.stream_daily_confusion,
        centres.stream_vector_scoring,
        centres.stream_kmeans,
    )
}


def writes_tables(job: Job) -> bool:
    """Return whether the job writes its own tables to an ``output_dir``."""
    return "output_dir" in inspect.signature(job).parameters


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query stored next to the job, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
