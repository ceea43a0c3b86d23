"""Shared MLlib helpers for caching training data and fitting models that retain no reference to it."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame, SparkSession

from lakelearn.jvm import discard_summary
from lakelearn.settings import Setting

MIN_TASK_ROWS = 8192
MAX_TASK_ROWS = 1 << 18
CONCURRENT_FITS = 5


@contextmanager
def training_set(examples: DataFrame, key: str, size: int) -> Iterator[DataFrame]:
    """Cache a training set of ``size`` rows for an iterative fit.

    Data too small to saturate the cluster is repartitioned and sorted by ``key``, using as few partitions as
    needed. This makes each iteration cheaper and the model independent of the input row order.
    """
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    if size <= num_cores * MAX_TASK_ROWS:
        examples = examples.repartition(
            min(num_cores, size // MIN_TASK_ROWS + 1), key
        ).sortWithinPartitions(key)
    examples = examples.drop(key).persist()
    try:
        yield examples
    finally:
        examples.unpersist()


def fit_model(
    estimator: Estimator, examples: DataFrame, max_iter: Setting | None = None
) -> Model:
    """Fit the estimator, limited to ``max_iter`` iterations if given, and discard the training summary.

    The summary references the session, which Spark 4.1 can no longer serialize for tasks once an
    ``Observation`` has been used in it. Keeping the summary would then make predictions fail.
    """
    model = estimator.fit(
        examples,
        {estimator.maxIter: max_iter.of(examples.sparkSession)} if max_iter else None,
    )
    if max_iter and _iteration_count(model) >= max_iter.of(examples.sparkSession):
        max_iter.warn_reached(type(estimator).__name__, _iteration_count(model))
    if isinstance(model, HasTrainingSummary):
        discard_summary(examples.sparkSession, model)
    return model


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Run independent fits in a thread pool, so that executors stay busy between any one fit's iterations."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _iteration_count(model: Model) -> int:
    summary = model.summary() if callable(model.summary) else model.summary
    return (
        summary.numIter if isinstance(model, KMeansModel) else summary.totalIterations
    )
