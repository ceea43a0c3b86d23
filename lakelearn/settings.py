"""Size and iteration limits, configurable per session, e.g. ``--conf spark.lakelearn.maxClasses=50000``."""

import logging
from typing import NamedTuple

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


class Setting(NamedTuple):
    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))

    def warn_reached(self, model_name: str, steps: int) -> None:
        logger.warning(
            "%s had not converged after %d steps. Raise %s to go on.",
            model_name,
            steps,
            self.name,
        )


# Limits on model data collected to the driver. Exceeding one raises an error instead of truncating.
MAX_CLASSES = Setting("spark.lakelearn.maxClasses", 10_000)
MAX_CLASS_PERIODS = Setting("spark.lakelearn.maxClassPeriods", 100_000)
MAX_CENTROIDS = Setting("spark.lakelearn.maxCentroids", 200_000)
MAX_MEASURES = Setting("spark.lakelearn.maxMeasures", 10_000)

# The number of features that tokens are hashed into.
TEXT_FEATURES = Setting("spark.lakelearn.textFeatures", 1 << 16)

# A history table is compacted into one version once a batch would have to scan this many versions.
HISTORY_VERSIONS = Setting("spark.lakelearn.historyVersions", 64)

# Maximum training iterations. Reaching the limit before convergence logs a warning.
LOGISTIC_STEPS = Setting("spark.lakelearn.steps.logistic", 25)
NEWTON_STEPS = Setting("spark.lakelearn.steps.newton", 100)
PERCEPTRON_STEPS = Setting("spark.lakelearn.steps.perceptron", 40)
BINARY_PERCEPTRON_STEPS = Setting("spark.lakelearn.steps.binaryPerceptron", 30)
KMEANS_STEPS = Setting("spark.lakelearn.steps.kmeans", 200)
THEME_STEPS = Setting("spark.lakelearn.steps.themes", 10)
