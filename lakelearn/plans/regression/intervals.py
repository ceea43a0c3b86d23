"""Member spend regression with prediction intervals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from lakelearn.functions.numeric import is_finite
from lakelearn.functions.splits import assign_fold, assign_split
from lakelearn.operators.intervals import IntervalForest
from lakelearn.operators.sizing import small_table
from lakelearn.sources.stored import VersionStore
from lakelearn.sources.tables import MEMBER_MEASURES, MEMBERS
from lakelearn.sources.workspace import resolve_output_folder, releases_scratch

_INTERVALS_SCHEMA = "member_id bigint, split string, predicted double, lower_bound double, upper_bound double"


@releases_scratch
def spend_prediction_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each member's next-quarter spend using a random forest, with a 90% prediction interval.

    Uses three folds to ``train``, one to ``calibrate`` the interval width and one to ``test``. The ``model``
    is saved with its preprocessing and interval width. The result is empty if there are no training rows.
    """
    has_label = is_finite("next_spend")
    split = when(has_label & (assign_fold("member_id") == 1), "calibrate").otherwise(
        assign_split("member_id", has_label)
    )
    members = MEMBERS.read(spark, data_dir).withColumn("split", split)
    forest = IntervalForest.fit(
        members.filter("split = 'train'"), "member_id", MEMBER_MEASURES, "next_spend"
    )
    if forest is None:
        return small_table(spark, [], _INTERVALS_SCHEMA)
    forest = forest.calibrated(
        members.filter("split = 'calibrate'"), "member_id", "next_spend", coverage=0.9
    )
    VersionStore(
        resolve_output_folder(spark, output_dir, "spend_prediction_intervals") / "model"
    ).commit(forest.save)
    return forest.predict(members).select(
        "member_id", "split", "predicted", "lower_bound", "upper_bound"
    )
