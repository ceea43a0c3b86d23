"""Sequential pattern mining on daily user events."""

from pyspark.sql import DataFrame, SparkSession

from lakelearn.operators.sequences import frequent_sequences
from lakelearn.sources.tables import EVENTS
from lakelearn.sources.workspace import releases_scratch


@releases_scratch
def event_sequence_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find action sequences of any length that occur in at least 5 user-days and have at least 0.2% support."""
    events = EVENTS.read(spark, data_dir).filter(
        "user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL"
    )
    events = events.selectExpr(
        "user_id", "date(ts) AS day", "ts AS time", "event_type AS action"
    )
    return frequent_sequences(
        events, ["user_id", "day"], min_support=0.002, min_journeys=5
    )
