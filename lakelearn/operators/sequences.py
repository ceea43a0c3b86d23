"""Frequent sequential pattern mining, extending patterns one action at a time as in PrefixSpan (Pei et al., 2001).

For each journey containing a pattern, only the earliest end time of a match is stored. A journey's
events are never collected into one row, so journeys can be arbitrarily long.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lakelearn.operators.joins import lookup
from lakelearn.sources.workspace import materialize


def frequent_sequences(
    events: DataFrame,
    journey_cols: Sequence[str],
    min_support: float,
    min_journeys: int,
) -> DataFrame:
    """Find every ``pattern`` of ``action`` values that meets both ``min_support`` and ``min_journeys``.

    Actions must occur at strictly increasing ``time``, with gaps allowed. Also returns ``pattern_length``,
    ``journeys`` (the number containing the pattern), ``support`` (their fraction of all journeys) and
    ``confidence`` (their fraction of the journeys containing the pattern without its last action).
    """
    journey_cols, events = list(journey_cols), materialize(
        events.select(*journey_cols, "time", "action").distinct()
    )
    num_journeys = events.select(journey_cols).distinct().count()
    min_count = max(min_journeys, math.ceil(Fraction(str(min_support)) * num_journeys))

    first_events = events.groupBy(*journey_cols, "action").agg(
        F.min("time").alias("end")
    )
    first_events = first_events.selectExpr(
        *journey_cols,
        "array(action) AS pattern",
        "end",
        "bigint(NULL) AS prefix_journeys",
    )
    candidates, levels = materialize(first_events), []
    while True:
        counts = candidates.groupBy("pattern", "prefix_journeys").agg(
            count("*").alias("journeys")
        )
        levels.append(materialize(counts.filter(col("journeys") >= min_count)))
        if levels[-1].isEmpty():
            break
        prefixes = lookup(
            candidates.drop("prefix_journeys"),
            levels[-1].select("pattern", "journeys"),
            ["pattern"],
        )
        # Deduplicate end times so that patterns ending together share one lookup of subsequent events.
        later_events = lookup(
            events,
            materialize(prefixes.select(*journey_cols, "end").distinct()),
            journey_cols,
        ).filter("time > end")
        next_actions = later_events.groupBy(*journey_cols, "end", "action").agg(
            F.min("time").alias("time")
        )
        extension_exprs = (
            "array_append(pattern, action) AS pattern",
            "time AS end",
            "journeys AS prefix_journeys",
        )
        candidates = materialize(
            prefixes.join(next_actions, [*journey_cols, "end"]).selectExpr(
                *journey_cols, *extension_exprs
            )
        )

    return reduce(DataFrame.union, levels).selectExpr(
        "pattern",
        "size(pattern) AS pattern_length",
        "journeys",
        f"try_divide(journeys, {num_journeys}L) AS support",
        "journeys / prefix_journeys AS confidence",
    )
