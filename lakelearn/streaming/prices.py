"""Weekly price statistics from a stream of basket lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    trunc,
    var_pop,
    when,
)

from lakelearn.functions.numeric import is_finite
from lakelearn.sources.stored import UpsertTable, VersionedTable
from lakelearn.sources.tables import BASKET_LINES
from lakelearn.sources.workspace import materialize, resolve_output_folder
from lakelearn.streaming.runner import deduplicate_stream, run_available_now

LATE_AFTER_HOURS = 24

_KEYS = ["product_id", "week_start"]
_MOMENTS_SCHEMA = "product_id bigint, week_start date, n bigint, late bigint, mean_price double, squares double"


def stream_price_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each product's weekly price mean and standard deviation in the ``statistics`` table.

    A line received more than a day after its sale contributes only to the ``late`` count and is copied to the
    ``late_lines`` table. Lateness depends only on the row itself, so batch boundaries do not affect the result.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_price_scaler")
    statistics = UpsertTable(folder / "statistics", _KEYS, _MOMENTS_SCHEMA)
    late_lines = VersionedTable(folder / "late_lines")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_late = expr(f"received_at > sold_at + INTERVAL {LATE_AFTER_HOURS} HOURS")
        batch_df = materialize(batch_df.withColumn("late", is_late))
        late_lines.append(batch_df.filter("late").drop("late"), batch_id)
        statistics.upsert(
            _merge_moments(
                _compute_weekly_moments(batch_df), statistics.read(before=batch_id)
            ),
            batch_id,
        )

    lines = BASKET_LINES.read_stream(spark, data_dir).drop("store_id", "quantity")
    valid_lines = lines.filter(
        expr("product_id IS NOT NULL AND sold_at IS NOT NULL") & is_finite("unit_price")
    )
    run_available_now(
        deduplicate_stream(valid_lines, BASKET_LINES.identity), folder, process_batch
    )
    stddev_expr = "IF(n > 1, sqrt(squares / (n - 1)), NULL) AS stddev_price"
    return statistics.read().selectExpr(*_KEYS, "n", "late", "mean_price", stddev_expr)


def _compute_weekly_moments(lines: DataFrame) -> DataFrame:
    """Compute price moments per product and week.

    ``squares`` is the sum of squared deviations from the mean, which is more numerically stable than a
    raw sum of squares.
    """
    on_time_price = when(~col("late"), col("unit_price"))
    return lines.groupBy(
        "product_id", trunc(col("sold_at").cast("date"), "week").alias("week_start")
    ).agg(
        count(on_time_price).alias("n"),
        count_if("late").alias("late"),
        avg(on_time_price).alias("mean_price"),
        coalesce(var_pop(on_time_price) * count(on_time_price), lit(0.0)).alias(
            "squares"
        ),
    )


def _merge_moments(batch_moments: DataFrame, stored_moments: DataFrame) -> DataFrame:
    """Merge stored moments into the batch's using the parallel variance update of Chan, Golub and LeVeque (1979)."""
    old_moments = stored_moments.selectExpr(
        *_KEYS,
        "n AS m",
        "late AS old_late",
        "mean_price AS old_mean",
        "squares AS old_squares",
    )
    joined_df = batch_moments.join(old_moments, _KEYS, "left").fillna(
        {"m": 0, "old_late": 0, "old_squares": 0.0}
    )
    mean_delta = "(mean_price - old_mean)"
    batch_weight = "try_divide(n, n + m)"
    return joined_df.selectExpr(
        *_KEYS,
        "n + m AS n",
        "late + old_late AS late",
        f"coalesce(old_mean + {mean_delta} * {batch_weight}, mean_price, old_mean) AS mean_price",
        f"squares + old_squares + coalesce({mean_delta} * {mean_delta} * {batch_weight} * m, 0) AS squares",
    )
