"""Forecasts of daily sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakelearn.operators.smoothing import fit_smoothing, forecast
from lakelearn.sources.stored import VersionedTable
from lakelearn.sources.tables import BASKET_LINES
from lakelearn.sources.workspace import resolve_output_folder, releases_scratch

SERIES_KEYS = ["store_id", "product_id"]

# Candidate smoothing parameters for the level (alpha) and day-of-week seasonality (gamma).
ALPHAS = (0.01, 0.1, 0.3)
GAMMAS = (0.0, 0.05, 0.2)


@releases_scratch
def store_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast next week's daily sales per store and product using tuned exponential smoothing.

    Overwrites the ``models`` and ``forecasts`` tables and returns the latter. Returned and voided line
    items are excluded. The result is empty if fewer than eight days have sales.
    """
    folder = resolve_output_folder(spark, output_dir, "store_demand_forecast")
    sales = BASKET_LINES.read_distinct(
        spark, data_dir, *SERIES_KEYS, "quantity", "sold_at"
    )
    sales = sales.filter(
        "product_id IS NOT NULL AND sold_at IS NOT NULL AND quantity > 0"
    )
    sales = sales.withColumn("day", col("sold_at").cast("date"))
    models = VersionedTable(folder / "models").replace(
        fit_smoothing(sales, SERIES_KEYS, "day", "quantity", ALPHAS, GAMMAS)
    )
    forecasts = forecast(models, days=7).select(
        *SERIES_KEYS, "forecast_day", "forecast", "alpha", "gamma", "rmse"
    )
    return VersionedTable(folder / "forecasts").replace(forecasts)
