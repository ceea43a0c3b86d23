"""Least-squares models of prices, demand and spending."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, sqrt, when

from lakelearn.functions.numeric import is_finite
from lakelearn.functions.splits import is_held_out
from lakelearn.operators.joins import lookup
from lakelearn.operators.regression import fit_linear_by_group, fit_ridge
from lakelearn.operators.scaling import fit_scales, standardize
from lakelearn.operators.sizing import small_table
from lakelearn.sources.tables import (
    BASKET_LINES,
    LINEITEM,
    MEMBER_MEASURES,
    MEMBERS,
    PRODUCTS,
)
from lakelearn.sources.workspace import materialize

OUTLIER_DEVIATIONS = 4


def grouped_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress extended price on quantity per supplier. The fit is null with fewer than two distinct quantities."""
    items = LINEITEM.read(spark, data_dir).filter(
        is_finite("l_quantity") & is_finite("l_extendedprice")
    )
    models = fit_linear_by_group(items, ["l_suppkey"], "l_quantity", "l_extendedprice")
    fit_columns = (
        when(col("determined"), col(name)).alias(name)
        for name in ("slope", "intercept", "r2")
    )
    return models.select("l_suppkey", "n", *fit_columns)


def demand_regression_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress quantity on unit price per product, and compare holdout RMSE with a baseline that predicts the mean."""
    sales = BASKET_LINES.read_distinct(
        spark, data_dir, "product_id", "quantity", "unit_price"
    )
    sales = sales.filter(
        expr("product_id IS NOT NULL AND quantity > 0") & is_finite("unit_price")
    )
    models = materialize(
        fit_linear_by_group(
            sales.filter(~is_held_out("basket_id")),
            ["product_id"],
            "unit_price",
            "quantity",
        )
    )
    holdout_by_product = lookup(
        sales.filter(is_held_out("basket_id")), models, ["product_id"]
    ).groupBy("product_id")
    test_metrics = holdout_by_product.agg(
        count("*").alias("n_test"),
        _root_mean_square(expr("quantity - (intercept + slope * unit_price)")).alias(
            "rmse"
        ),
        _root_mean_square(expr("quantity - mean_y")).alias("baseline_rmse"),
    )
    return models.join(test_metrics, "product_id", "left").selectExpr(
        "product_id",
        "n AS n_train",
        "coalesce(n_test, 0) AS n_test",
        "slope",
        "intercept",
        "rmse",
        "baseline_rmse",
    )


def regression_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items with large residuals in a per-category regression of quantity on discount."""
    products = PRODUCTS.read(spark, data_dir).filter(
        col("category").isNotNull() & is_finite("list_price")
    )
    sales = BASKET_LINES.read(spark, data_dir).filter("quantity > 0 AND unit_price > 0")
    sales = sales.select(*BASKET_LINES.identity, "product_id", "quantity", "unit_price")

    def add_discount(df: DataFrame) -> DataFrame:
        priced = lookup(df, products.drop("product_name"), ["product_id"]).filter(
            "unit_price <= list_price"
        )
        return priced.withColumn(
            "discount", expr("1 - try_divide(unit_price, list_price)")
        )

    models = fit_linear_by_group(
        add_discount(sales.distinct()),
        ["category"],
        "discount",
        "quantity",
        min_span=1e-9,
    )
    scored = lookup(
        add_discount(sales),
        materialize(models.filter("residual >= 1e-6")),
        ["category"],
    )
    scored = scored.withColumn("expected", expr("intercept + slope * discount"))
    outliers = scored.filter(
        f"abs(quantity - expected) > {OUTLIER_DEVIATIONS} * residual"
    )
    # Duplicate line items get the same score, so this pass only needs to deduplicate the few outliers.
    return outliers.selectExpr(
        "basket_id",
        "line_no",
        "category",
        "quantity",
        "expected",
        "(quantity - expected) / residual AS z",
    ).distinct()


def spend_ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of next-quarter spend on standardized member features, and report holdout RMSE."""
    members = MEMBERS.read(spark, data_dir).filter(is_finite("next_spend"))
    held_out = is_held_out("member_id")
    members = members.withColumn(
        "features", standardize(fit_scales(members.filter(~held_out), MEMBER_MEASURES))
    )
    model = fit_ridge(
        members.filter(~held_out),
        "features",
        len(MEMBER_MEASURES),
        "next_spend",
        penalty=0.1,
    )
    rows = []
    if model:
        (rmse,) = (
            members.filter(held_out)
            .agg(_root_mean_square(col("next_spend") - model.value("features")))
            .first()
        )
        coefficients = [
            *zip(MEMBER_MEASURES, model.coefficients),
            ("intercept", model.intercept),
        ]
        rows = [(term, coefficient, rmse) for term, coefficient in coefficients]
    return small_table(spark, rows, "term string, coefficient double, test_rmse double")


def _root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))
