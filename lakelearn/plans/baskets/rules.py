"""Frequent itemset and association rule mining on product baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from lakelearn.functions.splits import is_held_out
from lakelearn.operators.baskets import Baskets, evaluate_rules
from lakelearn.operators.joins import lookup, lookup_thinned
from lakelearn.sources.stored import VersionedTable
from lakelearn.sources.tables import BASKET_LINES, LINEITEM, PART, PRODUCTS
from lakelearn.sources.workspace import (
    materialize,
    resolve_output_folder,
    releases_scratch,
)


@releases_scratch
def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of any size that occur in at least 5 baskets and have at least 0.2% support."""
    return Baskets.from_lines(
        _read_basket_lines(spark, data_dir), min_support=0.002, min_baskets=5
    ).itemsets()


@releases_scratch
def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive single-consequent association rules with at least 60% confidence from the frequent itemsets."""
    return Baskets.from_lines(
        _read_basket_lines(spark, data_dir), min_support=0.002, min_baskets=5
    ).rules(min_confidence=0.6)


@releases_scratch
def brand_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine pairwise association rules between brands that are ordered together."""
    brands = PART.read(spark, data_dir).selectExpr(
        "p_partkey AS part", "p_brand AS item"
    )
    lines = LINEITEM.read(spark, data_dir).selectExpr(
        "l_orderkey AS basket", "l_partkey AS part"
    )
    brand_lines = lookup_thinned(lines, brands, ["part"])
    baskets = Baskets.from_catalogued_lines(
        brand_lines, brands.select("item").distinct().count(), min_support=0.02
    )
    return baskets.pair_rules(min_confidence=0.15)


@releases_scratch
def store_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product pair rules for all stores at once, with support relative to each store's basket count."""
    baskets = Baskets.from_lines(
        _read_basket_lines(spark, data_dir),
        min_support=0.01,
        min_baskets=3,
        by=["store_id"],
    )
    return baskets.pair_rules(min_confidence=0.5).drop("support")


@releases_scratch
def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine pair rules from the training baskets and evaluate their confidence on the holdout baskets."""
    lines = _read_basket_lines(spark, data_dir)
    train_baskets = Baskets.from_lines(
        lines.filter(~is_held_out("basket")), min_support=0.001, min_baskets=5
    )
    rules = train_baskets.pair_rules(min_confidence=0.3)
    rules = rules.selectExpr(
        "antecedent", "consequent", "confidence AS train_confidence"
    )
    evaluated_rules = evaluate_rules(
        rules, lines.filter(is_held_out("basket")).select("basket", "item")
    )
    return evaluated_rules.withColumn("test_confidence", try_divide("hits", "fired"))


@releases_scratch
def basket_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend up to three catalogue products per basket, each with the antecedent that triggered it.

    Overwrites the ``rules`` table with pair rules whose lift exceeds 1, and ``suggestions`` with the
    recommendations generated from the stored rules. Returns the recommendations.
    """
    folder = resolve_output_folder(spark, output_dir, "basket_recommendations")
    catalogue = PRODUCTS.read(spark, data_dir).selectExpr(
        "product_id AS consequent", "product_name"
    )
    baskets = Baskets.from_lines(
        _read_basket_lines(spark, data_dir), min_support=0.001, min_baskets=5
    )
    rules = VersionedTable(folder / "rules").replace(
        baskets.pair_rules(min_confidence=0.1).filter("lift > 1")
    )
    eligible_rules = materialize(rules.join(catalogue, "consequent", "left_semi"))
    recommendations = lookup(
        baskets.suggest(eligible_rules, count=3), catalogue, ["consequent"]
    ).selectExpr(
        "basket AS basket_id",
        "rank",
        "consequent AS product_id",
        "product_name",
        "antecedent AS because_of",
        "confidence",
    )
    return VersionedTable(folder / "suggestions").replace(recommendations)


def _read_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return BASKET_LINES.read(spark, data_dir).selectExpr(
        "store_id", "basket_id AS basket", "product_id AS item"
    )
