"""Product recommendations for baskets using collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from lakelearn.functions.splits import FOLDS, is_held_out
from lakelearn.operators.factors import fit_factors, recommend_items
from lakelearn.operators.joins import lookup
from lakelearn.operators.ordering import with_row_index
from lakelearn.sources.stored import VersionedTable
from lakelearn.sources.tables import BASKET_LINES
from lakelearn.sources.workspace import (
    materialize,
    resolve_output_folder,
    releases_scratch,
)


@releases_scratch
def collaborative_filtering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten additional products per basket using latent factors learned from purchases.

    One product is withheld from training for each holdout basket with multiple products. Writes ``basket_vectors``,
    ``product_vectors`` and ``hit_rate``, the fraction of withheld products that were recommended.
    """
    folder = resolve_output_folder(spark, output_dir, "collaborative_filtering")
    lines = BASKET_LINES.read(spark, data_dir).selectExpr(
        "basket_id AS basket", "product_id AS item"
    )
    purchases = materialize(lines.filter("item IS NOT NULL").distinct())
    holdout_df = materialize(
        _select_holdout_purchases(purchases.filter(is_held_out("basket")))
    )
    train_df = materialize(purchases.join(holdout_df, ["basket", "item"], "left_anti"))

    basket_factors, item_factors = fit_factors(train_df)
    basket_factors = VersionedTable(folder / "basket_vectors").replace(basket_factors)
    item_factors = VersionedTable(folder / "product_vectors").replace(item_factors)
    basket_factors = basket_factors.join(
        holdout_df.toDF("basket", "hidden_product"), "basket", "left"
    )
    recommendations = recommend_items(train_df, basket_factors, item_factors, count=10)
    recommendations = materialize(
        recommendations.selectExpr(
            "basket AS basket_id",
            "rank",
            "item AS product_id",
            "score",
            "hidden_product",
        )
    )
    hit_counts = recommendations.selectExpr(
        f"{holdout_df.count()}L AS hidden",
        "count_if(product_id = hidden_product) AS suggested",
    )
    VersionedTable(folder / "hit_rate").replace(
        hit_counts.withColumn("share", try_divide("suggested", "hidden"))
    )
    return recommendations


def _select_holdout_purchases(purchases: DataFrame) -> DataFrame:
    """Select one holdout item per multi-item basket, using the basket id to index into its sorted items."""
    basket_sizes = purchases.groupBy("basket").count().filter("count > 1")
    holdout_indices = materialize(
        basket_sizes.selectExpr("basket", f"pmod(basket DIV {FOLDS}, count) AS place")
    )
    indexed_purchases = with_row_index(purchases, ["basket"], ["item"], "place")
    return lookup(
        indexed_purchases, holdout_indices, ["basket", "place"], "left_semi"
    ).select("basket", "item")
