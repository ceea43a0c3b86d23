"""Product co-occurrence counts from basket lines that may arrive across batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakelearn.operators.joins import lookup
from lakelearn.operators.pairs import count_pairs_in_tiles
from lakelearn.sources.folders import Folder
from lakelearn.sources.stored import CountTable
from lakelearn.sources.tables import BASKET_LINES
from lakelearn.sources.workspace import resolve_output_folder
from lakelearn.streaming.history import HistoryTable
from lakelearn.streaming.runner import run_available_now

MIN_BASKETS = 5


def stream_pair_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain basket counts per product and pair, and return the pairs in at least ``MIN_BASKETS`` baskets."""
    folder = resolve_output_folder(spark, output_dir, "stream_pair_counts")
    counts = PairCounts(folder)
    lines = BASKET_LINES.read_stream(spark, data_dir).filter("product_id IS NOT NULL")
    run_available_now(
        lines.selectExpr("basket_id AS basket", "product_id AS item"),
        folder,
        counts.absorb,
    )
    return counts.frequent(MIN_BASKETS).withColumnsRenamed(
        {"a": "product_a", "b": "product_b"}
    )


class PairCounts:
    """Persisted basket counts per item and item pair, with no limit on basket size."""

    def __init__(self, folder: Folder):
        self.history = HistoryTable(folder / "basket_items", "basket")
        self.items = CountTable(
            folder / "item_counts", ["item"], "item bigint, count bigint"
        )
        self.pairs = CountTable(
            folder / "pair_counts", ["a", "b"], "a bigint, b bigint, baskets bigint"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Increment the counts for each basket's new items and for its pairs with at least one new item."""
        existing_df, new_df = self.history.record(batch_df, batch_id)
        basket_items = existing_df.withColumn("is_new", lit(False)).union(
            new_df.withColumn("is_new", lit(True))
        )
        self.items.add(new_df.groupBy("item").count(), batch_id)
        self.pairs.add(count_pairs_in_tiles(basket_items, [], col("is_new")), batch_id)

    def frequent(self, min_baskets: int) -> DataFrame:
        """Return the pairs in at least ``min_baskets`` baskets, with item counts ``baskets_a`` and ``baskets_b``."""
        pairs = self.pairs.read().filter(col("baskets") >= min_baskets)
        items = self.items.read()
        for side in ("a", "b"):
            pairs = lookup(pairs, items.toDF(side, f"baskets_{side}"), [side])
        return pairs.select("a", "b", "baskets", "baskets_a", "baskets_b")
