"""Market basket analysis: frequent itemsets, association rules, rule evaluation and recommendations.

Input line items have ``basket`` and ``item`` columns. Duplicate lines and null items are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    sort_array,
)

from lakelearn.operators.itemsets import mine_frequent_itemsets
from lakelearn.operators.joins import lookup
from lakelearn.operators.ordering import top_k
from lakelearn.operators.pairs import SHORT_BASKET_ITEMS, frequent_pairs
from lakelearn.operators.sizing import num_shuffle_partitions
from lakelearn.sources.workspace import materialize

MAX_UNPROVEN_ITEMS = 200_000


@dataclass(frozen=True)
class Baskets:
    """Baskets pruned to candidate frequent items, mined separately for each ``by`` group.

    ``contents`` has the ``by`` columns, ``basket``, ``items`` (sorted ascending), ``copies`` (the number of
    baskets the row represents), ``total`` (the group's basket count) and ``least`` (its minimum support count).
    """

    contents: DataFrame
    by: tuple[str, ...]

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        min_support: float,
        min_baskets: int = 1,
        by: Sequence[str] = (),
    ) -> Baskets:
        """Build baskets from line items.

        An itemset is frequent if it meets both ``min_baskets`` and ``min_support`` within its group.
        Only items whose line count meets these thresholds are collected, which bounds the array size
        regardless of how many lines a basket has. Counting lines avoids a shuffle but overcounts items with
        duplicate lines; if that yields too many candidates, the lines are deduplicated and recounted.
        """
        lines = lines.select(*by, "basket", "item").filter("item IS NOT NULL")
        candidates = _find_candidate_items(lines, by, min_support, min_baskets)
        if candidates.count() > MAX_UNPROVEN_ITEMS:
            lines = materialize(lines.distinct())
            candidates = _find_candidate_items(lines, by, min_support, min_baskets)
        contents = _group_into_baskets(
            lookup(lines, candidates, [*by, "item"]), [*by, "total", "least"]
        )
        return cls(materialize(contents).withColumn("copies", lit(1)), tuple(by))

    @classmethod
    def from_catalogued_lines(
        cls, lines: DataFrame, catalogue_size: int, min_support: float
    ) -> Baskets:
        """Like ``from_lines``, but uses a single pass if the catalogue is small enough to guarantee short baskets."""
        if catalogue_size > SHORT_BASKET_ITEMS:
            return cls.from_lines(lines, min_support)
        contents = materialize(
            _group_into_baskets(lines.filter("item IS NOT NULL"), [])
        )
        total = contents.count()
        counts = {
            "total": total,
            "least": max(1, math.ceil(Fraction(str(min_support)) * total)),
            "copies": 1,
        }
        return cls(
            contents.withColumns(
                {name: lit(count).cast("long") for name, count in counts.items()}
            ),
            (),
        )

    def pair_rules(self, min_confidence: float) -> DataFrame:
        """Return item-to-item association rules with their ``antecedent``, ``consequent`` and metrics."""
        pairs = frequent_pairs(self.contents, self._group, col("least"))
        candidates = pairs.selectExpr(
            *self._group, "baskets", "stack(2, a, b, b, a) AS (antecedent, consequent)"
        )
        items = materialize(self._frequent_items().select(*self.by, "item", "baskets"))
        return _with_rule_metrics(candidates, items, items, self.by, min_confidence)

    def rules(self, min_confidence: float) -> DataFrame:
        """Return association rules with an antecedent of any size (an ascending array) and a single-item consequent."""
        itemsets = self._all_itemsets()
        candidates = itemsets.filter("size(itemset) > 1").withColumn(
            "consequent", explode("itemset")
        )
        candidates = candidates.withColumn(
            "antecedent", expr("array_remove(itemset, consequent)")
        )
        singletons = itemsets.filter("size(itemset) = 1").selectExpr(
            *self.by, "itemset[0]", "baskets"
        )
        return _with_rule_metrics(
            candidates,
            itemsets.select(*self.by, "itemset", "baskets"),
            singletons,
            self.by,
            min_confidence,
        )

    def itemsets(self) -> DataFrame:
        """Return every frequent ``itemset`` with its ``set_size``, ``baskets``, ``support`` and ``maximal`` flag."""
        itemsets = self._all_itemsets()
        # Checking immediate supersets is enough: an itemset with any frequent superset has one that is one item larger.
        subsets_expr = "explode(transform(itemset, item -> array_remove(itemset, item))) AS itemset"
        non_maximal = itemsets.selectExpr(
            *self.by, subsets_expr, "true AS covered"
        ).distinct()
        return itemsets.join(non_maximal, [*self.by, "itemset"], "left").selectExpr(
            *self.by,
            "itemset",
            "size(itemset) AS set_size",
            "baskets",
            "baskets / total AS support",
            "covered IS NULL AS maximal",
        )

    def suggest(self, rules: DataFrame, count: int) -> DataFrame:
        """Recommend the top ``count`` items not already in each basket, ranked by the confidence of pair ``rules``.

        Returns ``basket``, ``rank``, ``consequent``, and the ``confidence`` and ``antecedent`` of the best
        matching rule. Ties go to the smaller item.
        """
        basket_keys = [*self.by, "basket"]
        # Shuffle once, before the explode; both groupings below reuse this partitioning.
        basket_items = self.contents.repartition(
            num_shuffle_partitions(self.contents), "basket"
        )
        basket_items = basket_items.withColumn("antecedent", explode("items"))
        rules = rules.select(*self.by, "antecedent", "consequent", "confidence")
        candidates = lookup(basket_items, rules, [*self.by, "antecedent"]).filter(
            "NOT array_contains(items, consequent)"
        )
        best_rule = expr("min(struct(-confidence AS doubt, antecedent)) AS rule")
        suggestions = candidates.groupBy(*basket_keys, "consequent").agg(best_rule)
        suggestions = suggestions.selectExpr(
            *basket_keys, "consequent", "rule.antecedent", "-rule.doubt AS confidence"
        )
        return top_k(
            suggestions, basket_keys, [desc("confidence"), "consequent"], count
        )

    @property
    def _group(self) -> list[str]:
        return [*self.by, "total", "least"]

    def _frequent_items(self) -> DataFrame:
        grouped = self.contents.withColumn("item", explode("items")).groupBy(
            *self._group, "item"
        )
        return grouped.agg(F.count("*").alias("baskets")).filter("baskets >= least")

    def _all_itemsets(self) -> DataFrame:
        singletons = self._frequent_items().selectExpr(
            *self._group, "array(item) AS itemset", "baskets"
        )
        return materialize(
            singletons.unionByName(mine_frequent_itemsets(self.contents, self._group))
        )


def evaluate_rules(rules: DataFrame, lines: DataFrame) -> DataFrame:
    """Evaluate pair ``rules`` against the baskets in ``lines``.

    Adds the counts ``fired`` (baskets containing the antecedent) and ``hits`` (those also containing the consequent).
    """
    rules = materialize(rules)
    rule_keys = ["antecedent", "consequent"]
    items = materialize(
        rules.select(explode(array(*rule_keys)).alias("item")).distinct()
    )
    basket_items = _group_into_baskets(
        lookup(lines, items, ["item"], "left_semi"), []
    ).withColumn("antecedent", explode("items"))
    matches_by_rule = lookup(
        basket_items, rules.select(rule_keys), ["antecedent"]
    ).groupBy(rule_keys)
    counts = matches_by_rule.agg(
        F.count("*").alias("fired"),
        expr("count_if(array_contains(items, consequent)) AS hits"),
    )
    return rules.join(counts, rule_keys, "left").fillna({"fired": 0, "hits": 0})


def _find_candidate_items(
    lines: DataFrame, by: Sequence[str], min_support: float, min_baskets: int
) -> DataFrame:
    """Return each ``item`` whose line count meets the minimum support, with its group's ``total`` and ``least``."""
    totals = lines.groupBy(*by).agg(count_distinct("basket").alias("total"))
    items = lines.groupBy(*by, "item").count()
    if by:
        items = lookup(materialize(items), materialize(totals), by)
    else:
        items = items.withColumn("total", lit(totals.first().total).cast("long"))
    # Integer ceiling division is exact, whereas a floating-point product could be off by one basket.
    numerator, denominator = Fraction(str(min_support)).as_integer_ratio()
    min_count_expr = f"greatest({min_baskets}, (total * {numerator} + {denominator - 1}) DIV {denominator})"
    return materialize(
        items.withColumn("least", expr(min_count_expr))
        .filter("count >= least")
        .drop("count")
    )


def _group_into_baskets(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    return lines.groupBy(*by, "basket").agg(
        sort_array(collect_set("item")).alias("items")
    )


def _with_rule_metrics(
    rules: DataFrame,
    antecedents: DataFrame,
    consequents: DataFrame,
    by: Sequence[str],
    min_confidence: float,
) -> DataFrame:
    """Add support, confidence and lift to ``rules``, dropping those below ``min_confidence``.

    ``antecedents`` and ``consequents`` must have, in order, the ``by`` columns, the item or itemset, and its basket count.
    """
    return (
        rules.join(
            antecedents.toDF(*by, "antecedent", "with_antecedent"), [*by, "antecedent"]
        )
        .withColumn("confidence", expr("baskets / with_antecedent"))
        .filter(col("confidence") >= min_confidence)
        .join(
            consequents.toDF(*by, "consequent", "with_consequent"), [*by, "consequent"]
        )
        .selectExpr(
            *by,
            "antecedent",
            "consequent",
            "baskets",
            "baskets / total AS support",
            "confidence",
            "confidence / (with_consequent / total) AS lift",
        )
    )
