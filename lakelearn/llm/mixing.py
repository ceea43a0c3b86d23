"""Mix data sources to target weights using hierarchical token budgets.

The budget is allocated top-down through a hierarchy such as domain, language and source. Siblings
split their parent's budget by weight, and any excess over a node's capacity is redistributed among
the others. Only the excess over their combined capacity goes to the parent's siblings. Each leaf
then orders its documents by a seeded hash per epoch and takes them until its budget is reached.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    create_map,
    desc,
    element_at,
    expr,
    floor,
    least,
    lit,
    row_number,
    try_element_at,
    xxhash64,
)

from lakelearn.llm.text import null_to_empty, select_texts, word_count
from lakelearn.operators.joins import lookup
from lakelearn.operators.ordering import with_running_totals
from lakelearn.sources.workspace import materialize, releases_scratch

Weights = Mapping[str, Mapping[str, float]]


@releases_scratch
def mix(
    rows: DataFrame,
    weights: Weights,
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample documents to match the target weights, returning one row per sampled occurrence.

    ``weights`` maps the hierarchy's columns, from the top down, to weights keyed by value (``"en"``)
    or path (``"web/en"``). Unlisted values default to 1, and a weight of 0 excludes a branch. Nulls are
    treated as ``""``. Tokens are whitespace-delimited words. The mixture contains ``budget`` tokens,
    or ``budget_share`` of the input tokens if no budget is set, capped at ``max_epochs`` passes over
    each leaf.

    Output columns: ``doc_id``, the leaf's ``path`` and ``leaf_budget``, the zero-based ``epoch``, the
    document's length in ``tokens``, its ``offset`` in the leaf's token stream, and the number of tokens
    ``taken``. Only a leaf's last document can be truncated. Documents with no tokens or a null ID are
    never sampled. Duplicate rows are counted separately.
    """
    if not weights or any(
        not weight >= 0 for level in weights.values() for weight in level.values()
    ):
        raise ValueError(
            "weights needs at least one level, and no weight may be negative."
        )
    path = array(
        *(null_to_empty(rows[level].cast("string")) for level in weights)
    ).alias("path")
    token_counts = select_texts(rows, key, text, path).select(
        "doc_id", "path", word_count("text").alias("tokens")
    )
    token_counts = materialize(token_counts).filter("tokens > 0")
    leaves = materialize(
        token_counts.groupBy("path").agg(F.sum("tokens").alias("supply"))
    )
    if budget is None:
        budget = int(budget_share * (leaves.agg(F.sum("supply")).first()[0] or 0))

    budgets = (
        allocate_leaf_budgets(leaves, weights, budget, max_epochs)
        .filter("leaf_budget > 0")
        .join(leaves, "path")
    )
    candidates = lookup(token_counts, materialize(budgets), ["path"])
    candidates = candidates.withColumn(
        "epoch", expr("explode(sequence(0, int((leaf_budget - 1) div supply)))")
    )
    candidates = candidates.withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id"))
    totals = with_running_totals(
        candidates, ["path"], ["epoch", "lot", "doc_id", "tokens"], ["tokens"]
    )
    sampled = totals.withColumn("offset", col("running_tokens") - col("tokens")).filter(
        "offset < leaf_budget"
    )
    tokens_taken = least("tokens", col("leaf_budget") - col("offset"))
    return sampled.select(
        "doc_id",
        "path",
        "leaf_budget",
        "epoch",
        "tokens",
        "offset",
        tokens_taken.alias("taken"),
    )


def allocate_leaf_budgets(
    leaves: DataFrame, weights: Weights, budget: int, max_epochs: float
) -> DataFrame:
    """Compute the ``leaf_budget`` for each eligible ``path`` given its available tokens (``supply``)."""
    path_weights = array(
        *(_weight(level, depth) for depth, level in enumerate(weights.values(), 1))
    )
    leaves = leaves.select(
        "path",
        path_weights.alias("weights"),
        floor(col("supply") * max_epochs).alias("capacity"),
    )
    leaves = leaves.filter("capacity > 0 AND array_min(weights) > 0")
    allocations = None
    for depth in range(1, len(weights) + 1):
        group_cols = F.slice("path", 1, depth).alias("path"), element_at(
            "weights", depth
        ).alias("weight")
        nodes = leaves.groupBy(*group_cols).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("parent", F.slice("path", 1, depth - 1))
        nodes = (
            nodes.withColumn("offer", lit(budget))
            if allocations is None
            else nodes.join(allocations, "parent")
        )
        allocations = _allocate_sibling_budgets(nodes).toDF("parent", "offer")
    return allocations.toDF("path", "leaf_budget")


def _weight(level: Mapping[str, float], depth: int) -> Column:
    weight_map = create_map(
        *(lit(item) for name, weight in level.items() for item in (name, float(weight)))
    )
    weight_map = weight_map.cast("map<string, double>")
    lookup_keys = array_join(F.slice("path", 1, depth), "/"), element_at("path", depth)
    return coalesce(
        *(try_element_at(weight_map, name) for name in lookup_keys), lit(1.0)
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weighted water-filling, capped at their capacities.

    Siblings saturate in order of capacity / weight. Each gives a candidate rate (tokens per unit weight)
    by assuming that all preceding siblings are saturated. No candidate exceeds the true rate and one
    equals it, so the maximum is used.
    """
    siblings = Window.partitionBy("parent")
    preceding = siblings.orderBy("reach", "path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining = siblings.orderBy(desc("reach"), desc("path")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    rate = (col("offer") - coalesce(F.sum("capacity").over(preceding), lit(0))) / F.sum(
        "weight"
    ).over(remaining)
    nodes = nodes.withColumn("reach", col("capacity") / col("weight")).withColumn(
        "rate", rate
    )
    nodes = nodes.withColumn(
        "share", least("capacity", F.max("rate").over(siblings) * col("weight"))
    )

    # Distribute the tokens lost to rounding down using the largest remainder method.
    base_tokens = floor("share")
    remainder_rank = row_number().over(
        siblings.orderBy(base_tokens - col("share"), desc("reach"), "path")
    )
    extra_token = (
        remainder_rank <= col("offer") - F.sum(base_tokens).over(siblings)
    ).cast("long")
    return nodes.select(
        "path", least("capacity", base_tokens + extra_token).alias("budget")
    )
