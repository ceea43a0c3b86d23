"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from lakelearn.operators.joins import lookup
from lakelearn.sources.workspace import materialize, releases_scratch


@releases_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with two integer columns. Each iteration shortcuts a node's edge to its smallest
    neighbor to that neighbor's smallest, and rewires all other edges to their endpoints' smallest neighbors
    (Liu and Tarjan, 2019). The edge count never grows, and chain lengths halve with each iteration.
    """
    pairs = links.toDF("a", "b").filter("a <> b")
    edges = materialize(
        pairs.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("root")
        ).distinct()
    )
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("root").alias("node_best"))
        )
        joined = lookup(
            lookup(edges, parents, ["node"]),
            parents.toDF("root", "root_best"),
            ["root"],
            "left",
        )
        src = when(col("root") == col("node_best"), col("node")).otherwise(
            col("node_best")
        )
        dst = coalesce("root_best", "root")
        rewired = joined.select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("root"),
            ((src != col("node")) | col("root_best").isNotNull()).alias("moved"),
        )
        rewired = materialize(
            rewired.filter("node <> root")
            .groupBy("node", "root")
            .agg(F.min("moved").alias("is_new"))
        )
        edges = rewired.drop("is_new")
        if rewired.filter("is_new").isEmpty():
            return edges
