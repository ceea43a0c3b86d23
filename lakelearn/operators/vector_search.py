"""Approximate nearest-neighbor search for a large query set and a large corpus.

The corpus is clustered into small cells, forming an inverted file (IVF) index. A query scans every cell
whose centroid is almost as close as its nearest one, so queries near cell boundaries probe more cells.
The cutoff is calibrated on a query sample to reach the target recall. The same algorithm is used at every
scale, and is applied recursively to the centroids when there are too many to broadcast.

Neighboring cells are grouped into regions. A query is shuffled once per region it probes, regardless of
how many cells it scans there, and each region emits only its top hits.

Input and result schemas match ``exact_search``. Returned distances are always exact, and a ``recall``
of 1 falls back to that module's search.
"""

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    mode,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from lakelearn.functions.matrices import TIE_RESOLUTION, find_k_nearest
from lakelearn.operators.batches import map_vectors
from lakelearn.operators.centroids import centroid_table
from lakelearn.operators.exact_search import (
    VectorBlock,
    top_k_hits,
    collect_if_broadcastable,
    count_partitions,
    exact_neighbors,
    search_cells,
)
from lakelearn.operators.joins import lookup
from lakelearn.operators.ordering import top_k, with_row_index
from lakelearn.operators.sizing import (
    sample_by_key,
    bounded_sample,
    repartition_small_input,
)
from lakelearn.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Target number of corpus vectors per cell, and how many are sampled to fit its centroid.
CELL_VECTORS = 512
SAMPLE_PER_CELL = 64

# Beyond this many cells, increase the cell size up to the maximum instead, so the centroids can still be broadcast.
ENOUGH_CELLS = 4096
MAX_CELL_VECTORS = 8192

# Target number of corpus vectors per region. A cell id stores its region id above the lowest CELL_BITS bits.
REGION_VECTORS = 131_072
CELL_BITS = 32

CALIBRATION_QUERIES = 300


def approximate_neighbors(
    queries: DataFrame, corpus: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Return ``k`` neighbors per query at roughly the target ``recall``, or the whole corpus if it has fewer."""
    return top_k_hits(
        _search(queries, _limit_duplicate_vectors(corpus, k), k, recall), k
    )


def build_knn_graph(vectors: DataFrame, k: int, recall: float = 0.97) -> DataFrame:
    """Build an approximate k-NN graph ranked by distance to 6 decimals. Excludes self-matches but not duplicates."""
    hits = _search(vectors, _limit_duplicate_vectors(vectors, k + 1), k + 1, recall)
    return top_k_hits(hits.filter("query_id <> neighbor_id"), k, TIE_RESOLUTION)


def predict_knn_labels(
    queries: DataFrame, examples: DataFrame, k: int, recall: float = 0.995
) -> DataFrame:
    """Predict each query's label as the mode of its ``k`` approximate neighbors, breaking ties by smallest label."""
    hits = materialize(
        approximate_neighbors(queries, examples, k, recall).select(
            "query_id", "neighbor_id"
        )
    )
    labels = materialize(examples.selectExpr("id AS neighbor_id", "label"))
    votes = lookup(hits, labels, ["neighbor_id"]).groupBy("query_id")
    return votes.agg(mode("label", deterministic=True).alias("predicted"))


def _limit_duplicate_vectors(corpus: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` duplicates of each vector. Ties are broken by smallest id, so the rest can never match."""
    corpus = top_k(corpus.withColumn("copy", xxhash64("vector")), ["copy"], ["id"], k)
    return materialize(corpus.select("id", "vector"))


def _search(queries: DataFrame, corpus: DataFrame, k: int, recall: float) -> DataFrame:
    """Return unranked hits, at least ``k`` per query if the corpus is large enough."""
    queries = repartition_small_input(queries, "id").select("id", "vector")
    size = corpus.count()
    if recall >= 1 or not size:
        return exact_neighbors(queries, corpus, k).drop("rank")
    k = min(k, size)
    num_cells = math.ceil(
        size / max(CELL_VECTORS, 4 * k, min(size / ENOUGH_CELLS, MAX_CELL_VECTORS))
    )
    centroids = _assign_region_ids(
        _fit_centroids(corpus, size, num_cells, recall),
        math.ceil(size / REGION_VECTORS),
        recall,
    )
    centroids, index = _merge_small_cells(
        centroids, materialize(_file(corpus, centroids, recall)), k, recall
    )
    max_probes, min_closeness = _tune_probe_limits(queries, centroids, index, k, recall)
    probe_cells = F.filter(
        "cells",
        lambda _, i: _relative_closeness(col("gaps")[0], col("gaps")[i])
        >= min_closeness,
    )
    routed = materialize(
        _assign_nearest_cells(queries, centroids, max_probes, recall).select(
            "id", "vector", probe_cells.alias("cells")
        )
    )
    regions = explode(array_distinct(transform("cells", _extract_region_id))).alias(
        "region"
    )
    region_cells = F.filter(
        "cells", lambda cell: _extract_region_id(cell) == col("region")
    )
    region_queries = routed.select("*", regions).withColumn("cells", region_cells)
    index = index.withColumn("region", _extract_region_id(col("cell")))
    partition_counts = materialize(count_partitions(region_queries, index))
    return search_cells(
        lookup(region_queries, partition_counts, ["region"]),
        lookup(index, partition_counts, ["region"]),
        k,
    )


def _fit_centroids(
    corpus: DataFrame, size: int, num_cells: int, recall: float
) -> DataFrame:
    """Sample seed centroids to match the data density, then run one k-means iteration to make the cells compact."""
    # Centroids keep their seeds' ids, so a recursive search over centroids needs a different sampling seed.
    sample = sample_by_key(corpus, "id", SAMPLE_PER_CELL * num_cells / size, seed=size)
    seeds = top_k(
        sample.withColumn("lot", xxhash64(lit(size), "id")),
        [],
        ["lot", "id"],
        num_cells,
    )
    seeds = materialize(seeds.select("id", "vector"))
    centroids = centroid_table(
        _file(sample, seeds, recall).withColumnRenamed("cell", "label"), "vector"
    )
    return materialize(centroids.selectExpr("label AS id", "centroid AS vector"))


def _assign_region_ids(
    centroids: DataFrame, num_regions: int, recall: float
) -> DataFrame:
    """Cluster the centroids into about ``num_regions`` regions and assign ids that encode the region."""
    if num_regions == 1:
        assignments = centroids.withColumn("cell", lit(0).cast("long"))
    else:
        region_centroids = with_row_index(
            _fit_centroids(centroids, centroids.count(), num_regions, recall),
            [],
            ["id"],
            "number",
        )
        assignments = _file(
            centroids,
            materialize(region_centroids.selectExpr("number AS id", "vector")),
            recall,
        )
    local_id = row_number().over(Window.partitionBy("cell").orderBy("id"))
    return materialize(
        assignments.select(
            (shiftleft("cell", CELL_BITS) + local_id).alias("id"), "vector"
        )
    )


def _extract_region_id(cell: Column) -> Column:
    return shiftright(cell, CELL_BITS)


def _merge_small_cells(
    centroids: DataFrame, index: DataFrame, k: int, recall: float
) -> tuple[DataFrame, DataFrame]:
    """Drop cells with fewer than ``k`` vectors and reassign their vectors, so every probe yields ``k`` hits."""
    large_cells = index.groupBy("cell").count().filter(col("count") >= k).select("cell")
    if large_cells.count() == centroids.count():
        return centroids, index
    large_cells = materialize(large_cells)
    centroids = materialize(centroids.join(large_cells.toDF("id"), "id", "left_semi"))
    reassigned = _file(
        materialize(lookup(index, large_cells, ["cell"], "left_anti").drop("cell")),
        centroids,
        recall,
    )
    return centroids, materialize(
        lookup(index, large_cells, ["cell"], "left_semi").unionByName(reassigned)
    )


def _file(vectors: DataFrame, centroids: DataFrame, recall: float) -> DataFrame:
    """Add ``cell``, the id of each vector's nearest centroid."""
    return _assign_nearest_cells(
        repartition_small_input(vectors, "id"), centroids, 1, recall
    ).selectExpr("id", "vector", "cells[0] AS cell")


def _assign_nearest_cells(
    vectors: DataFrame, centroids: DataFrame, count: int, recall: float
) -> DataFrame:
    """Add ``cells``, the ids of each vector's ``count`` nearest centroids, and ``gaps``, their squared distances."""
    collected_centroids = collect_if_broadcastable(centroids)
    if collected_centroids is None:
        # Misses here compound with those of the outer search, so allow only a third of its miss rate.
        hits = top_k_hits(
            _search(vectors, centroids, count, recall=1 - (1 - recall) / 3), count
        )
        sorted_hits = sort_array(
            collect_list(struct("rank", "neighbor_id", "distance"))
        ).alias("hits")
        cells = hits.groupBy(col("query_id").alias("id")).agg(sorted_hits)
        return vectors.join(
            cells.selectExpr(
                "id", "hits.neighbor_id AS cells", "hits.distance AS gaps"
            ),
            "id",
        )
    centroid_ids, centroid_matrix = VectorBlock.of(collected_centroids)

    def assign_cells(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        indices, distances = find_k_nearest(
            points, centroid_matrix, count, resolution=0, single=True
        )
        return points, centroid_ids[indices], distances

    return map_vectors(
        vectors,
        "vector",
        assign_cells,
        "vector array<double>, cells array<bigint>, gaps array<double>",
    )


def _relative_closeness(min_distance: Column, distance: Column) -> Column:
    """Return ``min_distance / distance``, which is 1 for a query's nearest centroid and lower for farther ones."""
    return coalesce(try_divide(min_distance, distance), lit(1.0))


def _tune_probe_limits(
    queries: DataFrame, centroids: DataFrame, index: DataFrame, k: int, recall: float
) -> tuple[int, float]:
    """Calibrate the maximum probes per query and the minimum closeness against an exact search on a sample.

    Returns the pair of limits that reaches the target recall with the fewest total probes.
    """
    sample = materialize(bounded_sample(queries, "id", CALIBRATION_QUERIES))
    # Safe to broadcast: at most k hits per query in a bounded sample.
    ground_truth = broadcast(
        exact_neighbors(sample, index, k).selectExpr("query_id", "neighbor_id AS id")
    )
    hits_per_cell = (
        index.join(ground_truth, "id")
        .groupBy("query_id", col("cell").alias("neighbor_id"))
        .count()
    )
    required_hits = math.ceil(recall * k * sample.count())
    probe_limit = 64
    closeness = _relative_closeness(
        F.min("distance").over(Window.partitionBy("query_id")), col("distance")
    )
    while required_hits:
        cells = exact_neighbors(sample, centroids, probe_limit).join(
            hits_per_cell, ["query_id", "neighbor_id"], "left"
        )
        cells = cells.select(
            "rank", closeness.alias("closeness"), coalesce("count", lit(0))
        ).toArrow()
        ranks, ratios, hit_counts = map(
            np.asarray, cells.sort_by([("closeness", "descending")]).columns
        )
        candidates = []
        for max_probes in np.unique(ranks[hit_counts > 0]).tolist():
            cutoffs = ratios[
                np.cumsum(hit_counts * (ranks <= max_probes)) >= required_hits
            ]
            if len(cutoffs):
                candidates.append(
                    (
                        np.sum((ranks <= max_probes) & (ratios >= cutoffs[0])),
                        max_probes,
                        float(cutoffs[0]),
                    )
                )
        if candidates:
            total_probes, max_probes, min_closeness = min(candidates)
            logger.info(
                "A recall of %s takes %.1f cells per query, at most %d",
                recall,
                total_probes / sum(ranks == 1),
                max_probes,
            )
            return max_probes, min_closeness
        probe_limit *= 8
    return 1, 1.0
