"""Voronoi partitioning that prunes most pairwise vector comparisons without missing any close pair.

A vector's home cell is the one whose centre has the largest dot product with it, so the boundary between two
cells is a hyperplane. If two vectors lie on opposite sides, one is within half their distance of the boundary.
A vector therefore only needs to probe cells whose boundary is that close. The choice of centres does not
affect which pairs are found.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, length, lit

from lakelearn.functions.matrices import unit_rows
from lakelearn.llm.batches import lengths_to_offsets
from lakelearn.operators.joins import lookup
from lakelearn.operators.sizing import bounded_sample
from lakelearn.sources.workspace import materialize

# Approximate caps on the sampled centres and their total elements, across all scopes. The hard limit is twice these.
MAX_CENTRES = 4096
MAX_CENTRE_ELEMENTS = 1 << 21

# Tolerance well above the floating-point error in the distance to a cell boundary.
BOUNDARY_MARGIN = 1e-6

ROUTING_BATCH_SIZE = 256


def with_cells(vectors: DataFrame, threshold: float, cell_rows: int) -> DataFrame:
    """Add each quantised vector's ``home`` cell within its ``scope`` and the other cells it probes (``visits``).

    If two vectors have a cosine similarity of at least ``threshold``, one shares or probes the other's home cell.
    """
    distance = math.sqrt(max(2 - 2 * threshold, 0))
    centres = _sample_centres(vectors, cell_rows, distance)
    unpartitioned = vectors.withColumns(
        {"home": lit(0), "visits": array().cast("array<int>")}
    )
    if not centres:
        return unpartitioned
    centres_bc = vectors.sparkSession.sparkContext.broadcast(centres)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for scope in pc.unique(batch["scope"]):
                rows = batch.filter(pc.equal(batch["scope"], scope))
                for start in range(0, len(rows), ROUTING_BATCH_SIZE):
                    yield _route_to_cells(
                        rows.slice(start, ROUTING_BATCH_SIZE),
                        centres_bc.value[scope.as_py()],
                        distance,
                    )

    is_partitioned = col("scope").isin(list(centres))
    routed = vectors.filter(is_partitioned).mapInArrow(
        route_partition, unpartitioned.schema.simpleString()
    )
    return materialize(routed).union(unpartitioned.filter(~is_partitioned))


def to_code_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Stack the quantised codes of rows from a single scope into an int8 matrix."""
    return np.frombuffer(b"".join(rows["code"].to_pylist()), np.int8).reshape(
        len(rows), -1
    )


def assign_home_and_probe_cells(
    points: np.ndarray, radii: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's home cell and a mask of the other cells whose boundary is within its radius.

    ``centres`` must be unit vectors.
    """
    dot_products = points @ centres.T
    home_cells = dot_products.argmax(axis=1)
    centre_distances = np.sqrt(np.maximum(2 - 2 * centres[home_cells] @ centres.T, 0))
    probe_mask = (
        dot_products.max(axis=1, keepdims=True) - dot_products
        <= radii[:, None] * centre_distances + BOUNDARY_MARGIN
    )
    probe_mask[np.arange(len(points)), home_cells] = False
    return home_cells, probe_mask


def should_partition(centres: np.ndarray, distance: float) -> bool:
    """Return whether a sample of the centres probes, on average, under half the cells of the other centres.

    Above that rate, comparing all pairs is cheaper.
    """
    points = centres[::2][:ROUTING_BATCH_SIZE]
    other_centres = centres[1::2]
    return (
        len(other_centres) > 0
        and assign_home_and_probe_cells(
            points, np.full(len(points), distance / 2), other_centres
        )[1].mean()
        < 0.5
    )


def _route_to_cells(
    rows: pa.RecordBatch, centres: np.ndarray, distance: float
) -> pa.RecordBatch:
    """Append ``home`` and ``visits``, widening each vector's probe radius by its quantisation error."""
    points = to_code_matrix(rows) * rows["scale"].to_numpy()[:, None]
    home_cells, probe_mask = assign_home_and_probe_cells(
        points, distance / 2 + rows["error"].to_numpy(), centres
    )
    offsets = lengths_to_offsets(probe_mask.sum(axis=1)).astype(np.int32)
    probe_cells = np.nonzero(probe_mask)[1].astype(np.int32)
    with_home = rows.append_column("home", pa.array(home_cells, pa.int32()))
    return with_home.append_column(
        "visits", pa.ListArray.from_arrays(offsets, probe_cells)
    )


def _sample_centres(
    vectors: DataFrame, cell_rows: int, distance: float
) -> dict[str, np.ndarray]:
    """For each scope large enough to fill several cells, sample unit-length centres from its own vectors."""
    scope_sizes = vectors.groupBy("scope").agg(
        count("*").alias("size"), F.max(length("code")).alias("width")
    )
    large_scopes = materialize(scope_sizes.filter(col("size") > 2 * cell_rows))
    num_rows, max_width = large_scopes.agg(F.sum("size"), F.max("width")).first()
    if not num_rows:
        return {}
    sample_size = min(
        num_rows // cell_rows, MAX_CENTRES, MAX_CENTRE_ELEMENTS // max_width
    )
    codes_by_scope = defaultdict(list)
    sample = bounded_sample(
        lookup(vectors, large_scopes, ["scope"], "left_semi"), "vec_id", sample_size
    )
    for _, scope, code in sorted(sample.select("vec_id", "scope", "code").collect()):
        codes_by_scope[scope].append(np.frombuffer(code, np.int8))
    centres = {
        scope: _drop_close_centres(unit_rows(np.array(codes, float)), 2 * distance)
        for scope, codes in codes_by_scope.items()
    }
    return {
        scope: scope_centres
        for scope, scope_centres in centres.items()
        if should_partition(scope_centres, distance)
    }


def _drop_close_centres(centres: np.ndarray, min_distance: float) -> np.ndarray:
    """Keep one centre per tight cluster, whose vectors would otherwise all probe each other's cells."""
    keep_mask = np.zeros(len(centres), bool)
    for i, centre in enumerate(centres):
        keep_mask[i] = not (
            keep_mask[:i] & (2 - 2 * (centres[:i] @ centre) <= min_distance**2)
        ).any()
    return centres[keep_mask]
