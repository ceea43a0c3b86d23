"""Distributed operations that process a column of valid vectors as NumPy matrices within each task.

Spark's array functions are interpreted one element at a time. Distances to many centroids and covariances
are matrix products, which are far faster on Arrow batches.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakelearn.functions.matrices import to_column, to_matrix

Summary = TypeVar("Summary")

# Approximate maximum number of partial aggregates merged by a single task or by the driver.
FAN_IN = 64


def map_vectors(
    rows: DataFrame,
    vector: str,
    func: Callable[[np.ndarray], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Replace ``vector`` with the columns in ``schema``, computed by applying ``func`` to each batch."""
    passthrough_fields = [field for field in rows.schema if field.name != vector]
    new_fields = StructType.fromDDL(schema).fields
    passthrough_cols = [field.name for field in passthrough_fields]
    new_types = {field.name: to_arrow_type(field.dataType) for field in new_fields}

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            result = batch.select(passthrough_cols)
            for (name, arrow_type), values in zip(
                new_types.items(), func(to_matrix(batch[vector]))
            ):
                result = result.append_column(name, to_column(values).cast(arrow_type))
            yield result

    return rows.mapInArrow(map_partition, StructType(passthrough_fields + new_fields))


@dataclass(frozen=True)
class VectorBatches:
    """A distributed set of vectors that can be reduced to an aggregate of bounded size."""

    frame: DataFrame
    decode: Callable[[pa.RecordBatch], Iterable[np.ndarray]]

    @classmethod
    def of(cls, rows: DataFrame, vector: Column | str) -> VectorBatches:
        return cls(
            rows.select(vector).toDF("vector"), lambda batch: [to_matrix(batch[0])]
        )

    @cached_property
    def tasks(self) -> int:
        return self.frame.rdd.getNumPartitions()

    def map(self, func: Callable[[np.ndarray], np.ndarray]) -> VectorBatches:
        """Return batches over the same rows, with ``func`` lazily applied to every matrix."""
        decode = self.decode
        return VectorBatches(self.frame, lambda batch: map(func, decode(batch)))

    @contextmanager
    def cached(self) -> Iterator[VectorBatches]:
        """Cache serialized matrices so that repeated passes avoid per-element conversion.

        The cache spills to disk and keeps its lineage, so partitions are recomputed if an executor is lost.
        """
        decode = self.decode

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize(matrix)
                for batch in filter(len, batches)
                for matrix in decode(batch)
            )

        cached_df = self.frame.mapInArrow(serialize_partition, "value binary").persist()
        try:
            yield VectorBatches(cached_df, _deserialize)
        finally:
            cached_df.unpersist()

    def reduce(
        self,
        summarize: Callable[[np.ndarray], Summary],
        merge: Callable[[Summary, Summary], Summary],
    ) -> Summary | None:
        """Summarize each matrix and tree-reduce the results with ``merge``. Return None if there are no vectors."""
        decode = self.decode

        def merge_summaries(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
            for first in summaries:
                yield _serialize(reduce(merge, summaries, first))

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return merge_summaries(
                summarize(matrix)
                for batch in filter(len, batches)
                for matrix in decode(batch)
            )

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return merge_summaries(
                summary for batch in batches for summary in _deserialize(batch)
            )

        partials_df, num_partitions = (
            self.frame.mapInArrow(summarize_partition, "value binary"),
            self.tasks,
        )
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            partials_df = partials_df.repartition(num_partitions).mapInArrow(
                merge_partition, "value binary"
            )
        summaries = [pickle.loads(row.value) for row in partials_df.collect()]
        return reduce(merge, summaries) if summaries else None

    def sum(self, func: Callable[[np.ndarray], Sequence]) -> list | None:
        """Return the element-wise sum of the numbers, arrays or nested lists that ``func`` returns per matrix."""
        return self.reduce(func, _add)


def _add(left, right):
    return (
        list(map(_add, left, right))
        if isinstance(left, (list, tuple))
        else left + right
    )


def _serialize(value) -> pa.RecordBatch:
    return pa.record_batch({"value": pa.array([pickle.dumps(value)], pa.binary())})


def _deserialize(batch: pa.RecordBatch) -> Iterator:
    return (pickle.loads(value.as_buffer()) for value in batch[0])
