"""Incremental counts over groups, such as baskets or requests, whose rows arrive across batches.

A late row can change its group's earlier contribution to the counts, so all rows are retained. Each
batch looks up the groups affected by its new rows and stores the resulting count deltas.
Unlike keyed streaming state, this never requires a whole group to fit in one task.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lakelearn.operators.joins import lookup
from lakelearn.settings import HISTORY_VERSIONS
from lakelearn.sources.folders import Folder
from lakelearn.sources.stored import VersionStore
from lakelearn.sources.workspace import materialize

RANGE_COLUMN = "key_range"

# Keys are bucketed into ranges by this many leading bits, with a minimum range width of
# 2 ** MIN_RANGE_BITS. This caps the number of ranges at about 3,000 for any key distribution.
LEADING_BITS = 6
MIN_RANGE_BITS = 16

# Maximum number of key-span predicates pushed down to Parquet to skip data within the selected partitions.
MAX_SPANS = 32


class HistoryTable:
    """Deduplicated history of all received rows, range-partitioned and sorted by the integer group ``key``."""

    def __init__(self, folder: Folder, key: str):
        self.versions = VersionStore(folder)
        self.key = key

    def record(self, df: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
        """Append the unseen rows of ``df``. Return the existing rows of the affected groups, and the new rows.

        Versions are periodically compacted into one to bound the number of folders and files a batch opens.
        """
        previous_versions = self.versions.current(before=version)
        if not previous_versions:
            new_df = self._append(df.distinct(), version)
            return new_df.limit(0), new_df
        candidate_df = self.rows_near(df, previous_versions)
        new_df = self._append(df.distinct().subtract(candidate_df), version)
        if (
            len(previous_versions) >= HISTORY_VERSIONS.of(df.sparkSession)
            and not new_df.isEmpty()
        ):
            self._write(
                _read(_list_partitions(previous_versions), like=df).union(new_df),
                version,
                full=True,
            )
        affected_keys = materialize(new_df.select(self.key).distinct())
        return (
            materialize(
                lookup(candidate_df, affected_keys, [self.key], "left_semi").select(
                    df.columns
                )
            ),
            new_df,
        )

    def rows_near(self, df: DataFrame, versions: Sequence[Folder]) -> DataFrame:
        """Return a superset of the stored rows matching the keys in ``df``, pruning all unrelated partitions."""
        spans = sorted(
            df.groupBy(self._range()).agg(F.min(self.key), F.max(self.key)).collect()
        )
        partition_names = {f"{RANGE_COLUMN}={start}" for start, _, _ in spans}
        chunk_size = math.ceil(len(spans) / MAX_SPANS) or 1
        partitions = [
            folder / name
            for folder in versions
            for name in folder.names()
            if name in partition_names
        ]
        span_chunks = (
            spans[i : i + chunk_size] for i in range(0, len(spans), chunk_size)
        )
        predicates = (
            col(self.key).between(chunk[0][1], chunk[-1][2]) for chunk in span_chunks
        )
        return _read(partitions, like=df).filter(
            reduce(operator.or_, predicates, lit(False))
        )

    def _append(self, df: DataFrame, version: int) -> DataFrame:
        self._write(df, version, full=False)
        return _read(_list_partitions([self.versions.latest()]), like=df)

    def _write(self, df: DataFrame, version: int, full: bool) -> None:
        partitioned_df = (
            df.withColumn(RANGE_COLUMN, self._range())
            .hint("rebalance", RANGE_COLUMN)
            .sortWithinPartitions(RANGE_COLUMN, self.key)
        )
        self.versions.commit(
            lambda folder: partitioned_df.write.parquet(
                folder.path, partitionBy=RANGE_COLUMN
            ),
            version,
            full,
        )

    def _range(self) -> Column:
        bit_length = f"length(bin(IF({self.key} < 0, ~{self.key}, {self.key})))"
        shift_bits = f"greatest({bit_length} - {LEADING_BITS}, {MIN_RANGE_BITS})"
        return expr(f"shiftleft(shiftright({self.key}, {shift_bits}), {shift_bits})")


def compute_count_deltas(
    old_counts: DataFrame, new_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return signed rows whose per-key sums equal ``new_counts`` minus ``old_counts`` in every non-key column."""
    retractions = old_counts.select(
        *keys,
        *((-col(name)).alias(name) for name in old_counts.columns if name not in keys),
    )
    return new_counts.unionByName(retractions)


def _list_partitions(versions: Sequence[Folder]) -> list[Folder]:
    return [
        folder / name
        for folder in versions
        for name in folder.names()
        if name.startswith(RANGE_COLUMN)
    ]


def _read(partitions: Sequence[Folder], like: DataFrame) -> DataFrame:
    if not partitions:
        return like.sparkSession.createDataFrame([], like.schema).limit(0)
    return like.sparkSession.read.schema(like.schema).parquet(
        *(folder.path for folder in partitions)
    )
