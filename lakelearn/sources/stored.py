"""Parquet tables persisted across job runs.

Each write goes to a new folder and becomes visible only once its empty commit marker exists::

    counts/v0000000000-000-full/part-....parquet
    counts/v0000000001-000-part/part-....parquet
    counts/_commits/v0000000000-000-full
    counts/_commits/v0000000001-000-part

Nothing is overwritten, renamed or deleted, so committed data stays readable after an interrupted run,
even on object stores. Rewriting a version supersedes its previous attempt, which makes micro-batch
replays idempotent. Concurrent writers are not supported. Only ``DailyTable`` uses an unversioned layout.
"""

from __future__ import annotations

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, struct
from pyspark.sql.types import StructType

from lakelearn.sources.folders import Folder

# A merge-on-read table is compacted once a read would have to merge this many versions.
COMPACT_AFTER = 16


class WriteAttempt(NamedTuple):
    """One attempt to write a version: a snapshot if ``full``, otherwise a delta on top of earlier versions."""

    version: int
    number: int
    full: bool

    @property
    def name(self) -> str:
        return (
            f"v{self.version:010d}-{self.number:03d}-{'full' if self.full else 'part'}"
        )

    @classmethod
    def listed_in(cls, folder: Folder) -> list[WriteAttempt]:
        matches = (
            re.fullmatch(r"v(\d+)-(\d+)-(full|part)", name) for name in folder.names()
        )
        return sorted(
            cls(int(match[1]), int(match[2]), match[3] == "full")
            for match in matches
            if match
        )


class VersionStore:
    """Tracks the committed versions of an artifact stored as a folder, such as a table or a model."""

    def __init__(self, folder: Folder):
        self.folder = folder
        # A table has a single writer, so it can cache the commits instead of listing them on every write.
        self._own_commits: list[WriteAttempt] | None = None

    def current(self, before: int | None = None) -> list[Folder]:
        """Return the latest snapshot and subsequent deltas, considering only versions below ``before`` if given."""
        latest_attempts = {attempt.version: attempt for attempt in self._committed()}
        folders = []
        for attempt in latest_attempts.values():
            if before is None or attempt.version < before:
                if attempt.full:
                    folders.clear()
                folders.append(self.folder / attempt.name)
        return folders

    def latest(self) -> Folder:
        folders = self.current()
        if not folders:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder.path}")
        return folders[-1]

    def next_version(self) -> int:
        return max((attempt.version for attempt in self._committed()), default=-1) + 1

    def commit(
        self,
        write_fn: Callable[[Folder], None],
        version: int | None = None,
        full: bool = True,
    ) -> None:
        """Call ``write_fn`` on a new folder, then commit it as ``version`` (by default, the next version)."""
        self._own_commits = self._committed()
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version - 1:
            raise ValueError(
                f"{self.folder.path} is already past version {version}. Has its writer lost its progress?"
            )
        attempt = WriteAttempt(version, 0, full)
        while any(
            (self.folder / attempt._replace(full=is_full).name).exists()
            for is_full in (False, True)
        ):
            attempt = attempt._replace(number=attempt.number + 1)
        write_fn(self.folder / attempt.name)
        (self.folder / "_commits").touch(attempt.name)
        self._own_commits.append(attempt)

    def _committed(self) -> list[WriteAttempt]:
        return self._own_commits or WriteAttempt.listed_in(self.folder / "_commits")


class VersionedTable:
    """A table that supports overwrite and append. Given a ``schema``, it reads as empty until the first write."""

    def __init__(self, folder: Folder, schema: StructType | str | None = None):
        self.versions = VersionStore(folder)
        self._spark = folder.spark
        self._schema = schema

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to version ``before``."""
        folders = self.versions.current(before)
        if folders:
            return self._combine(folders)
        if self._schema is None:
            raise FileNotFoundError(
                f"Nothing has been stored in {self.versions.folder.path}"
            )
        return self._spark.createDataFrame([], self._schema).limit(0)

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        self._write(rows, version, full=True)
        return self.read()

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``rows`` and return only those rows, as read back from storage."""
        self._write(rows, version, full=False)
        return self._reader().parquet(self.versions.latest().path)

    def _write(self, rows: DataFrame, version: int | None, full: bool) -> None:
        self._schema = rows.schema
        self.versions.commit(
            lambda folder: rows.write.parquet(folder.path), version, full
        )

    def _reader(self) -> DataFrameReader:
        return (
            self._spark.read
            if self._schema is None
            else self._spark.read.schema(self._schema)
        )

    def _combine(self, folders: list[Folder]) -> DataFrame:
        return self._reader().parquet(*(folder.path for folder in folders))


class _MergeOnReadTable(VersionedTable, ABC):
    """A table with one row per key. Changes are written as deltas and merged with earlier versions on read."""

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        schema: StructType | str | None = None,
    ):
        super().__init__(folder, schema)
        self.keys = list(keys)

    @abstractmethod
    def _merge(self, layers: list[DataFrame]) -> DataFrame:
        """Merge ``layers`` (one DataFrame per version, oldest first) into one row per key."""

    def _change(self, rows: DataFrame, version: int | None) -> None:
        previous_versions = self.versions.current(before=version)
        if not previous_versions:
            self._write(rows, version, full=True)
        elif len(previous_versions) < COMPACT_AFTER:
            self._write(rows, version, full=False)
        else:
            self._write(
                self._merge([*self._layers(previous_versions), rows]),
                version,
                full=True,
            )

    def _layers(self, folders: list[Folder]) -> list[DataFrame]:
        return [self._reader().parquet(folder.path) for folder in folders]

    def _combine(self, folders: list[Folder]) -> DataFrame:
        layers = self._layers(folders)
        return layers[0] if len(layers) == 1 else self._merge(layers)


class UpsertTable(_MergeOnReadTable):
    """A table that keeps the latest row for each key."""

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert ``rows``, replacing existing rows with the same key. ``rows`` must be unique by key."""
        self._change(rows, version)

    def _merge(self, layers: list[DataFrame]) -> DataFrame:
        value_cols = [name for name in layers[0].columns if name not in self.keys]
        rows = reduce(
            DataFrame.unionByName,
            (df.withColumn("_age", lit(-i)) for i, df in enumerate(layers)),
        )
        latest = min_by(struct(*value_cols), "_age").alias("_latest")
        return rows.groupBy(self.keys).agg(latest).select(*self.keys, "_latest.*")


class CountTable(_MergeOnReadTable):
    """A table whose non-key columns are counts. A key is deleted when all of its counts reach zero."""

    def add(self, deltas: DataFrame, version: int | None = None) -> None:
        """Add signed ``deltas`` to the stored counts. Multiple rows per key are allowed."""
        self._change(self._merge([deltas]), version)

    def _merge(self, layers: list[DataFrame]) -> DataFrame:
        count_cols = [name for name in layers[0].columns if name not in self.keys]
        totals = (
            reduce(DataFrame.unionByName, layers)
            .groupBy(self.keys)
            .agg(*(F.sum(c).alias(c) for c in count_cols))
        )
        return totals.filter(" OR ".join(f"`{name}` <> 0" for name in count_cols))


class DailyTable:
    """A plain Parquet table partitioned by day, compatible with any Parquet reader.

    New partitions are written to a staging folder and then renamed into place. Replaced partitions are
    moved to ``_replaced``, which readers ignore, so a bad run can be rolled back.
    """

    def __init__(self, folder: Folder, day: str):
        self.folder = folder
        self.day = day

    def replace_days(self, rows: DataFrame, key: str) -> DataFrame:
        """Overwrite only the day partitions present in ``rows`` and return the written rows.

        Range partitioning by day and ``key`` writes a small day to one file and splits a large day across tasks.
        """
        spark = self.folder.spark
        run_id = uuid.uuid4().hex
        staging_folder = self.folder / "_staged" / run_id
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows.repartitionByRange(num_partitions, self.day, key).write.parquet(
            staging_folder.path, partitionBy=self.day
        )
        partitions = [
            name for name in staging_folder.names() if name.startswith(f"{self.day}=")
        ]
        existing_names = self.folder.names()
        for partition in partitions:
            if partition in existing_names:
                (self.folder / partition).move_into(self.folder / "_replaced" / run_id)
            (staging_folder / partition).move_into(self.folder)
        if not partitions:
            return rows.limit(0)
        reader = spark.read.schema(rows.schema).option("basePath", self.folder.path)
        return reader.parquet(
            *((self.folder / partition).path for partition in partitions)
        ).select(rows.columns)
