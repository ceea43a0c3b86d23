"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from lakelearn.jvm import hadoop_path


@dataclass(frozen=True)
class Folder:
    """A path resolved through the session's Hadoop configuration, consistent with Spark's readers."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path is an existing directory. Returns False for a regular file."""
        file_system, path = hadoop_path(self.spark, self.path)
        return file_system.isDirectory(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        file_system, path = hadoop_path(self.spark, self.path)
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves consistently on every node."""
        file_system, path = hadoop_path(self.spark, self.path)
        return file_system.makeQualified(path).toString()

    def touch(self, name: str) -> None:
        """Create an empty file in the folder. Fails if the file already exists."""
        file_system, path = hadoop_path(self.spark, (self / name).path)
        file_system.create(path, False).close()

    def move_into(self, parent: Folder) -> None:
        """Move this folder into ``parent``, which is created if needed and must have no entry of the same name."""
        file_system, target = hadoop_path(self.spark, parent.path)
        if not (
            file_system.mkdirs(target)
            and file_system.rename(hadoop_path(self.spark, self.path)[1], target)
        ):
            raise OSError(f"Could not move {self.path} into {parent.path}")
