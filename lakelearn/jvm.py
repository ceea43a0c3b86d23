"""Wrappers for functionality that PySpark exposes only through private JVM APIs.

These calls are isolated here because they may change between Spark releases. ``pyproject.toml`` pins
the release they were tested with.
"""

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, which Spark derives from the input files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def discard_summary(spark: SparkSession, model: Model) -> None:
    model._java_obj.setSummary(spark._jvm.scala.Option.empty())


def tree_root(model: Model):
    """Return the root node of an MLlib decision tree, whose splits the Python API does not expose."""
    return model._call_java("rootNode")
