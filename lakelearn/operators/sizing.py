"""Size checks that decide when to broadcast, collect or repartition a DataFrame."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lakelearn.jvm import estimated_bytes
from lakelearn.settings import Setting

# Maximum decoded size of a broadcast table.
BROADCAST_BYTES = 64 << 20

# Typical Parquet row group size, and the minimum input size that justifies a separate task.
ROW_GROUP_BYTES = 128 << 20
MIN_TASK_BYTES = 96 << 10


class ModelTooLarge(ValueError):
    """Raised when a model component that must fit in memory, such as its list of classes, is too large."""


def collect_bounded(
    rows: DataFrame, limit: int | Setting, description: str
) -> list[Row]:
    """Collect model data to the driver, raising ``ModelTooLarge`` above ``limit`` rows instead of truncating."""
    if isinstance(limit, Setting):
        limit, description = (
            limit.of(rows.sparkSession),
            f"{description} ({limit.name})",
        )
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ModelTooLarge(
            f"A model can hold {limit:,} {description}, but the input has more."
        )
    return collected


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from model data, using Arrow to avoid a Python stage downstream."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table's decoded size is at most ``BROADCAST_BYTES``.

    File size can only rule a table out, since Parquet may compress it 100x. Tables that pass the
    file size check are measured row by row.
    """
    if estimated_bytes(df) > BROADCAST_BYTES:
        return False
    decoded_bytes = df.agg(
        F.sum(_estimate_decoded_bytes(struct(*df.columns), df.schema))
    ).first()[0]
    return (decoded_bytes or 0) <= BROADCAST_BYTES


def repartition_small_input(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few small files by a unique ``key`` to parallelize expensive per-row work.

    Each row group is read by a single task. Inputs that already have enough row groups are returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimated_bytes(rows)
    num_partitions = min(num_cores, input_bytes // MIN_TASK_BYTES)
    if input_bytes >= num_cores * ROW_GROUP_BYTES or num_partitions < 2 * max(
        len(rows.inputFiles()), 1
    ):
        return rows
    return rows.repartition(num_partitions, key)


def num_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly stops AQE from coalescing
    partitions that are small now but about to fan out."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_by_key(
    rows: DataFrame, key: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample about ``fraction`` of the rows by hashing ``key``, independent of row order and partitioning."""
    return rows.where(
        shiftrightunsigned(xxhash64(key, lit(seed)), 11) < fraction * 2.0**53
    )


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Sample about ``size`` rows, capped at ``2 * size``, for tuning or auditing a job on the full dataset."""
    return sample_by_key(rows, key, size / max(rows.count(), 1)).limit(2 * size)


def _estimate_decoded_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_decoded_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(8),
        )
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif not isinstance(data_type, ArrayType):
        return lit(8)
    elif isinstance(
        data_type.elementType, (StringType, BinaryType, ArrayType, StructType)
    ):
        payload_bytes = aggregate(
            value,
            lit(0),
            lambda size, item: size
            + _estimate_decoded_bytes(item, data_type.elementType),
        )
    else:
        payload_bytes = array_size(value) * 8
    return coalesce(payload_bytes, lit(0)) + 16
