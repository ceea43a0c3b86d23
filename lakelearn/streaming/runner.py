"""Helpers for running streaming queries with the availableNow trigger and deduplicating redelivered rows."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakelearn.session import default_settings
from lakelearn.sources.folders import Folder
from lakelearn.sources.workspace import releases_scratch

# Duplicates can arrive arbitrarily late, so no watermark can bound the state. RocksDB keeps it on disk, off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    stream_df: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run ``process_batch`` on all data that has arrived since the last checkpoint in ``folder``, then stop."""
    writer = stream_df.writeStream.foreachBatch(releases_scratch(process_batch))
    writer = writer.option("checkpointLocation", (folder / "progress").path)
    with default_settings(folder.spark, STATE_SETTINGS):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key_columns``, keeping the first row per key no matter how late its duplicates arrive.

    Spark shuffles all rows with the same key to the task that holds that key's state, so each Arrow
    batch is deduplicated first to limit skew from hot keys.
    """
    key_columns = list(key_columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_columns)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            yield batch.take(
                indexed.group_by(key_columns)
                .aggregate([("row", "min")])["row_min"]
                .combine_chunks()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_columns
    )
