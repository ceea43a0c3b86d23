"""Text quality classification with a byte-level CNN, trained on a bounded sample and applied to all texts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from lakelearn.llm.batches import slice_batches
from lakelearn.llm.byte_cnn import ByteCNN
from lakelearn.llm.text import select_texts
from lakelearn.sources.workspace import materialize

SLICE_BYTES = 1 << 20


def fit_quality_model(
    rows: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_texts: int = 4000,
    max_bytes: int = 16 << 20,
    steps: int = 400,
    seed: int = 0,
) -> ByteCNN:
    """Train a binary classifier to predict the 0/1 ``labels`` from text alone.

    The training set is sampled by ID hash and contains at most ``max_texts`` untruncated texts totaling
    at most ``max_bytes``. Texts larger than ``max_bytes // 16`` are excluded. Null and non-binary labels
    are ignored, and conflicting labels resolve to 0. Documents are deduplicated by ID. With no labels,
    the model scores every text 0.5.
    """
    texts = select_texts(rows, key, text)
    targets = labels.select(
        labels[key].cast("long").alias("doc_id"), labels[label].alias("label")
    )
    targets = (
        targets.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    sizes = texts.groupBy("doc_id").agg(F.max(octet_length("text")).alias("size"))
    sort_keys = xxhash64("doc_id", lit(seed)), "doc_id"
    docs = (
        sizes.filter(col("size") <= max_bytes // 16)
        .join(targets, "doc_id")
        .orderBy(*sort_keys)
        .limit(max_texts)
    )
    docs = docs.withColumn(
        "spent", F.sum("size").over(Window.orderBy(*sort_keys))
    ).filter(col("spent") <= max_bytes)
    sample = texts.join(
        broadcast(materialize(docs.select("doc_id", "label"))), "doc_id"
    )
    sample = (
        sample.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return ByteCNN.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), steps, seed
    )


def score_quality(
    rows: DataFrame, model: ByteCNN, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 given the full text.

    Null and empty texts receive the same score, as do duplicates of a row. Rows with a null ID are dropped.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.probabilities(batch["text"])}
            )

    return select_texts(rows, key, text).mapInArrow(
        score_partition, "doc_id long, score double"
    )
