"""License scanning: classify each paragraph, then confirm predictions by template similarity."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, length, split, xxhash64

from lakelearn.llm.batches import (
    arrow_schema,
    to_record_batch,
    slice_batches,
    utf8_bytes,
)
from lakelearn.llm.license_model import LicenseModel
from lakelearn.llm.license_texts import TEMPLATES
from lakelearn.llm.text import select_texts
from lakelearn.operators.sizing import sample_by_key

SCAN_SCHEMA = (
    "doc_id long, "
    "findings array<struct<start long, end long, family string, probability double, similarity double, "
    "confirmed boolean>>"
)
SLICE_BYTES = 512 << 10
MAX_BACKGROUND_CHARACTERS = 2000


def fit_license_model(
    rows: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_background_paragraphs: int = 2000,
    key: str = "doc_id",
    text: str = "text",
) -> LicenseModel:
    """Train a classifier on ``templates``, sampling up to ``max_background_paragraphs`` negatives from the corpus."""
    texts = select_texts(rows, key, text)
    sampled_docs = sample_by_key(
        texts, "doc_id", max_background_paragraphs / max(rows.count(), 1)
    )
    paragraphs = sampled_docs.select(explode(split("text", "\n")).alias("paragraph"))
    paragraphs = paragraphs.filter(
        length("paragraph") <= MAX_BACKGROUND_CHARACTERS
    ).distinct()
    sample = paragraphs.orderBy(xxhash64("paragraph"), "paragraph").limit(
        max_background_paragraphs
    )
    return LicenseModel(templates, [row.paragraph for row in sample.collect()])


def scan_licenses(
    rows: DataFrame,
    model: LicenseModel,
    min_similarity: float = 0.75,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and license ``findings``, in paragraph order.

    Paragraphs are split on line feeds. Each finding contains the paragraph's ``start`` and exclusive
    ``end`` in code points, the license ``family``, its calibrated ``probability``, and ``similarity``,
    the fraction of the family's best-matching template found in the paragraph. A finding is
    ``confirmed`` if its similarity is at least ``min_similarity``.

    Ties resolve to the unknown class, then to the family listed first. Null and empty texts have no
    findings, duplicate rows are reported separately, and rows with a null ID are dropped.
    """
    schema = arrow_schema(SCAN_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            findings = _detect_licenses(batch["text"], model, min_similarity)
            yield to_record_batch(
                list(zip(batch["doc_id"].to_pylist(), findings)), schema
            )

    return select_texts(rows, key, text).mapInArrow(scan_partition, SCAN_SCHEMA)


def _detect_licenses(
    texts: pa.Array, model: LicenseModel, min_similarity: float
) -> list[list[tuple]]:
    data, doc_offsets = utf8_bytes(texts)
    paragraph_offsets = np.union1d(doc_offsets, np.flatnonzero(data == ord("\n")) + 1)
    row_offsets, features = model.features(data, paragraph_offsets)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

    findings = [[] for _ in range(len(texts))]
    for row_idx in model.flagged(row_offsets, features):
        start_byte, end_byte = paragraph_offsets[row_idx : row_idx + 2]
        doc_idx = np.searchsorted(doc_offsets, start_byte, side="right") - 1
        byte_offsets = np.array(
            [
                doc_offsets[doc_idx],
                start_byte,
                end_byte - (data[end_byte - 1] == ord("\n")),
            ]
        )
        doc_start, start, end = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        ).tolist()
        for family, probability, similarity in model.identify(
            features[slice(*row_offsets[row_idx : row_idx + 2])]
        ):
            confirmed = similarity >= min_similarity
            findings[doc_idx].append(
                (
                    start - doc_start,
                    end - doc_start,
                    family,
                    probability,
                    similarity,
                    confirmed,
                )
            )
    return findings
