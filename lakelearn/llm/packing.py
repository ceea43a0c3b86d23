"""Pack documents into training sequences using bounded-space online best fit (Csirik and Johnson, 2001).

Each task keeps a bounded number of windows (bins) open. A piece is placed in the window with the
tightest fit; if none has room, the fullest window is emitted. Windows still open at the end are merged
by tree reduction, so they are the only data that is shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, count
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from lakelearn.llm.batches import arrow_schema, to_record_batch, slice_batches
from lakelearn.llm.text import select_texts
from lakelearn.llm.tokenizing import ID_TYPE, CachingTokenizer
from lakelearn.session import default_settings
from lakelearn.sources.workspace import materialize

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary, is_open boolean"
SLICE_BYTES = 2 << 20

# The JVM and the Python worker each hold a full batch in memory, so keep batches close to the slice size.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}

# This many low bits of a sequence ID hold a counter. The high bits identify the partition or merge group.
SEQUENCE_BITS = 32

# Each merge group (the "lane" column) combines the open windows of up to this many upstream groups.
FAN_IN = 64


class Piece(NamedTuple):
    """A contiguous chunk of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, end: int) -> Piece:
        ids = self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


class OpenWindows:
    """Best-fit packer with at most ``limit`` open windows of ``capacity`` tokens, sorted by free space."""

    def __init__(self, capacity: int, limit: int, max_padding: int):
        self._capacity = capacity
        self._limit = limit
        self._max_padding = max_padding
        self._open: list[tuple[int, list[Piece]]] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces, yielding each window as it closes."""
        for piece in pieces:
            for start in range(0, piece.length, self._capacity):
                yield from self._place(piece.part(start, start + self._capacity))

    def leftovers(self) -> list[list[Piece]]:
        return [window for _, window in self._open]

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        while (
            len(self._open) == self._limit
            and self._open[-1][0] < piece.length < self._capacity
        ):
            free_space, fullest = self._open.pop(0)
            if free_space > self._max_padding:
                fullest.append(piece.part(0, free_space))
                piece = piece.part(free_space, piece.length)
            yield fullest
        best_idx = bisect_left(self._open, piece.length, key=itemgetter(0))
        free_space, window = (
            self._open.pop(best_idx)
            if best_idx < len(self._open)
            else (self._capacity, [])
        )
        window.append(piece)
        if free_space == piece.length:
            yield window
        else:
            insort(self._open, (free_space - piece.length, window), key=itemgetter(0))


def pack(
    rows: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    separator_id: int = 0,
    open_windows: int = 64,
    max_padding: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    ``separator_id`` is appended to each document, and every token appears in exactly one piece. A
    document is split only if it exceeds ``capacity``, or to fill a window that would otherwise close with
    more than ``max_padding`` free slots. At most one sequence therefore needs more padding than that.

    Output columns: ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens``,
    its ``sequence_id``, its ``offset`` in that sequence (pieces are contiguous), and its token ``ids`` as
    little-endian unsigned 32-bit integers.

    Null and empty texts produce only the separator. Duplicate rows are packed separately to support
    upsampling. Rows with a null ID are dropped. ``tokenizer_path`` is a ``tokenizers`` file on the driver.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding not negative."
        )
    # Broadcast only built-in types, since this package may not be installed on the executors.
    payload = {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    tokenizer_bc = rows.sparkSession.sparkContext.broadcast(payload)
    schema = arrow_schema(PIECE_SCHEMA)
    separator = np.array(separator_id, ID_TYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow's default allocator would retain memory freed by this and earlier tasks, on top of what NumPy retains.
        pa.default_memory_pool().release_unused()
        pa.set_memory_pool(pa.system_memory_pool())
        # Workers reuse broadcast values across tasks, so storing the tokenizer there preserves its cache.
        if "tokenizer" not in tokenizer_bc.value:
            tokenizer_bc.value["tokenizer"] = CachingTokenizer(
                tokenizer_bc.value["definition"]
            )
        packer = OpenWindows(capacity, open_windows, max_padding)
        seq_ids = count(TaskContext.get().partitionId() << SEQUENCE_BITS)
        for batch in slice_batches(batches, SLICE_BYTES):
            ids, offsets = tokenizer_bc.value["tokenizer"].encode(batch["text"])
            spans = zip(
                batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            )
            documents = (
                Piece(doc_id, 0, hi - lo + 1, ids[lo:hi].tobytes() + separator)
                for doc_id, lo, hi in spans
            )
            yield to_record_batch(
                _windows_to_rows(packer.place(documents), seq_ids, is_open=False),
                schema,
            )
        yield to_record_batch(
            _windows_to_rows(packer.leftovers(), seq_ids, is_open=True), schema
        )

    def make_merge_fn(is_last: bool) -> Callable[[pa.Table], pa.Table]:
        def merge_group(table: pa.Table) -> pa.Table:
            packer = OpenWindows(capacity, open_windows, max_padding)
            seq_ids = count(table["lane"][0].as_py() << SEQUENCE_BITS)
            pieces = sorted(
                map(Piece, *table.select(Piece._fields).to_pydict().values()),
                key=_longest_first_key,
            )
            closed = list(packer.place(pieces))
            pending = packer.leftovers()
            if is_last:
                final = OpenWindows(capacity, 1, max_padding)
                closed = [
                    *closed,
                    *final.place(chain.from_iterable(pending)),
                    *final.leftovers(),
                ]
                pending = []
            packed = _windows_to_rows(
                closed, seq_ids, is_open=False
            ) + _windows_to_rows(pending, seq_ids, is_open=True)
            return pa.Table.from_batches([to_record_batch(packed, schema)])

        return merge_group

    with default_settings(rows.sparkSession, BATCH_SETTINGS):
        levels = [
            materialize(
                select_texts(rows, key, text).mapInArrow(pack_partition, PIECE_SCHEMA)
            )
        ]
    num_groups = next_group_id = (
        (levels[0].agg(F.max("sequence_id")).first()[0] or 0) >> SEQUENCE_BITS
    ) + 1
    while num_groups > 1 or len(levels) == 1:
        num_groups = math.ceil(num_groups / FAN_IN)
        group_id = next_group_id + shiftright("sequence_id", SEQUENCE_BITS) % num_groups
        open_pieces = (
            levels[-1].filter("is_open").withColumn("lane", group_id).groupBy("lane")
        )
        levels.append(
            materialize(
                open_pieces.applyInArrow(
                    make_merge_fn(is_last=num_groups == 1), PIECE_SCHEMA
                )
            )
        )
        next_group_id += num_groups
    return reduce(DataFrame.union, levels).filter("NOT is_open").drop("is_open")


def _longest_first_key(piece: Piece) -> tuple:
    return -piece.length, piece


def _windows_to_rows(
    windows: Iterable[list[Piece]], seq_ids: Iterator[int], is_open: bool
) -> list[tuple]:
    rows = []
    for window, sequence_id in zip(windows, seq_ids):
        offset = 0
        for piece in window:
            span_fields = piece.start, piece.length, piece.doc_tokens
            rows.append(
                (piece.doc_id, *span_fields, sequence_id, offset, piece.ids, is_open)
            )
            offset += piece.length
    return rows
