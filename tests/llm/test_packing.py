"""Tests that sequence packing preserves the tokenizer's token ids exactly. All texts are synthetic."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakelearn.llm import packing, tokenizing
from lakelearn.llm.jobs import packed_sequences
from lakelearn.llm.packing import Piece, OpenWindows, pack
from lakelearn.llm.recipe import tokenizer_path
from lakelearn.llm.tables import DOCUMENTS
from lakelearn.llm.tokenizing import CachingTokenizer
from tests.llm.corpus import frame, make_edge_case_documents, generate_text
from tests.support import read_rows

FRAGMENTS = [
    *"   \n\t\r\x1c\x85\xa0 　\0'.,!<|é7📦",
    "a",
    "s",
    "re",
    "'ll",
    "The",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = (
        Path(tokenizer_path()).with_name(request.param).read_text(encoding="utf-8")
    )
    return Tokenizer.from_str(tokenizer_json), CachingTokenizer(tokenizer_json)


@settings(deadline=None, database=None, max_examples=500)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_splitting_and_caching_preserve_token_ids(tokenizers, texts):
    reference_tokenizer, caching_tokenizer = tokenizers
    token_ids, offsets = caching_tokenizer.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [chunk.tolist() for chunk in np.split(token_ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("limit, value", [("CACHE_PIECES", 64), ("CACHE_BYTES", 500)])
def test_frequent_cache_eviction_preserves_token_ids(ids_of, monkeypatch, limit, value):
    monkeypatch.setattr(tokenizing, limit, value)
    rng = random.Random(0)
    caching_tokenizer = CachingTokenizer(
        Path(tokenizer_path()).read_text(encoding="utf-8")
    )
    for text in (
        generate_text(rng, rng.choice([0, 5, 20, 20, 300])) for _ in range(200)
    ):
        assert [*caching_tokenizer.encode(pa.array([text]))[0], 0] == ids_of(text)


@pytest.mark.parametrize(
    "max_padding, closed, still_open",
    [
        (10, [[7, 3], [8], [10]], [[6, 2], [5]]),
        (1, [[7, 3], [8, 2], [10]], [[6, 3], [2]]),
    ],
)
def test_packs_by_best_fit_and_closes_fullest_window(max_padding, closed, still_open):
    windows = OpenWindows(capacity=10, limit=2, max_padding=max_padding)
    closed_windows = list(
        windows.place(
            Piece(i, 0, n, bytes(4 * n)) for i, n in enumerate([6, 7, 3, 8, 5, 12])
        )
    )
    lengths = [
        [[piece.length for piece in window] for window in group]
        for group in (closed_windows, windows.leftovers())
    ]
    assert [sorted(group) for group in lengths] == [sorted(closed), sorted(still_open)]


def assert_sequences_are_contiguous_and_full(
    pieces_pdf, capacity: int, max_padding: int
) -> None:
    lengths_by_sequence = pieces_pdf.sort_values("offset").groupby("sequence_id").length
    assert (
        (lengths_by_sequence.cumsum() - pieces_pdf.length).sort_index()
        == pieces_pdf.offset
    ).all() and pieces_pdf.length.min() > 0
    assert (
        lengths_by_sequence.sum().max() <= capacity
        and (lengths_by_sequence.sum() < capacity - max_padding).sum() <= 1
    )


def test_tree_merge_preserves_tokens_of_edge_case_documents(spark, ids_of, monkeypatch):
    monkeypatch.setattr(packing, "FAN_IN", 2)
    rng = random.Random(0)
    documents = [
        *make_edge_case_documents(),
        *((i, generate_text(rng, rng.randrange(30))) for i in range(200)),
    ]
    input_df = frame(spark, documents).repartition(5, "doc_id")
    pieces_pdf = pack(
        input_df, tokenizer_path(), capacity=64, open_windows=4, max_padding=2
    ).toPandas()
    assert_sequences_are_contiguous_and_full(pieces_pdf, 64, 2)
    actual = Counter(
        (piece.doc_id, *indexed_token)
        for piece in pieces_pdf.itertuples()
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    expected = (
        (i, *indexed_token)
        for i, text in documents
        if i is not None
        for indexed_token in enumerate(ids_of(text))
    )
    assert actual == Counter(expected)


def test_job_packs_every_token_once_with_correct_checksums(spark, sample_dir, ids_of):
    pieces_pdf = packed_sequences(spark, sample_dir).toPandas()
    assert_sequences_are_contiguous_and_full(pieces_pdf, 1024, 4)
    pieces_by_document = pieces_pdf.sort_values("start").groupby("doc_id")
    for document in read_rows(sample_dir, DOCUMENTS):
        doc_pdf, token_ids = pieces_by_document.get_group(document["doc_id"]), np.array(
            ids_of(document["text"]), "<u4"
        )
        assert [*doc_pdf.start, len(token_ids)] == [
            0,
            *doc_pdf.length.cumsum(),
        ] and set(doc_pdf.doc_tokens) == {len(token_ids)}
        assert list(doc_pdf.ids_crc32) == [
            zlib.crc32(chunk) for chunk in np.split(token_ids, list(doc_pdf.start[1:]))
        ]
