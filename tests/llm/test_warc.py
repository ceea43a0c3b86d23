"""Tests that WARC archives round-trip at any split size. All pages and corruption are synthetic."""

import gzip
import io
import random

import pytest

from lakelearn.llm.warc import parse_page_id, read_archives, write_archives
from lakelearn.llm.warc_records import (
    GZIP_MAGIC,
    ArchiveReader,
    CorruptArchive,
    encode_record,
)
from tests.llm.corpus import frame, make_edge_case_documents
from tests.support import assert_same_rows

SCHEMA = "page_id long, url string, html string"


def read_blocks_by_split(data: bytes, split_bytes: int) -> list[bytes]:
    splits = [
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    ]
    return [
        record.block
        for split in splits
        for record in ArchiveReader(io.BytesIO(data), len(data), "test").records(*split)
    ]


@pytest.mark.parametrize("split_bytes", [1, 97, 5000, 10**6])
def test_reads_each_record_exactly_once_with_nested_archives(split_bytes):
    inner = encode_record({"WARC-Type": "resource"}, b"inner", level=6)
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        inner * 3,
        gzip.compress(b"plain"),
        random.Random(0).randbytes(70_000),
        inner,
    ]
    data = b"".join(
        encode_record({"WARC-Type": "resource"}, block, level=0) for block in blocks
    )
    assert read_blocks_by_split(data, split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [150, 10**6])
@pytest.mark.parametrize("damage", [slice(0, 1), slice(700, 705), slice(-3, None)])
def test_raises_on_corrupt_archive(split_bytes, damage):
    data = bytearray(
        b"".join(
            encode_record({"WARC-Type": "resource"}, b"%d" % i, level=6)
            for i in range(20)
        )
    )
    del data[damage]
    with pytest.raises(CorruptArchive):
        read_blocks_by_split(bytes(data), split_bytes)


def test_edge_case_pages_round_trip_with_small_splits(spark, tmp_path):
    archive_dir = tmp_path / "a folder"
    large_html = "<p>é\r\n\r\nWARC/1.1</p>" * 60
    pages = [(page_id, None, html) for page_id, html in make_edge_case_documents()]
    pages += [
        (1, "https://example.com/a b\r\nWARC-Type: x", large_html),
        (2, "https://example.com/é", large_html),
    ]
    write_archives(frame(spark, pages, SCHEMA), str(archive_dir))
    records = read_archives(spark, str(archive_dir), split_bytes=9000)
    actual = records.select(
        parse_page_id("record_id"),
        "url",
        "payload_bytes",
        "payload",
        parse_page_id("refers_to"),
    )

    payloads = [
        (i, (html or "").encode())
        for i, html in make_edge_case_documents()
        if i is not None
    ]
    expected = [
        (i, "about:blank", len(payload), payload, None) for i, payload in payloads
    ]
    expected.append(
        (
            1,
            "https://example.com/a%20b%0D%0AWARC-Type:%20x",
            len(large_html.encode()),
            None,
            2,
        )
    )
    expected.append(
        (
            2,
            "https://example.com/é",
            len(large_html.encode()),
            large_html.encode(),
            None,
        )
    )
    assert_same_rows(actual.collect(), expected)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.glob("*.warc.gz")
    )
    with pytest.raises(FileExistsError):
        write_archives(frame(spark, pages, SCHEMA), str(archive_dir))
