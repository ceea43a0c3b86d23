"""Write web pages to WARC archives and read archives in byte-range splits.

Gzip is not splittable, but an archive has one gzip member per record. Each task scans its split for the
gzip magic bytes, validates each candidate by decoding it, and reads the records that start in the split.
Tasks open files through PyArrow, so archives must be on a file system that PyArrow can access.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    octet_length,
    regexp_extract,
    sequence,
    struct,
    when,
)

from lakelearn.llm.batches import arrow_schema, to_record_batch, slice_batches
from lakelearn.llm.text import sha256_bytes, select_texts
from lakelearn.llm.warc_records import (
    ArchiveReader,
    Record,
    encode_record,
    split_message,
)
from lakelearn.operators.joins import lookup
from lakelearn.sources.folders import Folder
from lakelearn.sources.workspace import materialize, releases_scratch

RECORD_SCHEMA = (
    "file string, offset long, record_id string, record_type string, url string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
BATCH_BYTES = 4 << 20


@releases_scratch
def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 1000,
    compression_level: int = 3,
) -> None:
    """Write one record per page to a new or empty ``folder``, followed by a ``_SUCCESS`` marker.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
    a response record, and the others become revisit records that refer to it. Null HTML is written as empty,
    and a missing URL as ``about:blank``. Duplicate rows are each written under the same record id. Rows with
    a null id are dropped.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    pages = select_texts(pages, key, html, pages[url].alias("url"))
    pages = pages.withColumn(
        "digest", when(octet_length("text") >= min_revisit_bytes, sha256_bytes("text"))
    )
    revisits = _find_revisits(
        materialize(pages.drop("text")).filter("digest IS NOT NULL")
    )
    records = lookup(pages, revisits, ["doc_id", "digest"], "left")
    records = records.select(
        "doc_id", "url", col("text").cast("binary"), "original_id", "original_url"
    )

    location = target.qualified()
    crawl_id = uuid.uuid4().hex
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, BATCH_BYTES)
        )
        _write_file(
            location,
            (
                encode_record(*_build_record(row, crawl_id, date), compression_level)
                for row in rows
            ),
        )
        return iter(())

    records.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()
    target.touch("_SUCCESS")


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` as one row per record. The result is independent of ``split_bytes``.

    ``payload`` excludes any HTTP headers. Revisit records have a null payload and take ``payload_bytes`` from
    the HTTP ``Content-Length``. ``payload_digest`` is the declared SHA-1 in hex. Missing fields are null.
    A corrupt file raises ``CorruptArchive`` instead of silently dropping records.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .filter("length > 0")
    )
    starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = files.select("path", "length", starts.alias("start"))
    schema = arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_path, size, start = split.values()
            file_system, location = _open_file_system(file_path)
            rows, buffered_bytes = [], 0
            with file_system.open_input_file(location) as file:
                for record in ArchiveReader(file, size, file_path).records(
                    start, min(start + split_bytes, size)
                ):
                    rows.append((file_path, *_fields(record)))
                    buffered_bytes += len(record.block) + record.end - record.offset
                    if buffered_bytes >= BATCH_BYTES:
                        yield to_record_batch(rows, schema)
                        rows, buffered_bytes = [], 0
            yield to_record_batch(rows, schema)

    return splits.repartitionByRange(
        max(1, splits.count()), "path", "start"
    ).mapInArrow(read_partition, RECORD_SCHEMA)


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by ``write_archives``. Returns null for any other id."""
    return regexp_extract(record_id, r"^<urn:lakelearn:\w+:(-?[0-9]+)>$", 1).try_cast(
        "long"
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    originals = pages.groupBy("digest").agg(
        F.max(struct("doc_id", "url")).alias("last"), count("*").alias("pages")
    )
    originals = originals.filter("pages > 1").selectExpr(
        "digest", "last.doc_id original_id", "last.url original_url"
    )
    duplicates = lookup(pages.drop("url"), materialize(originals), ["digest"])
    return materialize(duplicates.filter("doc_id <> original_id").distinct())


def _build_record(page: dict, crawl_id: str, date: str) -> tuple[dict[str, str], bytes]:
    payload = page["text"]
    is_revisit = page["original_id"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:lakelearn:{crawl_id}:{page['doc_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not is_revisit:
        return headers, http_headers + payload
    headers["WARC-Profile"] = REVISIT_PROFILE
    headers["WARC-Refers-To"] = f"<urn:lakelearn:{crawl_id}:{page['original_id']}>"
    headers["WARC-Refers-To-Target-URI"] = _escape_header_url(page["original_url"])
    headers["WARC-Refers-To-Date"] = date
    return headers, http_headers


def _escape_header_url(url: str | None) -> str:
    """Percent-encode whitespace and control characters, which could otherwise terminate the header."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or NO_URL)


def _write_file(folder: str, members: Iterator[bytes]) -> None:
    """Write to a hidden temporary file and rename it, so that task failures and retries leave one complete file."""
    first = next(members, None)
    if first is None:
        return
    task = TaskContext.get()
    file_system, path = _open_file_system(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as file:
        for member in chain([first], members):
            file.write(member)
    file_system.move(temp_path, f"{path}/part-{task.partitionId():06d}.warc.gz")


def _open_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and path. Hadoop paths look like URIs but are not escaped."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


def _fields(record: Record) -> tuple:
    headers = record.headers
    http_headers = {}
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = split_message(payload)
    size = len(payload)
    if headers.get("warc-type") == "revisit":
        content_length = http_headers.get("content-length", "")
        size = int(content_length) if content_length.isdecimal() else None
        payload = None
    header_values = (
        headers.get(f"warc-{name}")
        for name in ("record-id", "type", "target-uri", "date", "refers-to")
    )
    return (
        record.offset,
        *header_values,
        _hex_sha1(headers.get("warc-payload-digest", "")),
        size,
        payload,
    )


def _hex_sha1(digest: str) -> str | None:
    match = re.fullmatch(r"sha1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", digest.lower())
    return match and (match[1] or base64.b32decode(match[2], casefold=True).hex())
