"""WARC (ISO 28500) web archives: encode records and read directories of archives into a DataFrame."""

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.errors import failing_as
from skytally.operators.tasks import register_pickle_by_value
from skytally.sources.task_files import BUFFER_BYTES, open_file

register_pickle_by_value(__name__)

GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 6
BATCH_BYTES = 1 << 23
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "intact": pa.bool_(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def sha1_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (including the blank line) and payload. Non-HTTP blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    stream = io.BytesIO(block)
    while stream.readline().rstrip(b"\r\n"):
        pass
    return block[: stream.tell()], block[stream.tell() :]


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, adding its digest and length. Headers set to None are omitted."""
    headers = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block),
        GZIP_LEVEL,
        mtime=0,
    )


def list_archive_files(spark: SparkSession, location: str, suffix: str) -> DataFrame:
    """Recursively list the `path` of each plain or gzipped archive, partitioned by file size. No content is read."""
    with failing_as(f"read {location}"):
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        return (
            reader.option("pathGlobFilter", f"*.{{{suffix},{suffix}.gz}}")
            .load(location)
            .select("path")
        )


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    with io.BufferedReader(open_file(path), BUFFER_BYTES) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(GZIP_MAGIC)
            else stream
        )


def to_arrow_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow record batches, flushing once the buffer reaches `BATCH_BYTES`."""
    buffered_rows, buffered_size = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_size += sum(
            len(value) for value in row if isinstance(value, str | bytes)
        )
        if buffered_size >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
            buffered_rows, buffered_size = [], 0
    if buffered_rows:
        yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read all archives under a directory as one row per record, streaming one record at a time.

    `intact` is false if a block does not match its declared length or SHA-1 digest. A revisit record has an empty
    `payload`, and its `refers_to` identifies the record that contains the payload.
    """

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return to_arrow_batches(
            (row for path in paths for row in _read_warc_rows(path)), RECORD_SCHEMA
        )

    return list_archive_files(spark, location, "warc").mapInArrow(
        read_records, from_arrow_schema(RECORD_SCHEMA)
    )


def _read_warc_rows(path: str) -> Iterator[tuple]:
    with open_archive(path) as stream:
        while first_line := stream.readline():
            if not first_line.startswith(b"WARC/"):
                continue
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode(errors="replace").partition(":")
                headers[name.lower().removeprefix("warc-")] = value.strip(" \t")
            length, digest = int(headers.get("content-length") or 0), headers.get(
                "block-digest", ""
            )
            block = stream.read(length)
            is_intact = len(block) == length and (
                not digest.startswith("sha1:") or digest == sha1_digest(block)
            )
            http_head, payload = split_http(block)
            header_values = map(
                headers.get,
                (
                    "record-id",
                    "type",
                    "target-uri",
                    "date",
                    "payload-digest",
                    "refers-to",
                ),
            )
            yield path, *header_values, is_intact, http_head.decode("latin-1"), payload
