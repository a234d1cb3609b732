"""Convert legacy ARC archives to WARC, deduplicating payloads.

Files are streamed record by record in two passes. The first computes a digest per capture, which Spark uses to pick
the original record for each payload across all files. The second writes one WARC file per ARC file. Payloads are
never shuffled, and each task keeps only one record and the current file's revisit list in memory.
"""

import hashlib
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, min_by, struct
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.errors import failing_as
from skytally.functions.columns import make_struct
from skytally.llm.arc import ArcReader, ArcRecord
from skytally.llm.frames import salted_lookup_join, stored
from skytally.llm.warc import (
    list_archive_files,
    sha1_digest,
    encode_record,
    to_arrow_batches,
    open_archive,
    split_http,
)
from skytally.operators.tasks import register_pickle_by_value, get_shuffle_partitions
from skytally.sources.filesystem import ensure_folder
from skytally.sources.task_files import published_file

register_pickle_by_value(__name__)

# Profile URI that the WARC standard defines for revisit records with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE = "application/http;msgtype=response"
# Placeholders that ARC files use for an unknown IP address or content type.
UNKNOWN_VALUES = ("", "-", "0.0.0.0", "no-type")
CAPTURE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "number": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_hash": pa.binary(),
    }
)
COUNT_COLUMNS = ("warcinfo", "response", "resource", "revisit", "damaged")


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert the `.arc` and `.arc.gz` files under `source` to `.warc.gz` files in the `target` directory.

    `filedesc:` records become `warcinfo` records, HTTP and DNS responses become `response`, and all others become
    `resource`. Complete HTTP responses with identical payloads of at least `min_revisit_bytes` are deduplicated:
    the first keeps its payload and the rest become `revisit` records that refer to it. `precedence` is the sort key,
    an expression over `url`, `date` and `http_head` that defaults to `date`. Nulls sort last, and ties are broken
    by file path and record number.

    Returns one row per file with `source`, `target`, record counts by type and the number of corrupt sections
    (`damaged`). File names and record ids are deterministic and files are published atomically, so retries are
    idempotent. The result is empty if `source` contains no archives.
    """
    files = stored(list_archive_files(spark, source, "arc"))
    num_partitions = get_shuffle_partitions(files)
    captures = stored(
        files.repartition(num_partitions).mapInArrow(
            _list_captures, from_arrow_schema(CAPTURE_SCHEMA)
        )
    )
    captures = captures.where(col("payload_bytes") >= min_revisit_bytes)

    priority = col("date") if precedence is None else precedence
    sort_key = make_struct(
        last=isnull(priority), first=priority, path="path", number="number"
    )
    original = min_by(struct("record_id", "url", "date"), sort_key).alias("original")
    joined = salted_lookup_join(
        captures,
        captures.groupBy("payload_hash").agg(original),
        ["payload_hash"],
        "record_id",
    )
    revisits = joined.where("record_id != original.record_id").select(
        "path", "number", "original"
    )

    def convert_group(file_row: pa.Table, file_revisits: pa.Table) -> pa.Table:
        originals = dict(
            zip(
                file_revisits["number"].to_pylist(),
                file_revisits["original"].to_pylist(),
            )
        )
        return pa.Table.from_pylist(
            [_convert_file(file_row["path"][0].as_py(), output_dir, originals)]
        )

    with failing_as(f"write {target}"):
        output_dir = ensure_folder(spark, target)
        files_by_path, revisits_by_path = (
            df.repartition(num_partitions, "path").groupBy("path")
            for df in (files, revisits)
        )
        count_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
        return stored(
            files_by_path.cogroup(revisits_by_path).applyInArrow(
                convert_group, f"source string, target string, {count_schema}"
            )
        )


def _list_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    return to_arrow_batches(
        (row for path in paths for row in _read_captures(path)), CAPTURE_SCHEMA
    )


def _read_captures(path: str) -> Iterator[tuple]:
    """Yield one row per complete HTTP response. Payload hashes use SHA-256, as SHA-1 collisions exist on the web."""
    with open_archive(path) as stream:
        for record in ArcReader(stream):
            http_head, payload = split_http(record.block)
            if http_head and not record.truncated:
                metadata = (
                    path,
                    record.number,
                    _record_id(path, record),
                    record.url,
                    record.date,
                )
                yield *metadata, http_head.decode("latin-1"), len(
                    payload
                ), hashlib.sha256(payload).digest()


def _convert_file(path: str, output_dir: str, originals: Mapping[int, dict]) -> dict:
    stem = PurePosixPath(path).name.removesuffix(".gz").removesuffix(".arc")
    file_name = f"{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
    counts = Counter(dict.fromkeys(COUNT_COLUMNS, 0))
    with open_archive(path) as stream, published_file(
        output_dir, file_name
    ) as output_file:
        reader = ArcReader(stream)
        for record in reader:
            record_type, headers, block = _to_warc_record(
                record, file_name, originals.get(record.number)
            )
            counts[record_type] += 1
            base_headers = {
                "WARC-Type": record_type,
                "WARC-Record-ID": _record_id(path, record),
                "WARC-Date": record.date,
            }
            output_file.write(encode_record(base_headers | headers, block))
    return {
        "source": path,
        "target": f"{output_dir}/{file_name}",
        **counts,
        "damaged": reader.damaged,
    }


def _to_warc_record(
    record: ArcRecord, file_name: str, original: dict | None
) -> tuple[str, dict, bytes]:
    """Convert an ARC record to a WARC record type, type-specific headers and content block."""
    if record.describes_file:
        return (
            "warcinfo",
            {"WARC-Filename": file_name, "Content-Type": "text/plain"},
            record.block,
        )
    http_head, payload = split_http(record.block)
    declared_type = (
        "application/octet-stream"
        if record.content_type in UNKNOWN_VALUES
        else record.content_type
    )
    headers = {
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": None if record.address in UNKNOWN_VALUES else record.address,
        "WARC-Payload-Digest": sha1_digest(payload),
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "Content-Type": HTTP_RESPONSE if http_head else declared_type,
    }
    if original is None:
        return (
            "response" if http_head or record.url.startswith("dns:") else "resource",
            headers,
            record.block,
        )
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return "revisit", headers | revisit_headers, http_head


def _record_id(path: str, record: ArcRecord) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record.number} {record.date} {record.url}').urn}>"
