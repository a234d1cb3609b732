"""Tests for ARC parsing and WARC conversion. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib

from pyspark.sql import functions as F

from skytally.llm.arc import ArcReader
from skytally.llm.archive_conversion import convert_arc_to_warc
from skytally.llm.warc import read_warc
from tests.comparing import collect_sorted_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload that looks like a record boundary in both ARC and WARC.
PAYLOAD_WITH_FAKE_HEADERS = b"\n\nhttp://decoy.example/ 192.0.2.9 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n\xff\x00"


def entry(
    url, block, version=1, date="19961104142103", content_type="text/html", length=None
):
    v2_fields = " 200 - - 0 file.arc" if version == 2 else ""
    header_line = f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block) if length is None else length}\n"
    return header_line.encode() + block + b"\n"


def make_filedesc_record(version):
    return entry(
        "filedesc://file.arc",
        b"%d 0 test\nURL IP-address\n" % version,
        version,
        content_type="text/plain",
    )


def parse_archive(content):
    reader = ArcReader(
        content if isinstance(content, gzip.GzipFile) else io.BytesIO(content)
    )
    return [record for record in reader if not record.describes_file], reader.damaged


def test_parses_v1_and_v2_headers_and_delimits_records_by_length():
    content = make_filedesc_record(1) + entry(
        "http://a.example/a b",
        PAYLOAD_WITH_FAKE_HEADERS,
        content_type="text/html; charset=x",
    )
    content += make_filedesc_record(2) + entry(
        "http://b.example/é", b"", 2, "199701021530"
    )
    content += entry("dns:b", b"x", 2, "19971341")
    records, corrupt_count = parse_archive(content)
    assert [
        (record.url, record.date, record.content_type, record.block)
        for record in records
    ] == [
        (
            "http://a.example/a%20b",
            "1996-11-04T14:21:03Z",
            "text/html; charset=x",
            PAYLOAD_WITH_FAKE_HEADERS,
        ),
        ("http://b.example/%C3%A9", "1997-01-02T15:30:00Z", "text/html", b""),
        ("dns:b", "1997-01-02T15:30:00Z", "text/html", b"x"),
    ]
    assert corrupt_count == 0


def test_counts_corrupt_records_and_reads_the_rest():
    content = entry("http://a.example/", b"one") + b"junk\nmore junk\n"
    records, corrupt_count = parse_archive(
        content + entry("http://b.example/", b"two", length=10**15)
    )
    assert [(record.block, record.truncated) for record in records] == [
        (b"one", False),
        (b"two\n", True),
    ]
    assert corrupt_count == 2

    truncated_gzip = (
        gzip.compress(entry("http://a.example/", b"one"))
        + gzip.compress(entry("http://b.example/", b"two"))[:20]
    )
    records, corrupt_count = parse_archive(
        gzip.GzipFile(fileobj=io.BytesIO(truncated_gzip))
    )
    assert ([record.block for record in records], corrupt_count) == ([b"one"], 1)


def test_conversion_deduplicates_payloads_and_is_idempotent(
    spark, as_if_large, tmp_path
):
    source = tmp_path / "old archives"
    target = tmp_path / "new archives"
    (source / "more").mkdir(parents=True)
    large_payload = b"0123456789" * 1_000_000
    v1_entries = [
        entry("http://a.example/late", HTTP_HEADER + PAYLOAD_WITH_FAKE_HEADERS),
        entry("http://a.example/long", HTTP_HEADER + large_payload),
    ]
    v1_entries += [
        entry(
            "ftp://a.example/file", PAYLOAD_WITH_FAKE_HEADERS, content_type="no-type"
        ),
        entry("http://a.example/empty", HTTP_HEADER),
    ]
    v2_entries = [
        entry(
            "http://b.example/early",
            b"HTTP/1.0 404 No\n\n" + PAYLOAD_WITH_FAKE_HEADERS,
            2,
            "19950101000000",
        )
    ]
    v2_entries += [
        entry("http://b.example/copy", HTTP_HEADER + PAYLOAD_WITH_FAKE_HEADERS, 2)
    ] * 50 + [entry("http://b.example/empty", HTTP_HEADER, 2)]
    truncated_entry = entry("http://a.example/cut", HTTP_HEADER, length=99)
    (source / "same.arc").write_bytes(
        b"".join([make_filedesc_record(1), *v1_entries, truncated_entry])
    )
    (source / "more" / "same.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [make_filedesc_record(2), *v2_entries]))
    )
    (source / "notes.txt").write_text("not an archive")

    file_stats = convert_arc_to_warc(
        spark, str(source), str(target), min_revisit_bytes=1
    )
    counts = collect_sorted_rows(
        file_stats, "warcinfo", "response", "resource", "revisit", "damaged"
    )
    assert counts == [(1, 2, 0, 50, 0), (1, 3, 1, 1, 1)]
    records = read_warc(spark, str(target)).collect()
    by_url = {record.url: record for record in records}
    assert (
        all(record.intact for record in records)
        and len({record.record_id for record in records}) == 59
    )

    original = by_url["http://b.example/early"]
    assert (original.record_type, original.date, original.payload) == (
        "response",
        "1995-01-01T00:00:00Z",
        PAYLOAD_WITH_FAKE_HEADERS,
    )
    assert (
        original.payload_digest
        == "sha1:"
        + base64.b32encode(hashlib.sha1(PAYLOAD_WITH_FAKE_HEADERS).digest()).decode()
    )
    revisits = {
        (
            record.refers_to,
            record.payload_digest,
            record.http_head,
            bytes(record.payload),
        )
        for record in records
        if record.record_type == "revisit"
    }
    assert revisits == {
        (original.record_id, original.payload_digest, HTTP_HEADER.decode(), b"")
    }
    assert (
        by_url["http://a.example/long"].payload == large_payload
        and by_url["ftp://a.example/file"].payload == PAYLOAD_WITH_FAKE_HEADERS
    )

    first_run_files = {file.name: file.read_bytes() for file in target.iterdir()}
    gzip_member = zlib.decompressobj(wbits=31).decompress(min(first_run_files.values()))
    assert gzip_member.startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    ) and gzip_member.endswith(b"URL IP-address\n\r\n\r\n")
    convert_arc_to_warc(
        spark,
        str(source),
        str(target),
        min_revisit_bytes=1,
        precedence=F.length("http_head"),
    )
    assert {
        file.name: file.read_bytes() for file in target.iterdir()
    } == first_run_files


def test_flags_block_digest_mismatch(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Block-Digest: sha1:AAAA\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record)
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "intact", "string(payload)"
    ) == [(False, "hi")]


def test_empty_source_directory_produces_no_output(spark, tmp_path):
    assert (
        convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "new")).collect() == []
    )
    assert read_warc(spark, str(tmp_path / "new")).collect() == []
