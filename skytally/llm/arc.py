"""Read the legacy ARC format, versions 1 and 2. Each record is a header line and a block of the declared length."""

import gzip
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote_from_bytes

from skytally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Header line fields. Version 2 adds a result code, checksum, location, offset and file name.
# Old crawlers left unescaped spaces in URLs and content types, so both fields allow them.
_COMMON_FIELDS = rb"(?P<url>\S.*?) (?P<address>[0-9A-Fa-f.:-]+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + rb" (?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _COMMON_FIELDS + rb" (?:\d+|-) \S+ \S+ \d+ \S+ (?P<length>\d{1,18})\r?\n"
    ),
}
DESCRIPTION_SCHEME = "filedesc:"
MAX_LINE_BYTES = 1 << 24
BYTES_PER_READ = 1 << 24
PRINTABLE = bytes(range(0x21, 0x7F))
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


@dataclass(frozen=True)
class ArcRecord:
    """A parsed ARC record. `date` is ISO 8601. `truncated` is true if the file ended before the declared length."""

    number: int
    url: str
    address: str
    date: str
    content_type: str
    block: bytes
    truncated: bool

    @property
    def describes_file(self) -> bool:
        return self.url.startswith(DESCRIPTION_SCHEME)


class ArcReader:
    """Iterate over the records of an ARC stream in order. `damaged` counts corrupt or truncated sections.

    Each `filedesc:` record sets the version for subsequent records, so concatenated files are supported. Invalid
    lines are skipped until the next valid header, and a decompression error ends iteration. An invalid date falls
    back to the previous record's date.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.damaged = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        try:
            yield from self._records()
        except (EOFError, gzip.BadGzipFile, zlib.error):
            self.damaged += 1

    def _records(self) -> Iterator[ArcRecord]:
        version = 1
        record_number = 0
        date = UNKNOWN_DATE
        skipping = False
        while line := self._stream.readline(MAX_LINE_BYTES):
            if line.isspace():
                continue
            versions = (
                (2, 1) if line.startswith(DESCRIPTION_SCHEME.encode()) else (version,)
            )
            header = next(
                filter(
                    None,
                    (
                        HEADER_PATTERNS[candidate].fullmatch(line)
                        for candidate in versions
                    ),
                ),
                None,
            )
            self.damaged += header is None and not skipping
            if skipping := header is None:
                continue
            block = self._read(int(header["length"]))
            date = _iso_date(header["date"].decode()) or date
            url = quote_from_bytes(header["url"], PRINTABLE)
            content_type = quote_from_bytes(header["content_type"], PRINTABLE + b" ")
            truncated = len(block) < int(header["length"])
            record = ArcRecord(
                record_number,
                url,
                header["address"].decode(),
                date,
                content_type,
                block,
                truncated,
            )
            if record.describes_file:
                version = 2 if block.startswith(b"2") else 1
            self.damaged += truncated
            record_number += 1
            yield record

    def _read(self, length: int) -> bytes:
        """Read up to `length` bytes in chunks, since a corrupt length may far exceed the file size or memory."""
        chunks = []
        while length and (chunk := self._stream.read(min(length, BYTES_PER_READ))):
            chunks.append(chunk)
            length -= len(chunk)
        return b"".join(chunks)


def _iso_date(digits: str) -> str | None:
    """Convert an ARC date (UTC, with day to millisecond precision) to ISO 8601. Return None if it is invalid."""
    try:
        return f"{datetime.fromisoformat(digits[:8] + 'T' + digits[8:14].ljust(6, '0')).isoformat()}Z"
    except ValueError:
        return None
