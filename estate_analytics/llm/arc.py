"""Read legacy ARC web archives (versions 1 and 2) as equivalent WARC records."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from estate_analytics.llm.archive_files import read_records
from estate_analytics.llm.byte_streams import PushbackStream

# Record header fields for each ARC version.
HEADER_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: (
        "url",
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
# Output schema shared by the ARC and WARC readers.
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["file", "record_id", "record_type", "url", "ip", "date", "content_type"],
            pa.string(),
        ),
        **dict.fromkeys(["http_headers", "payload"], pa.binary()),
        **dict.fromkeys(["payload_digest", "refers_to", "fault"], pa.string()),
    }
)
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_HEADERS_END = re.compile(rb"\r?\n\r?\n")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped ARC files under ``path`` into one :data:`RECORD_SCHEMA` row per record.

    ARC has no identifiers, record types or digests, so they are derived. The ``record_id`` is a deterministic UUID
    based on the file path and byte offset. Version blocks map to ``warcinfo``, HTTP responses to ``response``, and
    everything else to ``resource``. Dates are converted to ISO 8601 in UTC, and spaces in URLs are percent-encoded.

    Corrupt data does not fail the job: each unreadable region produces a row with ``fault`` set, and parsing resumes
    at the next valid header line, even if an incorrect declared length extends past it.
    """
    return read_records(spark, path, parse_arc, RECORD_SCHEMA)


def parse_arc(stream: BinaryIO, file: str) -> Iterator[dict]:
    """Yield the records in one ARC file. Each version block sets the header layout for subsequent records."""
    reader = PushbackStream(stream)
    version = 1
    in_sync = True
    while line := reader.readline():
        if not line.strip():
            continue
        is_file_header = line.startswith(b"filedesc:")
        header = (
            (_parse_header(line, 2) or _parse_header(line, 1))
            if is_file_header
            else _parse_header(line, version)
        )
        if not header:
            if in_sync:
                yield {"file": file, "fault": "unreadable header line"}
            in_sync = False
            continue
        offset = reader.position
        length = header.pop("length")
        block = reader.read(length)
        # ARC writers differ on whether a version block's length includes the trailing blank line.
        separator = b"" if is_file_header else reader.readline()
        in_sync = len(block) == length and not separator.strip()
        if not in_sync:
            reader.unread(block + separator)
            yield {
                "file": file,
                "url": header["url"],
                "fault": "content differs from its declared length",
            }
            continue
        http_headers, payload = split_http(block)
        if is_file_header and not http_headers:
            version = 2 if block.startswith(b"2 ") else 1
        yield header | {
            "file": file,
            "record_id": uuid.uuid5(uuid.NAMESPACE_URL, f"{file}#{offset}").urn,
            "record_type": (
                "response"
                if http_headers
                else "warcinfo" if is_file_header else "resource"
            ),
            "http_headers": http_headers,
            "payload": payload,
            "payload_digest": digest(payload),
        }


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the status line and trailing blank line) and body.

    Any other content is returned as the body, with empty headers.
    """
    separator = _HEADERS_END.search(block) if block.startswith(b"HTTP/") else None
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (b"", block)
    )


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _parse_header(line: bytes, version: int) -> dict | None:
    """Parse a header line, or return None if invalid. Splits from the right because legacy URLs may contain spaces."""
    field_names = HEADER_FIELDS[version]
    fields = dict(zip(field_names, line.rstrip().rsplit(b" ", len(field_names) - 1)))
    if not re.fullmatch(rb"\d{1,18}", fields.get("length", b"")) or not re.fullmatch(
        rb"\d{8,17}", fields["date"]
    ):
        return None
    raw_timestamp = fields["date"].decode().ljust(14, "0")
    try:
        timestamp = datetime.fromisoformat(f"{raw_timestamp[:8]}T{raw_timestamp[8:14]}")
    except ValueError:
        return None
    escaped_fields = {
        name: quote(fields[name], _URL_PUNCTUATION)
        for name in ("url", "ip", "content_type")
    }
    return escaped_fields | {
        "date": f"{timestamp.isoformat()}Z",
        "length": int(fields["length"]),
    }
