"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC."""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from barlake.llm.archive_files import parse_files, split_http

ARC_RECORD = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "version": pa.int32(),
        "record_type": pa.string(),
        "url": pa.string(),
        "ip_address": pa.string(),
        "captured_at": pa.string(),
        "media_type": pa.string(),
        "truncated": pa.bool_(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)

# Header line fields: URL, IP address, date, content type, length. Version 2 adds five fields before the length:
# result code, checksum, location, offset and file name. Old crawlers left spaces in URLs and content types.
_HEADER_TEMPLATE = rb"(\S.*?) (\S+) (\d{8}(?:\d\d){0,3}) (.*?)%b (\d{1,18})\r?\n?"
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_TEMPLATE % b""),
    2: re.compile(_HEADER_TEMPLATE % rb" \S+ \S+ \S+ \d+ \S+"),
}
_FILE_HEADER_PREFIX = b"filedesc://"
_MAX_HEADER_BYTES = 1 << 16
_READ_BYTES = 1 << 24
_DEFAULT_DATE = "1970-01-01T00:00:00Z"


def read_arc(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC `files` (`path`, `content`) into records with the `ARC_RECORD` schema.

    `record_type` is the equivalent WARC type: `warcinfo` for the file header, `response` for HTTP responses and
    `resource` for other captures. `offset` is in uncompressed bytes, and `captured_at` is UTC in ISO 8601.

    Malformed data is preserved: an invalid header line becomes a `metadata` record and parsing resumes on the next
    line. A record shorter than its declared length is marked `truncated`. A corrupt gzip stream raises an error.
    Null or empty content yields no records, and other input columns are ignored.
    """
    return parse_files(files, _parse_records, ARC_RECORD)


def _parse_records(archive: str, stream: BinaryIO) -> Iterator[dict]:
    version = 1
    offset = 0
    last_captured_at = _DEFAULT_DATE
    while line := stream.readline(_MAX_HEADER_BYTES):
        record = {
            "archive": archive,
            "offset": offset,
            "version": version,
            "truncated": False,
            "http_headers": b"",
        }
        offset += len(line)
        if line.isspace():
            continue
        is_file_header = line.startswith(_FILE_HEADER_PREFIX)
        # The version is not yet known when parsing the file header, so try both formats.
        header = (
            _parse_header(line, 2) or _parse_header(line, 1)
            if is_file_header
            else _parse_header(line, version)
        )
        if header is None:
            yield record | {
                "record_type": "metadata",
                "captured_at": last_captured_at,
                "payload": line,
            }
            continue
        fields, length = header
        content = _read(stream, length)
        offset = offset + len(content)
        last_captured_at = fields["captured_at"]
        if is_file_header:
            version = 2 if content.startswith(b"2 ") else 1
        http_headers, payload = split_http(content)
        record_type = (
            "warcinfo" if is_file_header else "response" if http_headers else "resource"
        )
        record.update(
            fields,
            version=version,
            record_type=record_type,
            truncated=len(content) < length,
        )
        yield record | {"http_headers": http_headers, "payload": payload}


def _parse_header(line: bytes, version: int) -> tuple[dict, int] | None:
    """Parse a header line into its fields and declared content length, or return None if it is invalid."""
    match = _HEADER_PATTERNS[version].fullmatch(line)
    if not match:
        return None
    url, ip_address, date, media_type, length = (
        field.decode(errors="replace") for field in match.groups()
    )
    try:
        captured_at = (
            datetime.fromisoformat(f"{date[:8]}T{date[8:]:0<6}").isoformat() + "Z"
        )
    except ValueError:
        return None
    return {
        "url": url,
        "ip_address": ip_address,
        "captured_at": captured_at,
        "media_type": media_type,
    }, int(length)


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, to avoid preallocating memory for a length that may be corrupt."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
