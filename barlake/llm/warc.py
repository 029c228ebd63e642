"""Convert legacy ARC archives to WARC 1.1 with payload deduplication, and read WARC files."""

import hashlib
import string
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from barlake.llm.arc import read_arc
from barlake.llm.archive_files import parse_files, split_http, write_files
from barlake.llm.groups import GroupSizes
from barlake.operators.skew import join_salted
from barlake.session import checkpoint

# The WARC 1.1 profile URI for revisit records whose payload is identical to the original's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# WARC header fields extracted into dedicated columns.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}

WARC_RECORD = pa.schema(
    {
        "archive": pa.string(),
        **dict.fromkeys(_COLUMN_TO_HEADER, pa.string()),
        "warc_headers": pa.string(),
        "intact": pa.bool_(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)


def convert_arc(
    files: DataFrame,
    folder: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Parse ARC `files` with `read_arc` and write every record to `.warc.gz` files in a new `folder`.

    Each record keeps its URL, IP address, timestamp and content. It gains SHA-1 digests and an id derived from its
    archive and offset, so ids are stable across runs.

    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated: one is stored in full and the
    rest become revisit records that keep only their HTTP headers. The stored response is the one with the highest
    `precedence`, an expression over the `read_arc` columns that prefers the earliest capture by default. Nulls rank
    lowest, and ties go to the greatest archive and offset.

    A file listed twice is converted twice, with the same ids. If there are no records, one empty file is written.
    """
    default_precedence = -regexp_replace("captured_at", r"\D", "").cast("long")
    is_dedup_candidate = (col("record_type") == "response") & (
        F.length("payload") >= min_revisit_bytes
    )
    # Deduplicate on SHA-256: the WARC digests use SHA-1, which has known collisions.
    payload_hash = when(is_dedup_candidate, unhex(sha2("payload", 256)))
    # Give other records a per-record join key to avoid skew, since null keys would all land in one partition.
    fallback_key = xxhash64("archive", "offset").cast("string").cast("binary")
    records = read_arc(files).withColumn(
        "identity", coalesce(payload_hash, fallback_key)
    )

    rank = (default_precedence if precedence is None else precedence).alias("rank")
    original = F.max(struct(rank, "archive", "offset", "url", "captured_at")).alias(
        "original"
    )
    payload_groups = (
        records.filter(is_dedup_candidate)
        .groupBy("identity")
        .agg(original, count("*").alias("members"))
    )
    originals = GroupSizes(
        payload_groups.filter("members > 1"),
        ["identity"],
        row_bytes="128 + octet_length(to_json(original))",
    )
    keyed_records = records.withColumn("place", xxhash64("archive", "offset"))
    joined = originals.join(keyed_records, "place").drop(
        "identity", "place", "members", "_slice"
    )
    write_files(joined, _serialise_warc_file, folder, ".warc.gz")


def read_warc(files: DataFrame) -> DataFrame:
    """Parse WARC `files` (`path`, `content`; plain or gzip) into records with the `WARC_RECORD` schema.

    A record is `intact` if it matches its declared length and its SHA-1 block digest, if present. Unexpected data at
    a record boundary raises an error. Null or empty content yields no records.
    """
    return parse_files(files, _parse_records, WARC_RECORD)


def resolve_revisits(records: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return the responses and revisits in `records`, joining each revisit to its original response.

    Each row has `record_id`, `record_type`, `payload_digest`, `intact` and the `extra_columns` evaluated on that
    record. The `original` struct holds the `extra_columns` of the referenced response. It is null for responses and
    for revisits whose referenced record is missing.
    """
    base_columns = ["record_id", "record_type", "payload_digest", "intact"]
    filtered = records.filter("record_type IN ('response', 'revisit')")
    captures = checkpoint(
        filtered.select(
            *base_columns,
            "refers_to",
            *(column.alias(name) for name, column in extra_columns.items()),
        )
    )
    responses = captures.filter("record_type = 'response'")
    originals = responses.groupBy(col("record_id").alias("refers_to")).agg(
        F.min(struct(*extra_columns)).alias("original")
    )
    revisits = join_salted(
        captures.filter("record_type = 'revisit'"), originals, ["refers_to"], "left"
    )
    return revisits.unionByName(responses, allowMissingColumns=True).drop("refers_to")


def _serialise_warc_file(records: Iterator[dict]) -> Iterator[bytes]:
    for index, record in enumerate(records):
        if not index:
            fields = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": _record_id(record, "file"),
                "WARC-Date": record["captured_at"],
                "Content-Type": "application/warc-fields",
            }
            yield _serialise_record(
                fields, b"software: barlake\r\nformat: WARC File Format 1.1\r\n"
            )
        yield _convert_record(record)


def _convert_record(record: dict) -> bytes:
    record_type = record["record_type"]
    original = record["original"]
    block = record["http_headers"] + record["payload"]
    media_type = record["media_type"] or ""
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(record),
        "WARC-Date": record["captured_at"],
        "Content-Type": (
            media_type
            if "/" in media_type and media_type.isprintable()
            else "application/octet-stream"
        ),
    }
    if record_type in ("response", "resource"):
        fields["WARC-Target-URI"] = _encode_uri(record["url"])
        fields["WARC-Payload-Digest"] = _digest(record["payload"])
        if record["ip_address"] not in ("-", "0", "0.0.0.0"):
            fields["WARC-IP-Address"] = record["ip_address"]
    if record_type == "response":
        fields["Content-Type"] = "application/http;msgtype=response"
    if record["truncated"]:
        fields["WARC-Truncated"] = "unspecified"
    if original and (original["archive"], original["offset"]) != (
        record["archive"],
        record["offset"],
    ):
        block = record["http_headers"]
        fields["WARC-Type"] = "revisit"
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(original)
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        fields["WARC-Refers-To-Date"] = original["captured_at"]
    return _serialise_record(fields, block)


def _serialise_record(fields: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{lines}WARC-Block-Digest: {_digest(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, b"\r\n\r\n"])


def _record_id(record: dict, role: str = "record") -> str:
    name = f"{record['archive']}#{role}-{record['offset']}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _encode_uri(url: str) -> str:
    return quote(url, safe=string.punctuation)


def _digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def _parse_records(archive: str, stream: BinaryIO) -> Iterator[dict]:
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{archive}: a WARC record should start at {line[:40]!r}")
        lines = []
        while (line := stream.readline()).strip():
            # Unfold headers: a line with leading whitespace continues the previous line.
            lines.append(
                lines.pop().rstrip() + b" " + line.lstrip()
                if lines and line[0] in b" \t"
                else line
            )
        headers = b"".join(lines).decode(errors="replace")
        fields = {
            name.lower(): value.strip()
            for name, _, value in (
                header.partition(":") for header in headers.split("\n")
            )
        }
        length = int(fields["content-length"])
        block = stream.read(length)
        digest = fields.get("warc-block-digest", "")
        is_http = fields.get("content-type", "").startswith("application/http")
        http_headers, payload = split_http(block) if is_http else (b"", block)
        yield {
            column: fields.get(name) for column, name in _COLUMN_TO_HEADER.items()
        } | {
            "archive": archive,
            "warc_headers": headers,
            "intact": len(block) == length
            and (not digest.startswith("sha1:") or digest == _digest(block)),
            "http_headers": http_headers,
            "payload": payload,
        }
