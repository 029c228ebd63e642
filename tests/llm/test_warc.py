"""Tests that convert hand-written ARC files to WARC and read them back. All captures and corruption are synthetic."""

import gzip
import hashlib
import zlib
from base64 import b32encode

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import col, length, lower

from barlake.llm.arc import read_arc
from barlake.llm.archive_files import read_archive_files
from barlake.llm.warc import convert_arc, read_warc, resolve_revisits
from tests.builders import values
from tests.llm.corpus import with_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"


def record(url, content, version=1, date="19961104142103", media_type="text/html"):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 test.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {media_type}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_header(version):
    return record(
        "filedesc://test.arc",
        f"{version} 0 Test\nURL IP-address Archive-date\n".encode(),
        version,
    )


def files(spark, *contents):
    rows = [(f"file-{i}", content) for i, content in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, content binary").coalesce(2)


def convert_and_read_warc(arc_files_df, output_dir, **options):
    convert_arc(arc_files_df, str(output_dir), **options)
    return read_warc(read_archive_files(arc_files_df.sparkSession, str(output_dir)))


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_declared_lengths_determine_record_boundaries(spark, version, pack):
    record_like_payload = b"\n" + record("http://inner/", b"x", version) + b"\x00\xff"
    arc_records = [
        make_arc_header(version),
        record(
            "http://a.example/with space",
            HTTP_HEADER + record_like_payload,
            version,
            media_type="text/html; charset=x",
        ),
        record(
            "dns:a.example",
            b"192.0.2.7",
            version,
            date="199611041421",
            media_type="text/dns",
        ),
    ]
    records_df = read_arc(files(spark, b"".join(map(pack, arc_records)))).filter(
        "record_type != 'warcinfo'"
    )
    assert values(
        records_df, "offset", "version", "record_type", "url", "captured_at", "payload"
    ) == [
        (
            len(arc_records[0]),
            version,
            "response",
            "http://a.example/with space",
            "1996-11-04T14:21:03Z",
            record_like_payload,
        ),
        (
            len(arc_records[0] + arc_records[1]),
            version,
            "resource",
            "dns:a.example",
            "1996-11-04T14:21:00Z",
            b"192.0.2.7",
        ),
    ]


def test_corrupt_records_are_preserved_and_flagged(spark, tmp_path):
    invalid_date_header = b"http://b/ 192.0.2.7 19961399000000 text/html 1\n"
    corrupt_arc = (
        make_arc_header(1)
        + b"no header\n"
        + invalid_date_header
        + record("http://a/", HTTP_HEADER + b"whole body")[:-6]
    )
    records_df = convert_and_read_warc(
        with_conflicting_columns(files(spark, corrupt_arc, b"", None)),
        tmp_path / "warc",
    )
    assert values(records_df.filter("record_type = 'metadata'"), "payload") == [
        invalid_date_header,
        b"no header\n",
    ]
    assert values(
        records_df.filter("warc_headers LIKE '%WARC-Truncated%'"), "url", "payload"
    ) == [("http://a/", b"whole")]


def test_truncated_gzip_stream_raises(spark):
    with pytest.raises(PythonException, match="ends within a gzip member"):
        read_arc(files(spark, gzip.compress(make_arc_header(1))[:-3])).collect()


def test_warc_files_have_one_gzip_member_per_record_and_standard_headers(
    spark, tmp_path
):
    large_body = bytes(17 << 20)
    arc = (
        make_arc_header(2)
        + record("http://a/é b", HTTP_HEADER + b"hello", 2)
        + record("http://b/", HTTP_HEADER + large_body, 2)
    )
    records_df = convert_and_read_warc(files(spark, arc), tmp_path / "warc")

    compressed, members = (
        b"".join(path.read_bytes() for path in (tmp_path / "warc").glob("*.warc.gz")),
        [],
    )
    while compressed:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(compressed))
        compressed = decompressor.unused_data
    members = [member for member in members if member]
    assert len(members) == 4 and all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )

    header, _, block = members[2].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert block == HTTP_HEADER + b"hello\r\n\r\n" and fields.pop(
        "WARC-Record-ID"
    ).startswith("<urn:uuid:")
    assert fields == {
        "WARC-Type": "response",
        "WARC-Date": "1996-11-04T14:21:03Z",
        "WARC-Target-URI": "http://a/%C3%A9%20b",
        "WARC-IP-Address": "192.0.2.7",
        "WARC-Payload-Digest": "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N",
        "WARC-Block-Digest": "sha1:"
        + b32encode(hashlib.sha1(HTTP_HEADER + b"hello").digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(HTTP_HEADER) + 5),
    }
    assert values(
        records_df.filter("intact AND url = 'http://b/'").select(length("payload"))
    ) == [len(large_body)]


def test_duplicate_payloads_become_revisits_of_earliest_capture_across_files(
    spark, tmp_path, either_plan
):
    bodies = [
        b"" if i < 4 else b"hot" if i % 3 == 0 else b"own %d" % i for i in range(50)
    ]
    captures = [
        record(f"http://{i}/", HTTP_HEADER + body, 1 + i % 2, f"199611041421{i:02}")
        for i, body in enumerate(bodies)
    ]
    arc_files_df = files(
        spark,
        make_arc_header(1) + b"".join(captures[::2]),
        make_arc_header(2) + b"".join(captures[1::2]),
    )

    records_df = convert_and_read_warc(arc_files_df, tmp_path / "first")
    resolved_df = resolve_revisits(records_df, url=col("url"), payload=col("payload"))

    actual_df = resolved_df.filter("intact").selectExpr(
        "url", "original.url", "coalesce(original.payload, payload)"
    )
    original_urls = [
        None if bodies.index(body) == i else f"http://{bodies.index(body)}/"
        for i, body in enumerate(bodies)
    ]
    assert values(actual_df) == sorted(
        (f"http://{i}/", original_urls[i], body) for i, body in enumerate(bodies)
    )
    assert set(values(resolved_df, "record_id")) < set(
        values(convert_and_read_warc(arc_files_df, tmp_path / "again"), "record_id")
    )


def test_revisits_respect_precedence_tie_breaking_and_min_size(spark, tmp_path):
    bodies = {
        "a": b"long",
        "c": b"long",
        "b": b"long",
        "d": b"tie!",
        "D": b"tie!",
        "e": b"abc",
        "f": b"abc",
    }
    arc = make_arc_header(1) + b"".join(
        record(url, HTTP_HEADER + body) for url, body in bodies.items()
    )
    records_df = convert_and_read_warc(
        files(spark, arc),
        tmp_path / "warc",
        precedence=lower("url"),
        min_revisit_bytes=4,
    )
    assert values(records_df.filter("record_type = 'revisit'"), "url", "payload") == [
        ("a", b""),
        ("b", b""),
        ("d", b""),
    ]


def test_empty_input_returns_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    assert resolve_revisits(
        convert_and_read_warc(files(spark), tmp_path / "warc"), url=col("url")
    ).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        convert_arc(files(spark), str(tmp_path / "warc"))
