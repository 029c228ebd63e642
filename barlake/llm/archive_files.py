"""Read and write web archive files with one gzip member per record. All file I/O goes through Spark."""

import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

_BATCH_BYTES = 1 << 20
_GZIP_WINDOW = 31
_EMPTY_MEMBER = zlib.compress(b"", wbits=_GZIP_WINDOW)
_HTTP_STATUS = re.compile(rb"HTTP/[\d.]+ +\d{3}")
_BLANK_LINE = re.compile(rb"\n\r?\n")


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Load files as (`path`, `content`) rows. Each task holds one file at a time, which must be under 2 GB."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def parse_files(
    files: DataFrame,
    parse: Callable[[str, BinaryIO], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Extract records from each file with `parse`, decompressing gzipped content on the fly."""

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                stream = io.BufferedReader(
                    pa.BufferReader(content.as_buffer() if content.is_valid else b"")
                )
                is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
                yield from parse(
                    path.as_py(),
                    io.BufferedReader(_GzipReader(stream)) if is_gzip else stream,
                )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _batched(
            iter_records(batches), lambda record: len(record["payload"]) + 200
        ):
            yield pa.RecordBatch.from_pylist(records, schema)

    return files.select("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(schema)
    )


def write_files(
    df: DataFrame,
    serialize: Callable[[Iterator[dict]], Iterable[bytes]],
    output_dir: str,
    suffix: str,
    compression_level: int = 1,
) -> None:
    """Serialize each partition with `serialize` and write it as one file in `output_dir`, which must not exist.

    Uses Spark's text writer, so any supported file system works and a failed task leaves no partial file.
    The writer appends a separator to each row, so each gzip member's trailing zero byte is written as that separator.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = zlib.compress(record, compression_level, _GZIP_WINDOW)
        # The last byte is the most significant byte of the record size, which is nonzero at 16 MiB and above.
        return (compressed + _EMPTY_MEMBER if compressed[-1] else compressed)[:-1]

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), 64)
            for row in batch[offset : offset + 64].to_pylist()
        )
        for member_batch in _batched(map(compress_record, serialize(rows)), len):
            yield pa.record_batch({"member": pa.array(member_batch, pa.binary())})

    members = df.mapInArrow(serialize_partition, "member binary").selectExpr(
        "string(member)"
    )
    members.write.text(output_dir, compression="none", lineSep="\0")

    spark = df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(hadoop_path(output_dir)):
        file_path = status.getPath()
        if (name := file_path.getName()).endswith(".txt"):
            fs.rename(
                file_path, hadoop_path(output_dir, name.removesuffix(".txt") + suffix)
            )


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (with status line and blank line) and body. Non-HTTP content is all body."""
    if not _HTTP_STATUS.match(content):
        return b"", content
    separator = _BLANK_LINE.search(content)
    header_end = separator.end() if separator else len(content)
    return content[:header_end], content[header_end:]


class _GzipReader(io.RawIOBase):
    """Streaming reader for concatenated gzip members. Twice as fast as the gzip module on small members."""

    def __init__(self, compressed: BinaryIO):
        self._compressed, self._unread = compressed, b""
        self._member = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while data := self._unread or self._compressed.read(io.DEFAULT_BUFFER_SIZE):
            if self._member.eof:
                self._member = zlib.decompressobj(_GZIP_WINDOW)
            decompressed = self._member.decompress(data, len(buffer))
            self._unread = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
        if not self._member.eof:
            raise EOFError("the archive ends within a gzip member")
        return 0


def _batched(items: Iterable, size_fn: Callable) -> Iterator[list]:
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
