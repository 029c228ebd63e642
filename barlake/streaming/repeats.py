"""Streaming deduplication."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop duplicate rows across all micro-batches. Rows with the same `key` must be exact duplicates.

    A streaming `dropDuplicates` shuffles every row, so a feed that keeps resending one message would skew a single
    task. To avoid this, each task deduplicates locally before the shuffle.
    """
    return stream_df.mapInArrow(_deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key)
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
