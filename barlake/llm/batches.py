"""Utilities for running Python kernels over whole texts in size-bounded batches."""

import gc
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

Built = TypeVar("Built")

# Target bytes of text per kernel call; longer texts are never split. Kernel memory use is a multiple of the batch size.
KERNEL_BYTES = 1 << 19
# Kernels over distinct words use larger batches, since the fraction of distinct words falls as the batch grows.
WORD_KERNEL_BYTES = 8 << 20


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def map_text_batches(
    kernel: Callable[[list[bytes]], Sequence],
    return_type: pa.DataType,
    batch_bytes: int = KERNEL_BYTES,
) -> Column:
    """Apply `kernel` to `text_bytes` as an Arrow UDF, in batches of about `batch_bytes` bytes."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_chunks(texts, batch_bytes):
                yield pa.array(kernel(texts[chunk].to_pylist()), return_type)

    return arrow_udf(apply, from_arrow_type(return_type))(text_bytes())


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily computes and caches `factory(*args)` once per Python worker.

    The arguments are broadcast, so they must be plain data of a known size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast_state.value
        if "built" not in cache:
            # Free large objects from earlier jobs in this worker that may be kept alive only by reference cycles.
            gc.collect()
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split `sizes` into consecutive slices that each sum to less than `limit`, excluding their first item."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def text_chunks(texts: pa.Array, chunk_bytes: int = KERNEL_BYTES) -> Iterator[slice]:
    """Split `texts` into slices of about `chunk_bytes` bytes each."""
    return chunks(pc.binary_length(texts).to_numpy(), chunk_bytes)


def map_distinct(values: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Map `func` over `values`, evaluating each distinct value only once."""
    encoded = values.dictionary_encode()
    return func(encoded.dictionary).take(encoded.indices)


def concat_word_encodings(
    words: pa.ListArray, encode: Callable[[pa.Array], pa.BinaryArray]
) -> list[bytes]:
    """Concatenate the word encodings for each list in `words`. Each distinct word is encoded only once."""
    return pc.binary_join(
        pa.ListArray.from_arrays(words.offsets, map_distinct(words.flatten(), encode)),
        b"",
    ).to_pylist()


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(size)` for each size in `sizes`."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class Words(NamedTuple):
    """Words in a batch of texts. `data` holds the concatenated texts; the other arrays have one element per word."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def split_words(texts: list[bytes]) -> Words:
    """Split `texts` into words and hash them. A word is a run of bytes greater than ASCII space (32)."""
    joined = b" ".join([*texts, bytes(8)])
    data = np.frombuffer(joined, np.uint8)
    boundaries = np.flatnonzero(np.diff(data > 32, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    cumulative_word_counts = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in texts])
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(cumulative_word_counts, prepend=0)
    )

    # Read each word in 8-byte lanes. The word's hash is the sum of its lanes, each mixed with its position.
    lane_counts = (lengths + 7) // 8
    lane_offsets = 8 * concat_ranges(lane_counts)
    remaining_bytes = (np.repeat(lengths, lane_counts) - lane_offsets).view(np.uint64)
    unaligned = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    lanes = unaligned[np.repeat(starts, lane_counts) + lane_offsets] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    cumulative_hashes = np.cumsum(
        splitmix64(lanes + remaining_bytes * 0x9E3779B97F4A7C15)
    )[np.cumsum(lane_counts) - 1]
    return Words(
        data,
        starts,
        lengths,
        text_indices,
        np.diff(cumulative_hashes, prepend=np.uint64(0)),
    )
