"""Best-fit packing of tokenized documents into training sequences, planned over a histogram of lengths.

The planner uses only the piece count per length, so its cost depends on the capacity rather than the corpus size.
Each piece is then assigned to a planned slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    expr,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from barlake.llm.batches import (
    WORD_KERNEL_BYTES,
    cache_per_worker,
    text_bytes,
    text_chunks,
)
from barlake.llm.groups import max_rows_per_slice
from barlake.llm.token_ids import TOKEN_DTYPE, TokenEncoder
from barlake.session import checkpoint
from barlake.sources.frames import create_dataframe

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PIECES_PER_BATCH = 128


class SlotRun(NamedTuple):
    """A run of `slots` slots for pieces of one `length`, assigned to consecutive ranks starting at `first_rank`.

    The run spans consecutive sequences from `first_sequence`, each with `per_sequence` slots from `first_offset`.
    """

    length: int
    first_rank: int
    slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (`TOKEN_DTYPE` values as bytes). Only documents longer than
    `capacity` are split, into full pieces plus a remainder. Null or empty text yields one piece containing `end_id`.
    Rows are processed independently, including duplicates and rows with a null id. Other columns are ignored, and
    empty input returns an empty result.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        TokenEncoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
    )
    end_token = np.array([end_id], TOKEN_DTYPE).tobytes()

    def split_document(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for piece_idx, start in enumerate(
            range(0, len(ids) // TOKEN_DTYPE.itemsize, capacity)
        ):
            piece_bytes = ids[
                start * TOKEN_DTYPE.itemsize : (start + capacity) * TOKEN_DTYPE.itemsize
            ]
            yield doc_id, piece_idx, start, len(
                piece_bytes
            ) // TOKEN_DTYPE.itemsize, piece_bytes

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"], WORD_KERNEL_BYTES):
                encoded = zip(
                    batch["doc_id"][chunk].to_pylist(),
                    get_encoder().encode(batch["text"][chunk]),
                )
                rows = (
                    row
                    for doc_id, ids in encoded
                    for row in split_document(doc_id, ids + end_token)
                )
                while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
                    yield pa.record_batch(list(zip(*batch_rows)), schema=_PIECE_SCHEMA)

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(tokenize_and_split, from_arrow_schema(_PIECE_SCHEMA))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces` (`doc_id`, `piece`, `length`, ...) using best-fit decreasing.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned to slots in an order
    determined by `doc_id` and `piece`, and duplicate rows each get their own slot. Both columns are null if the length
    is null or outside 1 to `capacity`. Other columns pass through unless their name matches one of the added columns.
    """
    spark = pieces.sparkSession
    columns = pieces.drop("sequence_id", "offset").columns
    row_struct = struct(*(pieces[f"`{name}`"] for name in columns)).alias("row")
    valid_length = when(
        col("length").between(1, capacity), col("length").cast("long")
    ).alias("length")
    checkpointed = checkpoint(
        pieces.select(valid_length, "doc_id", "piece", row_struct)
    )

    # Safe to collect: the histogram has at most `capacity` rows.
    histogram = dict(
        checkpointed.dropna(subset="length").groupBy("length").count().collect()
    )
    runs = create_dataframe(
        spark, plan_best_fit(histogram, capacity), _long_schema(*SlotRun._fields)
    )
    # Rows may include token ids, so weight longer-than-average pieces more heavily when sizing slices.
    num_pieces = sum(histogram.values())
    num_tokens = sum(length * count for length, count in histogram.items())
    weight = F.sum("slots") * greatest(
        col("length") * (num_pieces / max(num_tokens, 1)), lit(1.0)
    )
    length_stats = runs.groupBy("length").agg(
        ceil(weight / max_rows_per_slice(spark, num_pieces)).alias("slices"),
        ceil(avg("slots")).alias("stride"),
    )

    # Bin ranks by the mean run size, so the range join compares each piece with two runs on average.
    binned_runs = runs.join(length_stats, "length").selectExpr(
        *SlotRun._fields,
        "explode(sequence(first_rank div stride, (first_rank + slots - 1) div stride)) AS stretch",
    )
    ranked = _rank_within_length(
        checkpointed.join(broadcast(length_stats), "length", "left")
    ).alias("own")
    join_condition = "own.length = run.length AND rank div stride = stretch AND rank - first_rank BETWEEN 0 AND slots - 1"
    return ranked.join(
        broadcast(binned_runs.alias("run")), expr(join_condition), "left"
    ).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * own.length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences (`sequence_id`, `length`, `ids`). Requires the `ids` column."""
    concatenated_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), concatenated_ids.alias("ids")
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Compute the best-fit decreasing slot runs for `histogram`, which maps each length to its piece count.

    Sequences with the same layout are tracked as one range. Each length adds at most two ranges, and a range holds
    fewer than sqrt(2 * capacity) distinct lengths, so the plan size is bounded regardless of the counts.
    """
    runs = []
    # (free space, first sequence, sequence count), sorted by free space. There are never more sequences than pieces.
    ranges = [(capacity, 0, sum(histogram.values()))]
    for length in sorted(histogram, reverse=True):
        assigned = 0
        while remaining := histogram[length] - assigned:
            free_space, first_seq, num_seqs = ranges.pop(bisect_left(ranges, (length,)))
            # A sequence remains the best fit until it has no space for another piece of this length.
            per_seq = min(free_space // length, remaining)
            num_filled = min(num_seqs, remaining // per_seq)
            runs.append(
                SlotRun(
                    length,
                    assigned,
                    num_filled * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            assigned += num_filled * per_seq
            insort(ranges, (free_space - per_seq * length, first_seq, num_filled))
            if num_filled < num_seqs:
                insort(
                    ranges, (free_space, first_seq + num_filled, num_seqs - num_filled)
                )
    return runs


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based `rank` within each length.

    Frequent lengths are salted into `slices`, each offset by the total row count of the preceding slices.
    """
    salted = pieces.withColumn("slice", expr("pmod(xxhash64(doc_id, piece), slices)"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    slice_offsets = (
        salted.groupBy("length", "slice")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    )
    joined = salted.join(
        slice_offsets.hint("shuffle_hash"), ["length", "slice"], "left"
    )
    return joined.withColumn("rank", col("before") + row_number - 1)


def _long_schema(*names: str) -> StructType:
    return StructType([StructField(name, LongType()) for name in names])
