"""Pairwise comparison of index bucket members within tasks, without materializing candidate pairs as rows.

Skewed buckets are hash-partitioned into blocks, and each pair of blocks forms a tile. No task holds more than
two blocks of a bucket, and every pair of bucket members is still compared in exactly one tile.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, greatest, least, lit, pmod, xxhash64

from barlake.llm.batches import chunks, concat_ranges
from barlake.operators.skew import broadcast_if_small

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]

TILE_KEYS = ("bucket", "low_block", "high_block")

_PAIRS_PER_BATCH = 1 << 16
_SAMPLES_PER_BLOCK = 64
_MATRIX_ROWS = 64


def assign_tiles(entries: DataFrame, rows_per_block: int) -> DataFrame:
    """Assign each of `entries` (`bucket`, `node`, ...) a `block` and replicate it to every tile containing that block.

    Bucket sizes are estimated from a sample. They affect only where pairs are compared, not which pairs are.
    """
    stride = max(1, rows_per_block // _SAMPLES_PER_BLOCK)
    sample_by_bucket = entries.filter(
        pmod(xxhash64("bucket", "node"), lit(stride)) == 0
    ).groupBy("bucket")
    skewed_buckets = sample_by_bucket.agg(
        ceil(count("*") * stride / rows_per_block).alias("blocks")
    ).filter("blocks > 1")
    replicated = entries.join(
        broadcast_if_small(skewed_buckets), "bucket", "left"
    ).selectExpr(
        *entries.columns,
        "pmod(xxhash64(node), coalesce(blocks, 1)) AS block",
        "explode(sequence(0, coalesce(blocks, 1) - 1)) AS other",
    )
    tile_columns = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    return replicated.withColumns(tile_columns).drop("other")


class TileBatch:
    """A batch of complete tiles. `number` holds the tile index of each row in `rows`, in ascending order."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.number = _tile_numbers(rows)
        self._block = self.column("block")
        self._one_block = self.column("low_block") == self.column("high_block")

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def own(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs that should be compared in their current tile rather than another."""
        return self._one_block[a] | (self._block[a] != self._block[b])

    def pairs(
        self, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> PairBatches:
        """Yield the row pairs assigned to each tile that satisfy `predicate`, in bounded batches.

        For small tiles, `predicate` receives two flat index arrays. For large tiles, it receives a column vector and
        a row vector that broadcast to a matrix, so only matching pairs are materialized.
        """
        tile_sizes = np.bincount(self.number)
        is_large = tile_sizes >= _MATRIX_ROWS
        small_tile_rows = np.flatnonzero(~is_large[self.number])
        for left, right in self_join_indices(self.number[small_tile_rows]):
            a, b = small_tile_rows[left], small_tile_rows[right]
            mask = self.own(a, b) & predicate(a, b)
            yield a[mask], b[mask]
        for size, stop in zip(tile_sizes[is_large], np.cumsum(tile_sizes)[is_large]):
            rows_per_batch = max(_PAIRS_PER_BATCH // size, 1)
            for start in range(stop - size, stop, rows_per_batch):
                a, b = np.ogrid[start : min(start + rows_per_batch, stop), start:stop]
                mask = (a < b) & self.own(a, b) & predicate(a, b)
                yield tuple(indices[mask] for indices in np.broadcast_arrays(a, b))


def map_tiles(
    tiled_entries: DataFrame, kernel: Callable[[TileBatch], pa.Table], schema
) -> DataFrame:
    """Repartition by tile and apply `kernel` to batches of complete tiles, so many small tiles share one call."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            rows = pa.Table.from_batches([*pending_batches, batch])
            tile_numbers = _tile_numbers(rows)
            last_tile_start = int(np.searchsorted(tile_numbers, tile_numbers[-1]))
            pending_batches = rows[last_tile_start:].to_batches()
            if last_tile_start:
                yield from kernel(TileBatch(rows[:last_tile_start])).to_batches()
        if pending_batches:
            yield from kernel(
                TileBatch(pa.Table.from_batches(pending_batches))
            ).to_batches()

    return (
        tiled_entries.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
        .mapInArrow(process_partition, schema)
    )


def self_join_indices(keys: np.ndarray) -> PairBatches:
    """Yield each unordered pair of indices with equal `keys`, in bounded batches."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    for a, b in _range_pairs(
        np.arange(1, len(keys) + 1), np.searchsorted(sorted_keys, sorted_keys, "right")
    ):
        yield order[a], order[b]


def equi_join_indices(
    keys: np.ndarray, left: np.ndarray, right: np.ndarray
) -> PairBatches:
    """Equi-join the `left` and `right` indices on `keys`, yielding matching pairs in bounded batches."""
    right = right[np.argsort(keys[right], kind="stable")]
    starts, stops = (
        np.searchsorted(keys[right], keys[left], side) for side in ("left", "right")
    )
    for a, b in _range_pairs(starts, stops):
        yield left[a], right[b]


class UnionFind:
    """Tracks connected components of nodes as their rows are linked. The forest has one entry per distinct node."""

    def __init__(self, node_ids: np.ndarray):
        self.nodes, self.place = np.unique(node_ids, return_inverse=True)
        self._roots = np.arange(len(self.nodes))

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        a = self.place[a]
        b = self.place[b]
        roots = self._roots
        while (disjoint := roots[a] != roots[b]).any():
            a, b = roots[a[disjoint]], roots[b[disjoint]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(roots, roots[roots]):
                roots[:] = roots[roots]

    def roots(self) -> np.ndarray:
        """Return the smallest node ID in the connected component of each node in `nodes`."""
        return self.nodes[self._roots]


def _tile_numbers(rows: pa.Table) -> np.ndarray:
    keys = [rows[name].to_numpy() for name in TILE_KEYS]
    return np.concatenate(
        [[0], np.cumsum(np.any([key[1:] != key[:-1] for key in keys], axis=0))]
    )


def _range_pairs(starts: np.ndarray, stops: np.ndarray) -> PairBatches:
    """Yield batches of index pairs (i, j) for every j in `range(starts[i], stops[i])`."""
    counts = stops - starts
    for chunk in chunks(counts, _PAIRS_PER_BATCH):
        left_indices = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        yield left_indices, starts[left_indices] + concat_ranges(counts[chunk])
