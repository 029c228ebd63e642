"""Locality-sensitive hashing (LSH) of return series by random hyperplanes (Charikar, 2002).

Two series fall on the same side of a random hyperplane with probability 1 - angle/π. A bucket is a sign
pattern over several hyperplanes, and each ticker hashes to one bucket per table. Comparing only within buckets
takes about n^1.35 operations instead of n².
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlake.operators.matrices import aligned, in_chunks, standardized

# Returns more than this many robust standard deviations (scaled MAD) from the median are outliers.
OUTLIER_THRESHOLD = 6


@dataclass(frozen=True)
class HashTables:
    """LSH parameters: the number of hash tables and the number of hyperplanes per table."""

    tables: int
    planes: int

    @classmethod
    def sized(
        cls, num_tickers: int, similarity: float, recall: float, bucket_size: int
    ) -> "HashTables":
        """Size the tables for buckets of about `bucket_size` and the target `recall` at cosine `similarity`."""
        num_planes = ceil(log2(max(num_tickers / bucket_size, 2)))
        collision_prob = (1 - acos(similarity) / pi) ** num_planes
        return cls(ceil(log(1 - recall) / log(1 - collision_prob)), num_planes)


def buckets(series: DataFrame, config: HashTables, seed: int = 0) -> DataFrame:
    """Hash packed, non-constant `series` into distinct rows of `group` (bucket ID) and `ticker`.

    An outlier dominates a correlation if the other ticker traded that day and has no effect otherwise. A series
    dominated by outliers is therefore hashed twice: with and without them.
    """
    bit_values = 1 << np.arange(config.planes)
    table_ids = np.arange(config.tables) << config.planes

    def hash_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def get_plane_coordinates(day: int) -> np.ndarray:
            """Generate hyperplane coordinates seeded by `day`, so all tasks agree without sharing a calendar."""
            return np.random.default_rng([seed, day % 2**32]).standard_normal(
                config.tables * config.planes
            )

        for batch in in_chunks(batches):
            matrix, days = aligned(batch)
            planes = np.stack([get_plane_coordinates(day) for day in days.tolist()])
            full, masked = standardized(matrix), _center_and_mask_outliers(matrix)
            full_hashes, masked_hashes = (
                (vectors @ planes > 0).reshape(
                    len(matrix), config.tables, config.planes
                )
                @ bit_values
                + table_ids
                for vectors in (full, masked)
            )
            outlier_dominated = (full * masked).sum(axis=1) < 0.95 * np.linalg.norm(
                full, axis=1
            ) * np.linalg.norm(masked, axis=1)
            should_emit = np.hstack(
                [
                    np.ones_like(full_hashes, dtype=bool),
                    outlier_dominated[:, None] & (full_hashes != masked_hashes),
                ]
            )
            tickers = batch["ticker"].take(np.nonzero(should_emit)[0])
            yield pa.record_batch(
                [np.hstack([full_hashes, masked_hashes])[should_emit], tickers],
                ["group", "ticker"],
            )

    return series.mapInArrow(hash_series, "group bigint, ticker string")


def _center_and_mask_outliers(matrix: np.ndarray) -> np.ndarray:
    """Center each row on the mean of its inliers, and set missing values and outliers to 0."""
    abs_deviation = np.abs(matrix - np.nanmedian(matrix, axis=1, keepdims=True))
    robust_stddev = np.nanmedian(abs_deviation, axis=1, keepdims=True) / 0.6745
    inliers = np.where(
        abs_deviation <= OUTLIER_THRESHOLD * robust_stddev, matrix, np.nan
    )
    return np.nan_to_num(inliers - np.nanmean(inliers, axis=1, keepdims=True))
