"""Correlated tickers. Candidate pairs are correlated exactly, then filtered within each task before the shuffle."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, row_number

from barlake.operators import similarity
from barlake.operators.components import (
    find_connected_components,
    contract_local_components,
    build_star_edges,
)
from barlake.operators.correlation import (
    BLOCK_SIZE,
    STORED_BLOCK_SIZE,
    Tile,
    map_stored_tiles,
    map_tiles,
)
from barlake.operators.series import informative, pack_returns
from barlake.session import checkpoint

MIN_COMMON_DAYS = 60


def top_peers(
    bars: DataFrame,
    companies: DataFrame,
    top_n: int = 5,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each ticker's most correlated industry peers, breaking ties by ascending peer ticker.

    The global top N is a subset of the per-tile top N, so each tile only needs to emit `top_n` rows per ticker.
    """

    def select_top_pairs(tile: Tile) -> dict[str, pa.Array]:
        eligible = (
            (tile.common_days >= min_days)
            & ~np.isnan(tile.correlation)
            & (tile.rows[:, None] != tile.columns)
        )
        sort_key = np.where(eligible, -tile.correlation, np.inf)
        top_mask = np.zeros_like(eligible)
        for axis in (0, 1):
            order = np.argsort(sort_key, axis=axis, kind="stable")
            np.put_along_axis(
                top_mask,
                order[:top_n] if axis == 0 else order[:, :top_n],
                True,
                axis=axis,
            )
        return tile.pairs(top_mask & eligible & tile.once())

    members = companies.filter("industry IS NOT NULL").select(
        col("industry").alias("group"), "ticker"
    )
    pairs = map_tiles(
        informative(pack_returns(bars), min_days),
        select_top_pairs,
        members=members,
        block_size=block_size,
    )
    symmetric_pairs = pairs.selectExpr(
        "*", "stack(2, ticker_a, ticker_b, ticker_b, ticker_a) AS (ticker, peer)"
    )
    rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("correlation"), "peer")
    )
    ranked = symmetric_pairs.select(
        "ticker", rank.alias("place"), "peer", "common_days", "correlation"
    )
    return ranked.filter(col("place") <= top_n)


def correlation_clusters(
    bars: DataFrame,
    threshold: float = 0.8,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = STORED_BLOCK_SIZE,
) -> DataFrame:
    """Cluster tickers into connected components, with an edge for each correlation of at least `threshold`.

    The cluster ID is its first ticker in sort order. A ticker without edges forms a singleton cluster.
    """

    def build_spanning_edges(tile: Tile) -> dict[str, pa.Array]:
        """Preserve the tile's connectivity with at most one edge per ticker, even if it is fully connected."""
        i, j = np.nonzero(
            (tile.common_days >= min_days)
            & (tile.correlation >= threshold)
            & tile.once()
        )
        return build_star_edges(tile.tickers, tile.rows[i], tile.columns[j])

    series = checkpoint(pack_returns(bars))
    edges = map_stored_tiles(
        informative(series, min_days),
        build_spanning_edges,
        "node string, root string",
        block_size,
    )
    components = find_connected_components(contract_local_components(edges.dropna()))
    members = series.select("ticker").join(
        components.withColumnRenamed("node", "ticker"), "ticker", "left"
    )
    assignments = members.select(
        "ticker", coalesce("root", "ticker").alias("cluster_id")
    )
    non_root_counts = components.groupBy(col("root").alias("cluster_id")).count()
    return assignments.join(non_root_counts, "cluster_id", "left").selectExpr(
        "ticker", "cluster_id", "coalesce(count, 0) + 1 AS cluster_size"
    )


def find_correlated_pairs(
    bars: DataFrame,
    after: date | None = None,
    threshold: float = 0.85,
    min_days: int = 100,
    recall: float = 0.99,
    bucket_size: int = 128,
) -> DataFrame:
    """Find pairs with a correlation of at least `threshold` over `min_days` or more common dates later than `after`.

    Locality-sensitive hashing generates candidates that are then correlated exactly, so there are no false
    positives. A pair near the threshold is found with a probability of about `recall`. Oversized buckets are
    tiled rather than truncated.
    """
    series = checkpoint(informative(pack_returns(bars, after), min_days))
    # Non-overlapping dates make the vector similarity of two tickers slightly lower than their correlation.
    hash_tables = similarity.HashTables.sized(
        series.count(), threshold * 0.92, recall, bucket_size
    )

    def select_correlated_pairs(tile: Tile) -> dict[str, pa.Array]:
        return tile.pairs(
            (tile.common_days >= min_days)
            & (tile.correlation >= threshold)
            & tile.once()
        )

    pairs = map_tiles(
        series,
        select_correlated_pairs,
        members=checkpoint(similarity.buckets(series, hash_tables)),
    )
    return pairs.groupBy("ticker_a", "ticker_b").agg(
        F.max("common_days").alias("common_days"),
        F.max("correlation").alias("correlation"),
    )
