"""Near-duplicate detection for embeddings: generate candidates from binary codes, then verify by cosine similarity.

Identical vectors are first collapsed into one node. The index tables hold only the 64-bit head of each node's code.
The rest of the code is joined in only for buckets where the node has a candidate pair, and the full vector only for
buckets where one of those pairs first collides.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, when

from barlake.llm.batches import chunks
from barlake.llm.buckets import (
    UnionFind,
    PairBatches,
    TileBatch,
    assign_tiles,
    map_tiles,
)
from barlake.llm.groups import GroupSizes, max_rows_per_slice
from barlake.llm.quantisation import Quantiser, fit_quantiser, l2_normalise
from barlake.llm.training import draw
from barlake.operators.components import find_connected_components
from barlake.session import checkpoint

_VALID_VECTOR_FILTER = """scope IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""
_COMPONENTS_PER_BATCH = 1 << 18
_LINK_COUNT_SCHEMA = pa.schema(
    {"node": pa.int64(), "root": pa.int64(), "links": pa.int64()}
)


def embedding_components(
    embeddings: DataFrame,
    min_cosine: float,
    within: str | None = None,
    recall: float = 0.999,
    max_sample_size: int = 4_096,
    block_rows: int = 4_096,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings` (`vec_id`, `embedding`).

    Two rows are linked if the index pairs them and their double-precision cosine similarity is at least `min_cosine`.
    They must have the same dimension and, if `within` is given, the same value in that column. `component_id` is the
    smallest id in the connected component, and that row is kept. The index is fitted on up to `max_sample_size`
    vectors and targets `recall` at the threshold. Recall is higher for closer pairs; identical vectors always match.

    A row has no links if its id or `within` value is null, or if its vector is null, empty, zero, or contains a null
    or non-finite element. Duplicate rows link to each other and get the same result. Other columns are ignored, and
    empty input returns an empty result. `block_rows` limits how much of a skewed bucket one task processes.
    """
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError("min_cosine and recall must be above 0 and at most 1")
    scope = when(col("vec_id").isNotNull(), col(within) if within else lit(0))
    df = embeddings.select(
        col("vec_id").cast("long"),
        scope.alias("scope"),
        col("embedding").alias("vector"),
    )
    valid_df = df.filter(_VALID_VECTOR_FILTER)
    row_count = df.count()
    quantiser = fit_quantiser(
        _sample_unit_vectors(valid_df, max_sample_size),
        row_count,
        min_cosine,
        recall,
        seed,
    )
    deduped = valid_df.groupBy("scope", "vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("members")
    )
    nodes = checkpoint(
        deduped.withColumn("code", _quantise_vectors(quantiser)).select(
            *deduped.columns, "code.*"
        )
    )

    index_entries = nodes.selectExpr(
        "*", "posexplode(substrings) AS (table, substring)"
    ).selectExpr(
        "node",
        "head",
        "table",
        "xxhash64(scope, size(vector), table, substring) AS bucket",
    )
    tiled = assign_tiles(
        index_entries,
        min(block_rows, max_rows_per_slice(embeddings.sparkSession, row_count)),
    )
    paired = map_tiles(
        tiled,
        partial(_filter_paired_rows, _candidate_pairs, quantiser.radius),
        tiled.schema,
    )
    with_codes = paired.join(nodes.select("node", "substrings"), "node")
    candidates = map_tiles(
        with_codes,
        partial(_filter_paired_rows, _unique_candidate_pairs, quantiser.radius),
        with_codes.schema,
    )
    with_vectors = candidates.join(nodes.drop("head", "substrings"), "node")
    rerank = partial(_rerank, quantiser.radius, min_cosine)
    link_counts = checkpoint(
        map_tiles(with_vectors, rerank, "node long, root long, links long")
    )

    with_counts = nodes.join(
        link_counts.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    linked = with_counts.filter("members > 1 OR links > 0").join(
        find_connected_components(link_counts.drop("links")), "node", "left"
    )
    groups = GroupSizes(
        linked,
        ["scope", "vector"],
        row_bytes="64 + 8 * size(vector) + length(string(scope))",
    )
    return groups.join(df, "vec_id").selectExpr(
        "vec_id",
        "coalesce(members - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(root, node, vec_id) AS component_id",
        "coalesce(root, node, vec_id) <=> vec_id AS kept",
    )


def _sample_unit_vectors(df: DataFrame, max_sample_size: int) -> np.ndarray:
    """Sample up to `max_sample_size` distinct unit vectors of the most common dimension."""
    sample = (
        draw(df.selectExpr("vec_id AS doc_id", "vector"), max_sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    return np.unique(
        max(
            (vectors for _, vectors in _group_by_dimension(sample)),
            key=len,
            default=np.ones((1, 1)),
        ),
        axis=0,
    )


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a matrix of L2-normalised vectors for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, l2_normalise(
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )


def _quantise_vectors(quantiser: Quantiser) -> Column:
    """Return a struct column with the `head` and `substrings` of each vector's binary code."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunks(
                batch.value_lengths().to_numpy(), _COMPONENTS_PER_BATCH
            ):
                count = chunk.stop - chunk.start
                heads = np.empty(count, np.uint64)
                substrings = np.empty((count, quantiser.tables), np.uint32)
                for indices, vectors in _group_by_dimension(batch[chunk]):
                    heads[indices], substrings[indices] = quantiser.codes(vectors)
                offsets = np.arange(0, substrings.size + 1, quantiser.tables)
                substring_lists = pa.ListArray.from_arrays(
                    offsets, substrings.view(np.int32).ravel()
                )
                yield pa.StructArray.from_arrays(
                    [heads.view(np.int64), substring_lists], ["head", "substrings"]
                )

    return arrow_udf(encode, "head long, substrings array<int>")("vector")


def _candidate_pairs(radius: int, tiles: TileBatch) -> PairBatches:
    """Return pairs of rows in the same bucket whose heads are within Hamming distance `radius`."""
    heads = tiles.column("head").view(np.uint64)
    return tiles.pairs(lambda a, b: np.bitwise_count(heads[a] ^ heads[b]) <= radius)


def _unique_candidate_pairs(radius: int, tiles: TileBatch) -> PairBatches:
    """Return candidate pairs that do not collide in an earlier index table, so each pair is counted once."""
    substrings = (
        tiles.rows["substrings"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tiles.rows), -1)
        .T
    )
    heads = tiles.column("head").view(np.uint64)
    tables = tiles.column("table")

    def is_first_collision(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pair_tables = tables[a]
        mask = np.bitwise_count(heads[a] ^ heads[b]) <= radius
        for table_idx, substring in enumerate(
            substrings[: pair_tables.max(initial=0) + 1]
        ):
            mask &= ((substring[a] == substring[b]) == (table_idx == pair_tables)) | (
                table_idx > pair_tables
            )
        return mask

    return tiles.pairs(is_first_collision)


def _filter_paired_rows(
    pairs: Callable[[int, TileBatch], PairBatches], radius: int, tiles: TileBatch
) -> pa.Table:
    is_paired = np.zeros(len(tiles.rows), bool)
    for a, b in pairs(radius, tiles):
        is_paired[a] = is_paired[b] = True
    return tiles.rows.filter(is_paired)


def _rerank(radius: int, min_cosine: float, batch: TileBatch) -> pa.Table:
    """Verify candidates and return each linked node's link count and smallest reachable node within this batch."""
    results = []
    for indices, vectors in _group_by_dimension(batch.rows["vector"].combine_chunks()):
        tiles = TileBatch(batch.rows.take(indices))
        scope = (
            tiles.rows["scope"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        members = tiles.column("members")
        union_find = UnionFind(tiles.column("node"))
        links = np.zeros(len(union_find.nodes), np.int64)
        for left, right in _unique_candidate_pairs(radius, tiles):
            for chunk in chunks(
                np.full(len(left), vectors.shape[1]), _COMPONENTS_PER_BATCH
            ):
                a, b = left[chunk], right[chunk]
                is_match = (
                    np.einsum("ij,ij->i", vectors[a], vectors[b]) >= min_cosine
                ) & (scope[a] == scope[b])
                a, b = a[is_match], b[is_match]
                union_find.link(a, b)
                np.add.at(
                    links,
                    union_find.place[np.concatenate([a, b])],
                    members[np.concatenate([b, a])],
                )
        results.append(
            pa.table(
                [union_find.nodes, union_find.roots(), links], schema=_LINK_COUNT_SCHEMA
            ).filter(links > 0)
        )
    return pa.concat_tables(results)
