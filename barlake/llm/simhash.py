"""Near-duplicate text detection using SimHash (Charikar, 2002) and a deletion-variant index.

Fingerprints are split into d // 2 + 1 segments, so any pair within Hamming distance d has a segment that differs in at
most one bit. Masking that bit with a wildcard makes the segments equal, so joining on these variants finds every pair.

Each variant leaves one half of its segment unchanged. Variants that share that half are shuffled as a single row and
expanded in the receiving task. At d = 3, this reduces the shuffle from 64 rows per fingerprint to 4.
"""

from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, shiftrightunsigned, struct
from xxhash import xxh64_intdigest

from barlake.llm.batches import map_text_batches
from barlake.llm.buckets import (
    UnionFind,
    PairBatches,
    TileBatch,
    assign_tiles,
    map_tiles,
    equi_join_indices,
    self_join_indices,
)
from barlake.llm.groups import GroupSizes
from barlake.operators.components import find_connected_components
from barlake.operators.skew import broadcast_if_small
from barlake.session import checkpoint

SEED = 42

_SHINGLES_PER_BATCH = 60_000


def near_duplicate_components(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (long) and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null, empty and blank texts have
    fingerprint zero and are matched like any other. Texts are not truncated. Duplicate input rows produce duplicate
    output rows. A row with a null id adds no edges, and has a component only if a row with a non-null id shares its
    fingerprint. Other columns are ignored, and empty input returns an empty result. `block_rows` limits how much of a
    skewed bucket one task processes.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63 bits")
    simhash_col = map_text_batches(
        lambda texts: [simhash(text, shingle_size) for text in texts], pa.int64()
    )
    fingerprints = checkpoint(
        docs.select(col("doc_id").cast("long"), simhash_col.alias("fingerprint"))
    )
    groups = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            expr("min(doc_id) node"), expr("count(*) members")
        )
    )

    entries = groups.dropna(subset="node").select(
        "node", "fingerprint", inline(_segment_halves(max_distance))
    )
    edges = map_tiles(
        assign_tiles(entries, block_rows),
        partial(_spanning_links, max_distance),
        "node long, root long",
    )

    duplicates = groups.join(find_connected_components(edges), "node", "left").filter(
        "members > 1 OR root IS NOT NULL"
    )
    components = GroupSizes(
        duplicates.selectExpr("fingerprint", "members", "coalesce(root, node) AS root"),
        ["fingerprint"],
    )
    return components.join(fingerprints, "doc_id").selectExpr(
        "doc_id", "fingerprint", "coalesce(root, doc_id) component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the rows with the smallest id in each component, plus rows with a null id. All columns are preserved."""
    duplicates = near_duplicate_components(docs, shingle_size, max_distance).filter(
        "doc_id != component_id"
    )
    duplicate_ids = broadcast_if_small(
        duplicates.select(col("doc_id").alias("dropped_id"))
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["dropped_id"], "left_anti"
    )


def simhash(text: bytes, shingle_size: int) -> int:
    """Compute a signed 64-bit SimHash by strict bitwise majority vote over the XXH64 hashes of the word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than `shingle_size` words
    forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _segment_halves(max_distance: int) -> Column:
    """Build one struct per half-segment: a `bucket` key from its index and bits, and the other half as `rest`."""
    num_halves = 2 * (max_distance // 2 + 1)
    bounds = pairwise(64 * i // num_halves for i in range(num_halves + 1))
    halves = [
        shiftrightunsigned("fingerprint", low).bitwiseAND((1 << high - low) - 1)
        for low, high in bounds
    ]
    return array(
        *(
            struct((half + (i << 32)).alias("bucket"), halves[i ^ 1].alias("rest"))
            for i, half in enumerate(halves)
        )
    )


def _spanning_links(max_distance: int, tiles: TileBatch) -> pa.Table:
    """Verify the candidate pairs in `tiles` by Hamming distance and return a spanning forest of the matches."""
    fingerprints = tiles.column("fingerprint").view(np.uint64)
    union_find = UnionFind(tiles.column("node"))
    for a, b in _shared_variant_pairs(tiles):
        is_match = tiles.own(a, b) & (
            np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
        )
        union_find.link(a[is_match], b[is_match])
    return pa.table({"node": union_find.nodes, "root": union_find.roots()}).filter(
        union_find.nodes != union_find.roots()
    )


def _shared_variant_pairs(tiles: TileBatch) -> PairBatches:
    """Yield row pairs that share a variant. Equal segments share all variants but are paired once, not per wildcard."""
    other_half = tiles.column("rest")
    segment_keys = tiles.number << 32 | other_half
    yield from self_join_indices(segment_keys)
    for bit in range(int(other_half.max()).bit_length()):
        wildcard = 1 << bit
        has_bit = other_half & wildcard != 0
        yield from equi_join_indices(
            segment_keys | wildcard, np.flatnonzero(~has_bit), np.flatnonzero(has_bit)
        )
