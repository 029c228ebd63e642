"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter, and no iteration
adds edges. High-degree nodes go through partial aggregation and salted joins only, so no task collects all their edges.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barlake.operators.skew import HOT_KEY_ROWS, join_salted
from barlake.session import checkpoint

# Minimum number of new edges a task buffers before compacting them into stars.
_COMPACTION_THRESHOLD_ROWS = 1_000_000

JoinFunction = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def find_connected_components(
    edges: DataFrame, max_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given undirected two-column `edges`.

    Roots and isolated nodes are omitted. A task processes at most about `max_rows` edges per node.
    """
    contracted = checkpoint(
        contract_local_components(_canonicalize_edges(edges)).distinct()
    )
    while not _is_star_forest(contracted):
        # With at most `max_rows` edges there can be no hot key, so skip skew detection.
        join = (
            partial(join_salted, max_rows=max_rows)
            if contracted.count() > max_rows
            else DataFrame.join
        )
        contracted = checkpoint(_small_star(_large_star(contracted, join), join))
    return contracted


def contract_local_components(edges: DataFrame) -> DataFrame:
    """Contract `edges` to `node` and `root` pairs, preserving connectivity, with each node at most once per partition."""
    return edges.mapInArrow(_contract_partition, edges.schema)


def build_star_edges(
    nodes: pa.Array, src: np.ndarray, dst: np.ndarray
) -> dict[str, pa.Array]:
    """Build an edge from each `node` to its component's `root` within a task. `src` and `dst` index into `nodes`."""
    roots = np.arange(len(nodes))
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress paths within one partition to reduce the number of distributed iterations."""
    buffer, pending_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        pending_rows += batch.num_rows
        if pending_rows > max(_COMPACTION_THRESHOLD_ROWS, buffer[0].num_rows):
            buffer = [_compact_edge_batches(buffer)]
            pending_rows = 0
    if buffer:
        yield _compact_edge_batches(buffer)


def _compact_edge_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.Table.from_batches(batches).columns
    nodes = pc.unique(
        pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks, endpoints[0].type)
    ).sort()
    return pa.record_batch(
        build_star_edges(
            nodes, *(pc.index_in(col, nodes).to_numpy() for col in endpoints)
        ),
        schema=batches[0].schema,
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.toDF("a", "b").filter("a != b")
    return without_self_loops.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, join: JoinFunction) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame, join: JoinFunction) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join(edges, _find_min_neighbours(edges), ["node"], "inner")
    return _canonicalize_edges(
        joined.selectExpr("if(root = lowest, node, root)", "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
