"""Tests for embedding near-duplicate detection against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from barlake.llm.embedding_dedup import embedding_components
from barlake.llm.quantisation import fit_quantiser, fit_rotation, l2_normalise
from barlake.schemas import DOUBLE, LONG, struct_of
from barlake.sources.frames import create_dataframe
from tests.builders import NAN, values
from tests.llm.brute_force import brute_force_components
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = struct_of(vec_id=LONG, embedding=ArrayType(DOUBLE), topic=LONG)


def make_clustered_vectors(dim, count, spread, offset=0.0):
    """Generate `count` vectors around `count // 4` centroids, with a third of them in the first cluster."""
    rng = np.random.default_rng(dim)
    centroids = l2_normalise(rng.normal(size=(count // 4, dim)) + offset)
    cluster_ids = np.where(
        np.arange(count) % 3 == 0, 0, rng.integers(len(centroids), size=count)
    )
    return centroids[cluster_ids] + rng.normal(0, spread / np.sqrt(dim), (count, dim))


def table(spark, vectors, topics):
    return create_dataframe(
        spark,
        zip(range(len(vectors)), vectors.tolist(), topics.tolist()),
        VECTOR_SCHEMA,
    ).repartition(3)


def expected_adjacency_matrix(vectors, topics):
    unit_vectors = l2_normalise(vectors)
    return (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (topics[:, None] == topics)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def test_rotation_is_orthogonal_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.geomspace(1, 0.05, 16)
    rotation = fit_rotation(points, rng)
    np.testing.assert_allclose(rotation.T @ rotation, np.eye(16), atol=1e-9)
    assert np.abs(points @ rotation).sum() > 1.2 * np.abs(points).sum()
    assert np.abs((points @ rotation > 0).mean(axis=0) - 0.5).max() < 0.05


@pytest.mark.parametrize("rows", [10**3, 10**6, 10**10])
def test_index_maintains_recall_across_corpus_sizes(rows):
    rng = np.random.default_rng(1)
    quantiser = fit_quantiser(
        l2_normalise(rng.normal(size=(2000, 64))), rows, 0.98, 0.999, seed=0
    )
    vectors = l2_normalise(rng.normal(size=(3000, 64)))
    directions = rng.normal(size=(3000, 64))
    directions = l2_normalise(
        directions - np.sum(directions * vectors, axis=1, keepdims=True) * vectors
    )
    neighbours = 0.98 * vectors + np.sqrt(1 - 0.98**2) * directions
    head_distances, substring_distances = (
        np.bitwise_count(a ^ b)
        for a, b in zip(quantiser.codes(vectors), quantiser.codes(neighbours))
    )
    assert (
        np.mean(
            (substring_distances.min(axis=1) == 0)
            & (head_distances <= quantiser.radius)
        )
        >= 0.99
    )


@pytest.mark.parametrize(("size", "offset"), [(8, 0.0), (64, 0.0), (200, 2.0)])
def test_recalls_pairs_near_threshold_without_false_positives(spark, size, offset):
    vectors = make_clustered_vectors(size, 900, 0.14, offset)
    topics = np.arange(900) % 2
    expected_degrees = expected_adjacency_matrix(vectors, topics).sum(axis=1)
    components = embedding_components(table(spark, vectors, topics), 0.98, "topic")
    actual_degrees = np.array(values(components, "vec_id", "n_links"))[:, 1]
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.99 * expected_degrees.sum() > 1000


def test_components_match_brute_force_with_skewed_cluster_and_duplicates(
    spark, either_plan
):
    vectors = make_clustered_vectors(32, 300, 0.06)
    topics = np.arange(300) % 2
    vectors[200:260] = vectors[3]
    adjacency = expected_adjacency_matrix(vectors, topics)
    component_ids = brute_force_components(range(300), np.argwhere(adjacency).tolist())
    components = embedding_components(
        table(spark, vectors, topics), 0.98, "topic", block_rows=16
    )
    assert values(components) == [
        (node, adjacency[node].sum(), component_ids[node], component_ids[node] == node)
        for node in range(300)
    ]


def test_links_edge_case_rows_as_documented(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0], 2),
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (31, [1e300, 2e300], 1),
        (32, [-1.0, -2.0], 1),
    ]
    rows += [(40, [1.0, 2.0, 0.0], 1), (41, [1e-200, 2e-200, -0.0], 1)]

    components = embedding_components(
        with_conflicting_columns(create_dataframe(spark, rows, VECTOR_SCHEMA)),
        0.98,
        "topic",
    )

    expected_linked = [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (31, 2, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert values(components.filter("n_links > 0")) == expected_linked
    assert components.filter(
        "n_links = 0 AND kept AND component_id <=> vec_id"
    ).count() == len(rows) - len(expected_linked)


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(
        create_dataframe(spark, [], VECTOR_SCHEMA), 0.98
    ).isEmpty()
