"""Tests that compare SimHash fingerprints and connected components with brute-force references."""

import random
import re
import string
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from barlake.llm import simhash as module
from barlake.llm.simhash import drop_near_duplicates, near_duplicate_components, simhash
from tests.builders import values
from tests.llm.brute_force import brute_force_components
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose

MASK = 2**64 - 1


def plain_simhash(text):
    lowercased = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_components(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return brute_force_components(fingerprints, edges)


def test_fingerprints_match_reference():
    texts = [text for _, text in EDGE_CASE_ROWS[1:]] + [
        "one",
        "One\x0bTWO",
        "a b c d",
        "a a a a a b",
        "É é\x1cx\x85y z",
    ]
    assert [simhash(text.encode(), 3) & MASK for text in texts] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(0, 1000), (1, 1000), (3, 1000), (3, 8), (4, 1000)]
)
def test_index_components_match_brute_force(spark, monkeypatch, distance, block_rows):
    """Stub SimHash to parse each text as its own fingerprint, so the test controls the Hamming distances."""
    monkeypatch.setattr(module, "simhash", lambda text, _: (int(text) ^ 2**63) - 2**63)
    rng = random.Random(distance)
    fingerprints = [0, MASK, *(rng.getrandbits(64) for _ in range(20))]
    while len(fingerprints) < 400:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    rng.shuffle(fingerprints)

    components_df = near_duplicate_components(
        documents(spark, enumerate(map(str, fingerprints))), 3, distance, block_rows
    )

    assert dict(values(components_df, "doc_id", "component_id")) == expected_components(
        dict(enumerate(fingerprints)), distance
    )


def test_clusters_near_duplicates_and_large_exact_duplicate_group(spark, either_plan):
    texts = [
        generate_prose(doc_id % 12, 1500) + f" word{doc_id}" * (doc_id % 3)
        for doc_id in range(60)
    ] + [generate_prose(1, 1500)] * 30
    expected = expected_components(
        {doc_id: simhash(text.encode(), 3) & MASK for doc_id, text in enumerate(texts)},
        3,
    )
    components_df = near_duplicate_components(documents(spark, enumerate(texts)))
    assert dict(values(components_df, "doc_id", "component_id")) == expected
    assert 12 <= len(set(expected.values())) < 20


def test_assigns_components_to_edge_case_rows(odd_docs):
    actual = values(near_duplicate_components(odd_docs), "doc_id", "component_id")
    assert actual == [
        (None, None),
        (-5, -5),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (4, 4),
        (2**62, 2**62),
    ]


def test_deduplication_keeps_smallest_id_and_preserves_columns(odd_docs):
    assert values(drop_near_duplicates(odd_docs)) == values(
        odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (2, 3)")
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
