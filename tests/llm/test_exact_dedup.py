"""Tests for exact deduplication and quotient filters."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm.exact_dedup import (
    DEDUP_COLUMNS,
    drop_exact_duplicates,
    mark_exact_duplicates,
    find_duplicate_fingerprints,
)
from barlake.llm.quotient_filter import QuotientFilter, merge_filter_entries
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows


@st.composite
def counted_fingerprints(draw):
    bits = draw(st.sampled_from([0, 1, 3, 8, 20, 63]))
    entry = st.tuples(
        st.integers(0, 2**bits - 1), st.integers(1, 3) | st.integers(1, 10**12)
    )
    return bits, draw(
        st.lists(
            st.lists(entry, min_size=1, max_size=40).map(dict), min_size=1, max_size=4
        )
    )


@given(counted_fingerprints())
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_filter_serialisation_and_merge_are_lossless(case):
    bits, counts_per_filter = case
    serialised = [
        QuotientFilter.of(*np.array(sorted(counts.items())).T, bits).to_bytes()
        for counts in counts_per_filter
    ]
    merged = merge_filter_entries(map(QuotientFilter.from_bytes, serialised))
    assert list(zip(*merged)) == sorted(
        sum(map(Counter, counts_per_filter), Counter()).items()
    )


@pytest.mark.parametrize("fan_out_bits", [1, 7])
def test_finds_duplicate_fingerprints_with_single_or_multi_level_merge(
    spark, fan_out_bits
):
    fingerprint_expr = (
        "pmod(xxhash64(if(id % 3 = 0, 0, id % 500)), 4096) AS fingerprint"
    )
    df = spark.range(0, 900, numPartitions=7).selectExpr(fingerprint_expr)
    expected = values(df.groupBy("fingerprint").count().filter("count > 1"))
    assert values(find_duplicate_fingerprints(df, 12, fan_out_bits)) == expected


def expected_dedup_results(rows):
    expected, seen = [], set()
    for doc_id, text in reversed(sort_rows(rows)):
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        max_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        expected.append((doc_id, max_id, len(matching_ids), (text or "") not in seen))
        seen.add(text or "")
    return sort_rows(expected)


@pytest.mark.parametrize("fingerprint_bits", [3, 63])
def test_resolves_fingerprint_collisions_by_comparing_bytes(
    spark, either_plan, fingerprint_bits
):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 130}")
        for doc_id in range(200)
    ]
    rows += [
        (200, "Hot"),
        (201, "hot "),
        (202, "é"),
        (203, "é"),
        (None, "hot"),
        (198, "hot"),
    ]
    marked_df = mark_exact_duplicates(documents(spark, rows), fingerprint_bits)
    assert values(marked_df, "doc_id", *DEDUP_COLUMNS) == expected_dedup_results(rows)


def test_marks_duplicates_in_edge_case_rows(odd_docs, either_plan):
    assert values(
        mark_exact_duplicates(odd_docs), "doc_id", *DEDUP_COLUMNS
    ) == expected_dedup_results(EDGE_CASE_ROWS)


def test_drop_duplicates_keeps_one_unmodified_row_per_text(odd_docs, either_plan):
    expected_df = odd_docs.filter("doc_id IS NULL OR doc_id != 1").distinct()
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns and values(
        deduplicated_df
    ) == values(expected_df)


def test_empty_input_returns_no_rows(no_docs):
    assert drop_exact_duplicates(no_docs).isEmpty()
