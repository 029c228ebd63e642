"""Tests for the helpers shared by the corpus operators."""

import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, spark_partition_id

from barlake.llm import groups
from barlake.llm.batches import chunks, split_words
from barlake.llm.buckets import (
    TILE_KEYS,
    TileBatch,
    assign_tiles,
    map_tiles,
    self_join_indices,
)
from barlake.llm.training import held_out, labelled_sample
from tests.builders import values
from tests.llm.corpus import documents, labels, generate_prose

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
@HYPOTHESIS_SETTINGS
def test_chunks_cover_input_and_have_bounded_size(sizes, limit):
    chunked_sizes = [
        sizes[chunk_slice] for chunk_slice in chunks(np.array(sizes, int), limit)
    ]
    assert sum(chunked_sizes, []) == sizes
    assert all(chunk and sum(chunk[1:]) < limit for chunk in chunked_sizes)


@given(
    st.lists(st.text("aab é\n", max_size=60).map(str.encode), min_size=1, max_size=6)
)
@HYPOTHESIS_SETTINGS
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(texts)
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in re.findall(rb"[^\0- ]+", text)
    ]
    word_bytes = [
        words.data[start : start + length].tobytes()
        for start, length in zip(words.start, words.length)
    ]
    assert list(zip(words.text, word_bytes)) == expected
    assert (
        len(set(word_bytes))
        == len(set(words.hash))
        == len(set(zip(word_bytes, words.hash)))
    )


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    def generate_tile_pairs(tiles):
        nodes = tiles.column("node")
        pairs = [
            np.sort([nodes[a], nodes[b]], axis=0)[:, tiles.own(a, b)]
            for a, b in self_join_indices(tiles.number)
        ]
        return pa.table(list(np.hstack(pairs)), ["a", "b"])

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    tiled_df = assign_tiles(
        session.range(130).selectExpr(
            "id AS node", "if(id < 100, 0, id div 3) AS bucket"
        ),
        10,
    )

    bucket = [0] * 100 + [node // 3 for node in range(100, 130)]
    expected = [
        (a, b) for a, b in combinations(range(130), 2) if bucket[a] == bucket[b]
    ]
    assert (
        values(map_tiles(tiled_df, generate_tile_pairs, "a long, b long")) == expected
    )
    assert max(values(tiled_df.groupBy(*TILE_KEYS).count(), "count")) <= 35


@pytest.mark.parametrize("sizes", [[1], [400], [3, 64, 1, 63, 300, 2]])
@pytest.mark.parametrize("blocks", [1, 2])
def test_small_and_large_tiles_yield_each_matching_pair_once(sizes, blocks):
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    block = np.arange(sum(sizes)) % blocks
    block_bounds = {
        "low_block": [0] * len(block),
        "high_block": [blocks - 1] * len(block),
    }
    tiles = TileBatch(pa.table({"bucket": bucket, "block": block, **block_bounds}))

    actual_pairs = [
        pair
        for batch in tiles.pairs(lambda a, b: (a + b) % 3 > 0)
        for pair in zip(*batch)
    ]

    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(len(block)), 2)
        if bucket[a] == bucket[b] and (a + b) % 3
    ]
    assert sorted(actual_pairs) == [
        (a, b) for a, b in candidate_pairs if blocks == 1 or block[a] != block[b]
    ]


def test_skewed_group_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(groups, "MAX_SLICE_ROWS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")

    joined_df = groups.GroupSizes(
        skewed_df.groupBy("key").agg(count("*").alias("members")), ["key"]
    ).join(skewed_df, "id")

    assert values(joined_df.groupBy("members").count()) == [(1, 2000), (1000, 1000)]
    assert (
        max(
            values(
                joined_df.select(spark_partition_id().alias("task"))
                .groupBy("task")
                .count(),
                "count",
            )
        )
        < 600
    )


def test_holdout_split_uses_crc32_of_doc_id(spark):
    flags = spark.range(-20, 20).toDF("doc_id").select("doc_id", held_out())
    assert values(flags) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in range(-20, 20)
    ]


def test_training_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(doc_id, generate_prose(doc_id, 20)) for doc_id in range(400)]
    labels_df = labels(
        spark,
        [(doc_id, (0, 1, None, 7)[doc_id % 4]) for doc_id in range(400)] + [(None, 1)],
    )

    sample, repartitioned_sample = (
        values(labelled_sample(documents(spark, rows, n), labels_df, 30, 10**6), "text")
        for n in (1, 5)
    )
    assert sample == repartitioned_sample and len(sample) == 30
    assert set(sample) <= {text for doc_id, text in rows if doc_id % 4 < 2}

    byte_limited_sample = values(
        labelled_sample(documents(spark, rows), labels_df, 30, 1000), "text"
    )
    assert (
        set(byte_limited_sample) < set(sample)
        and 800 < sum(len(text.encode()) for text in byte_limited_sample) <= 1000
    )
