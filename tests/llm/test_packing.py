"""Tests for sequence packing against a reference best-fit decreasing implementation and direct tokenizer output."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barlake.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack,
    plan_best_fit,
)
from barlake.llm.token_ids import TOKEN_DTYPE, TokenEncoder
from barlake.schemas import LONG, struct_of
from barlake.sources.frames import create_dataframe
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_prose,
    vocabulary,
    with_conflicting_columns,
)

PIECE_SCHEMA = struct_of(doc_id=LONG, piece=LONG, length=LONG)


def best_fit_decreasing(lengths, capacity):
    """Pack pieces one at a time using best-fit decreasing and return the sorted sequence lengths."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=None
        )
        if best_load is None:
            bin_loads.append(length)
        else:
            bin_loads[bin_loads.index(best_load)] += length
    return sorted(bin_loads)


def get_contiguous_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence_id, offset, length) tuples, asserting no gaps or overlaps."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    return sorted(sum(length for _, length in pieces) for pieces in sequences.values())


@given(st.lists(st.integers(1, 24) | st.sampled_from([1, 5, 24]), max_size=120))
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (
            first_sequence + slot // slots_per_sequence,
            first_offset + slot % slots_per_sequence * length,
            length,
        )
        for length, _, slots, first_sequence, slots_per_sequence, first_offset in plan_best_fit(
            Counter(lengths), 24
        )
        for slot in range(slots)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths)
    assert get_contiguous_sequence_lengths(placements) == best_fit_decreasing(
        lengths, 24
    )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(1, 10**10) for length in range(1, 4097)}
    runs = plan_best_fit(histogram, 4096)
    assert sum(run.slots for run in runs) == sum(histogram.values())
    assert len(runs) < 20_000


def test_pack_assigns_planned_slots_with_skewed_lengths(spark, either_plan):
    rng = random.Random(1)
    rows = [(doc_id, 0, rng.choice((9, rng.randint(1, 50)))) for doc_id in range(600)]
    rows += [(3, 0, 9), (3, 0, 9), (None, 0, 9), (None, None, 4)]
    pieces = with_conflicting_columns(create_dataframe(spark, rows, PIECE_SCHEMA))

    packed, repacked = (
        pack(pieces.repartition(num_partitions), 50) for num_partitions in (5, 2)
    )

    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert values(packed, "doc_id", "piece", "length") == sort_rows(rows)
    assert get_contiguous_sequence_lengths(
        values(packed, "sequence_id", "offset", "length")
    ) == best_fit_decreasing([length for *_, length in rows], 50)
    assert values(packed) == values(repacked)


def test_pieces_with_invalid_length_get_null_sequence_id(spark):
    packed = pack(
        create_dataframe(
            spark, [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)], PIECE_SCHEMA
        ),
        10,
    )
    assert values(packed, "doc_id", "sequence_id") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 0),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_tokenizer_output_for_full_text(odd_docs, name):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_DTYPE,
        )
        pieces = np.split(ids, range(4096, len(ids), 4096))
        expected += [
            (doc_id, index, 4096 * index, len(piece), piece.tobytes())
            for index, piece in enumerate(pieces)
        ]
    assert values(
        split_into_pieces(odd_docs, vocabulary(name), 4096, end_id=1)
    ) == sort_rows(expected)


def test_per_word_encoding_matches_tokenizer():
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    encoder = TokenEncoder(tokenizer.to_str())
    rng = random.Random(0)
    fragments = [
        *map(chr, range(0x180)),
        *"   \n.,!aeS" * 30,
        "'s",
        "'LL",
        "\u0301",
        "Σ",
        "\u2003",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(20_000)
    ]
    expected = [
        np.array(encoding.ids, TOKEN_DTYPE).tobytes()
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder._by_word and encoder.encode(pa.array(texts, pa.binary())) == expected
    assert encoder.encode(pa.array([b"not\xff utf-8"])) == encoder.encode(
        pa.array(["not\ufffd utf-8".encode()])
    )


def test_splits_only_documents_exceeding_capacity(spark):
    docs = documents(spark, [(1, "a b c"), (2, "a b c d")])
    pieces = split_into_pieces(docs, vocabulary("word_bpe_49k.json"), 4, end_id=1)
    assert values(pieces, "doc_id", "start", "length") == [
        (1, 0, 4),
        (2, 0, 4),
        (2, 4, 1),
    ]


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = documents(
        spark, [(doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(40)]
    )
    packed = pack(
        split_into_pieces(docs, vocabulary("word_bpe_49k.json"), 32, end_id=1), 32
    )
    sequences = dict(values(assemble_sequences(packed), "sequence_id", "ids"))
    for sequence_id, offset, ids in values(packed, "sequence_id", "offset", "ids"):
        assert (
            sequences[sequence_id][4 * offset :].startswith(ids)
            and len(sequences[sequence_id]) <= 4 * 32
        )


def test_empty_input_returns_no_pieces(no_docs):
    assert pack(
        split_into_pieces(no_docs, vocabulary("word_bpe_49k.json"), 8, end_id=1), 8
    ).isEmpty()
