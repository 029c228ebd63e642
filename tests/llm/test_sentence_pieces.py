"""Tests that compare the streaming encoder and the decoder with the SentencePiece library."""

import random
import struct
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from barlake.llm import sentence_pieces
from barlake.llm.piece_model import PieceModel
from barlake.llm.sentence_pieces import PieceCodec, StreamingEncoder
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, generate_prose, vocabulary

HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def make_unigram_model(scores, piece_type=1):
    """Serialize a small unigram model from `scores`, a mapping of piece to synthetic score."""

    def encode_field(field_number, value):
        return bytes([field_number << 3 | 2, len(value)]) + value

    def encode_piece(text, score, type_id):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, type_id]),
        )

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(text, score, piece_type) for text, score in scores.items()
    )


def both(model_proto):
    return StreamingEncoder(PieceModel(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


def assert_same_ids(encoder, reference, *texts):
    assert [ids.tolist() for ids in encoder.encode(texts)] == [
        reference.encode(text) for text in texts
    ]


def round_trip(docs, model_path):
    codec = PieceCodec(docs.sparkSession, model_path)
    return codec.decode(codec.encode(docs))


@pytest.fixture(scope="module")
def model_path():
    return vocabulary("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def bpe(model_path):
    return both(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def unigram():
    rng = random.Random(0)
    multi_char_pieces = [
        "".join(chars)
        for length in (2, 3, 4)
        for chars in product("▁abc", repeat=length)
    ]
    return both(
        make_unigram_model(
            {
                piece: -rng.randint(2, 9)
                for piece in [*"▁ab", *rng.sample(multi_char_pieces, 120)]
            }
        )
    )


@given(st.text(max_size=40) | st.text(" -=aein\nt▁🙂", max_size=120))
@HYPOTHESIS_SETTINGS
def test_bpe_ids_match_reference(bpe, text):
    assert_same_ids(*bpe, text, text[::-1], text)


@given(st.text("aabc x", max_size=80))
@HYPOTHESIS_SETTINGS
def test_unigram_ids_match_reference_with_ties_and_unknown_characters(unigram, text):
    assert_same_ids(*unigram, text, text[::-1], text)


def test_stream_emits_ids_incrementally(bpe):
    encoder, reference = bpe
    text = generate_prose(3, 300)
    *chunks, final_chunk = encoder.stream(reference.normalize(text))
    assert [
        token_id for ids in (*chunks, final_chunk) for token_id in ids
    ] == reference.encode(text)
    assert max(map(len, chunks)) <= 8 and len(final_chunk) <= 8


def test_segmentation_is_optimal_when_paths_never_converge():
    encoder, reference = both(make_unigram_model({"▁": -1, "a": -3, "aa": -4}))
    assert_same_ids(encoder, reference, "a" * 20_000 + " a", "a" * 20_001)


def test_step_cache_eviction_does_not_change_ids(model_path, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_REMEMBERED_STEPS", 20)
    encoder, reference = both(Path(model_path).read_bytes())
    assert_same_ids(encoder, reference, generate_prose(5, 400))


def test_edge_case_rows_match_reference_ids_and_round_trip(odd_docs, model_path, bpe):
    round_trip_df = round_trip(odd_docs, model_path)
    assert round_trip_df.columns == [*odd_docs.columns, "ids", "decoded"]
    expected = [
        (doc_id, bpe[1].encode(text or ""), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert values(round_trip_df, "doc_id", "ids", "decoded") == sort_rows(expected)


def test_decodes_edge_case_ids(spark, model_path, bpe):
    hello_ids = bpe[1].encode("Hello")
    invalid_byte_id = bpe[1].piece_to_id("<0xFF>")
    rows = [
        (1, None),
        (2, []),
        (3, [1, *hello_ids, 2]),
        (4, [*hello_ids, None, -1, 10**6]),
        (5, [invalid_byte_id]),
    ]
    decoded_df = PieceCodec(spark, model_path).decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>")
    )
    assert values(decoded_df, "doc_id", "decoded") == [
        (1, ""),
        (2, ""),
        (3, "Hello"),
        (4, "Hello" + " ⁇ " * 3),
        (5, "�"),
    ]


def test_empty_input_returns_no_rows_and_unsupported_model_raises(no_docs, model_path):
    assert round_trip(no_docs, model_path).isEmpty()
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(make_unigram_model({"a": 0}, piece_type=4))
