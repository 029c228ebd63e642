"""SentencePiece model parsing, and segmentation rules for unigram and BPE models."""

import struct
from collections.abc import Iterator
from itertools import pairwise

from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# Field numbers, model types and piece types from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _DUMMY_PREFIX = 3, 24, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

# SentencePiece decodes the unknown id to this text, and scores an unknown character this far below the lowest score.
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0


class PieceModel:
    """The vocabulary of a unigram or BPE model. Other types, user-defined pieces and trailing spaces are refused."""

    def __init__(self, model_proto: bytes):
        fields = list(_fields(model_proto))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(field, b"")))
            for field in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        self._type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        pieces_supported = {piece.get(_TYPE, _NORMAL) for piece in pieces} <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }
        if (
            self._type not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or not pieces_supported
        ):
            raise ValueError(
                "only unigram and BPE models with leading spaces and no user-defined pieces are supported"
            )

        self.normalize = SentencePieceProcessor(model_proto=model_proto).normalize
        self.adds_space = bool(normalizer.get(_DUMMY_PREFIX, True))
        self.surfaces: list[bytes] = []
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        for piece_id, piece in enumerate(pieces):
            text, piece_type, surface = (
                piece[_TEXT].decode(),
                piece.get(_TYPE, _NORMAL),
                b"",
            )
            if piece_type == _NORMAL:
                self._ids[text], surface = piece_id, text.replace(SPACE, " ").encode()
                (self._scores[text],) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
            elif piece_type == _BYTE:
                surface = bytes.fromhex(text[3:5])
                self._byte_ids[surface[0]] = piece_id
            elif piece_type == _UNKNOWN:
                self.unknown_id = piece_id
                surface = _UNKNOWN_SURFACE.encode()
            self.surfaces.append(surface)
        self.has_bytes = bool(self._byte_ids)
        self.longest = max(map(len, self._ids))
        self.prefixes = {
            text[:end] for text in self._ids for end in range(1, len(text))
        }
        self.neighbouring_bytes = {
            pair for text in self._ids for pair in pairwise(text.encode())
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY

    def best_ending(
        self, candidates: list[tuple[str, str, float]]
    ) -> tuple[int, float]:
        """Return the index and path score of the best candidate ending at a token boundary.

        Each candidate holds the text since an earlier boundary, plus the last piece and score of the path to that
        boundary. Candidates are ordered longest first, down to a single character. Unigram models sum piece scores.
        BPE models have no path scores; their encoding is the unique path on which every adjacent pair of pieces is
        unchanged when re-encoded in isolation. Allowing only those transitions reproduces the BPE ids exactly.
        """
        last_idx = len(candidates) - 1
        indices = [
            idx
            for idx, (piece, _, _) in enumerate(candidates)
            if piece in self._ids or idx == last_idx
        ]
        if self._type == _UNIGRAM:
            scores = [
                candidates[idx][2]
                + self._scores.get(candidates[idx][0], self._unknown_score)
                for idx in indices
            ]
            return indices[scores.index(max(scores))], max(scores)
        for idx in indices[:-1]:
            piece, prev_piece, _ = candidates[idx]
            if self._merged(prev_piece + piece)[-1] == piece:
                return idx, 0.0
        return last_idx, 0.0

    def ids(self, piece: str) -> list[int]:
        """Return the ids for `piece`, falling back to byte ids or the unknown id if it is out of vocabulary."""
        if piece in self._ids:
            return [self._ids[piece]]
        return (
            [self._byte_ids[byte] for byte in piece.encode()]
            if self.has_bytes
            else [self.unknown_id]
        )

    def _merged(self, text: str) -> list[str]:
        symbols = list(text)
        get_score = self._scores.get
        neg_inf = float("-inf")
        while len(symbols) > 1:
            scores = [
                get_score(left + right, neg_inf) for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == neg_inf:
                break
            idx = scores.index(best_score)
            symbols[idx] += symbols.pop(idx + 1)
        return symbols


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            offset += size
            yield field_number, message[offset - size : offset]
