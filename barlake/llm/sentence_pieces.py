"""SentencePiece encoding (streaming Viterbi) and decoding.

The encoder consumes one character at a time and tracks only the boundaries where an incomplete piece starts, so their
number is bounded by the maximum piece length. Each boundary stores its best path. Once all of these paths converge,
the ids before the convergence point are final and are committed.
"""

from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from barlake.llm.batches import (
    KERNEL_BYTES,
    WORD_KERNEL_BYTES,
    chunks,
    concat_word_encodings,
    cache_per_worker,
    map_text_batches,
)
from barlake.llm.piece_model import PieceModel

_ENCODING_RESULT_TYPE = pa.struct(
    {"ids": pa.list_(pa.int32()), "round_trip": pa.bool_()}
)
_REMEMBERED_STEPS = 400_000


class PieceCodec:
    """SentencePiece codec. The model at `model_path` is read on the driver and sent to each executor once."""

    def __init__(self, spark: SparkSession, model_path: str):
        data = Path(model_path).read_bytes()
        # Fail fast on an unsupported model, before any task starts.
        PieceModel(data)
        self._coders = cache_per_worker(spark, _coders, data)

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Add an `ids` column with the SentencePiece ids of each full `text`, without BOS or EOS tokens.

        If `verify` is set, also decode the ids and add a `round_trip` column indicating whether they match the text.

        Null or empty text produces no ids. Ties between unigram paths are broken in favour of the longest last piece.
        Rows are processed independently, including duplicates. Existing columns with the output names are replaced,
        and all others are preserved, including nulls. Empty input returns an empty result.
        """
        get_coders = self._coders

        def encode_batch(raw_texts: list[bytes]) -> pa.Array:
            texts = [text.decode(errors="replace") for text in raw_texts]
            ids = pa.array(get_coders().encoder.encode(texts), pa.list_(pa.int32()))
            decoded = (
                get_coders().decoder.decode(ids)
                if verify
                else pa.nulls(len(ids), pa.string())
            )
            return pa.StructArray.from_arrays(
                [ids, pc.equal(decoded, pa.array(texts))], type=_ENCODING_RESULT_TYPE
            )

        encoded = map_text_batches(
            encode_batch, _ENCODING_RESULT_TYPE, WORD_KERNEL_BYTES
        )
        return docs.withColumns(
            {
                name: encoded[name]
                for name in _ENCODING_RESULT_TYPE.names
                if verify or name == "ids"
            }
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `ids` into a `decoded` text column, replacing any existing column of that name.

        A null or empty array decodes to an empty string. Control ids are skipped, null or out-of-range ids are treated
        as unknown, and invalid UTF-8 bytes become U+FFFD. Decoding reverses encoding up to the model's normalisation;
        in particular, the whitespace marker U+2581 decodes to a space.
        """
        get_coders = self._coders

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in batches:
                for chunk in chunks(ids.value_lengths().to_numpy(), KERNEL_BYTES):
                    yield get_coders().decoder.decode(ids[chunk])

        ids = coalesce("ids", F.array()).cast("array<int>")
        return df.withColumn("decoded", arrow_udf(decode, "string")(ids))


class _Path(NamedTuple):
    """The best path to offset `end` (relative to the last commit), with its last `piece` and backpointer `before`."""

    end: int
    piece: str
    score: float
    before: "_Path | None"

    def pieces(self, start: int = 0) -> list[str]:
        path, pieces = self, []
        while path.end > start:
            pieces.append(path.piece)
            path = path.before
        return pieces[::-1]


# A window is a dict of encoder state. `_OPEN` maps to its open boundaries, as (text since the boundary, path) pairs.
# A character, or `_END` for end of text, maps to its cached transition: (next window, ids to commit).
_OPEN = None
_END = ""


class StreamingEncoder:
    """Streaming Viterbi encoder with memoised state transitions.

    After a commit, the window depends only on the uncommitted characters, so transitions can be cached and nearly
    every character of typical text costs a single lookup. All paths converge between two characters that are never
    adjacent in any piece. Each segment between such boundaries, usually a word, is encoded once no matter how many
    texts contain it.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._start = {_OPEN: [("", _Path(0, "", 0.0, None))]}
        self._windows = [self._start]
        self._steps = 0
        # Indexed by the bytes before and after a position. 0x80 to 0xBF are UTF-8 continuation bytes.
        self._paths_meet = np.ones((256, 256), bool)
        self._paths_meet[:, 0x80:0xC0] = False
        for pair in model.neighbouring_bytes:
            self._paths_meet[pair] = False

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = self._words([self._model.normalize(text).encode() for text in texts])
        encoded = [
            np.frombuffer(ids, np.int32)
            for ids in concat_word_encodings(words, self._encode_words)
        ]
        if self._model.has_bytes:
            return encoded
        # Without byte fallback, collapse consecutive unknown characters into a single unknown id.
        return [
            ids[(ids != self._model.unknown_id) | (np.diff(ids, prepend=-1) != 0)]
            for ids in encoded
        ]

    def stream(self, normalized_chunks: Iterable[str]) -> Iterator[array]:
        """Yield the ids committed after each chunk of normalised text, then flush the remaining ids."""
        window = self._start
        for chunk in normalized_chunks:
            window, committed = self._read(window, chunk)
            yield array("i", committed)
        yield array("i", self._read(window, [_END])[1])

    def _words(self, texts: list[bytes]) -> pa.ListArray:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = self._paths_meet[data[:-1], data[1:]]
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(word_starts, text_starts.astype(np.int32)), words
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # Sort for cache locality: adjacent words share a prefix and reuse the same transitions.
        order = pc.sort_indices(words)
        texts = words.take(order).to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [self._read(self._start, (*text, _END))[1] for text in texts], pa.binary()
        )
        return encoded.take(pc.sort_indices(order))

    def _read(self, window: dict, characters: Iterable[str]) -> tuple[dict, bytes]:
        committed = []
        for character in characters:
            window, ids = window.get(character) or self._step(window, character)
            if ids:
                committed.append(ids)
        return window, b"".join(committed)

    def _step(self, window: dict, character: str) -> tuple[dict, bytes]:
        _, path = window[_OPEN][-1]
        # Paths may not converge during a long run of one character. To keep that case linear, check for convergence
        # only when the run length doubles, and do not cache these transitions.
        is_short_path = path.end < 4 * self._model.longest
        if character == _END:
            transition = self._start, self._ids(path)
        else:
            transition = self._advance(
                window, character, may_commit=is_short_path or path.end.bit_count() == 1
            )
        if is_short_path:
            self._remember(window, character, transition)
        return transition

    def _advance(
        self, window: dict, character: str, may_commit: bool
    ) -> tuple[dict, bytes]:
        candidates = [(text + character, path) for text, path in window[_OPEN]]
        best_index, score = self._model.best_ending(
            [(piece, prev.piece, prev.score) for piece, prev in candidates]
        )
        piece, prev = candidates[best_index]
        best_path = _Path(prev.end + len(piece), piece, score, prev)
        boundaries = [
            boundary for boundary in candidates if boundary[0] in self._model.prefixes
        ] + [("", best_path)]

        if (
            not may_commit
            or not (
                ancestor := _latest_common_boundary([path for _, path in boundaries])
            ).end
        ):
            return {_OPEN: boundaries}, b""
        next_window, suffix_ids = self._read(
            self._start, "".join(best_path.pieces(ancestor.end))
        )
        return next_window, self._ids(ancestor) + suffix_ids

    def _remember(
        self, window: dict, character: str, transition: tuple[dict, bytes]
    ) -> None:
        if self._steps >= _REMEMBERED_STEPS:
            for cached_window in self._windows:
                boundaries = cached_window[_OPEN]
                cached_window.clear()
                cached_window[_OPEN] = boundaries
            self._windows, self._steps = [], 0
        if len(window) == 1:
            self._windows.append(window)
        window[character] = transition
        self._steps += 1

    def _ids(self, path: _Path) -> bytes:
        return array(
            "i",
            [
                token_id
                for piece in path.pieces()
                for token_id in self._model.ids(piece)
            ],
        ).tobytes()


def _latest_common_boundary(paths: list[_Path]) -> _Path:
    """Return the latest boundary shared by all `paths` (their lowest common ancestor)."""
    ancestor = paths[0]
    for path in paths[1:]:
        while path.end != ancestor.end:
            if path.end > ancestor.end:
                path = path.before
            else:
                ancestor = ancestor.before
    return ancestor


class _Decoder:
    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._unknown_id = model.unknown_id
        self._added = " " if model.adds_space else ""

    def decode(self, batch: pa.ListArray) -> pa.Array:
        ids = batch.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                pc.subtract(batch.offsets, batch.offsets[0]), surfaces
            ),
            b"",
        )
        texts = [
            text.decode(errors="replace").removeprefix(self._added)
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())


class _Coders(NamedTuple):
    encoder: StreamingEncoder
    decoder: _Decoder


def _coders(data: bytes) -> _Coders:
    model = PieceModel(data)
    return _Coders(StreamingEncoder(model), _Decoder(model))
