"""Batch encoding with a `tokenizers` vocabulary, at a fraction of the cost of encoding each text separately.

A lowercasing BPE tokenizer with an end-of-word suffix encodes words independently, so each distinct word in a batch is
encoded once. Most words consist of Latin letters and trailing punctuation. Their letters skip normalisation and
pre-tokenization, which dominate the tokenizer's cost, and go directly to the BPE merges. A probe text verifies that
this fast path produces identical ids; any other tokenizer falls back to encoding full texts.
"""

import codecs
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from barlake.llm.batches import concat_word_encodings, map_distinct

# Token ids are stored contiguously as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES and byte != 0x0A
        else byte
    )
    for byte in range(256)
)

_PROBE_TEXT = f"It's  two\tWords,\r\n\x0b12 34\x0c... {_LETTERS}{_TRAILING_PUNCTUATION} {' '.join(map('É{}'.format, _TRAILING_PUNCTUATION))} "
_WORDS_PER_CALL = 256


class TokenEncoder:
    """Encodes texts as packed `TOKEN_DTYPE` ids, without special tokens, using the tokenizer in `tokenizer_json`."""

    def __init__(self, tokenizer_json: str):
        self._whole = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = False
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not word_suffix or any(
            tokenizer.token_to_id(byte + word_suffix) is None
            for byte in ByteLevel.alphabet()
        ):
            return

        # Two helper tokenizers share the BPE model: one only applies merges, and one preserves newlines as tokens.
        self._merges = Tokenizer(tokenizer.model)
        self._lines = Tokenizer(tokenizer.model)
        self._merges.pre_tokenizer = WhitespaceSplit()
        self._lines.normalizer, self._lines.pre_tokenizer = (
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
        )
        added_tokens = list(tokenizer.get_added_tokens_decoder().values())
        self._lines.add_tokens(added_tokens)
        self._lines.add_special_tokens(["\n"])
        word_end_ids = [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token.endswith(word_suffix)
        ]
        self._ends_word = (
            np.bincount(word_end_ids, minlength=tokenizer.get_vocab_size()) > 0
        )

        probe = _PROBE_TEXT + " ".join(token.content for token in added_tokens)
        self._by_word = self._encode_by_word(pa.array([probe])) == [
            _ids(tokenizer, probe).tobytes()
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._by_word:
            return self._encode_by_word(texts)
        return [
            _ids(self._whole, text.decode(errors="replace")).tobytes()
            for text in texts.to_pylist()
        ]

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        return concat_word_encodings(
            pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string())),
            self._encode_words,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain_word = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        letters = pc.utf8_lower(
            pc.if_else(is_plain_word, pc.ascii_rtrim(words, _TRAILING_PUNCTUATION), "")
        )
        remainders = pc.if_else(is_plain_word, pc.ascii_ltrim(words, _LETTERS), words)
        return pc.binary_join_element_wise(
            map_distinct(letters, self._merge),
            map_distinct(remainders, self._encode_lines),
            b"",
        )

    def _merge(self, letters: pa.Array) -> pa.Array:
        ids = _encode_word_lines(
            self._merges,
            letters,
            lambda lines: codecs.charmap_decode(lines, None, _BYTE_CHARACTERS)[0],
        )
        word_offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return _split_ids(
            ids, word_offsets[np.cumsum(pc.binary_length(letters).to_numpy() > 0)]
        )

    def _encode_lines(self, words: pa.Array) -> pa.Array:
        ids = _encode_word_lines(
            self._lines, words, lambda lines: lines.decode(errors="replace")
        )
        is_newline = ids == self._lines.token_to_id("\n")
        return _split_ids(
            ids[~is_newline], np.flatnonzero(is_newline) - np.arange(len(words))
        )


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_DTYPE,
    )


def _encode_word_lines(
    tokenizer: Tokenizer, words: pa.Array, decode: Callable[[bytes], str]
) -> np.ndarray:
    """Encode `words` as newline-delimited text and return the concatenated token ids."""
    batches = pa.ListArray.from_arrays(
        [*range(0, len(words), _WORDS_PER_CALL), len(words)], words.view(pa.binary())
    )
    texts = (
        decode(lines + b"\n") for lines in pc.binary_join(batches, b"\n").to_pylist()
    )
    return np.concatenate([_ids(tokenizer, text) for text in texts])


def _split_ids(ids: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    byte_offsets = (np.append(0, end_offsets) * TOKEN_DTYPE.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(end_offsets),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
