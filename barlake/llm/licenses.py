"""Detect short license notices, using fuzzy matching to tolerate misspellings.

A phrase that allows k edits is split into k + 1 seeds, at least one of which must match exactly. A single
Aho-Corasick pass finds all seeds, and fuzzy matching runs only on a small window around each hit.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from barlake.llm.batches import cache_per_worker, map_text_batches

# Phrase-to-label mapping for the four most common licenses.
COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The common notices, plus other license names and boilerplate phrases.
NOTICES = COMMON_NOTICES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

_NOTICE_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "edits": pa.int32(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "notices": pa.list_(_NOTICE_TYPE)}
)

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def find_license_notices(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    characters_per_edit: int = 10,
    max_edits: int = 2,
) -> DataFrame:
    """Scan each row's full text and return `doc_id`, `n_words` and the matched `notices` in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters; ASCII letters are lowercased. A notice is a
    sequence of whole words matching a phrase in `notices`, allowing one edit per `characters_per_edit` characters of
    the phrase, up to `max_edits`. Each notice has its `label`, `phrase`, first `word` index, `start` and `end` offsets
    in code points, and number of `edits`. All exact matches are reported. A fuzzy match is suppressed by an
    overlapping match of the same phrase with fewer edits, or with the same number and an earlier start.

    Null or empty text has no words and no notices. Rows are processed independently, including duplicates and rows
    with a null id. Other columns are ignored, and empty input returns an empty result.
    """
    if not notices or not all(_words(phrase.encode()) for phrase in notices):
        raise ValueError("notices needs at least one phrase, and a word in each")
    get_finder = cache_per_worker(
        docs.sparkSession, NoticeFinder, dict(notices), characters_per_edit, max_edits
    )
    scan_result = map_text_batches(
        lambda texts: list(map(get_finder().scan, texts)), _SCAN_RESULT_TYPE
    )
    return docs.select("doc_id", scan_result.alias("scan")).select("doc_id", "scan.*")


class _PhraseMatch(NamedTuple):
    """A match of the phrase at index `number`, with offsets into the normalised, single-spaced text."""

    edits: int
    start: int
    end: int
    number: int


class NoticeFinder:
    """A phrase matcher backed by an Aho-Corasick automaton of seeds and fuzzy regex patterns."""

    def __init__(
        self, notices: Mapping[str, str], characters_per_edit: int, max_edits: int
    ):
        self._notices = list(notices.items())
        self._patterns = []
        seeds = defaultdict(list)
        for phrase_idx, raw_phrase in enumerate(notices):
            phrase = b" ".join(_words(raw_phrase.encode())).decode()
            edit_limit = min(
                len(phrase) // characters_per_edit, max_edits, len(phrase) - 1
            )
            escaped = regex.escape(phrase)
            self._patterns.append(
                [
                    regex.compile(f" (?:{escaped}){{e<={edits}}} ")
                    for edits in range(edit_limit + 1)
                ]
            )
            # The spaces around a notice always match exactly, and make the first and last seeds more selective.
            padded = f" {phrase} "
            for start, end in pairwise(
                len(padded) * i // (edit_limit + 1) for i in range(edit_limit + 2)
            ):
                seeds[padded[start:end]].append(
                    (phrase_idx, end + edit_limit, len(padded) - end + edit_limit)
                )
        self._seeds = ahocorasick.Automaton()
        for seed, search_windows in seeds.items():
            self._seeds.add_word(seed, search_windows)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of `text` and the notices found in it."""
        words = _words(text)
        normalised = b" ".join([b"", *words, b""]).decode(errors="replace")
        matches = _select_best_matches(set(self._verified(normalised)), len(normalised))
        if not matches:
            return len(words), []
        space_offsets = np.flatnonzero(_code_points(normalised) == 32)
        in_word = (
            _code_points(text.translate(_NORMALISATION_TABLE).decode(errors="replace"))
            != 32
        )
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        notices = []
        for match in matches:
            start_word, end_word = np.searchsorted(
                space_offsets, [match.start - 1, match.end]
            )
            phrase, label = self._notices[match.number]
            notices.append(
                (
                    label,
                    phrase,
                    start_word,
                    starts[start_word],
                    ends[end_word - 1],
                    match.edits,
                )
            )
        return len(words), notices

    def _verified(self, normalised: str) -> Iterator[_PhraseMatch]:
        for seed_end, search_windows in self._seeds.iter(normalised):
            for phrase_idx, chars_before, chars_after in search_windows:
                offset = max(seed_end + 1 - chars_before, 0)
                window = normalised[offset : seed_end + 1 + chars_after]
                for edits, pattern in enumerate(self._patterns[phrase_idx]):
                    if spans := [
                        match.span()
                        for match in pattern.finditer(window, overlapped=True)
                    ]:
                        yield from (
                            _PhraseMatch(
                                edits, offset + start + 1, offset + end - 1, phrase_idx
                            )
                            for start, end in spans
                        )
                        break


def _select_best_matches(
    matches: set[_PhraseMatch], text_length: int
) -> list[_PhraseMatch]:
    covered = defaultdict(lambda: bytearray(text_length))
    selected = []
    for match in sorted(matches):
        if not match.edits or not any(covered[match.number][match.start : match.end]):
            covered[match.number][match.start : match.end] = b"\1" * (
                match.end - match.start
            )
            selected.append(match)
    return sorted(selected, key=lambda match: (match.start, match.number))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
