"""Tests for exact and fuzzy license notice matching against a brute-force search of all word spans."""

import random
import re

import pytest

from barlake.llm.licenses import (
    COMMON_NOTICES,
    NOTICES,
    NoticeFinder,
    find_license_notices,
)
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_prose

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def scan(text, notices=NOTICES):
    return NoticeFinder(notices, 10, 2).scan(text.encode())[1]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_exact_matches_span_whole_words_with_any_separator():
    text = "Über (CC-BY) cc\n by; occ by, cc byé, submit license. The APACHE_license"
    matches = [
        (label, word_index, text[start:end], edits)
        for label, _, word_index, start, end, edits in scan(text)
    ]
    assert matches == [
        ("cc-by", 1, "CC-BY", 0),
        ("cc-by", 3, "cc\n by", 0),
        ("apache", 12, "APACHE_license", 0),
    ]


@pytest.mark.parametrize(
    ("notice", "expected"),
    [
        ("MIT Licence", [("mit", 1)]),
        ("ApacheLicense", [("apache", 1)]),
        ("GNU Genral Public Licence", [("gpl", 2)]),
        ("GNU Genral Publik Licence", []),
        ("GNU Lesser General Public License", [("lgpl", 0)]),
        ("cc bx", []),
    ],
)
def test_matches_misspellings_within_max_edit_distance(notice, expected):
    text = f"漢字 🙂 under the {notice}, version 2"
    assert [(label, edits) for label, *_, edits in scan(text)] == expected
    assert all(text[start:end] == notice for *_, start, end, _ in scan(text))


def test_seed_based_search_matches_brute_force():
    rng = random.Random(0)
    for _ in range(400):
        # Build a synthetic notice and corrupt it with random edits.
        phrase = rng.choice(list(COMMON_NOTICES))
        corrupted_chars = list(
            f"{rng.choice(['', 'mit ', 'a '])}{phrase} {phrase if rng.random() < 0.2 else 'x'}"
        )
        for _ in range(rng.randint(0, 4)):
            position = rng.randrange(len(corrupted_chars))
            corrupted_chars[position : position + rng.randint(0, 1)] = rng.choice(
                ["", "e", " ", "z"]
            )
        words = "".join(corrupted_chars).split()
        spans = [
            " ".join(words[start:stop])
            for stop in range(len(words) + 1)
            for start in range(stop)
        ]
        distances = [edit_distance(phrase, span) for span in spans]

        match_distances = [
            edits for *_, edits in scan("".join(corrupted_chars), {phrase: "label"})
        ]
        assert min(match_distances, default=None) == (
            min(distances) if min(distances) <= len(phrase) // 10 else None
        ), words
        assert match_distances.count(0) == distances.count(0)


def test_finds_notice_at_end_of_long_text(spark):
    text = generate_prose(0, 150_000) + " MIT License"
    (notices,) = values(find_license_notices(documents(spark, [(1, text)])), "notices")
    assert notices == [("mit", "mit license", 150_000, len(text) - 11, len(text), 0)]


def test_edge_case_rows_return_word_counts_and_no_notices(odd_docs):
    expected = [
        (doc_id, len(WORD_PATTERN.findall(text or "")), [])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert values(find_license_notices(odd_docs)) == sort_rows(expected)


def test_empty_input_returns_no_rows_and_phrase_without_words_raises(no_docs):
    assert find_license_notices(no_docs).isEmpty()
    with pytest.raises(ValueError, match="a word in each"):
        find_license_notices(no_docs, {"...": "dots"})
