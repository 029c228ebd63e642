"""Tests for toxicity scoring. The "insults" are placeholder terms invented for the tests."""

import random

import numpy as np
import pytest

from barlake.llm import toxicity
from barlake.llm.toxicity import (
    LanguageModels,
    fit_toxicity_model,
    hash_words,
    score_toxicity,
)
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    labels,
    generate_prose,
)

INSULTS = ("zork", "blugh", "snerp", "wet sock")


def make_text(doc_id):
    """Build a text that is toxic for every fifth ID. All texts also contain the words of "wet sock" separately."""
    rng = random.Random(doc_id)
    words = generate_prose(doc_id, rng.choice((40, 150, 600))).split()
    benign_words = ["wet", "sock"] * (1 + len(words) // 100)
    for word in benign_words + rng.choices(INSULTS, k=2 + len(words) // 80) * (
        doc_id % 5 == 0
    ):
        words.insert(
            rng.randrange(len(words)), f"an {word} or" if word in benign_words else word
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(500)])
    return fit_toxicity_model(
        docs, labels(spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)])
    )


def test_both_models_give_valid_distributions_for_any_context(model):
    vocabulary = np.unique(
        hash_words([make_text(doc_id).encode() for doc_id in range(500)] + [b"unseen"])[
            1
        ]
    )
    for context in [0, *hash_words([b"an wet zork unseen"])[1], *vocabulary[:50]]:
        probabilities = LanguageModels(*model.tables).chances(
            np.full(len(vocabulary), context, np.uint64), vocabulary
        )
        assert probabilities.min() > 0
        np.testing.assert_allclose(probabilities.sum(axis=0), 1)


def test_classifies_held_out_documents(spark, model):
    held_out_df = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(1000, 1300)]
    )
    scores = values(score_toxicity(held_out_df, model), "doc_id", "score")
    is_correct = [(score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores]
    assert np.mean(is_correct) >= 0.98


def test_log_ratio_depends_on_context_but_not_length_or_rare_words(model):
    texts = [
        b"an WET sock!",
        b"an wet or an sock",
        b"an zork or " * 10,
        b"an zork or " * 1000,
        b"never seen before",
    ]
    adjacent_ratio, separated_ratio, short_ratio, long_ratio, rare_ratio = (
        LanguageModels(*model.tables).log_ratios(texts)
    )
    assert adjacent_ratio > 0.5 and separated_ratio < 0
    assert short_ratio == pytest.approx(long_ratio, rel=0.05)
    assert abs(rare_ratio) < 0.1


def test_detects_insults_at_end_of_long_text(spark, model):
    benign_text = generate_prose(0, 100_000)
    scored_df = score_toxicity(
        documents(spark, [(1, benign_text), (2, benign_text + " an zork" * 3000)]),
        model,
    )
    assert values(scored_df.filter("score >= 0.5"), "doc_id") == [2]


def test_scores_edge_case_rows(odd_docs, model):
    scores = values(score_toxicity(odd_docs, model), "doc_id", "score")
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for doc_id, _ in sort_rows(EDGE_CASE_ROWS)
    ]
    assert all(0 <= score < 0.5 for _, score in scores)
    assert [dict(scores)[doc_id] for doc_id in (1, 2, 3)] == [0, 0, 0]


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.5), ([(1, 0), (4, 0), (3, None), (None, 1)], 0.25)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, odd_docs, marks, expected
):
    scored_df = score_toxicity(
        odd_docs, fit_toxicity_model(odd_docs, labels(spark, marks))
    )
    assert values(scored_df.filter("score > 0"), "score") == pytest.approx(
        [expected] * 5
    )


def test_empty_input_returns_no_rows(spark, no_docs):
    assert score_toxicity(
        no_docs, fit_toxicity_model(no_docs, labels(spark, [(1, 1)]))
    ).isEmpty()


def test_counts_include_every_labelled_document(spark):
    labelled_df = spark.range(25_000).selectExpr(
        "id AS doc_id", "concat('w', id, ' zork') AS text", "int(id % 5 = 0) label"
    )
    counts = fit_toxicity_model(
        labelled_df.drop("label"), labelled_df.drop("text")
    ).counts
    assert (counts.vocabulary, *counts.totals) == (25_001, 40_000, 10_000)


def test_contrast_tables_match_full_model_log_ratios(model):
    texts = [make_text(doc_id).encode() for doc_id in range(400, 600)] + [
        b"never seen before"
    ]
    contrast_ratios, full_ratios = (
        LanguageModels(*tables).log_ratios(texts)
        for tables in (model.contrast, model.tables)
    )
    np.testing.assert_allclose(contrast_ratios, full_ratios, atol=1e-12)
    assert len(model.contrast.bigrams) < len(model.tables.bigrams) / 10


def test_partitioned_counts_match_reference_and_duplicates_use_max_label(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "_COUNTED_BYTES", 8000)
    docs = documents(spark, [(doc_id, make_text(doc_id % 40)) for doc_id in range(200)])
    counts = fit_toxicity_model(
        docs, labels(spark, [(doc_id, int(doc_id < 10)) for doc_id in range(200)])
    ).counts

    left_contexts = {}
    for doc_id in range(40):
        word_hashes = [
            0,
            0,
            *hash_words([make_text(doc_id).encode()])[1].view(np.int64).tolist(),
        ]
        for previous_word, *bigram in zip(
            word_hashes, word_hashes[1:], word_hashes[2:]
        ):
            left_contexts.setdefault(tuple(bigram), (set(), set()))[doc_id < 10].add(
                previous_word
            )
    expected = sorted(
        (*bigram, len(benign), len(toxic))
        for bigram, (benign, toxic) in left_contexts.items()
    )
    assert values(counts.bigrams.drop("telling")) == [
        row for row in expected if row[2] + row[3] >= 3
    ]
    assert counts.totals.tolist() == [
        sum(row[column] > 0 for row in expected) for column in (2, 3)
    ]
