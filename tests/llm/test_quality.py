"""Tests for the quality classifier and its attention network."""

import numpy as np
import pytest

from barlake.llm.attention import AttentionNetwork, Bags, fit_network
from barlake.llm.quality import (
    encode_passages,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    labels,
    generate_prose,
)


def make_text_with_junk(seed, passages_before, passages_after):
    """Build a text with one synthetic junk passage between passages of prose."""
    junk = " ".join(f"{word.upper()}$$$" for word in generate_prose(seed, 64).split())
    return " ".join(
        [
            generate_prose(seed + 1, 64 * passages_before),
            junk,
            generate_prose(seed + 2, 64 * passages_after),
        ]
    )


def make_text(doc_id):
    return (
        generate_prose(doc_id, 64 * (1 + doc_id % 7))
        if doc_id % 3
        else make_text_with_junk(doc_id, doc_id % 5, doc_id % 4)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(240)])
    return fit_quality_model(
        docs, labels(spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(240)])
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.normal(size=(9, 5)), np.array([1, 3, 5]))
    targets = np.array([1, 0, 1])
    network = AttentionNetwork(
        *(rng.normal(0, 0.4, param.shape) for param in fit_network(bags, targets, 0, 0))
    )

    def compute_loss():
        scores = network.apply(bags).score
        return -np.mean(np.log(np.where(targets, scores, 1 - scores)))

    for weights, gradients in zip(network, network.gradient(bags, targets)):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_passage_encoding_is_independent_of_other_texts_in_batch():
    texts = [
        b"",
        generate_prose(1, 200).encode(),
        b"same same",
        b"same",
        b"\n",
        generate_prose(1, 200).encode(),
        b"end\n",
    ]
    batched = encode_passages(texts)
    assert batched.sizes.tolist() == [1, 4, 1, 1, 1, 4, 1]
    np.testing.assert_array_equal(
        batched.instances,
        np.vstack([encode_passages([text]).instances for text in texts]),
    )


def test_classifies_held_out_documents(spark, model):
    held_out_df = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(1000, 1200)]
    )
    scores = values(score_quality(held_out_df, model), "doc_id", "score")
    is_correct = [(score > 0.5) == (doc_id % 3 > 0) for doc_id, score in scores]
    assert np.mean(is_correct) >= 0.98


def test_attention_locates_junk_passage_in_middle_or_at_end(spark, model):
    scored_df = score_quality(
        documents(
            spark,
            [(1, make_text_with_junk(1, 2, 3)), (2, make_text_with_junk(2, 9, 0))],
        ),
        model,
    )
    assert values(
        scored_df.filter("score < 0.3"), "doc_id", "passages", "key_passage"
    ) == [(1, 6, 2), (2, 10, 9)]


def test_scoring_and_filtering_agree_on_edge_case_rows(odd_docs, model):
    scores = values(score_quality(odd_docs, model), "doc_id", "score")
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for doc_id, _ in sort_rows(EDGE_CASE_ROWS)
    ]
    assert all(0 <= score <= 1 for _, score in scores) and dict(scores)[
        1
    ] == pytest.approx(dict(scores)[2])
    filtered_df = filter_by_quality(odd_docs, model, 0.3)
    assert values(filtered_df) == [
        row for row in values(odd_docs) if dict(scores)[row[0]] >= 0.3
    ]


@pytest.mark.parametrize(
    ("marks", "expected"),
    [([], 0.5), ([(1, 1), (4, 1), (4, 1), (3, None), (None, 0)], 0.75)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, odd_docs, marks, expected
):
    scored_df = score_quality(
        odd_docs, fit_quality_model(odd_docs, labels(spark, marks))
    )
    assert values(scored_df, "score") == pytest.approx([expected] * len(EDGE_CASE_ROWS))


def test_empty_input_returns_no_rows(spark, no_docs):
    assert score_quality(
        no_docs, fit_quality_model(no_docs, labels(spark, [(1, 1)]))
    ).isEmpty()
