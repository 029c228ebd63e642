"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import random
import re
import string

import pytest
from pyspark.sql.functions import length

from barlake.llm.secret_scan import (
    SECRET_KINDS,
    find_secrets,
    fit_secret_model,
    generate_training_tokens,
    redact_secrets,
)
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_prose

FAKE_API_KEY = "q7Zx0PbV2kLw9RtY4mNc8HsJ3dFg"

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(
        generate_training_tokens(
            documents(
                spark, [(doc_id, generate_prose(doc_id, 300)) for doc_id in range(50)]
            )
        )
    )


def test_known_secret_formats_match_reference_regexes(model):
    fragments = ["Token", "api_key", "ſecret", "=", ": ", '"', " ", "é🙂", "\n", "."]
    fragments += ["abc", "AKIA", "EXAMPLE0", "0123456789ab"]
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=25))
        expected = [
            (match.start(), SECRET_KINDS.index(kind), match.end(), match.start(group))
            for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        pattern_spans = [span for span in model.spans(text, 1) if span.kind != "random"]
        assert [
            (span.start, SECRET_KINDS.index(span.kind), span.end, span.value_start)
            for span in pattern_spans
        ] == sorted(expected)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
    ],
)
def test_detects_unseen_random_strings(model, alphabet):
    rng = random.Random(alphabet)
    detected = [
        bool(model.spans("".join(rng.choices(alphabet, k=32)), 1)) for _ in range(300)
    ]
    assert sum(detected) >= 0.97 * len(detected)


@pytest.mark.parametrize(
    "identifier",
    [
        "AbstractSingletonProxyFactoryBean",
        "maximum_retry_interval_seconds",
        "internationalization_settings",
        "org/apache/spark/sql/functions",
        "DEFAULT_CONNECTION_TIMEOUT",
        "berhonjaketaloorcodifuga",
        "-" * 40,
        "_" * 40,
        "x" * 40,
    ],
)
def test_unseen_identifiers_are_not_flagged(model, identifier):
    assert model.spans(f"see {identifier} here", 1) == []


def test_span_at_end_of_long_text_uses_code_point_offsets(spark, model):
    text = f"{generate_prose(0, 150_000)} 🙂 {FAKE_API_KEY}"
    ((span,),) = values(find_secrets(documents(spark, [(1, text)]), model), "spans")
    assert (span.kind, text[span.start : span.end]) == ("random", FAKE_API_KEY)


def test_redaction_replaces_only_secrets(spark, model):
    expected_by_input = {
        f'né token = "{"ab12" * 8}", then {FAKE_API_KEY}.': 'né token = "[REDACTED]", then [REDACTED].',
        f"AKIA{'EXAMPLE0' * 2}": "[REDACTED]",
        "password: short": "password: short",
    }
    docs = documents(spark, enumerate(expected_by_input)).withColumn(
        "n_chars", length("text").cast("long")
    )
    redacted_df = redact_secrets(docs, model)
    assert values(redacted_df) == [
        (doc_id, text, len(text))
        for doc_id, text in enumerate(expected_by_input.values())
    ]
    assert redacted_df.dtypes == docs.dtypes
    assert values(find_secrets(redacted_df, model), "spans") == [[]] * 3


def test_edge_case_rows_are_not_flagged_or_redacted(odd_docs):
    edge_case_model = fit_secret_model(generate_training_tokens(odd_docs))
    assert values(find_secrets(odd_docs, edge_case_model)) == sort_rows(
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert values(redact_secrets(odd_docs, edge_case_model)) == values(odd_docs)


def test_empty_input_returns_no_rows_and_untrained_model_ignores_random_strings(
    no_docs,
):
    samples_df = generate_training_tokens(no_docs)
    assert find_secrets(no_docs, fit_secret_model(samples_df)).isEmpty()
    assert fit_secret_model(samples_df.limit(0)).spans(FAKE_API_KEY, 1) == []
